"""Incremental table loads from change batches, and historical views over those changes."""
