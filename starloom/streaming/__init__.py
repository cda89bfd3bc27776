"""Streaming jobs that load and monitor the warehouse as files arrive."""
