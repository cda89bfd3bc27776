"""Data quality checks, profiling and reconciliation for the warehouse."""
