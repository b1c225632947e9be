"""Data quality checks: key integrity, profiling, validation and sampling for manual review."""
