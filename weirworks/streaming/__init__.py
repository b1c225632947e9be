"""Structured Streaming jobs that update tables incrementally as files and corrections arrive.

Each job is a `StreamJob`, which can be started on any stream with the expected schema. Its entry-point function either
processes the new Parquet files in an `inbox` folder or, if no inbox is given, backfills from the archived table.
"""
