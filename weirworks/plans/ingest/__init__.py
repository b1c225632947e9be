"""Database ingestion: manifests, the batch refresh, and Parquet and CSV exports."""
