"""Jobs that ingest delivered register workbooks and planned-dam CSV files."""
