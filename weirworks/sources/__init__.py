"""Readers and writers: feature layers, workbooks, CSV, GeoParquet, catalog tables and replaceable snapshots."""
