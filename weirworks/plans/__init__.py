"""Batch jobs, grouped by topic. Each job takes a SparkSession and the raw data directory, and returns a DataFrame.

Jobs that write tables also accept `out_dir`, which defaults to a new directory on shared storage. They overwrite
only their own tables in that directory.
"""
