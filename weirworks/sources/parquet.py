"""Helpers for writing Parquet tables."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df` and return the data read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_count(df: DataFrame, path: str) -> int:
    """Overwrite `path` with `df` and return the row count without a second pass."""
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.mode("overwrite").parquet(
        path
    )
    return observation.get["rows"]


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Write `df` partitioned by `partition_col` in a single pass and return the data read back.

    Always uses static overwrite, regardless of the session setting, so partitions absent from `df` are deleted.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        partition_col
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
