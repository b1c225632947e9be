"""Column expressions and join helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    regexp_count,
    xxhash64,
)

from weirworks.storage import materialize_with_metrics

# Broadcast threshold, equivalent to a few tens of megabytes for a narrow table.
MAX_BROADCAST_ROWS = 500_000


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_fold(key: str, num_folds: int) -> Column:
    """Assign each row a fold for train/test splitting: the CRC-32 of its key as a string, modulo `num_folds`."""
    return crc32(col(key).cast("string").cast("binary")) % num_folds


def seeded_random(key: str, seed: int) -> Column:
    """Hash the seed and row key to a pseudorandom number that is deterministic across retries and reruns."""
    return xxhash64(lit(seed), key)


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize and count a narrow DataFrame. Broadcast it if small, to avoid shuffling the texts joined to it."""
    materialized, metrics = materialize_with_metrics(df, size=count("*"))
    return (
        broadcast(materialized)
        if metrics["size"] <= MAX_BROADCAST_ROWS
        else materialized
    )
