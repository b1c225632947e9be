"""Skew-aware exact deduplication using only built-in Spark functions.

A Misra-Gries sketch over the texts' SHA-256 digests finds candidate heavy hitters. An exact count verifies them and
picks the ID to keep for each. These IDs are broadcast, so duplicates of hot keys are resolved map-side. The remaining
rows are shuffled by digest, and no digest among them can have more rows than an average partition.

Texts are duplicates only if identical, with null treated as an empty string. Each group keeps the row with the largest
`doc_id`. Null IDs rank last, and exactly one row is kept in a tie.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    floor,
    lit,
    row_number,
    sha2,
    spark_partition_id,
    struct,
)

from weirworks.llm.columns import text_or_empty
from weirworks.storage import materialize

# Spark's `approx_top_k` is a mergeable Misra-Gries sketch. With k counters it reports every item that accounts for
# more than 7 / k of all rows. It supports up to a million counters.
COUNTERS_PER_PARTITION = 8
MIN_COUNTERS = 1024
MAX_COUNTERS = 1_000_000
SUMMARIES_PER_MERGE = 32


def find_exact_duplicates(
    documents: DataFrame, counters: int | None = None
) -> DataFrame:
    """Return each row's `doc_id`, `keep_id` (the ID retained for its text), `group_size`, `kept` and `text_sha256`.

    Other columns are not read, and empty input yields empty output. `counters` limits the sketch and broadcast sizes
    without affecting the result. Its default scales with the number of shuffle partitions.
    """
    digests = _materialize_digests(documents)
    hot_duplicates, remaining = _split_hot_duplicates(
        digests, find_heavy_hitters(digests, counters)
    )
    group_window = _dedup_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shuffled = remaining.select(
        "doc_id",
        F.max("doc_id").over(group_window).alias("keep_id"),
        coalesce("group_size", count("*").over(group_window)).alias("group_size"),
        (row_number().over(_dedup_window()) == 1).alias("kept"),
        "text_sha256",
    )
    return shuffled.unionByName(hot_duplicates.withColumn("kept", lit(False)))


def drop_exact_duplicates(
    documents: DataFrame, counters: int | None = None
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, preserving all input columns regardless of name."""
    hashed = documents.select("doc_id", _text_digest(), struct("*").alias("document"))
    _, remaining = _split_hot_duplicates(
        hashed, find_heavy_hitters(_materialize_digests(documents), counters)
    )
    return (
        remaining.withColumn("place", row_number().over(_dedup_window()))
        .filter("place = 1")
        .select("document.*")
    )


def find_heavy_hitters(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return up to `counters` duplicated digests, including the heavy hitters, with exact `keep_id` and `group_size`.

    Per-task sketches are merged in two stages so that no single task receives all of them.
    """
    num_partitions = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counters = counters or min(
        max(COUNTERS_PER_PARTITION * num_partitions, MIN_COUNTERS), MAX_COUNTERS
    )
    candidates = (
        digests.withColumn("merge", floor(spark_partition_id() / SUMMARIES_PER_MERGE))
        .groupBy("merge")
        .agg(expr(f"approx_top_k_accumulate(text_sha256, {counters}) AS summary"))
        # Without a grouping key, an empty partition would also emit a sketch, which Spark cannot serialize.
        .groupBy(lit("all"))
        .agg(expr(f"approx_top_k_combine(summary, {counters}) AS summary"))
        .selectExpr(
            f"explode(approx_top_k_estimate(summary, {counters}).item) AS text_sha256"
        )
    )
    candidate_groups = digests.join(
        broadcast(candidates), "text_sha256", "left_semi"
    ).groupBy("text_sha256")
    group_stats = candidate_groups.agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return materialize(group_stats.filter("group_size > 1"))


def _split_hot_duplicates(
    df: DataFrame, heavy_hitters: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into heavy-hitter rows whose `doc_id` differs from `keep_id`, and all remaining rows."""
    joined = df.join(broadcast(heavy_hitters), "text_sha256", "left")
    is_hot_duplicate = col("group_size").isNotNull() & ~col("doc_id").eqNullSafe(
        col("keep_id")
    )
    return joined.filter(is_hot_duplicate), joined.filter(~is_hot_duplicate)


def _materialize_digests(documents: DataFrame) -> DataFrame:
    return materialize(documents.select("doc_id", _text_digest()))


def _text_digest() -> Column:
    return sha2(text_or_empty(), 256).alias("text_sha256")


def _dedup_window() -> WindowSpec:
    return Window.partitionBy("text_sha256").orderBy(desc_nulls_last("doc_id"))
