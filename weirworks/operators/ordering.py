"""Row numbers, running totals and top-k queries that never sort a whole table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc_nulls_last,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    raise_error,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from weirworks.operators.frames import create_small_df
from weirworks.operators.joins import lookup
from weirworks.storage import read_footer_row_counts, materialize

# Broadcast the file offsets table (about 200 bytes per file) for up to this many files.
MAX_BROADCAST_FILES = 100_000

TOP_K_SALT_BUCKETS = 256


def top_k(rows: DataFrame, by: str, k: int, ties: Sequence[str] = ()) -> DataFrame:
    """Return the top k rows, ordered by descending `by`, then ascending `ties`, nulls last. Tasks keep only k rows."""
    return rows.orderBy(desc_nulls_last(by), *map(asc_nulls_last, ties)).limit(k)


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the first k rows of each group, ranked from 1 in `rank_col`.

    Spark keeps k rows per group in every input partition. These are merged in salt buckets before the final ranking,
    so the final task sees at most k * TOP_K_SALT_BUCKETS rows per group, however many partitions the group spans.
    """

    def take_top_k(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    salted = rows.withColumn("_lane", spark_partition_id() % TOP_K_SALT_BUCKETS)
    return take_top_k(
        take_top_k(salted, [*keys, "_lane"]).drop("_lane", rank_col), keys
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order`. Columns in `aggregates` are computed over all rows for the key.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    latest = max_by(
        struct(*rows.drop(*keys, *aggregates).columns), struct(*order)
    ).alias("_latest")
    grouped = rows.groupBy(*keys).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*keys, "_latest.*", *aggregates)


def add_row_index(rows: DataFrame, name: str, order: Sequence[str] = ()) -> DataFrame:
    """Prepend a consecutive, zero-based row index to any DataFrame, following `order` if given."""
    return number_stored_rows(
        materialize(rows.orderBy(*order) if order else rows), name, order
    )


def number_stored_rows(
    scan: DataFrame, name: str, sorted_by: Sequence[str] = ()
) -> DataFrame:
    """Prepend a consecutive, zero-based row index to a full Parquet table scan, without shuffling its rows.

    The index is the row's position in its file plus the row count of all preceding files, so it is stable across
    task retries. If the table was written in `sorted_by` order, the index follows that order. Without an order, row
    counts come from the Parquet footers where possible, so the table is scanned only once.
    """
    with_metadata = scan.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias("_place"),
    )
    if not sorted_by and (row_counts := read_footer_row_counts(scan)):
        files = sorted(row_counts)
        starts = accumulate((row_counts[file] for file in files), initial=0)
        offsets = create_small_df(
            scan.sparkSession, zip(files, starts), "_file string, _start bigint"
        ).coalesce(1)
    else:
        offsets = _compute_file_offsets(with_metadata, sorted_by)
    if len(scan.inputFiles()) <= MAX_BROADCAST_FILES:
        offsets = broadcast(offsets)
    file_offset = coalesce(
        "_start", raise_error(concat(lit("No row count for the file "), "_file"))
    )
    indexed = with_metadata.join(offsets, "_file", "left").select(
        (file_offset + col("_place")).alias(name), "*"
    )
    return indexed.drop("_file", "_start", "_place")


def _compute_file_offsets(df: DataFrame, sorted_by: Sequence[str]) -> DataFrame:
    """Compute each file's starting row index. The single-partition window is no larger than Spark's file listing."""
    sort_key = struct(*sorted_by) if sorted_by else lit(0)
    file_stats = df.groupBy("_file").agg(
        count("*").alias("rows"),
        F.min(sort_key).alias("least"),
        F.max(sort_key).alias("greatest"),
    )
    running_total = F.sum("rows").over(Window.orderBy("least", "greatest", "_file"))
    return file_stats.select("_file", (running_total - col("rows")).alias("_start"))


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str] = (),
    leads: Sequence[str] = (),
) -> DataFrame:
    """Apply window functions to groups of any size. `order` must be unique within a group; nulls sort first.

    For each column in `sums`, adds `<column>_so_far` (the running total including the current row) and
    `<column>_in_all` (the group total). For each column in `leads`, adds `next_<column>` (the next row's value).

    A plain window would sort each group in a single task. Instead, rows are range partitioned by (keys, order), the
    window runs within each partition, and groups that span partitions are corrected from a summary. Only the first
    and last group of a partition can cross a boundary, so the broadcast summary has at most two rows per partition.
    """
    # Range boundaries are sampled, so materialize the partitions before two branches of the plan depend on them.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_keys = ["_slice", *keys]

    group_window = Window.partitionBy(*keys).orderBy("_slice")
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    boundary_summary = (
        partitioned.groupBy(*slice_keys)
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            *(min_by(c, struct(*order)).alias(c) for c in leads),
        )
        .select(
            *slice_keys,
            count("*").over(all_slices).alias("_pieces"),
            *(
                F.sum(name).over(preceding_slices).alias(f"_before_{name}")
                for name in sums
            ),
            *(F.sum(name).over(all_slices).alias(f"_all_{name}") for name in sums),
            *(lead(name).over(group_window).alias(f"_after_{name}") for name in leads),
        )
        .filter(col("_pieces") > 1)
    )

    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_next = lead(lit(True)).over(slice_window)
    return lookup(
        partitioned, broadcast(boundary_summary), slice_keys, nulls_match=True
    ).select(
        *rows.columns,
        *(
            (F.sum(c).over(running_window) + zeroifnull(f"_before_{c}")).alias(
                f"{c}_so_far"
            )
            for c in sums
        ),
        *(
            coalesce(f"_all_{c}", F.sum(c).over(full_window)).alias(f"{c}_in_all")
            for c in sums
        ),
        *(
            when(has_next, lead(c).over(slice_window))
            .otherwise(col(f"_after_{c}"))
            .alias(f"next_{c}")
            for c in leads
        ),
    )


def compute_cumulative_counts(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the count (`rows`), cumulative count (`rows_so_far`) and group total (`rows_in_all`) per group and value."""
    counts = (
        rows.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("rows"))
    )
    return with_window_columns(counts, keys, [value_col], sums=["rows"])


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Compute the exact median of each group that has a non-null value.

    Spark's built-in median would hold all of a group's values in a single task's memory.
    """
    midpoint = col("rows_in_all") / 2
    contains_midpoint = (col("rows_so_far") >= midpoint) & (
        col("rows_so_far") - col("rows") <= midpoint
    )
    return (
        compute_cumulative_counts(rows, keys, value_col)
        .filter(contains_midpoint)
        .groupBy(*keys)
        .agg(avg(value_col).alias(name))
    )
