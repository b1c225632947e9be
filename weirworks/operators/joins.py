"""Skew-resistant joins for data with hot keys or many null keys."""

from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
)

from weirworks.functions.values import quoted
from weirworks.operators.frames import union_labelled


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows` to the lookup `table` on the given keys. The first column of `rows` should have high cardinality.

    The join condition also includes a salt, a hash of the key, which affects only the shuffle:

    - Rows with a null key cannot match, so they are salted by their first column instead. This spreads them across
      partitions rather than sending them all to one task.
    - Adaptive query execution only splits a hot key when both sides come directly from a shuffle. A side just
      grouped or joined by the key would keep its partitioning and prevent this; the salt forces a new shuffle.

    No join hint is applied: Spark broadcasts `table` only if its measured size allows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_keys = {key: f"_their_{key}" for key in keys}
    # Each lookup in a chain has more columns than the previous one, so each gets a different salt.
    seed = len(rows.columns)
    salt = f"hash({seed}, {', '.join(map(quoted, keys))})"
    if how in ("left", "left_anti") and not nulls_match:
        has_null_key = " OR ".join(f"{quoted(key)} IS NULL" for key in keys)
        salt = f"if({has_null_key}, hash({quoted(rows.columns[0])}), {salt})"
    cast_right_keys = (
        f"try_cast({quoted(right_keys[key])} AS {rows.schema[key].dataType.simpleString()})"
        for key in keys
    )

    key_conditions = [
        f"{quoted(key)} {'<=>' if nulls_match else '='} {quoted(right_keys[key])}"
        for key in keys
    ]
    condition = expr(
        " AND ".join(
            [*key_conditions, f"{salt} = hash({seed}, {', '.join(cast_right_keys)})"]
        )
    )
    return rows.join(table.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in `other`.

    Use this to prefilter a large table before an aggregation or outer join. As long as the distinct keys are small
    enough to broadcast, unmatched rows are never shuffled.
    """
    return lookup(rows, other.select(key).distinct(), key, "left_semi")


def flag_key_exists(
    rows: DataFrame, key: str, reference_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in the single-column `reference_df`."""
    keys = reference_df.toDF(key).distinct().withColumn(flag_col, lit(True))
    return lookup(rows, keys, key).withColumn(flag_col, isnotnull(flag_col))


def intersect_distinct_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Intersect two single-column DataFrames, treating nulls as equal and deduplicating before the shuffle."""
    key = left.columns[0]
    combined = left.select(key, lit(1).alias("_side")).union(right.select("*", lit(2)))
    return (
        combined.groupBy(key)
        .agg(bit_or("_side").alias("_sides"))
        .filter(col("_sides") == 3)
        .select(key)
    )


def key_coverage(
    key_dfs: Mapping[str, DataFrame], relationships: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count matched, orphan and null child keys for each (child, parent) pair of named single-column DataFrames.

    Keys are counted in a single aggregation, so each DataFrame is read once however many relationships it is in.
    """
    count_cols = {name: f"in_{i}" for i, name in enumerate(key_dfs)}
    all_keys = union_labelled(
        {i: df.toDF("key") for i, df in enumerate(key_dfs.values())}, "frame"
    )
    key_counts = all_keys.groupBy("key").agg(
        *(expr(f"count_if(frame = {i}) AS in_{i}") for i in range(len(key_dfs)))
    )

    def build_coverage_struct(child: str, parent: str) -> Column:
        conditions = {
            "matched_rows": f"key IS NOT NULL AND {count_cols[parent]} > 0",
            "orphan_rows": f"key IS NOT NULL AND {count_cols[parent]} = 0",
            "null_key_rows": "key IS NULL",
        }
        totals = (
            expr(f"zeroifnull(sum(if({condition}, {count_cols[child]}, 0))) AS {name}")
            for name, condition in conditions.items()
        )
        return struct(
            lit(child).alias("child_key"), lit(parent).alias("parent_key"), *totals
        )

    return key_counts.agg(
        array(*starmap(build_coverage_struct, relationships)).alias("lines")
    ).select(inline("lines"))
