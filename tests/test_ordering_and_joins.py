"""Tests that skew-resistant operators match windows and plain joins while splitting hot keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lead,
    median,
    row_number,
    spark_partition_id,
)

from tests.support.plans import formatted_plan, shuffle_keys
from tests.support.rows import as_dicts, assert_same_rows
from tests.support.sessions import session_settings
from weirworks import storage
from weirworks.operators import joins, ordering
from weirworks.operators.frames import create_small_df


@pytest.fixture
def skewed(cluster_like) -> DataFrame:
    """Return a DataFrame where half the rows share one key and another quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id % 50 END AS key"
    df = cluster_like.range(0, 4000, 1, 4)
    return df.selectExpr(
        "id", key_expr, "nullif(id * 37 % 11, 3) AS value", "id % 5 AS amount"
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition. Collects all columns to prevent column pruning."""
    partition_sizes = Counter(
        row["task"] for row in as_dicts(df.withColumn("task", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_with_window_columns_matches_native_window_and_splits_hot_key(skewed):
    window = Window.partitionBy("key").orderBy("value", "id")
    expected_df = skewed.withColumns(
        {
            "so_far": F.sum("amount").over(window),
            "in_all": F.sum("amount").over(Window.partitionBy("key")),
            "following": lead("value").over(window),
        }
    )
    actual_df = ordering.with_window_columns(
        skewed, ["key"], ["value", "id"], sums=["amount"], leads=["value"]
    )
    assert_same_rows(actual_df, expected_df)
    assert max_partition_fraction(actual_df) < 0.5


def test_exact_median(skewed):
    assert_same_rows(
        ordering.exact_median(skewed, ["key"], "value", "m"),
        skewed.groupBy("key").agg(median("value")),
    )


def test_top_k_per_group(skewed):
    order = [desc_nulls_last("value"), col("id")]
    rank = row_number().over(Window.partitionBy("key").orderBy(order))
    expected_df = skewed.withColumn("rank", rank).filter("rank <= 3")
    assert_same_rows(
        ordering.top_k_per_group(skewed, ["key"], order, 3, "rank"), expected_df
    )


def test_row_index_is_contiguous_across_files(skewed):
    indexed_df = ordering.add_row_index(skewed.selectExpr("-3 * id AS id"), "n", ["id"])
    assert_same_rows(indexed_df, enumerate(range(-3 * 3999, 1, 3)))
    assert_same_rows(
        ordering.add_row_index(skewed, "n").select("n"), [(n,) for n in range(4000)]
    )


def test_number_stored_rows_scans_once_and_matches_count_fallback(
    spark, tmp_path, monkeypatch
):
    table_dir = f"{tmp_path}/dams 100% é+#"
    df = spark.range(0, 3000, 1, 3).selectExpr(
        "nullif(id DIV 2, 5) AS id", "elt(id % 2 + 1, 'a b/c', NULL) AS part"
    )
    options = {"parquet.block.size": "1024", "parquet.summary.metadata.level": "ALL"}
    df.write.options(**options).partitionBy("part").parquet(table_dir)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        indexed_df = ordering.number_stored_rows(spark.read.parquet(table_dir), "n")
        plan = formatted_plan(indexed_df)
        assert plan.count("ReadSchema") == 1 and not shuffle_keys(plan)
        assert_same_rows(indexed_df.select("n"), spark.range(3000))
        assert_same_rows(indexed_df.drop("n"), df)
        monkeypatch.setattr(storage, "MAX_FOOTER_FILES", 5)
        fallback_df = ordering.number_stored_rows(spark.read.parquet(table_dir), "n")
        assert formatted_plan(fallback_df).count("ReadSchema") == 2
        assert_same_rows(indexed_df, fallback_df)


def test_empty_files_leave_no_gaps_in_row_index(spark, tmp_path):
    def read_row_index() -> DataFrame:
        return ordering.number_stored_rows(
            spark.read.schema("id bigint").parquet(str(tmp_path)), "n"
        ).select("n")

    assert_same_rows(read_row_index(), [])
    for row_count in (0, 5):
        spark.range(row_count).write.mode("append").parquet(str(tmp_path))
        assert_same_rows(read_row_index(), spark.range(row_count))
    (tmp_path / "blank.parquet").touch()
    assert_same_rows(read_row_index(), spark.range(5))


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_matches_plain_join(skewed, how):
    lookup_df = create_small_df(
        skewed.sparkSession,
        [(7, "a"), (9, "b"), (9, "c"), (None, "d")],
        "key int, label string",
    )
    joined_df = joins.lookup(skewed, lookup_df, "key", how)
    assert_same_rows(
        joined_df, skewed.join(lookup_df, "key", how).select(*joined_df.columns)
    )


def test_lookup_spreads_null_keys_across_partitions(skewed):
    mostly_null_df = skewed.filter("key IS NULL OR key = 9")
    assert (
        max_partition_fraction(
            joins.lookup(mostly_null_df, skewed.selectExpr("id AS key"), "key")
        )
        < 0.25
    )


def test_chained_aggregate_lookups_both_split_hot_key(cluster_like):
    low_thresholds = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    df = cluster_like.range(0, 20_000, 1, 8).selectExpr(
        "id", "if(id % 4 = 0, id, 7) AS key"
    )
    counts_df = df.groupBy("key").count()
    max_ids_df = df.groupBy("key").max("id")
    with session_settings(cluster_like, low_thresholds):
        joined_df = joins.lookup(joins.lookup(df, counts_df, "key"), max_ids_df, "key")
        assert max_partition_fraction(joined_df) < 0.25


def test_null_key_is_included_in_intersection_but_never_matched(spark):
    left_df = create_small_df(spark, [(1,), (2,), (2,), (None,)], "a bigint")
    right_df = create_small_df(spark, [(2,), (2,), (3,), (None,)], "b bigint")
    assert_same_rows(joins.intersect_distinct_keys(left_df, right_df), [(2,), (None,)])
    assert_same_rows(
        joins.key_coverage({"a": left_df, "b": right_df}, [("a", "b")]),
        [("a", "b", 2, 1, 1)],
    )
