"""Approximate aggregations using sketches that are built per partition and then merged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
    zeroifnull,
)

from weirworks.functions.values import finite_or_null
from weirworks.operators.frames import union_all, union_labelled
from weirworks.sources.tables import read_dams, read_key, read_table

KEY_PAIRS = (
    ("reaches.bas_id", "basins.hybas_id"),
    ("reaches.reach_id", "river_network.hyriv_id"),
    ("barriers.hyriv_id", "reaches.reach_id"),
)

# Log2 of the sketch sizes. The standard errors are about 0.6% (Theta) and 0.8% (HLL).
THETA_BITS = 15
HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def approx_key_overlap(
    spark: SparkSession, data_dir: str, pairs: Sequence[Sequence[str]] = KEY_PAIRS
) -> DataFrame:
    """Estimate the cardinalities and overlap of each pair of join keys, to size a join before running it."""

    def estimate_overlap(left_key: str, right_key: str) -> DataFrame:
        keys_df = union_all(
            [
                read_key(spark, data_dir, left_key).toDF("left"),
                read_key(spark, data_dir, right_key).toDF("right"),
            ]
        )
        sketches_df = keys_df.agg(
            *(
                theta_sketch_agg(side, THETA_BITS).alias(side)
                for side in keys_df.columns
            )
        )
        distinct_counts = [
            theta_sketch_estimate(side).alias(f"{side}_distinct")
            for side in keys_df.columns
        ]
        shared_count = least(
            theta_sketch_estimate(theta_intersection("left", "right")), *distinct_counts
        )
        key_labels = [
            lit(left_key).alias("left_key"),
            lit(right_key).alias("right_key"),
        ]
        return sketches_df.select(
            *key_labels, *distinct_counts, shared_count.alias("shared")
        )

    return union_all(estimate_overlap(*pair) for pair in pairs)


def approx_distinct_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reaches, river systems and river names per country, and merge the sketches into a total."""
    source_cols = {
        "reach_ids": "reach_id",
        "river_systems": "bas_id",
        "river_names": "river_name",
    }

    def build_hll_sketch(col_name: str) -> Column:
        # Hash the values first: the sketch ignores empty strings, which count as names here.
        return hll_sketch_agg(when(isnotnull(col_name), xxhash64(col_name)), HLL_BITS)

    by_country_df = (
        read_table(spark, data_dir, "reaches")
        .groupBy("country")
        .agg(
            count("*").alias("rows"),
            *(
                build_hll_sketch(source).alias(name)
                for name, source in source_cols.items()
            ),
        )
    )
    total_df = by_country_df.agg(
        F.sum("rows").alias("rows"),
        *(hll_union_agg(name, True).alias(name) for name in source_cols),
    )
    return union_labelled({False: by_country_df, True: total_df}, "is_total").select(
        "is_total",
        "country",
        zeroifnull("rows").alias("row_count"),
        *(zeroifnull(hll_sketch_estimate(name)).alias(name) for name in source_cols),
    )


def approx_connectivity_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of reach connectivity and discharge per country."""
    measures = ["csi", "dis_av_cms"]
    reaches_df = read_table(spark, data_dir, "reaches").select(
        "country", *(finite_or_null(name).alias(name) for name in measures)
    )
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(
                name, [percent / 100 for percent in percents], QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for name in measures
    ]
    return (
        reaches_df.groupBy("country")
        .agg(array(*summaries).alias("summaries"))
        .select("country", inline("summaries"))
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .select(
            "country",
            "measure",
            lit(list(percents))[col("place")].alias("pct"),
            "value_count",
            "estimate",
        )
    )


def frequent_dam_names(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Return every name with a frequency of at least `share` among named dams, and none below `share / 2`."""
    # Tracking 20 / share names bounds the frequency error at share / 5, so 0.75 * share is a safe threshold.
    top_names = call_function(
        "approx_top_k", col("dam_name"), lit(round(2 / share)), lit(round(20 / share))
    )
    return (
        read_dams(spark, data_dir, "dam_name", where=isnotnull("dam_name"))
        .agg(count("*").alias("named"), top_names.alias("commonest"))
        .select("named", inline("commonest").alias("dam_name", "estimated_dams"))
        .filter(col("estimated_dams") >= 0.75 * share * col("named"))
        .drop("named")
    )
