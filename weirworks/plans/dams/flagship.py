"""The core analysis of river connectivity at the largest dams, and related reports.

Functions that take `dams` and `reaches` expect cleaned data, as in the `gdw` and `ffr` database tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    try_divide,
)

from weirworks.operators.joins import lookup, semi_join
from weirworks.operators.ordering import top_k, top_k_per_group
from weirworks.sources.tables import read_dams, read_reaches


def aggregate_reach_scores(reaches: DataFrame) -> DataFrame:
    """Return the row count (`reach_rows`), score count and score sum for each reach id.

    Reach ids are not unique. Pre-aggregating gives the same means as joining dams to every reach row, without
    the join fan-out.
    """
    return reaches.groupBy("hyriv_id").agg(
        count("*").alias("reach_rows"),
        count("csi").alias("scores"),
        F.sum("csi").alias("score_sum"),
    )


def aggregate_dam_reach_scores(dams: DataFrame, reaches: DataFrame) -> DataFrame:
    """Apply `aggregate_reach_scores` to reaches that have a dam. Few do, so the semi-join runs before aggregation."""
    return aggregate_reach_scores(
        semi_join(reaches.select("hyriv_id", "csi"), dams, "hyriv_id")
    )


def scored_dams(dams: DataFrame, reaches: DataFrame) -> DataFrame:
    """Join dams to the output of `aggregate_reach_scores`, dropping dams with no matching reach."""
    dam_attributes = dams.select("hyriv_id", "dam_name", "country", "dis_avg_ls")
    return lookup(
        dam_attributes, aggregate_dam_reach_scores(dams, reaches), "hyriv_id", "inner"
    )


def connectivity_by_name(scored: DataFrame) -> DataFrame:
    """Aggregate `scored_dams` output to the maximum discharge and mean reach score per dam name and country.

    Within a country, dams with the same name form one group, as do all unnamed dams.
    """
    return scored.groupBy("dam_name", "country").agg(
        F.max("dis_avg_ls").alias("max_discharge_ls"),
        try_divide(F.sum("score_sum"), F.sum("scores")).alias("avg_connectivity_index"),
    )


def top_by_discharge(scored: DataFrame, k: int) -> DataFrame:
    """Return the top k rows of `connectivity_by_name` by discharge."""
    return top_k(connectivity_by_name(scored), "max_discharge_ls", k, ties=["dam_name"])


def top_by_discharge_in_country(
    dams: DataFrame, reaches: DataFrame, country: str, k: int
) -> DataFrame:
    """Return `top_by_discharge` for a single country."""
    return top_by_discharge(
        scored_dams(dams.filter(col("country") == country), reaches), k
    )


def top_by_storage(dams: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k dams by storage capacity, excluding nulls."""
    dams_with_storage = dams.select("dam_name", "country", "cap_mcm").filter(
        isnotnull("cap_mcm")
    )
    return top_k(dams_with_storage, "cap_mcm", k, ties=["dam_name", "country"])


def preview_dam_reach_join(
    dams: DataFrame, reaches: DataFrame, n: int = 5
) -> DataFrame:
    """Return n arbitrary rows from the join of dams and reaches."""
    joined = dams.select("hyriv_id", "dam_name").join(
        reaches.select("hyriv_id", "river_name"), "hyriv_id"
    )
    return joined.select("dam_name", "hyriv_id", "river_name").limit(n)


def top_dams_connectivity(
    spark: SparkSession, data_dir: str, country: str = "Turkey", k: int = 5
) -> DataFrame:
    """Report river connectivity for a country's top k dams by discharge."""
    dams = read_dams(spark, data_dir, where=col("country") == country)
    return top_by_discharge_in_country(dams, read_reaches(spark, data_dir), country, k)


def top_dams_per_country(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Compute `top_dams_connectivity` for all countries, with each dam's rank within its country."""
    order_by = [desc_nulls_last("max_discharge_ls"), asc_nulls_last("dam_name")]
    ranked = top_k_per_group(
        group_max_avg(spark, data_dir), ["country"], order_by, k, "dam_rank"
    )
    return ranked.select(
        "country", "dam_rank", "dam_name", "max_discharge_ls", "avg_connectivity_index"
    )


def group_max_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum discharge and mean connectivity per dam name and country."""
    return connectivity_by_name(
        scored_dams(read_dams(spark, data_dir), read_reaches(spark, data_dir))
    )


def largest_dams(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the top k dams by storage capacity, excluding nulls."""
    dams = read_dams(
        spark, data_dir, "dam_name", "country", "cap_mcm", where=isnotnull("cap_mcm")
    )
    return top_by_storage(dams, k)


def dam_river_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Preview n dams with their river as a sanity check on the join key."""
    return preview_dam_reach_join(
        read_dams(spark, data_dir, "hyriv_id", "dam_name"),
        read_reaches(spark, data_dir),
        n,
    )


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join dams to reach scores, returning one row per dam and matching reach row."""
    dams = read_dams(
        spark, data_dir, "dam_id", "dam_name", "country", "hyriv_id", "dis_avg_ls"
    )
    reaches = read_reaches(spark, data_dir).select(
        "hyriv_id", "objectid", "river_name", "csi"
    )
    return dams.join(reaches, "hyriv_id").select(
        "dam_id", "objectid", *dams.columns[1:], "river_name", "csi"
    )
