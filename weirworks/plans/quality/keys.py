"""Referential integrity and uniqueness checks for join keys."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from weirworks.functions.values import without_nan
from weirworks.operators import joins
from weirworks.sources.tables import read_dams, read_key, read_table

RELATIONSHIPS = (
    ("barriers.hyriv_id", "reaches.reach_id"),
    ("barriers.hyriv_id", "river_network.hyriv_id"),
    ("barriers.hybas_l12", "basins.hybas_id"),
    ("reservoirs.dam_id", "barriers.dam_id"),
    ("reaches.reach_id", "river_network.hyriv_id"),
    ("reaches.bas_id", "basins.hybas_id"),
)


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched, unmatched and null-key child rows for each foreign key relationship."""
    key_names = dict.fromkeys(chain.from_iterable(RELATIONSHIPS))
    return joins.key_coverage(
        {name: read_key(spark, data_dir, name) for name in key_names}, RELATIONSHIPS
    )


def intersect_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect the reaches' river system ids with the basin ids to check whether they can serve as a join key."""
    system_ids = read_key(spark, data_dir, "reaches.bas_id")
    basin_ids = read_key(spark, data_dir, "basins.hybas_id")
    return joins.intersect_distinct_keys(system_ids, basin_ids).toDF("basin_id")


def shared_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids returned by `intersect_keys`."""
    return intersect_keys(spark, data_dir).agg(count("*").alias("shared_ids"))


def reach_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate reach ids with their score range and the number of dams affected by join fan-out."""
    reaches = read_table(spark, data_dir, "reaches").filter(isnotnull("reach_id"))
    score_counts = reaches.groupBy(
        col("reach_id").alias("hyriv_id"), without_nan("csi").alias("csi")
    ).count()
    duplicates = (
        score_counts.groupBy("hyriv_id")
        .agg(
            F.sum("count").alias("copies"),
            count("csi").alias("distinct_scores"),
            F.min("csi").alias("min_csi"),
            F.max("csi").alias("max_csi"),
        )
        .filter(col("copies") > 1)
    )
    dam_counts = (
        read_dams(spark, data_dir, "hyriv_id")
        .groupBy("hyriv_id")
        .agg(count("*").alias("dams"))
    )
    return duplicates.join(dam_counts, "hyriv_id", "left").fillna(0, "dams")
