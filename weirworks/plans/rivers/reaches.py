"""Length and connectivity of reaches, by country and by river system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, when

from weirworks.functions.text import MISSING_CODE
from weirworks.functions.values import amount, finite_or_null, weighted_mean
from weirworks.operators.joins import lookup
from weirworks.operators.ordering import compute_cumulative_counts
from weirworks.sources.tables import read_dams, read_reaches, read_table

# Minimum connectivity status index (CSI) for a reach to count as free-flowing.
FREE_FLOWING_CSI = 95


def deduplicate_reaches(reaches: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-missing reach id, taking `columns` from the row with the highest `objectid`."""
    by_id = reaches.filter(col("hyriv_id") != MISSING_CODE).groupBy("hyriv_id")
    return by_id.agg(*(max_by(name, "objectid").alias(name) for name in columns))


def dammed_vs_undammed_reaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the total length and length-weighted connectivity of dammed and undammed reaches by country."""
    reaches = _read_reaches_with_dam_counts(
        spark, data_dir, "country", "length_km", "csi"
    )
    return reaches.groupBy("country", (col("dams") > 0).alias("is_dammed")).agg(
        count("*").alias("reach_count"),
        F.sum(amount("length_km")).alias("river_km"),
        weighted_mean(finite_or_null("csi"), amount("length_km")).alias("avg_csi"),
    )


def river_system_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each river system: total length, free-flowing length, volume-weighted connectivity and dam count."""
    reaches = _read_reaches_with_dam_counts(
        spark, data_dir, "bas_id", "length_km", "volume_tcm", "csi"
    )
    return reaches.groupBy("bas_id").agg(
        count("*").alias("reach_count"),
        F.sum(amount("length_km")).alias("river_km"),
        F.sum(
            when(
                finite_or_null("csi") >= FREE_FLOWING_CSI, amount("length_km")
            ).otherwise(0.0)
        ).alias("free_flowing_km"),
        weighted_mean(finite_or_null("csi"), amount("volume_tcm")).alias("avg_csi"),
        F.sum("dams").alias("dams"),
    )


def reach_connectivity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank scored reaches by ascending CSI within each river system. Ranks are exact regardless of system size."""
    scored = read_table(spark, data_dir, "reaches").select("objectid", "bas_id", "csi")
    scored = scored.filter(isnotnull("bas_id") & finite_or_null("csi").isNotNull())
    ranks = compute_cumulative_counts(scored, ["bas_id"], "csi").select(
        "bas_id",
        "csi",
        (col("rows_so_far") - col("rows") + 1).alias("csi_rank"),
        (col("rows_so_far") / col("rows_in_all")).alias("share_at_or_below"),
    )
    return lookup(scored, ranks, ["bas_id", "csi"], "inner")


def _read_reaches_with_dam_counts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    dam_counts = (
        read_dams(spark, data_dir, "hyriv_id")
        .groupBy("hyriv_id")
        .agg(count("*").alias("dams"))
    )
    return (
        deduplicate_reaches(read_reaches(spark, data_dir), *columns)
        .join(dam_counts, "hyriv_id", "left")
        .fillna(0, "dams")
    )
