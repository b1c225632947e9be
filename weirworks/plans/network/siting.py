"""Connectivity impact of dam siting: single dams versus cascades, and headwaters versus main stems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from weirworks.operators.stream_order import compute_strahler_orders
from weirworks.plans.dams.impact import average_reach_scores
from weirworks.plans.network.flow import CASCADE_GAP_KM, dam_cascades, dammed_reaches
from weirworks.sources.links import read_river_links
from weirworks.sources.tables import read_dams, read_reaches


def cascades_vs_single_dams(
    spark: SparkSession, data_dir: str, max_gap_km: float = CASCADE_GAP_KM
) -> DataFrame:
    """Compare average storage and connectivity by cascade size. A single dam counts as a cascade of size 1."""
    return (
        dam_cascades(spark, data_dir, max_gap_km)
        .groupBy(col("dams").alias("dams_in_cascade"))
        .agg(
            count("*").alias("cascades"),
            avg("storage_mcm").alias("avg_storage_mcm"),
            avg("avg_csi").alias("avg_csi"),
        )
    )


def dams_by_stream_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dams and storage by Strahler order, and compare the connectivity of dammed and undammed reaches.

    Comparing within an order controls for river size when measuring the effect of dams. Reaches in a cycle
    have a null order.
    """
    scores = average_reach_scores(read_reaches(spark, data_dir)).withColumnRenamed(
        "hyriv_id", "node"
    )
    return (
        compute_strahler_orders(read_river_links(spark, data_dir))
        .join(scores, "node", "left")
        .join(dammed_reaches(read_dams(spark, data_dir)), "node", "left")
        .fillna(0, ["dams", "storage_mcm"])
        .groupBy("strahler")
        .agg(
            count("*").alias("reach_count"),
            F.sum("dams").alias("dams"),
            F.sum("storage_mcm").alias("storage_mcm"),
            expr("avg(avg_csi) FILTER (WHERE dams > 0)").alias("dammed_csi"),
            expr("avg(avg_csi) FILTER (WHERE dams = 0)").alias("undammed_csi"),
        )
    )
