"""Upstream and downstream metrics for dams: storage, neighbouring dams and population."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when

from weirworks.functions.values import amount, positive_or_null, weighted_mean
from weirworks.operators.drainage import (
    accumulate_upstream,
    downstream_totals,
    trace_downstream,
)
from weirworks.operators.joins import lookup, semi_join
from weirworks.plans.dams.impact import average_reach_scores
from weirworks.sources.links import to_links, node_count_term, read_river_links
from weirworks.sources.tables import read_dams, read_reaches, read_table

# Conversion factor from cubic metres per second to million cubic metres per year.
YEARLY_MCM_PER_CMS = 31.536

# Dams at most this far apart along the river form a cascade.
CASCADE_GAP_KM = 5.0


def dammed_reaches(dams: DataFrame) -> DataFrame:
    """Aggregate dams by reach (`node`) into a count, the lowest dam id (`first_dam_id`) and total storage."""
    return (
        dams.filter(isnotnull("hyriv_id"))
        .groupBy(col("hyriv_id").alias("node"))
        .agg(
            count("*").alias("dams"),
            F.min("dam_id").alias("first_dam_id"),
            F.sum(amount("cap_mcm")).alias("storage_mcm"),
        )
    )


def cut_dammed_links(links: DataFrame, is_dammed: Column) -> DataFrame:
    """Set `target` to null for dammed reaches, since a dam is modelled at the downstream end of its reach."""
    return links.withColumn("target", when(~is_dammed, col("target")))


def regulation_pct(storage_mcm: Column, discharge_cms: Column) -> Column:
    """Return storage as a percentage of annual flow volume, or null if discharge is missing or not positive."""
    return 100 * storage_mcm / (positive_or_null(discharge_cms) * YEARLY_MCM_PER_CMS)


def degree_of_regulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total dam storage on and upstream of each reach as a percentage of its annual flow.

    The result is null for reaches on a cycle.
    """
    links = read_river_links(spark, data_dir).join(
        dammed_reaches(read_dams(spark, data_dir)), "node", "left"
    )
    upstream = accumulate_upstream(
        links.fillna(0, ["dams", "storage_mcm"]), ["dams", "storage_mcm"]
    )
    return upstream.join(
        read_river_links(spark, data_dir, discharge=col("dis_m3_pyr")), "node"
    ).select(
        col("node").alias("hyriv_id"),
        col("dams").alias("upstream_dams"),
        col("storage_mcm").alias("upstream_storage_mcm"),
        regulation_pct(col("storage_mcm"), col("discharge")).alias("regulation_pct"),
    )


def next_dam_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dam on a known reach, return the next downstream dam on a different reach and the distance to it."""
    dams = read_dams(spark, data_dir, "dam_id", "hyriv_id").toDF("dam_id", "node")
    next_dams = _find_next_dammed_reaches(spark, data_dir).select(
        "node", "next_dam_id", "links", "distance_km"
    )
    return lookup(dams, next_dams, "node", "inner").drop("node")


def dam_cascades(
    spark: SparkSession, data_dir: str, max_gap_km: float = CASCADE_GAP_KM
) -> DataFrame:
    """Group dams into cascades and return each cascade's total storage and mean connectivity score.

    Dams are in the same cascade if they share a reach or are consecutive and at most `max_gap_km` apart.
    """
    cascade_target = when(
        F.round("distance_km", 3) <= max_gap_km, col("next_reach")
    ).alias("target")
    cascade_links = _find_next_dammed_reaches(spark, data_dir).select(
        "node", cascade_target, "dams", "first_dam_id", "storage_mcm"
    )
    dammed = semi_join(
        read_reaches(spark, data_dir),
        read_dams(spark, data_dir, "hyriv_id"),
        "hyriv_id",
    )
    scores = average_reach_scores(dammed).withColumnRenamed("hyriv_id", "node")
    return (
        trace_downstream(cascade_links)
        .join(scores, "node", "left")
        .groupBy("terminal")
        .agg(
            F.min("first_dam_id").alias("cascade_id"),
            F.sum("dams").alias("dams"),
            count("*").alias("dammed_reaches"),
            F.sum("storage_mcm").alias("storage_mcm"),
            weighted_mean("avg_csi", "scores").alias("avg_csi"),
        )
        .drop("terminal")
    )


def population_downstream_of_dams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basin count and population, in thousands, across each dam's basin and all downstream basins."""
    basin_metrics = {
        "basin_count": node_count_term(),
        "people_thousands": amount("pop_ct_ssu"),
    }
    totals = downstream_totals(
        to_links(read_table(spark, data_dir, "basins"), "hybas_id", **basin_metrics),
        list(basin_metrics),
    )
    return lookup(
        read_dams(spark, data_dir, "dam_id", "hybas_l12").toDF("dam_id", "node"),
        totals,
        "node",
    ).drop("node")


def _find_next_dammed_reaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's `dammed_reaches` with the next dammed reach downstream (`next_reach`) and path length."""
    dammed = dammed_reaches(read_dams(spark, data_dir))
    links = read_river_links(
        spark, data_dir, links=node_count_term(), distance_km=amount("length_km")
    )
    links_with_dams = links.join(
        dammed.selectExpr("node", "first_dam_id AS next_dam_id"), "node", "left"
    )
    # Paths in the cut network end at the first dammed reach, so each dam uses the path from its downstream neighbour.
    cut_network = cut_dammed_links(links_with_dams, isnotnull("next_dam_id"))
    paths = trace_downstream(
        cut_network, sums=["links", "distance_km"], firsts=["next_dam_id"]
    ).filter("next_dam_id IS NOT NULL")
    paths = paths.selectExpr(
        "node AS target",
        "terminal AS next_reach",
        "next_dam_id",
        "links",
        "distance_km",
    )

    next_dams = lookup(
        dammed.join(links.select("node", "target"), "node"), paths, "target"
    )
    return next_dams.withColumns(
        {
            name: expr(f"if(next_reach != node, {name}, NULL)")
            for name in paths.columns[1:]
        }
    )
