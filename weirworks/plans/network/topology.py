"""River network topology: broken links, outlets, catchments and stream order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, when, zeroifnull

from weirworks.functions.values import amount
from weirworks.operators.drainage import (
    accumulate_upstream,
    find_cycle_nodes,
    trace_downstream,
)
from weirworks.operators.frames import union_all
from weirworks.operators.joins import lookup
from weirworks.operators.stream_order import compute_strahler_orders
from weirworks.sources.links import (
    RIVER_MOUTH_ID,
    to_links,
    node_count_term,
    read_river_links,
)
from weirworks.sources.tables import read_table
from weirworks.storage import materialize


def network_link_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reaches whose downstream link is null, references an unknown reach, or is part of a cycle."""
    reaches = read_table(spark, data_dir, "river_network").select(
        "hyriv_id", "next_down"
    )
    non_outlets = reaches.filter(~col("next_down").eqNullSafe(RIVER_MOUTH_ID))
    dangling = lookup(
        non_outlets,
        reaches.select(col("hyriv_id").alias("next_down")),
        "next_down",
        "left_anti",
    )
    error_type = when(isnull("next_down"), "missing_link").otherwise("unknown_link")

    cycle_nodes = materialize(
        find_cycle_nodes(to_links(reaches, "hyriv_id")).toDF("hyriv_id", "loop_id")
    )
    cycle_errors = lookup(
        cycle_nodes,
        cycle_nodes.groupBy("loop_id").agg(count("*").alias("loop_size")),
        "loop_id",
    )
    return union_all(
        [
            dangling.select("hyriv_id", error_type.alias("fault")),
            cycle_errors.withColumn("fault", lit("loop")),
        ]
    )


def reach_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each reach to its outlet, with the link count and river distance in km. Null if the path ends in a cycle."""
    links = read_river_links(
        spark, data_dir, reaches=node_count_term(), distance_km=amount("length_km")
    )
    return trace_downstream(links, ["reaches", "distance_km"]).select(
        col("node").alias("hyriv_id"),
        when(~col("ends_in_loop"), col("terminal")).alias("outlet_id"),
        (col("reaches") - 1).alias("links"),
        "distance_km",
    )


def upstream_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reach's upstream reach count, area and river length, including itself. Null within a cycle."""
    measures = {
        "upstream_reaches": node_count_term(),
        "upstream_skm": amount("catch_skm"),
        "upstream_km": amount("length_km"),
    }
    return accumulate_upstream(
        read_river_links(spark, data_dir, **measures), list(measures)
    ).selectExpr("node AS hyriv_id", *measures)


def strahler_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reach's tributary count and Strahler order (1 for a headwater, null within a cycle)."""
    links = read_river_links(spark, data_dir)
    tributaries = links.groupBy(col("target").alias("node")).count()
    orders = compute_strahler_orders(links).join(tributaries, "node", "left")
    return orders.select(
        col("node").alias("hyriv_id"),
        zeroifnull("count").alias("tributaries"),
        "strahler",
    )
