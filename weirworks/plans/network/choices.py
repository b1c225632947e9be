"""Prioritisation of dam removal and construction by impact on network connectivity.

Connectivity is the probability, in percent, that no dam separates two random points in a network. Disconnecting
fragments of a and b km in a network of n km lowers it by 200ab/n^2; reconnecting them raises it by the same amount.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull

from weirworks.functions.values import amount, positive_or_null
from weirworks.operators.drainage import accumulate_upstream, trace_downstream
from weirworks.operators.joins import lookup
from weirworks.operators.ordering import with_window_columns
from weirworks.plans.network.flow import cut_dammed_links, dammed_reaches
from weirworks.plans.spatial.planned import deduplicate_projects, join_nearest_reach
from weirworks.session import run_concurrently
from weirworks.sources.links import read_river_links
from weirworks.sources.tables import read_dams, read_table
from weirworks.storage import materialize

# Capacity sums have rounding error, so the target share counts as reached only once exceeded by this factor.
SHARE_TOLERANCE_FACTOR = 1 + 1e-9


def dam_removal_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dam, compute the network connectivity gained by making all dams on its reach passable."""
    reach_fragments = materialize(
        _assign_fragments(
            _read_network_with_dams(spark, data_dir).withColumn("link", col("target"))
        )
    )
    fragments = materialize(_aggregate_fragments(reach_fragments))
    fragment_lengths = fragments.select("terminal", "closed_at", "km")
    reaches = (
        reach_fragments.filter("dams > 0")
        .selectExpr("node", "link", "terminal", "dams AS dams_on_reach")
        .join(
            fragment_lengths.selectExpr("closed_at AS node", "km AS upstream_km"),
            "node",
        )
        .transform(
            lookup,
            reach_fragments.selectExpr("node AS link", "closed_at", "true AS flows_on"),
            "link",
        )
        .transform(
            lookup, fragment_lengths, ["terminal", "closed_at"], nulls_match=True
        )
        .transform(lookup, _aggregate_networks(fragments), "terminal", "inner")
        .withColumn(
            "downstream_km", expr("if(flows_on AND NOT closed_at <=> node, km, 0)")
        )
        .withColumn(
            "gain_pct",
            expr(
                "try_divide(200 * upstream_km * downstream_km, network_km * network_km)"
            ),
        )
    )
    dams = read_dams(spark, data_dir, "dam_id", "hyriv_id").toDF("dam_id", "node")
    metric_cols = ["dams_on_reach", "upstream_km", "downstream_km", "gain_pct"]
    return lookup(dams, reaches, "node", "inner").select(
        "dam_id", "network_id", *metric_cols
    )


def select_planned_dams(
    spark: SparkSession, data_dir: str, share: float = 0.5
) -> DataFrame:
    """Select planned dams that supply `share` of each network's planned capacity with low connectivity loss.

    Projects are selected greedily, in ascending order of standalone connectivity loss per megawatt, until the share is
    reached. `before_pct` and `after_pct` are the network's connectivity before and after building all selected dams.
    """
    links = materialize(_read_network_with_dams(spark, data_dir))
    planned = read_table(spark, data_dir, "planned_dams").filter(
        positive_or_null("capacity_mw").isNotNull()
    )
    snapped_projects, reach_fragments, upstream = run_concurrently(
        spark,
        lambda: join_nearest_reach(
            deduplicate_projects(planned), read_table(spark, data_dir, "river_network")
        ),
        lambda: materialize(_assign_fragments(links)),
        lambda: accumulate_upstream(cut_dammed_links(links, isnotnull("dams")), ["km"]),
    )
    fragments = materialize(_aggregate_fragments(reach_fragments))
    # Reaches on a cycle have a null upstream total. A single cut cannot disconnect a cycle, so the loss is zero.
    loss_expr = "zeroifnull(upstream_km * greatest(km - upstream_km, 0))"
    projects = (
        snapped_projects.selectExpr("row_id", "hyriv_id AS node", "capacity_mw")
        .transform(
            lookup,
            reach_fragments.select("node", "terminal", "closed_at"),
            "node",
            "inner",
        )
        .transform(
            lookup, upstream.selectExpr("node", "km AS upstream_km"), "node", "inner"
        )
        .transform(
            lookup, fragments, ["terminal", "closed_at"], "inner", nulls_match=True
        )
        .selectExpr(
            "row_id",
            "node",
            "terminal",
            "capacity_mw",
            f"{loss_expr} / capacity_mw AS cost",
        )
    )
    preceding_capacity = col("capacity_mw_so_far") - col("capacity_mw")
    ranked = with_window_columns(
        projects, ["terminal"], ["cost", "row_id"], sums=["capacity_mw"]
    )
    is_selected = preceding_capacity < share * SHARE_TOLERANCE_FACTOR * col(
        "capacity_mw_in_all"
    )
    flagged = materialize(ranked.withColumn("is_selected", is_selected))

    selected_counts = (
        flagged.filter("is_selected").groupBy("node").agg(count("*").alias("built"))
    )
    with_projects = links.join(selected_counts, "node", "left").withColumn(
        "dams", coalesce("dams", "built")
    )
    before = _aggregate_networks(fragments).withColumnRenamed(
        "connectivity_pct", "before_pct"
    )
    after = _aggregate_networks(
        _aggregate_fragments(_assign_fragments(with_projects))
    ).selectExpr("terminal", "connectivity_pct AS after_pct")
    return lookup(
        flagged, before.join(after, "terminal"), "terminal", "inner"
    ).selectExpr(
        "row_id",
        "node AS hyriv_id",
        "network_id",
        "capacity_mw",
        "is_selected",
        "before_pct",
        "after_pct",
    )


def _read_network_with_dams(spark: SparkSession, data_dir: str) -> DataFrame:
    dams = dammed_reaches(read_dams(spark, data_dir)).select("node", "dams")
    return read_river_links(spark, data_dir, km=amount("length_km")).join(
        dams, "node", "left"
    )


def _assign_fragments(links: DataFrame) -> DataFrame:
    """Label each reach with its network (`terminal`) and the first dammed reach at or below it (`closed_at`)."""
    return trace_downstream(
        links.withColumn("closed_at", expr("if(dams > 0, node, NULL)")),
        firsts=["closed_at"],
    )


def _aggregate_fragments(reach_fragments: DataFrame) -> DataFrame:
    return reach_fragments.groupBy("terminal", "closed_at").agg(
        F.min("node").alias("lowest"), F.sum("km").alias("km")
    )


def _aggregate_networks(fragments: DataFrame) -> DataFrame:
    return fragments.groupBy("terminal").agg(
        F.min("lowest").alias("network_id"),
        F.sum("km").alias("network_km"),
        expr("100 * try_divide(sum(km * km), sum(km) * sum(km)) AS connectivity_pct"),
    )
