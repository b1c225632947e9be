"""River fragmentation caused by existing and planned dams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when, zeroifnull

from weirworks.functions.values import amount, positive_or_null
from weirworks.operators.drainage import accumulate_upstream, trace_downstream
from weirworks.operators.joins import lookup
from weirworks.plans.network.flow import cut_dammed_links, dammed_reaches
from weirworks.plans.spatial.planned import join_nearest_reach
from weirworks.session import run_concurrently
from weirworks.sources.links import read_river_links
from weirworks.sources.tables import read_dams, read_table
from weirworks.storage import materialize

SNAPSHOT_YEARS = (1900, 1950, 1975, 2000, 2021)


def river_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the network at dams and return each connected fragment's size and the dam at its downstream end."""
    return (
        trace_downstream(_read_cut_network(spark, data_dir))
        .groupBy("terminal")
        .agg(
            F.min("node").alias("fragment_id"),
            count("*").alias("reach_count"),
            F.sum("km").alias("river_km"),
            F.min("first_dam_id").alias("closing_dam_id"),
        )
        .drop("terminal")
    )


def planned_dam_fragmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the river length each planned dam would disconnect if built alone, in total and per megawatt."""
    cut_network = _read_cut_network(spark, data_dir).select("node", "target", "km")
    planned = read_table(spark, data_dir, "planned_dams").select(
        "row_id", "capacity_mw", "lon", "lat"
    )
    snapped_projects, traced, upstream = run_concurrently(
        spark,
        lambda: join_nearest_reach(
            planned, read_table(spark, data_dir, "river_network")
        ),
        lambda: materialize(trace_downstream(cut_network)),
        lambda: accumulate_upstream(cut_network, ["km"]).select("node", "km"),
    )
    # A dam disconnects nothing on a fragment's terminal reach, or on a cycle, where the upstream total is null.
    cut_off_km = when(
        col("terminal") != col("hyriv_id"), zeroifnull("upstream_km")
    ).otherwise(0.0)
    return (
        snapped_projects.transform(
            lookup,
            traced.select(col("node").alias("hyriv_id"), "terminal"),
            "hyriv_id",
            "inner",
        )
        .transform(
            lookup, upstream.toDF("hyriv_id", "upstream_km"), "hyriv_id", "inner"
        )
        .transform(
            lookup,
            traced.groupBy("terminal").agg(F.sum("km").alias("fragment_km")),
            "terminal",
            "inner",
        )
        .withColumns(
            {
                "cut_off_km": cut_off_km,
                "km_per_mw": cut_off_km / positive_or_null("capacity_mw"),
            }
        )
        .select("row_id", "hyriv_id", "fragment_km", "cut_off_km", "km_per_mw")
    )


def network_connectivity_over_time(
    spark: SparkSession, data_dir: str, years: Sequence[int] = SNAPSHOT_YEARS
) -> DataFrame:
    """For each river network and year, compute the probability, in percent, that no dam separates two random points.

    Dams with an unknown construction year are included in every snapshot. A single traversal covers all years. For
    each year, a reach's fragment is keyed by the first reach at or below it that had a dam by then. The fragment at
    the network outlet has a null key.
    """
    dam_counts = [
        expr(f"count_if(year_dam IS NULL OR year_dam <= {year}) AS dams_{year}")
        for year in years
    ]
    dams = (
        read_dams(spark, data_dir, "hyriv_id", "year_dam")
        .groupBy(col("hyriv_id").alias("node"))
        .agg(*dam_counts)
    )
    links = read_river_links(spark, data_dir, km=amount("length_km")).join(
        dams, "node", "left"
    )
    fragment_cols = [f"fragment_{year}" for year in years]
    links = links.selectExpr(
        "*", *(f"if(dams_{year} > 0, node, NULL) AS fragment_{year}" for year in years)
    )

    # Pre-aggregate reaches that share a fragment in every year before unpivoting to one row per year.
    stack_args = ", ".join(
        f"{year}, fragment_{year}, zeroifnull(dams_{year})" for year in years
    )
    return (
        trace_downstream(links, firsts=fragment_cols)
        .groupBy("terminal", *fragment_cols)
        .agg(
            F.min("node").alias("node"),
            *(F.sum(name).alias(name) for name in ("km", *dams.columns[1:])),
        )
        .selectExpr(
            "terminal",
            "node",
            "km",
            f"stack({len(years)}, {stack_args}) AS (as_of_year, fragment, dams)",
        )
        .groupBy("terminal", "as_of_year", "fragment")
        .agg(
            F.min("node").alias("node"),
            F.sum("dams").alias("dams"),
            F.sum("km").alias("km"),
        )
        .groupBy("terminal", "as_of_year")
        .agg(
            F.min("node").alias("network_id"),
            F.sum("dams").alias("dams"),
            count("*").alias("fragments"),
            expr("100 * try_divide(sum(km * km), sum(km) * sum(km))").alias(
                "connectivity_pct"
            ),
        )
        .select("network_id", "as_of_year", "dams", "fragments", "connectivity_pct")
    )


def _read_cut_network(spark: SparkSession, data_dir: str) -> DataFrame:
    dams = dammed_reaches(read_dams(spark, data_dir)).select("node", "first_dam_id")
    links = read_river_links(spark, data_dir, km=amount("length_km")).join(
        dams, "node", "left"
    )
    return cut_dammed_links(links, isnotnull("first_dam_id"))
