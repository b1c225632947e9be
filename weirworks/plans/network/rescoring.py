"""Projected connectivity status index (CSI) after the planned dams are built.

The model behind the published index is not available in the source tables. To approximate it, three dam pressure
indicators are computed from the river network and regressed against the current scores. Each reach's score is then
reduced by the weighted increase in pressure from the planned dams:

    blocked      1 if the reach itself has a dam
    fragmented   1 at a dam, decaying upstream and downstream to 0 where discharge differs fivefold from the dam's
    regulated    the fraction of annual flow that upstream dams can store, capped at 1
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from weirworks.functions.values import clamp, finite_or_null, positive_or_null
from weirworks.operators.drainage import accumulate_upstream, trace_downstream
from weirworks.operators.frames import create_small_df, union_labelled
from weirworks.operators.joins import lookup
from weirworks.operators.regression import fit_least_squares
from weirworks.plans.network.flow import regulation_pct
from weirworks.plans.rivers.reaches import FREE_FLOWING_CSI
from weirworks.plans.spatial.planned import deduplicate_projects, join_nearest_reach
from weirworks.session import run_concurrently
from weirworks.sources.links import to_links
from weirworks.sources.parquet import write_parquet
from weirworks.sources.tables import read_dams, read_reaches, read_table
from weirworks.storage import materialize, resolve_output_folder

log = logging.getLogger(__name__)

PRESSURES = ("blocked", "fragmented", "regulated")
DISCHARGE_RANGE = 5.0


def rescore_connectivity_with_plans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute `planned_csi` for every scored reach and flag those that would lose free-flowing status.

    Duplicate projects count once. Scores never increase, and are unchanged where planned dams add no pressure.
    The fitted weights are written to `<out_dir>/costs`.
    """
    dams = read_dams(spark, data_dir)
    rivers = read_table(spark, data_dir, "river_network")
    projects = deduplicate_projects(read_table(spark, data_dir, "planned_dams"))
    planned = _impute_storage(join_nearest_reach(projects, rivers), dams)
    reaches = read_reaches(spark, data_dir).select(
        "objectid", "hyriv_id", finite_or_null("csi").alias("csi")
    )
    reaches = materialize(
        lookup(reaches, compute_dam_pressures(rivers, dams, planned), "hyriv_id")
    )

    weights = _fit_pressure_weights(
        reaches.filter(isnotnull("csi") & isnotnull("now")).select("csi", "now.*")
    )
    report = create_small_df(
        spark, weights.items(), "pressure string, index_points double"
    )
    folder = resolve_output_folder(spark, out_dir, "rescore_connectivity_with_plans")
    write_parquet(report.coalesce(1), f"{folder}/costs")

    csi = col("csi")
    loss = sum(
        weight * zeroifnull(col("then")[name] - col("now")[name])
        for name, weight in weights.items()
    )
    planned_csi = csi - least(loss, greatest(csi, lit(0.0)))
    loses_free_flow = (
        (csi >= FREE_FLOWING_CSI) & (planned_csi < FREE_FLOWING_CSI)
    ).alias("loses_free_flow")
    return reaches.select(
        "objectid", "hyriv_id", csi, planned_csi.alias("planned_csi"), loses_free_flow
    )


def compute_dam_pressures(
    rivers: DataFrame, built: DataFrame, planned: DataFrame
) -> DataFrame:
    """Compute PRESSURES per reach without (`now`) and with (`then`) planned dams. Dams need `hyriv_id` and `cap_mcm`."""
    sources = {"built": built, "planned": planned}
    dams = union_labelled(
        {name: df.select("hyriv_id", "cap_mcm") for name, df in sources.items()},
        "source",
    )
    scenarios = {"now": col("source") == "built", "then": lit(True)}
    storage = zeroifnull(positive_or_null("cap_mcm"))
    reach_storage = dams.groupBy(col("hyriv_id").alias("node")).agg(
        *(
            F.sum(when(condition, storage)).alias(f"own_{scenario}")
            for scenario, condition in scenarios.items()
        )
    )

    links = to_links(rivers, "hyriv_id", discharge=positive_or_null("dis_m3_pyr")).join(
        materialize(reach_storage), "node", "left"
    )
    dam_discharge = {
        scenario: when(isnotnull(f"own_{scenario}"), col("discharge"))
        for scenario in scenarios
    }
    storage_cols = {
        f"stored_{scenario}": col(f"own_{scenario}") for scenario in scenarios
    }
    above_cols, below_cols = (
        {f"{side}_{scenario}": dam_discharge[scenario] for scenario in scenarios}
        for side in ("above", "below")
    )
    # Discharge increases downstream, so the dam discharges closest to a reach's are the upstream max and downstream min.
    upstream, downstream = run_concurrently(
        rivers.sparkSession,
        lambda: accumulate_upstream(
            links.withColumns(storage_cols | above_cols),
            sums=list(storage_cols),
            maxima=list(above_cols),
        ),
        lambda: trace_downstream(
            links.withColumns(below_cols), minima=list(below_cols)
        ),
    )

    def build_pressure_struct(scenario: str) -> Column:
        ratio = least(
            col("discharge") / col(f"above_{scenario}"),
            col(f"below_{scenario}") / col("discharge"),
        )
        return struct(
            isnotnull(f"own_{scenario}").cast("double").alias("blocked"),
            clamp(1 - F.log(DISCHARGE_RANGE, ratio), 0.0, 1.0).alias("fragmented"),
            clamp(
                regulation_pct(col(f"stored_{scenario}"), col("discharge")) / 100,
                0.0,
                1.0,
            ).alias("regulated"),
        ).alias(scenario)

    return downstream.join(upstream, "node").select(
        col("node").alias("hyriv_id"), *map(build_pressure_struct, scenarios)
    )


def _impute_storage(planned: DataFrame, dams: DataFrame) -> DataFrame:
    """Impute planned dams' storage from the built dams' geometric mean per megawatt, or per dam as a fallback."""
    log_storage = F.log(positive_or_null("cap_mcm"))
    geometric_means = dams.agg(
        exp(avg(log_storage - F.log(positive_or_null("power_mw")))),
        exp(avg(log_storage)),
    )
    per_mw, per_dam = geometric_means.first()
    return planned.withColumn(
        "cap_mcm", coalesce(positive_or_null("capacity_mw") * lit(per_mw), lit(per_dam))
    )


def _fit_pressure_weights(scored: DataFrame) -> dict[str, float]:
    """Fit the CSI loss per unit of each pressure. Constant, collinear or positive-slope features get a weight of 0."""
    has_variance = scored.agg(
        *(F.min(name) < F.max(name) for name in PRESSURES)
    ).first()
    features = [name for name, varies in zip(PRESSURES, has_variance) if varies]
    weights = dict.fromkeys(PRESSURES, 0.0)
    while features:
        slopes = fit_least_squares(scored, features, "csi").slopes
        if slopes and max(slopes.values()) <= 0:
            return weights | {name: -slope for name, slope in slopes.items()}
        features.remove(max(slopes, key=slopes.get) if slopes else features[-1])
    log.warning("Today's scores show no effect of dams, so the plans change no score.")
    return weights
