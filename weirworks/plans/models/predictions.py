"""Connectivity regression, and imputation of missing connectivity scores, storage capacity and dam use."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    isnull,
    log,
    struct,
    var_pop,
    when,
)

from weirworks.functions.values import clamp, finite_or_null, positive_or_null
from weirworks.operators.frames import create_small_df
from weirworks.operators.joins import lookup, semi_join
from weirworks.operators.regression import fit_least_squares
from weirworks.plans.models.learning import (
    fit_predict_classifier,
    fit_predict_regressor,
    train_test_split_column,
)
from weirworks.plans.quality.contents import PLAUSIBLE_YEARS
from weirworks.sources.tables import read_dams, read_reaches, read_table
from weirworks.storage import materialize, resolve_output_folder

SIZE_FEATURES = {
    "log_discharge": "dis_avg_ls",
    "log_height": "dam_hgt_m",
    "log_capacity": "cap_mcm",
}
CATCHMENT_FEATURES = (
    "ele_mt_cav",
    "slp_dg_cav",
    "for_pc_cse",
    "crp_pc_cse",
    "urb_pc_cse",
)

# For |x| within this bound, exp(x) is a finite, positive double.
MAX_EXPONENT = 700.0


def fit_connectivity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress connectivity score on each dam's log discharge, log height and log storage capacity.

    Each pair of a dam and a scored row of its reach is one observation.
    """
    size_features = [
        _safe_log(source).alias(term) for term, source in SIZE_FEATURES.items()
    ]
    dams = (
        read_dams(spark, data_dir, "hyriv_id", *SIZE_FEATURES.values())
        .select("hyriv_id", *size_features)
        .dropna()
    )
    scores = (
        semi_join(read_reaches(spark, data_dir), dams, "hyriv_id")
        .filter(finite_or_null("csi").isNotNull())
        .groupBy("hyriv_id")
        .agg(
            count("*").alias("scores"),
            _exact_mean("csi").alias("csi"),
            var_pop("csi").alias("variance"),
        )
    )
    dam_scores = materialize(lookup(dams, scores, "hyriv_id", "inner"))
    fit = fit_least_squares(
        dam_scores,
        list(SIZE_FEATURES),
        "csi",
        count=col("scores"),
        variance=col("variance"),
    )
    coefficients = {"intercept": fit.intercept} | (
        fit.slopes or dict.fromkeys(SIZE_FEATURES)
    )
    rows = [
        (term, value, fit.observations, fit.r_squared)
        for term, value in coefficients.items()
    ]
    return create_small_df(
        spark, rows, "term string, coefficient double, pairs bigint, r_squared double"
    )


def predict_reach_connectivity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Predict each reach's connectivity score from discharge, land use and dams.

    The train/test split is grouped by reach.
    """
    reaches = read_reaches(spark, data_dir).select(
        "objectid",
        "hyriv_id",
        "length_km",
        "dis_av_cms",
        "volume_tcm",
        finite_or_null("csi").alias("label"),
    )
    rivers = read_table(spark, data_dir, "river_network").select(
        "hyriv_id", "catch_skm", "dis_m3_pyr", *CATCHMENT_FEATURES
    )
    dams = read_dams(spark, data_dir, "hyriv_id", "cap_mcm").groupBy("hyriv_id")
    dams = dams.agg(
        count("*").alias("dams"),
        F.sum(positive_or_null("cap_mcm")).alias("storage_mcm"),
    )

    log_discharge = coalesce(_safe_log("dis_av_cms"), _safe_log("dis_m3_pyr"))
    size_features = map(
        _safe_log, ("length_km", "volume_tcm", "catch_skm", "dams", "storage_mcm")
    )
    examples = lookup(lookup(reaches, rivers, "hyriv_id"), dams, "hyriv_id").select(
        "objectid",
        "label",
        train_test_split_column(
            "label", seed, "hyriv_id", when(isnull("hyriv_id"), col("objectid"))
        ),
        struct(
            log_discharge,
            log_discharge * log_discharge,
            *size_features,
            *CATCHMENT_FEATURES,
        ).alias("inputs"),
    )
    scored = fit_predict_regressor(
        examples,
        resolve_output_folder(spark, out_dir, "predict_reach_connectivity"),
        low=0.0,
        high=100.0,
    )
    return scored.selectExpr(
        "objectid", "label AS csi", "split", "prediction AS predicted_csi"
    )


def impute_dam_capacity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Predict each dam's storage capacity as a power law of height, discharge and power, and impute missing values."""
    dams = read_dams(spark, data_dir).withColumn("cap_mcm", positive_or_null("cap_mcm"))
    inputs = struct(
        *map(_safe_log, ("dam_hgt_m", "dis_avg_ls", "power_mw")), _plausible_year()
    ).alias("inputs")
    label = log("cap_mcm").alias("label")
    examples = dams.select(
        "dam_id",
        "cap_mcm",
        label,
        train_test_split_column("cap_mcm", seed, "dam_id"),
        inputs,
    )
    scored = fit_predict_regressor(
        examples,
        resolve_output_folder(spark, out_dir, "impute_dam_capacity"),
        -MAX_EXPONENT,
        MAX_EXPONENT,
    )
    predicted = scored.select(
        "dam_id", "cap_mcm", "split", exp("prediction").alias("predicted_mcm")
    )
    return predicted.withColumn("filled_mcm", coalesce("cap_mcm", "predicted_mcm"))


def classify_dam_use(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = 42,
    max_training_rows: int = 1_000_000,
) -> DataFrame:
    """Predict each dam's main use from size, age and catchment features.

    Installed power is excluded to avoid target leakage. Training sets larger than `max_training_rows` are
    deterministically downsampled to that size.
    """
    rivers = read_table(spark, data_dir, "river_network").select(
        "hyriv_id", *CATCHMENT_FEATURES
    )
    inputs = struct(
        *map(_safe_log, SIZE_FEATURES.values()), _plausible_year(), *CATCHMENT_FEATURES
    ).alias("inputs")
    examples = lookup(read_dams(spark, data_dir), rivers, "hyriv_id").select(
        "dam_id",
        col("main_use").alias("label"),
        train_test_split_column("main_use", seed, "dam_id"),
        inputs,
    )
    scored = fit_predict_classifier(
        examples,
        resolve_output_folder(spark, out_dir, "classify_dam_use"),
        max_training_rows,
    )
    return scored.selectExpr(
        "dam_id", "label AS main_use", "split", "prediction AS predicted_use"
    )


def _safe_log(name: str) -> Column:
    return log(positive_or_null(name))


def _plausible_year() -> Column:
    return when(col("year_dam").between(*PLAUSIBLE_YEARS), col("year_dam"))


def _exact_mean(name: str) -> Column:
    """Return the mean clamped to the group's min and max, avoiding floating-point error when all values are equal."""
    return clamp(avg(name), F.min(name), F.max(name))
