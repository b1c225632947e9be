"""Data quality checks on column values: profiling, validation rules and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    size,
    when,
)

from weirworks.operators import sampling
from weirworks.operators.cleaning import nan_to_null
from weirworks.operators.frames import union_labelled
from weirworks.operators.joins import flag_key_exists
from weirworks.operators.profiling import profile_columns
from weirworks.session import run_concurrently
from weirworks.sources.parquet import write_partitioned
from weirworks.sources.tables import read_dams, read_key, read_table
from weirworks.storage import resolve_output_folder

PLAUSIBLE_YEARS = (1, 2100)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the four cleaned layers: null count, exact distinct count and numeric range."""
    layers = {
        name: nan_to_null(read_table(spark, data_dir, name))
        for name in ("reaches", "river_network", "basins")
    }
    layers["barriers"] = read_dams(spark, data_dir)
    return profile_columns(
        {name: layer.drop("shape") for name, layer in layers.items()}
    )


def distinct_values(
    spark: SparkSession,
    data_dir: str,
    table: str = "barriers",
    column: str = "orig_src",
) -> DataFrame:
    """List the distinct raw values of a column, including null. Defaults to the dams' source datasets."""
    return read_table(spark, data_dir, table).select(column).distinct()


def count_rows(
    spark: SparkSession, data_dir: str, table: str = "barriers"
) -> DataFrame:
    """Count the rows of a raw table, by default the dams."""
    return read_table(spark, data_dir, table).agg(count("*").alias("row_count"))


def limit_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return n arbitrary cleaned dam records, scanning only as much data as needed."""
    return read_dams(
        spark, data_dir, "dam_id", "dam_name", "country", "hyriv_id"
    ).limit(n)


def with_rule_violations(
    dams: DataFrame, reach_ids: DataFrame, basin_ids: DataFrame
) -> DataFrame:
    """Add a `broken_rules` array column listing the validation rules that each cleaned dam record violates."""
    flagged = flag_key_exists(
        flag_key_exists(dams, "hyriv_id", reach_ids, "_has_reach"),
        "hybas_l12",
        basin_ids,
        "_has_basin",
    )
    rules = {
        "missing_reach": isnull("hyriv_id"),
        "unknown_reach": isnotnull("hyriv_id") & ~col("_has_reach"),
        "unknown_basin": isnotnull("hybas_l12") & ~col("_has_basin"),
        "negative_measure": least("dam_hgt_m", "cap_mcm", "dis_avg_ls", "power_mw") < 0,
        "implausible_year": ~col("year_dam").between(*PLAUSIBLE_YEARS),
    }
    violations = array_compact(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )
    return flagged.withColumn("broken_rules", violations).drop(
        "_has_reach", "_has_basin"
    )


def validate_barriers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate dam keys, years and measures before loading, and return one row per rule violation.

    Writes valid dams to `<out_dir>/dams/verdict=accepted` and invalid ones to `<out_dir>/dams/verdict=quarantined`.
    """
    dams = read_dams(spark, data_dir)
    reach_ids = read_key(spark, data_dir, "reaches.reach_id")
    basin_ids = read_key(spark, data_dir, "basins.hybas_id")
    verdict = when(size("broken_rules") == 0, "accepted").otherwise("quarantined")
    validated = with_rule_violations(dams, reach_ids, basin_ids).withColumn(
        "verdict", verdict
    )
    output_df = write_partitioned(
        validated,
        f"{resolve_output_folder(spark, out_dir, 'validate_barriers')}/dams",
        "verdict",
    )
    output_count, input_count = run_concurrently(spark, output_df.count, dams.count)
    if output_count != input_count:
        raise RuntimeError(
            f"{output_count} dams were accepted or quarantined, but {input_count} were delivered."
        )
    return output_df.filter("verdict = 'quarantined'").select(
        "dam_id", explode("broken_rules").alias("rule_name")
    )


def sample_n(
    spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42
) -> DataFrame:
    """Randomly sample n reaches and n basins to compare their basin id formats."""

    def sample_table(table: str, feature_id_col: str, basin_id_col: str) -> DataFrame:
        df = (
            read_table(spark, data_dir, table)
            .select(feature_id_col, basin_id_col)
            .toDF("feature_id", "basin_id")
        )
        return sampling.sample_n(df, n, "feature_id", seed)

    samples = {
        "reaches": sample_table("reaches", "objectid", "bas_id"),
        "basins": sample_table("basins", "hybas_id", "hybas_id"),
    }
    return union_labelled(samples, "table_name")


def stratified_reach_sample(
    spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42
) -> DataFrame:
    """Sample n reaches per country for manual review, with weights for extrapolating to the full table."""
    reaches = read_table(spark, data_dir, "reaches").select(
        "objectid", "country", "reach_id", "csi"
    )
    sampled = sampling.stratified_sample(reaches, ["country"], n, "objectid", seed)
    return sampled.select("country", "draw_no", "objectid", "reach_id", "csi", "weight")
