"""Jobs that apply individual tidy-data rules to the relevant tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from weirworks.operators import cleaning
from weirworks.operators.frames import create_small_df, union_labelled
from weirworks.operators.profiling import non_null_counts, sentinel_counts
from weirworks.session import map_concurrently
from weirworks.sources.layers import LayeredDataset
from weirworks.sources.parquet import write_and_count
from weirworks.sources.tables import (
    ELEVATION_COLUMNS,
    LAYERS,
    MONTHLY_RAIN_COLUMNS,
    read_table,
)
from weirworks.storage import resolve_output_folder

BASIN_MEASURES = (
    "sub_area",
    "ele_mt_sav",
    "tmp_dc_syr",
    "for_pc_sse",
    "crp_pc_sse",
    "pop_ct_ssu",
    *MONTHLY_RAIN_COLUMNS,
)


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace -99, "-99" and NaN with null in the dam layer. Similar values such as -99.5 are preserved."""
    return cleaning.nan_to_null(
        cleaning.sentinel_to_null(read_table(spark, data_dir, "barriers"))
    )


def sentinel_to_null_except(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep: tuple[str, ...] = ELEVATION_COLUMNS,
) -> DataFrame:
    """Replace -99 with null in all layers, except in `keep` columns where it is valid, and report per-column counts.

    The cleaned layers are written to `<out_dir>/<layer>`.
    """
    folder = resolve_output_folder(spark, out_dir, "sentinel_to_null_except")
    dataset = LayeredDataset.of_tables(spark, data_dir)

    def clean_layer(name: str) -> DataFrame:
        # Observe the counts before and after cleaning as part of the write, so each layer is scanned only once.
        raw = dataset.read(name)
        before = Observation()
        after = Observation()
        sentinel_metric = sentinel_counts(raw).alias("sentinels")
        non_null_metric = non_null_counts(raw).alias("filled")
        cleaned = cleaning.sentinel_to_null(raw.observe(before, sentinel_metric), keep)
        row_count = write_and_count(
            cleaned.observe(after, sentinel_metric, non_null_metric), f"{folder}/{name}"
        )
        counts = zip(
            raw.columns,
            before.get["sentinels"],
            after.get["sentinels"],
            after.get["filled"],
        )
        report_rows = [
            (column, n_before - n_after, n_after, row_count - n_non_null)
            for column, n_before, n_after, n_non_null in counts
        ]
        return create_small_df(
            spark,
            report_rows,
            "column_name string, replaced bigint, kept bigint, null_count bigint",
        )

    return union_labelled(
        dict(zip(LAYERS, map_concurrently(spark, clean_layer, LAYERS))), "table_name"
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the register's manually entered dates as YYYY-MM-DD or DD/MM/YYYY, keeping the original in `raw_text`."""
    entries = read_table(spark, data_dir, "register_rows").withColumn(
        "raw_text", col("last_update")
    )
    return cleaning.normalize_dates(entries, ["last_update"]).select(
        "row_id", "raw_text", "last_update"
    )


def strip_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first number from the register's heights and capacities. Units are dropped, not converted."""
    measures = read_table(spark, data_dir, "register_rows").select(
        "row_id", "dam_height", "capacity"
    )
    return cleaning.strip_units(measures, ["dam_height", "capacity"]).toDF(
        "row_id", "height_m", "capacity_mcm"
    )


def to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the basins into one row per basin and measure."""
    return cleaning.to_long(
        read_table(spark, data_dir, "basins"), ["hybas_id"], BASIN_MEASURES
    )


def rename_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the scored reaches' `reach_id` to `hyriv_id` to match the join key in the other tables."""
    return cleaning.rename_columns(
        read_table(spark, data_dir, "reaches"), {"reach_id": "hyriv_id"}
    )


def cast_to_string(
    spark: SparkSession, data_dir: str, null_as: str | None = None
) -> DataFrame:
    """Cast planned dam names and start years to strings for use as labels. Missing values never become "nan"."""
    labels = read_table(spark, data_dir, "planned_dams").select(
        "row_id", "dam_name", "start_year"
    )
    return cleaning.cast_to_string(labels, ["dam_name", "start_year"], null_as)
