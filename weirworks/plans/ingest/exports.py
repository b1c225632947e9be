"""Export cleaned datasets to Parquet and CSV for use outside the database."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from weirworks.operators import ordering
from weirworks.operators.frames import union_labelled
from weirworks.operators.profiling import null_counts
from weirworks.plans.ingest.manifest import (
    DatasetSpec,
    planned_manifest,
    register_manifest,
)
from weirworks.session import map_concurrently
from weirworks.sources.csv_files import write_csv
from weirworks.sources.deliveries import drop_lineage_columns
from weirworks.sources.layers import read_layer
from weirworks.sources.parquet import write_parquet
from weirworks.sources.tables import clean_dam_attributes, read_table, table_path
from weirworks.storage import resolve_output_folder

# First column of a CSV export. Normalized names never contain spaces, so it cannot collide with a dataset column.
ROW_INDEX = "row index"


def export_parquet(
    spark: SparkSession, manifest: Sequence[DatasetSpec], folder: str
) -> dict[str, DataFrame]:
    """Write each cleaned dataset to `<folder>/<table>` as Parquet and return the written tables."""

    def export_dataset(spec: DatasetSpec) -> tuple[str, DataFrame]:
        return spec.table, write_parquet(
            spec.load(spark, folder), f"{folder}/{spec.table}"
        )

    return dict(map_concurrently(spark, export_dataset, manifest))


def export_csv(
    spark: SparkSession, manifest: Sequence[DatasetSpec], folder: str
) -> dict[str, DataFrame]:
    """Write each cleaned dataset to `<folder>/<table>` as CSV with a leading row index and return the written tables."""

    def export_dataset(spec: DatasetSpec) -> tuple[str, DataFrame]:
        add_index = (
            ordering.number_stored_rows if spec.is_parquet else ordering.add_row_index
        )
        indexed_df = add_index(spec.load(spark, folder), ROW_INDEX)
        return spec.table, write_csv(indexed_df, f"{folder}/{spec.table}")

    return dict(map_concurrently(spark, export_dataset, manifest))


def wrangle_to_parquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the cleaned layers and register to Parquet, and return row and null counts per exported column."""
    exported_tables = export_parquet(
        spark,
        register_manifest(data_dir),
        resolve_output_folder(spark, out_dir, "wrangle_to_parquet"),
    )
    return union_labelled(
        {
            name: null_counts(drop_lineage_columns(df))
            for name, df in exported_tables.items()
        },
        "dataset",
    )


def wrangle_to_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the cleaned layers and planned dams to CSV, and count the rows and geometries written."""
    manifest = planned_manifest(data_dir)
    exported_tables = export_csv(
        spark, manifest, resolve_output_folder(spark, out_dir, "wrangle_to_csv")
    )
    reports = {
        spec.table: exported_tables[spec.table].agg(
            count("*").alias("row_count"),
            F.max(ROW_INDEX).alias("last_index"),
            count("shape" if spec.is_parquet else lit(None)).alias("wkt_count"),
        )
        for spec in manifest
    }
    return union_labelled(reports, "dataset")


def sink_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the cleaned dams to `<out_dir>/gdw` as CSV and read them back to show that the round trip is lossless."""
    dams_df = clean_dam_attributes(read_layer(spark, table_path(data_dir, "barriers")))
    exported_df = write_csv(
        dams_df, f"{resolve_output_folder(spark, out_dir, 'sink_csv')}/gdw"
    )
    attribute_cols = [
        "dam_name",
        "country",
        "hyriv_id",
        "year_dam",
        "cap_mcm",
        "orig_src",
        "comments",
    ]
    return exported_df.select("dam_id", *attribute_cols, col("shape").alias("wkt"))


def sink_parquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the cleaned dams to `<out_dir>/gdw` as Parquet and read them back, preserving types and geometries."""
    dams_df = clean_dam_attributes(read_layer(spark, table_path(data_dir, "barriers")))
    return write_parquet(
        dams_df, f"{resolve_output_folder(spark, out_dir, 'sink_parquet')}/gdw"
    )


def scan_parquet(
    spark: SparkSession, data_dir: str, table: str = "river_network"
) -> DataFrame:
    """Read every column of a Parquet table with its stored type."""
    return read_layer(spark, table_path(data_dir, table))


def add_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a contiguous, zero-based row index to the reaches, ordered by `objectid`, which has gaps."""
    reaches_df = read_table(spark, data_dir, "reaches").select(
        "objectid", col("reach_id").alias("hyriv_id")
    )
    return ordering.add_row_index(reaches_df, "row_index", ["objectid"])
