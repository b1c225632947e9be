"""Load tables into the database and audit the results."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import aggregate, count, expr

from weirworks.operators.frames import create_small_df, union_labelled
from weirworks.operators.profiling import non_null_counts
from weirworks.plans.ingest.exports import ROW_INDEX, export_csv
from weirworks.plans.ingest.manifest import (
    DatasetSpec,
    layer_manifest,
    planned_manifest,
    register_manifest,
)
from weirworks.plans.ingest.refresh import load_database
from weirworks.plans.ingest.verification import (
    TABLES,
    read_existing_tables,
    run_spot_checks,
)
from weirworks.session import map_concurrently
from weirworks.sources.catalog import Database, count_table_rows, describe_tables
from weirworks.sources.csv_files import read_csv
from weirworks.sources.deliveries import drop_lineage_columns
from weirworks.sources.parquet import write_parquet
from weirworks.storage import read_footer_row_counts, resolve_output_folder


class CellCounts(NamedTuple):
    """Row count and non-null data cell count for a table."""

    row_count: int
    filled_cells: int


def load_csv_exports(
    csv_folder: str, database: Database, tables: Sequence[str] = TABLES
) -> dict[str, CellCounts]:
    """Create a table with an inferred schema from each CSV export at `<csv_folder>/<table>`.

    Return per-table counts, observed on the typed rows during the write. If any table exists, raise and create none.
    """
    if existing_tables := sorted(set(tables) & set(database.table_names())):
        raise ValueError(
            f"The database {database.name} already has these tables: {', '.join(existing_tables)}"
        )

    def load_table(table: str) -> tuple[str, CellCounts]:
        df = read_csv(database.spark, f"{csv_folder}/{table}", line_end="\n")
        observation = Observation()
        database.create_table(
            table, df.observe(observation, *_cell_count_aggregates(df))
        )
        return table, CellCounts(**observation.get)

    return dict(map_concurrently(database.spark, load_table, tables))


def count_non_null_cells(
    database: Database, load_counts: Mapping[str, CellCounts] | None = None
) -> DataFrame:
    """Count the rows and non-null data cells in each table to help detect a corrupt load.

    Tables in `load_counts` are not rescanned if their file footers match the row count observed during the load.
    """

    def count_cells(name: str) -> DataFrame:
        df = database.table(name)
        observed_counts = (load_counts or {}).get(name)
        if (
            observed_counts
            and (footer_counts := read_footer_row_counts(df))
            and sum(footer_counts.values()) == observed_counts.row_count
        ):
            return create_small_df(
                database.spark,
                [observed_counts],
                "row_count bigint, filled_cells bigint",
            )
        return df.agg(*_cell_count_aggregates(df))

    return union_labelled(
        {name: count_cells(name) for name in database.table_names()}, "table_name"
    )


def build_db_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Export the five datasets to CSV, load them into the database, and return row and non-null cell counts.

    Spot check results are written to `<out_dir>/checks`.
    """
    folder = resolve_output_folder(spark, out_dir, "build_db_from_csv")
    export_csv(spark, planned_manifest(data_dir), f"{folder}/csv")
    target_db = Database.open(spark, f"{folder}/database", database)
    load_counts = load_csv_exports(f"{folder}/csv", target_db)
    checks = run_spot_checks(spark, target_db.tables(["gdw", "ffr"]))
    map_concurrently(
        spark,
        lambda name: write_parquet(checks[name], f"{folder}/checks/{name}"),
        checks,
    )
    return count_non_null_cells(target_db, load_counts)


def describe_table(
    spark: SparkSession,
    data_dir: str | None = None,
    out_dir: str | None = None,
    existing: str | None = None,
) -> DataFrame:
    """List a database's columns, types and nullability. Load the four layers first unless `existing` is given."""
    return describe_tables(
        spark, _get_or_load_tables(spark, existing, layer_manifest, data_dir, out_dir)
    )


def list_tables(
    spark: SparkSession,
    data_dir: str | None = None,
    out_dir: str | None = None,
    existing: str | None = None,
) -> DataFrame:
    """List a database's tables. Load the five datasets first unless `existing` is given."""
    tables = _get_or_load_tables(spark, existing, register_manifest, data_dir, out_dir)
    return create_small_df(spark, [(name,) for name in tables], "table_name string")


def row_count_audit(
    spark: SparkSession,
    data_dir: str | None = None,
    out_dir: str | None = None,
    existing: str | None = None,
) -> DataFrame:
    """Count the rows in each table of a database. Load the five datasets first unless `existing` is given."""
    return count_table_rows(
        spark,
        _get_or_load_tables(spark, existing, register_manifest, data_dir, out_dir),
    )


def create_table_as(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
    table: str = "basinatlas",
) -> DataFrame:
    """Create and return a table from one cleaned layer. If the table already exists, raise without modifying it."""
    folder = resolve_output_folder(spark, out_dir, "create_table_as")
    target_db = Database.open(spark, f"{folder}/database", database)
    spec = _get_layer_spec(data_dir, table)
    target_db.create_table(table, spec.load(spark, folder))
    return target_db.table(table)


def replace_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
    table: str = "ffr",
) -> DataFrame:
    """Create or replace the table for one layer and return it."""
    folder = resolve_output_folder(spark, out_dir, "replace_table")
    return load_database(
        spark, [_get_layer_spec(data_dir, table)], folder, database
    ).table(table)


def _cell_count_aggregates(df: DataFrame) -> list[Column]:
    """Return the aggregate expressions for the fields of `CellCounts`."""
    non_null_total = aggregate(
        non_null_counts(drop_lineage_columns(df).drop(ROW_INDEX)),
        expr("0L"),
        lambda acc, x: acc + x,
    )
    return [count("*").alias("row_count"), non_null_total.alias("filled_cells")]


def _get_layer_spec(data_dir: str, table: str) -> DatasetSpec:
    return {spec.table: spec for spec in layer_manifest(data_dir)}[table]


def _get_or_load_tables(
    spark: SparkSession,
    existing: str | None,
    manifest_factory: Callable[[str], list[DatasetSpec]],
    data_dir: str | None,
    out_dir: str | None,
) -> dict[str, DataFrame]:
    if existing:
        return read_existing_tables(spark, existing)
    if not data_dir:
        raise ValueError("Name an existing database or a folder of raw tables.")
    return load_database(
        spark,
        manifest_factory(data_dir),
        resolve_output_folder(spark, out_dir, "database"),
    ).tables()
