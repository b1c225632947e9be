"""Read-only validation checks and the main analysis query for an existing database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    row_number,
)

from weirworks.operators.frames import union_labelled
from weirworks.operators.joins import lookup
from weirworks.plans.dams.flagship import (
    top_by_discharge_in_country,
    top_by_storage,
    preview_dam_reach_join,
    aggregate_dam_reach_scores,
)
from weirworks.plans.ingest.refresh import read_staged_tables
from weirworks.sources.catalog import Database, count_table_rows, describe_tables

TABLES = ("gdw", "basinatlas", "riveratlas", "ffr", "fhred")


def read_existing_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Read a database's tables, given its staging folder (any value containing a slash) or its name in the catalog."""
    return (
        read_staged_tables(spark, database)
        if "/" in database
        else Database(spark, database).tables()
    )


def verify_database(
    spark: SparkSession, database: str, country: str = "Turkey", k: int = 5
) -> dict[str, DataFrame]:
    """Return the `run_spot_checks` reports and a `summary` of numbered items. Raise if a required table is missing.

    The summary contains table row counts, the dam table's schema, the row count of the dam-to-reach join, the largest
    dams, and connectivity for the top `k` dams by discharge in `country`.
    """
    tables = read_existing_tables(spark, database)
    if missing := [name for name in TABLES if name not in tables]:
        raise LookupError(
            f"The database {database} lacks these tables: {', '.join(missing)}"
        )
    dams_df = tables["gdw"]
    reaches_df = tables["ffr"]
    reports = run_spot_checks(spark, tables)

    row_counts_df = count_table_rows(
        spark, {name: tables[name] for name in TABLES}
    ).toDF("subject", "amount")
    dam_columns_df = reports["dam_columns"].select(
        "column_no", "column_name", "data_type"
    )
    joined_df = lookup(
        dams_df.select("hyriv_id"),
        aggregate_dam_reach_scores(dams_df, reaches_df),
        "hyriv_id",
        "inner",
    )
    checks = {
        "row_count": row_counts_df.withColumn(
            "item_no", array_position(lit(sorted(TABLES)), col("subject"))
        ),
        "gdw_column": dam_columns_df.toDF("item_no", "subject", "detail"),
        "joined_pairs": joined_df.selectExpr(
            "1 AS item_no", "zeroifnull(sum(reach_rows)) AS amount"
        ),
        "largest_dam": _rank_top_dams(reports["largest_dams"]),
        "top_dam": _rank_top_dams(
            top_by_discharge_in_country(dams_df, reaches_df, country, k), "avg_csi"
        ),
    }
    summary_df = union_labelled(checks, "check_name").selectExpr(
        "check_name",
        "int(item_no) AS item_no",
        "subject",
        "detail",
        "double(amount) AS amount",
        "avg_csi",
    )
    return {"summary": summary_df, **reports}


def run_spot_checks(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return short reports on `gdw` and `ffr` to check dam column types, numeric sorting of storage, and the join key."""
    return {
        "dam_columns": describe_tables(spark, {"gdw": tables["gdw"]}),
        "largest_dams": top_by_storage(tables["gdw"]),
        "dams_with_rivers": preview_dam_reach_join(tables["gdw"], tables["ffr"]),
    }


def _rank_top_dams(top_dams_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Rank a small DataFrame of (name, country, amount) rows by descending amount."""
    sort_order = [
        desc_nulls_last("amount"),
        asc_nulls_last("subject"),
        asc_nulls_last("detail"),
    ]
    renamed_df = top_dams_df.toDF("subject", "detail", "amount", *extra_cols)
    return renamed_df.withColumn(
        "item_no", row_number().over(Window.orderBy(*sort_order))
    )
