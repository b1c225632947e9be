"""Apply all tidy-data rules to the older edition of the register."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, trim, when

from weirworks.functions.text import (
    MISSING_CODE,
    first_number,
    parse_date,
    parse_year,
    clean_text,
)
from weirworks.session import run_concurrently
from weirworks.sources.parquet import write_parquet
from weirworks.sources.tables import read_table
from weirworks.storage import resolve_output_folder

# Parsers for the string columns that contain numbers or dates.
COLUMN_PARSERS = {
    "year_built": parse_year,
    "dam_height": first_number,
    "capacity": first_number,
    "last_update": parse_date,
}


def parse_entries(entries: DataFrame) -> DataFrame:
    """Parse register entries into trimmed strings, numeric measures and dates, converting missing values to null."""
    return entries.select(
        "row_id",
        *(clean_text(name).alias(name) for name in ("dam_name", "country", "river")),
        _parse_column("year_built").alias("year_built"),
        nullif(_parse_column("dam_height"), lit(MISSING_CODE)).alias("height_m"),
        nullif(_parse_column("capacity"), lit(MISSING_CODE)).alias("capacity_mcm"),
        clean_text("dam_status").alias("dam_status"),
        _parse_column("last_update").alias("last_update"),
    )


def unreadable_cells(entries: DataFrame) -> DataFrame:
    """Return the non-empty cells that `parse_entries` cannot parse, for manual correction."""
    is_unparseable = {
        name: clean_text(name).isNotNull() & _parse_column(name).isNull()
        for name in COLUMN_PARSERS
    }
    failures = entries.withColumns(
        {name: when(condition, col(name)) for name, condition in is_unparseable.items()}
    )
    return failures.unpivot(
        "row_id", list(COLUMN_PARSERS), "column_name", "text"
    ).dropna()


def tidy_register(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse and then deduplicate the register, keeping each group's lowest `row_id` and its row count as `copies`.

    Writes the result to `<out_dir>/register` and unparseable values to `<out_dir>/unreadable_cells`.
    """
    folder = resolve_output_folder(spark, out_dir, "tidy_register")
    entries = read_table(spark, data_dir, "register_rows")
    parsed = parse_entries(entries)
    deduplicated = parsed.groupBy(*parsed.columns[1:]).agg(
        F.min("row_id").alias("row_id"), count("*").alias("copies")
    )
    output_df, _ = run_concurrently(
        spark,
        lambda: write_parquet(
            deduplicated.select(*parsed.columns, "copies"), f"{folder}/register"
        ),
        lambda: write_parquet(unreadable_cells(entries), f"{folder}/unreadable_cells"),
    )
    return output_df


def _parse_column(name: str) -> Column:
    return COLUMN_PARSERS[name](trim(name))
