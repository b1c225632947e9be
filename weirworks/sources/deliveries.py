"""Ingest delivered files with varying headers.

A deliveries table has one file per row. `csv_text.parse_csv_files` and `workbooks.parse_workbooks` both convert it
to the same *parsed* schema. This module quarantines rejects, stores the parsed rows and maps their cells to columns:

    file_id, received_at   the source file's ID and arrival time
    row_no                 the row number within the file; 0 for the file-level row
    header                 the file's normalized column names
    cells                  the row's string values in header order, with null for empty cells
    problem                the rejection reason for the file or row, or null
"""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    broadcast,
    col,
    count,
    count_if,
    desc,
    get,
    isnotnull,
    isnull,
    lit,
    mode,
    size,
    when,
    xxhash64,
)

from weirworks.operators.frames import create_small_df
from weirworks.sources.parquet import write_partitioned

log = logging.getLogger(__name__)

COLLIDING_HEADERS = "column names collide after cleaning"
MAX_COLUMNS = 16_384
TOO_MANY_COLUMNS = (
    "its column names would take the table past the most columns that it can have"
)

# Lineage columns. Normalized names never contain spaces, so these cannot collide with a source column.
SOURCE_FILE = "source file"
SOURCE_ROW = "source row"


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at a path or glob into a deliveries table, with their content in `file_bytes`."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            xxhash64("path").alias("file_id"),
            col("path").alias("file_name"),
            col("modificationTime").alias("received_at"),
            col("content").alias("file_bytes"),
        )
    )


def header_rejection_reason(header: Column) -> Column:
    """Return a rejection reason if the normalized header has duplicate names, otherwise null."""
    names = array_compact(header)
    return when(size(array_distinct(names)) < size(names), COLLIDING_HEADERS)


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the data rows that passed validation."""
    return parsed_df.filter(isnull("problem") & (col("row_no") > 0))


def get_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the file-level rows and data rows that failed validation."""
    return parsed_df.filter(isnotnull("problem"))


def quarantine_rejects(parsed_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse once into `verdict=accepted` and `verdict=rejected` under `folder`, and return the accepted part."""
    observation = Observation()
    is_rejected = isnotnull("problem")
    observed_df = parsed_df.observe(
        observation,
        count_if(is_rejected & (col("row_no") == 0)).alias("files"),
        count_if(is_rejected & (col("row_no") > 0)).alias("rows"),
    )
    status = when(is_rejected, "rejected").otherwise("accepted")
    stored_df = write_partitioned(
        observed_df.withColumn("verdict", status), output_dir, "verdict"
    )
    if any((reject_counts := observation.get).values()):
        log.warning(
            "Rejected %d files and %d rows; see %s",
            reject_counts["files"],
            reject_counts["rows"],
            output_dir,
        )
    return stored_df.filter(col("verdict") == "accepted").drop("verdict")


def map_cells_to_columns(column_mapping: Mapping[str, str]) -> list[Column]:
    """Build columns from a mapping of output name to normalized header name. Missing headers yield null."""

    def get_cell(header_name: str) -> Column:
        return get("cells", (array_position("header", header_name) - 1).cast("int"))

    return [get_cell(source).alias(output) for output, source in column_mapping.items()]


def load_as_table(
    parsed_df: DataFrame, output_dir: str, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Quarantine rejects in `output_dir` and return the accepted rows, with a string column per distinct header name.

    If there are more than `max_columns` names, those from the files with the fewest columns take priority, and files
    that use any name beyond the limit are rejected.
    """
    accepted_df = quarantine_rejects(parsed_df, output_dir)
    header_stats = (
        _aggregate_header_usage(accepted_df)
        .orderBy("narrowest_file", desc("files"), "name")
        .take(max_columns + 1)
    )
    if len(header_stats) > max_columns:
        allowed_names_df = create_small_df(
            parsed_df.sparkSession,
            [(row.name,) for row in header_stats[:max_columns]],
            "name string",
        )
        rejected_ids_df = (
            _explode_header_names(accepted_df)
            .join(broadcast(allowed_names_df), "name", "left_anti")
            .select("file_id")
            .distinct()
        )
        rejected_df = (
            accepted_df.filter("row_no = 0")
            .join(rejected_ids_df, "file_id")
            .withColumn("problem", lit(TOO_MANY_COLUMNS))
        )
        rejected_df.write.mode("append").parquet(f"{output_dir}/verdict=rejected")
        log.warning(
            "Rejected files for having too many column names; see %s", output_dir
        )
        accepted_df = accepted_df.join(rejected_ids_df, "file_id", "left_anti")
        header_stats = _aggregate_header_usage(accepted_df).collect()
    column_mapping = {
        row.name: row.name
        for row in sorted(header_stats, key=lambda row: (row.place, row.name))
    }
    lineage_cols = [col("file_id").alias(SOURCE_FILE), col("row_no").alias(SOURCE_ROW)]
    return get_accepted_rows(accepted_df).select(
        *map_cells_to_columns(column_mapping), *lineage_cols
    )


def drop_lineage_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that record each row's source file and row number."""
    return df.drop(SOURCE_FILE, SOURCE_ROW)


def _explode_header_names(accepted_df: DataFrame) -> DataFrame:
    headers_df = accepted_df.filter("row_no = 0").selectExpr(
        "file_id", "size(header) AS width", "header"
    )
    return headers_df.selectExpr("*", "posexplode(header) AS (place, name)").filter(
        "name != ''"
    )


def _aggregate_header_usage(accepted_df: DataFrame) -> DataFrame:
    most_common_position = mode("place", deterministic=True).alias("place")
    by_name = _explode_header_names(accepted_df).groupBy("name")
    return by_name.agg(
        most_common_position,
        F.min("width").alias("narrowest_file"),
        count("*").alias("files"),
    )
