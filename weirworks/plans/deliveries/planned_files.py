"""Read and profile the planned-dam CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    get,
    isnull,
    lit,
    posexplode,
    size,
)

from weirworks.functions.names import normalize_header, snake_header
from weirworks.functions.text import parse_decimal, parse_int
from weirworks.sources.csv_files import FIELD_TYPES, infer_field_type
from weirworks.sources.csv_text import parse_csv_files, extract_raw_headers
from weirworks.sources.deliveries import (
    get_accepted_rows,
    map_cells_to_columns,
    quarantine_rejects,
)
from weirworks.sources.tables import read_table
from weirworks.storage import resolve_output_folder

# Maps each output column to its normalized CSV header.
PLANNED_HEADERS = {
    "dam_name": "dam_name",
    "country": "country",
    "capacity_text": "capacity_(mw)",
    "lon": "lon",
    "lat": "lat",
    "stage": "stage",
    "start_year": "start_year",
    "remarks": "remarks",
}


def extract_planned_records(parsed_df: DataFrame, *lineage_cols: str) -> DataFrame:
    """Return the accepted records of parsed CSV files as typed columns, preceded by `lineage_cols`."""
    records_df = get_accepted_rows(parsed_df).select(
        *lineage_cols,
        col("row_no").alias("record_no"),
        *map_cells_to_columns(PLANNED_HEADERS),
    )
    typed_cols = {
        "lon": parse_decimal("lon"),
        "lat": parse_decimal("lat"),
        "start_year": parse_int("start_year"),
    }
    return records_df.withColumns(typed_cols)


def scan_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read all planned-dam files into one typed DataFrame, regardless of header case and order.

    Records with too many fields and files with colliding headers are quarantined with a rejection reason under
    `<out_dir>/records/verdict=rejected`. Non-numeric coordinates and years become null.
    """
    parsed_df = parse_csv_files(read_table(spark, data_dir, "planned_files"))
    folder = resolve_output_folder(spark, out_dir, "scan_csv")
    return extract_planned_records(
        quarantine_rejects(parsed_df, f"{folder}/records"), "file_id"
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files by column and inferred type to detect schema drift between deliveries."""
    accepted_df = parse_csv_files(read_table(spark, data_dir, "planned_files")).filter(
        isnull("problem")
    )
    fields_df = accepted_df.select(
        "file_id", "cells", posexplode("header").alias("place", "column_name")
    )
    cell_value = get("cells", "place")
    file_types_df = fields_df.groupBy("file_id", "column_name").agg(
        lit(list(FIELD_TYPES))[F.max(infer_field_type(cell_value))].alias("data_type"),
        count(cell_value).alias("filled"),
    )
    return file_types_df.groupBy("column_name", "data_type").agg(
        count("*").alias("file_count"), F.sum("filled").alias("filled_fields")
    )


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the loaders' simple normalization to each file's column names and flag any resulting collisions."""
    headers_df = extract_raw_headers(read_table(spark, data_dir, "planned_files"))
    normalized_df = headers_df.withColumn("header", normalize_header(col("raw_header")))
    occurrences = size("header") - size(array_remove("header", col("clean_name")))
    return (
        _explode_headers(normalized_df)
        .withColumn("collides", occurrences > 1)
        .drop("header")
    )


def clean_names_snake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each file's column names to unique snake_case identifiers that need no quoting in any tool."""
    headers_df = extract_raw_headers(read_table(spark, data_dir, "planned_files"))
    return _explode_headers(
        headers_df.withColumn("header", snake_header("raw_header"))
    ).drop("header")


def _explode_headers(headers_df: DataFrame) -> DataFrame:
    fields_df = headers_df.select(
        "file_id", "header", posexplode("raw_header").alias("place", "raw_name")
    )
    column_no = (col("place") + 1).alias("column_no")
    clean_name = get("header", "place").alias("clean_name")
    return fields_df.select("file_id", column_no, "raw_name", clean_name, "header")
