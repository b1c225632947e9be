"""Read the dam register from Excel workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirworks.sources.deliveries import (
    get_accepted_rows,
    map_cells_to_columns,
    quarantine_rejects,
)
from weirworks.sources.tables import read_table
from weirworks.sources.workbooks import parse_workbooks
from weirworks.storage import resolve_output_folder

# Maps each output column to its normalized workbook header.
REGISTER_HEADERS = {
    "dam_name": "dam_name",
    "country": "country",
    "river": "river",
    "year_built": "year",
    "dam_height": "height_(m)",
    "capacity": "res._capacity",
    "dam_status": "status",
    "last_update": "last_update",
}


def register_entries(parsed_df: DataFrame, *lineage_cols: str) -> DataFrame:
    """Return the accepted rows of parsed workbooks as string columns, preceded by `lineage_cols`."""
    return get_accepted_rows(parsed_df).select(
        *lineage_cols,
        col("row_no").alias("sheet_row"),
        *map_cells_to_columns(REGISTER_HEADERS),
    )


def scan_xlsx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read all register workbooks into one DataFrame, regardless of header case and order.

    Cells are kept as strings because columns such as the dam name mix text and numbers. Corrupt workbooks and those
    with colliding headers are quarantined with a rejection reason under `<out_dir>/workbooks/verdict=rejected`.
    """
    parsed_df = parse_workbooks(read_table(spark, data_dir, "register_books"))
    folder = resolve_output_folder(spark, out_dir, "scan_xlsx")
    return register_entries(
        quarantine_rejects(parsed_df, f"{folder}/workbooks"), "file_id"
    )
