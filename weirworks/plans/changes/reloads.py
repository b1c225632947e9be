"""Update stored tables from new deliveries using upserts and partition overwrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, nullif, when

from weirworks.functions.text import normalize_text_key
from weirworks.operators.frames import union_all
from weirworks.operators.ordering import latest_per_key
from weirworks.plans.deliveries.register_books import register_entries
from weirworks.session import run_concurrently
from weirworks.sources.deliveries import quarantine_rejects
from weirworks.sources.parquet import write_parquet
from weirworks.sources.partitioned import PartitionedTable
from weirworks.sources.snapshots import SnapshotTable
from weirworks.sources.tables import read_dams, read_table
from weirworks.sources.workbooks import parse_workbooks
from weirworks.storage import resolve_output_folder

REGISTER_KEY = ("country_key", "name_key")

# Deduplication order. Old-edition entries have only a row id and nulls sort first, so workbooks take precedence.
ENTRY_ORDER = {
    "received_at": "timestamp",
    "file_id": "bigint",
    "sheet_row": "int",
    "row_id": "bigint",
}


def upsert_entries(
    table: SnapshotTable, entries: DataFrame, quarantine_dir: str
) -> None:
    """Upsert the latest entry per country and name. Entries with a null key go to `<quarantine_dir>/version=<n>`."""
    quarantine_dir = f"{quarantine_dir}/version={table.next_version()}"
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in ENTRY_ORDER.items()
        if name not in entries.columns
    }
    keyed = entries.withColumns(
        {
            "country_key": normalize_text_key("country"),
            "name_key": normalize_text_key("dam_name"),
            **missing_cols,
        }
    )
    has_key = isnotnull("country_key") & isnotnull("name_key")
    incoming = keyed.filter(has_key).withColumn("in_old_edition", isnotnull("row_id"))
    candidates = union_all([table.read(), incoming]) if table.current() else incoming
    latest = latest_per_key(
        candidates,
        REGISTER_KEY,
        list(ENTRY_ORDER),
        in_old_edition=bool_or("in_old_edition"),
    )
    run_concurrently(
        table.spark,
        lambda: table.replace(latest),
        lambda: write_parquet(keyed.filter(~has_key), quarantine_dir),
    )


def register_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered workbooks into the register and label each entry as kept, updated or inserted.

    The `SnapshotTable` at `<out_dir>/register` is initialized from the old edition on the first run. Entries missing
    a country or name go to `<out_dir>/keyless`, and unreadable workbooks to `<out_dir>/workbooks/verdict=rejected`.
    """
    output_path = resolve_output_folder(spark, out_dir, "register_upsert")
    table = SnapshotTable(spark, f"{output_path}/register")

    def initialize_table() -> None:
        if table.current() is None:
            upsert_entries(
                table,
                read_table(spark, data_dir, "register_rows"),
                f"{output_path}/keyless/old_edition",
            )

    parsed = parse_workbooks(read_table(spark, data_dir, "register_books"))
    _, valid = run_concurrently(
        spark,
        initialize_table,
        lambda: quarantine_rejects(parsed, f"{output_path}/workbooks"),
    )
    upsert_entries(
        table,
        register_entries(valid, "file_id", "received_at"),
        f"{output_path}/keyless/workbooks",
    )

    outcome = (
        when(isnull("file_id"), "kept")
        .when(col("in_old_edition"), "updated")
        .otherwise("inserted")
    )
    entries = table.read().withColumn("outcome", outcome)
    return entries.select(
        *REGISTER_KEY, "year_built", "capacity", "dam_status", "file_id", "outcome"
    )


def refresh_country_partition(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: str = "Turkey",
) -> DataFrame:
    """Write the dams partitioned by country, overwrite one partition, and return each dam with its `load_no`.

    The `PartitionedTable` is written to `<out_dir>/dams`.
    """
    output_path = resolve_output_folder(spark, out_dir, "refresh_country_partition")
    all_dams = read_dams(spark, data_dir)
    country_dams = (
        read_dams(spark, data_dir, where=col("country") == country)
        if country
        else all_dams
    )
    full_load, partition_load = (
        dams.withColumns(
            {"country": nullif("country", lit("")), "load_no": lit(load_no)}
        )
        for load_no, dams in enumerate((all_dams, country_dams), start=1)
    )
    table = PartitionedTable(spark, f"{output_path}/dams", by="country")
    table.write(full_load)
    table.reload(country, partition_load)
    return table.read(full_load.schema).select(
        "dam_id", "dam_name", "country", "cap_mcm", "load_no"
    )
