"""Apply edits to the dam layer. Edits can be late, duplicated or out of order, so they are ordered by event time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    struct,
    to_timestamp,
    when,
)

from weirworks.operators.frames import union_all
from weirworks.operators.ordering import latest_per_key, with_window_columns
from weirworks.session import run_concurrently
from weirworks.sources.parquet import write_parquet
from weirworks.sources.snapshots import SnapshotTable
from weirworks.sources.tables import clean_dam_attributes, read_dams, read_table
from weirworks.storage import materialize, resolve_output_folder

# The columns that an upsert sets, and the sort order in which a dam's edits are applied.
EDITED_COLUMNS = (
    "dam_name",
    "country",
    "hyriv_id",
    "year_dam",
    "cap_mcm",
    "dis_avg_ls",
)
EDIT_ORDER = ("edited_at", "edit_id")


def edit_rejection_reason() -> Column:
    """Return the reason an edit fails validation, or null if it is valid."""
    is_known_kind = col("edit_kind").isin("upsert", "delete")
    return (
        when(isnull("dam_id"), "no dam id")
        .when(isnull("edited_at"), "no edit time")
        .when(~coalesce(is_known_kind, lit(False)), "unknown kind")
    )


def get_valid_edits(edits: DataFrame) -> DataFrame:
    """Return the edits that pass validation, with missing values normalized to null."""
    return clean_dam_attributes(edits.filter(edit_rejection_reason().isNull()))


def invalid_edits(edits: DataFrame) -> DataFrame:
    """Return the raw edits that fail validation, with the rejection reason in `problem`."""
    return edits.withColumn("problem", edit_rejection_reason()).filter(
        isnotnull("problem")
    )


def get_latest_edits(valid_edits: DataFrame) -> DataFrame:
    """Return the latest valid edit for each dam."""
    return latest_per_key(
        valid_edits.select("dam_id", *EDIT_ORDER, "edit_kind", *EDITED_COLUMNS),
        ["dam_id"],
        EDIT_ORDER,
    )


def to_merge_target(dams: DataFrame) -> DataFrame:
    """Add the edit-tracking columns and soft-delete flag that `apply_edits` requires to cleaned dams."""
    tracking_cols = {
        "last_edited_at": lit(None).cast("timestamp"),
        "last_edit_id": lit(None).cast("bigint"),
    }
    return dams.withColumns({**tracking_cols, "is_deleted": lit(False)})


def apply_edits(target: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge `get_latest_edits` output into dams with the `to_merge_target` schema, preserving non-edited columns.

    An edit applies only if it is newer than the dam's last edit, and deleted dams remain as tombstones. The merge is
    therefore idempotent and independent of how edits are batched or ordered.

    Edits are materialized first so that Spark knows their size and can broadcast a small batch without shuffling dams.
    """
    latest = materialize(latest)
    new_ids = latest.select("dam_id").join(
        target.join(latest, "dam_id", "left_semi"), "dam_id", "left_anti"
    )
    edit = col("_edit")
    is_newer = struct(*(edit[name] for name in EDIT_ORDER)) > struct(
        "last_edited_at", "last_edit_id"
    )
    updates = {
        name: edit[name] for name in EDITED_COLUMNS if name in target.columns
    } | {
        "last_edited_at": edit["edited_at"],
        "last_edit_id": edit["edit_id"],
        "is_deleted": edit["edit_kind"] == "delete",
    }
    joined = union_all([target, new_ids]).join(
        latest.select("dam_id", struct("*").alias("_edit")), "dam_id", "left"
    )
    merged = joined.withColumns(
        {
            name: when(is_newer, new).otherwise(col(name))
            for name, new in updates.items()
        }
    )
    return merged.drop("_edit")


def get_active_dams(merged: DataFrame) -> DataFrame:
    """Filter soft-deleted dams out of a merged table."""
    return merged.filter(~col("is_deleted")).drop("is_deleted")


def merge_edits(table: SnapshotTable, edits: DataFrame, quarantine_dir: str) -> None:
    """Merge raw edits into a dam table, writing invalid edits to `<quarantine_dir>/version=<n>`."""
    quarantine_dir = f"{quarantine_dir}/version={table.next_version()}"
    run_concurrently(
        table.spark,
        lambda: table.replace(
            apply_edits(table.read(), get_latest_edits(get_valid_edits(edits)))
        ),
        lambda: write_parquet(invalid_edits(edits), quarantine_dir),
    )


def merge_barrier_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each dam's latest upsert or delete to the stored table and return the active dams.

    The `SnapshotTable` at `<out_dir>/dams` is initialized from the dam layer on the first run. Invalid edits are
    quarantined in `<out_dir>/invalid_edits`, partitioned by the table version that rejected them.
    """
    output_path = resolve_output_folder(spark, out_dir, "merge_barrier_edits")
    table = SnapshotTable(spark, f"{output_path}/dams")
    if table.current() is None:
        table.replace(to_merge_target(read_dams(spark, data_dir)))
    merge_edits(
        table,
        read_table(spark, data_dir, "barrier_edits"),
        f"{output_path}/invalid_edits",
    )
    return get_active_dams(table.read()).select(
        "dam_id", *EDITED_COLUMNS, "orig_src", "last_edit_id"
    )


def barriers_as_of(
    spark: SparkSession, data_dir: str, as_of: str = "2025-01-01T00:00:00Z"
) -> DataFrame:
    """Return a point-in-time view of the dams, with edits up to and including `as_of`, to reproduce past results."""
    edits = read_table(spark, data_dir, "barrier_edits").filter(
        col("edited_at") <= to_timestamp(lit(as_of))
    )
    merged = apply_edits(
        to_merge_target(read_dams(spark, data_dir)),
        get_latest_edits(get_valid_edits(edits)),
    )
    return get_active_dams(merged).select("dam_id", *EDITED_COLUMNS, "last_edit_id")


def barrier_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which dams a merge of the edits would add, remove or change, and in which columns."""
    old, new = col("old"), col("new")
    dams = read_dams(spark, data_dir).select(
        "dam_id", struct(*EDITED_COLUMNS).alias("old")
    )
    edits = get_latest_edits(
        get_valid_edits(read_table(spark, data_dir, "barrier_edits"))
    ).select(
        "dam_id",
        when(col("edit_kind") == "upsert", struct(*EDITED_COLUMNS)).alias("new"),
    )
    diff_cols = concat_ws(
        ",",
        *(
            when(~old[name].eqNullSafe(new[name]), name)
            for name in sorted(EDITED_COLUMNS)
        ),
    )
    in_both = old.isNotNull() & new.isNotNull()
    change_kind = (
        when(in_both, when(diff_cols != "", "changed"))
        .when(new.isNotNull(), "added")
        .when(old.isNotNull(), "removed")
    )
    changes = edits.join(dams, "dam_id", "left").select(
        "dam_id",
        change_kind.alias("change_kind"),
        when(in_both, diff_cols).alias("changed_columns"),
    )
    return changes.filter(isnotnull("change_kind"))


def barrier_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 table of every dam version and its validity interval, for auditing past results.

    The original dam layer row is the first version and has a null `valid_from`. A delete closes a version without
    opening a new one, and `valid_to` is exclusive. The table is written to `<out_dir>/history`.
    """
    value_cols = ["dam_name", "country", "cap_mcm"]
    edits = get_valid_edits(read_table(spark, data_dir, "barrier_edits"))
    starts_version = (col("edit_kind") == "upsert").cast("int").alias("versions")
    originals = read_dams(spark, data_dir, "dam_id", *value_cols).withColumn(
        "versions", lit(1)
    )
    events = union_all(
        [
            edits.select("dam_id", *EDIT_ORDER, *value_cols, starts_version).distinct(),
            originals,
        ]
    )
    history = (
        with_window_columns(
            events, ["dam_id"], EDIT_ORDER, sums=["versions"], leads=["edited_at"]
        )
        .filter(col("versions") == 1)
        .select(
            "dam_id",
            col("versions_so_far").alias("version_no"),
            "edit_id",
            col("edited_at").alias("valid_from"),
            col("next_edited_at").alias("valid_to"),
            *value_cols,
        )
    )
    return write_parquet(
        history, f"{resolve_output_folder(spark, out_dir, 'barrier_history')}/history"
    )
