"""Tests for merging edits and new workbooks into stored tables."""

from random import Random

from tests.support.deliveries import read_workbook_records
from tests.support.rows import (
    as_dicts,
    assert_same_rows,
    group_rows_by,
    read_raw_rows,
    read_parquet_rows,
    write_tables,
)
from weirworks.plans.changes.edits import merge_barrier_edits
from weirworks.plans.changes.reloads import register_upsert
from weirworks.sources.snapshots import SnapshotTable


def test_incremental_merge_matches_single_batch_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    dams = read_raw_rows(odd_dir, "barriers")
    edits = read_raw_rows(odd_dir, "barrier_edits")
    single_batch_rows = as_dicts(merge_barrier_edits(spark, odd_dir))
    Random(1).shuffle(edits)
    for index, batch in enumerate((edits[:150], edits[150:], edits[:150])):
        batch_dir = write_tables(
            tmp_path / str(index), barriers=dams, barrier_edits=batch
        )
        merged_df = merge_barrier_edits(spark, batch_dir, str(tmp_path))
    assert_same_rows(merged_df, single_batch_rows)

    stored_dams = {
        dam["dam_id"]: dam
        for dam in as_dicts(SnapshotTable(spark, f"{tmp_path}/dams").read())
    }
    assert all(
        stored_dams[dam["dam_id"]][column] == dam[column]
        for dam in dams
        for column in ("shape", "comments")
    )
    invalid_edit_ids = [
        edit["edit_id"]
        for edit in edits + edits[:150]
        if None in (edit["dam_id"], edit["edited_at"])
        or edit["edit_kind"] not in ("upsert", "delete")
    ]
    assert sorted(
        edit["edit_id"] for edit in read_parquet_rows(tmp_path / "invalid_edits")
    ) == sorted(invalid_edit_ids)


def test_register_upsert_keeps_latest_record_and_is_idempotent(
    spark, data_dir, tmp_path
):
    def get_merge_key(record: dict) -> tuple[str, str] | None:
        key_parts = tuple(
            (record[column] or "").strip(" ").lower()
            for column in ("country", "dam_name")
        )
        return None if {"", "-99"} & set(key_parts) else key_parts

    existing = group_rows_by(read_raw_rows(data_dir, "register_rows"), get_merge_key)
    incoming = group_rows_by(read_workbook_records(data_dir), get_merge_key)
    null_key_counts = (len(existing.pop(None)), len(incoming.pop(None)))
    expected = {}
    for key, records in existing.items():
        latest = max(records, key=lambda record: record["row_id"])
        expected[key] = (
            *key,
            latest["year_built"],
            latest["capacity"],
            latest["dam_status"],
            None,
            "kept",
        )
    for key, records in incoming.items():
        latest = max(
            records,
            key=lambda record: (
                record["received_at"],
                record["file_id"],
                record["sheet_row"],
            ),
        )
        outcome = "updated" if key in existing else "inserted"
        expected[key] = (
            *key,
            latest["year"],
            latest["res._capacity"],
            latest["status"],
            latest["file_id"],
            outcome,
        )

    for _ in range(2):
        assert_same_rows(
            register_upsert(spark, data_dir, str(tmp_path)), expected.values()
        )
    partitions = ("old_edition/version=1", "workbooks/version=2", "workbooks/version=3")
    assert [
        len(read_parquet_rows(tmp_path / "keyless" / partition))
        for partition in partitions
    ] == [*null_key_counts, null_key_counts[1]]
