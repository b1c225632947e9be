"""The streams must end with the same tables whatever the order of arrival, and whenever they are cut short."""

import os
from datetime import UTC, datetime
from functools import partialmethod
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support.deliveries import read_workbook
from tests.support.rows import (
    assert_same_rows,
    group_rows_by,
    read_raw_rows,
    run_duckdb_query,
    write_rows,
    write_tables,
)
from weirworks.equivalent_sql import equivalent_sql
from weirworks.operators.frames import create_small_df
from weirworks.sources.snapshots import Journal
from weirworks.streaming import corrections, deliveries
from weirworks.streaming.tables import BatchTable


def expected_ledger(data_dir: str) -> list[tuple]:
    ledger = []
    for content, copies in group_rows_by(
        read_raw_rows(data_dir, "register_books"), "file_bytes"
    ).items():
        outcome = (
            ("loaded", len(sheet[1]))
            if (sheet := read_workbook(content))
            else ("rejected", 0)
        )
        lowest_id, earliest = (
            min(copy[name] for copy in copies) for name in ("file_id", "received_at")
        )
        ledger.append((lowest_id, len(copies), earliest, *outcome))
    return ledger


def test_backfilling_the_workbooks_once(spark, sample_dir, tmp_path):
    assert_same_rows(
        deliveries.stream_register_books(spark, sample_dir, str(tmp_path)),
        expected_ledger(sample_dir),
    )
    assert len(list(tmp_path.glob("progress/commits/[0-9]*"))) >= 3
    with pytest.raises(FileExistsError):
        deliveries.stream_register_books(spark, sample_dir, str(tmp_path))


@pytest.mark.parametrize(
    ("job", "source", "last_table"),
    [
        (corrections.stream_barrier_upsert, "barrier_edits", "dams"),
        (corrections.stream_edit_activity, "barrier_edits", "days"),
        (corrections.stream_top_dams_connectivity, "barrier_edits", "answer"),
        (deliveries.stream_planned_files, "planned_files", "totals"),
        (deliveries.stream_register_books, "register_books", "ledger"),
    ],
)
def test_shuffled_arrival_with_crashes(
    spark, odd_dir, tmp_path, monkeypatch, job, source, last_table
):
    rows = read_raw_rows(odd_dir, source)
    add = Journal.add
    Random(2).shuffle(rows)

    def catch_up():
        return job(spark, odd_dir, f"{tmp_path}/out", f"{tmp_path}/inbox")

    def crash(journal: Journal, note: dict, after_publishing: bool) -> None:
        is_last = journal.folder.endswith(f"/{last_table}/journal")
        if after_publishing or not is_last:
            add(journal, note)
        if is_last:
            raise OSError("made-up crash")

    # The first batch dies just after its last table is published, and the second one just before.
    for half in range(2):
        write_rows(tmp_path / f"inbox/{half}.parquet", source, rows[half::2])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(
                Journal, "add", partialmethod(crash, after_publishing=half == 0)
            )
            catch_up()

    statement = equivalent_sql(job)
    expected = (
        run_duckdb_query(statement, odd_dir).to_pylist()
        if statement
        else expected_ledger(odd_dir)
    )
    assert_same_rows(catch_up(), expected)


def test_a_file_that_was_written_long_ago_is_not_too_late(spark, tmp_path):
    job = corrections.EditActivityStream(spark, f"{tmp_path}/out")
    for number, day in enumerate(
        [datetime(2025, 1, 1, tzinfo=UTC), datetime(2001, 1, 1, tzinfo=UTC)]
    ):
        delivery = tmp_path / f"inbox/{number}.parquet"
        write_rows(
            delivery,
            "barrier_edits",
            [{"edit_id": number, "edited_at": day, "received_at": day}],
        )
        os.utime(delivery, (day.timestamp(), day.timestamp()))
        job.catch_up(f"{tmp_path}/inbox")
    assert job.result().count() == 2


def test_what_cannot_be_loaded_is_quarantined_with_its_reason(spark, tmp_path):
    day = datetime(2025, 1, 1, tzinfo=UTC)
    sound = {
        "edit_id": 1,
        "dam_id": 1,
        "edit_kind": "upsert",
        "edited_at": day,
        "received_at": day,
    }
    edits = [
        sound,
        sound | {"edit_id": 2, "dam_id": None},
        sound | {"edit_id": 3, "edit_kind": "merge"},
    ]
    files = [{"file_id": 1, "received_at": day, "csv_text": "Stage\nP\nP,surplus"}]
    folder = write_tables(tmp_path, barrier_edits=edits, planned_files=files)

    def quarantined(job):
        assert job(spark, folder, f"{tmp_path}/{job.__name__}").count() == 1
        return BatchTable(spark, f"{tmp_path}/{job.__name__}/quarantine").read()

    invalid = quarantined(corrections.stream_barrier_upsert).select(
        "edit_id", "problem"
    )
    assert_same_rows(invalid, [(2, "no dam id"), (3, "unknown kind")])
    rejected = quarantined(deliveries.stream_planned_files).select("cells", "problem")
    assert_same_rows(rejected, [(["P", "surplus"], "more fields than the header has")])


def test_a_batch_table_merges_across_compactions_and_ignores_repeats(spark, tmp_path):
    def total(rows):
        return rows.groupBy("key").agg(F.sum("n").alias("n"))

    table = BatchTable(spark, str(tmp_path), merge=total, compact_every=2)
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.write(
            create_small_df(
                spark,
                [("all", 1), (str(batch_id % 2), batch_id)],
                "key string, n bigint",
            ),
            batch_id,
        )
    assert_same_rows(table.read(), [("all", 4), ("0", 2), ("1", 4)])
    assert all("/from-2/" in file for file in table.read().inputFiles())
