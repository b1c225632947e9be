"""Tests that retrying a partially completed task neither drops nor duplicates rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tests.support.rows import assert_same_rows, read_parquet_rows
from tests.support.shapes import encode
from weirworks.operators.ordering import add_row_index
from weirworks.sources.geoparquet import write_geoparquet
from weirworks.sources.snapshots import SnapshotTable

ROW_COUNT = 60_000


@pytest.fixture
def flaky(spark) -> DataFrame:
    """Return a DataFrame whose two tasks each fail on their first attempt, after emitting all their rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return spark.range(0, ROW_COUNT, 1, 2).mapInArrow(fail_once, "id bigint")


def test_rows_are_counted_once(spark, flaky, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    assert table.replace(flaky).row_count == table.read().count() == ROW_COUNT


def test_rows_are_numbered_once(flaky):
    assert_same_rows(
        add_row_index(flaky, "number").select("number"),
        [(n,) for n in range(ROW_COUNT)],
    )


def test_features_are_exported_once(flaky, tmp_path):
    layer_df = flaky.withColumn(
        "shape", when(col("id") > 0, encode("Point", (1.0, 2.0))).otherwise(b"cut off")
    )
    write_geoparquet(layer_df, f"{tmp_path}/layer", f"{tmp_path}/quarantine")
    assert sorted(row["id"] for row in read_parquet_rows(tmp_path / "layer")) == list(
        range(ROW_COUNT)
    )
    assert read_parquet_rows(tmp_path / "quarantine") == [
        {"id": 0, "shape": b"cut off"}
    ]
