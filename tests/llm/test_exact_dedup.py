"""Tests for exact deduplication."""

import hashlib

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support.rows import as_dicts, assert_same_rows, group_rows_by
from weirworks.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)

TEXTS = ["popular" if i % 3 == 0 else f"text {i // 2}" for i in range(900)]
ROWS = [*enumerate([*TEXTS, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Popular", "popular "])]
ROWS += [
    ROWS[897],
    ROWS[0],
    ROWS[5],
    (None, "popular"),
    (None, "text 2"),
    (None, "no id"),
    (None, "no id"),
]


def expected_rows() -> list[tuple]:
    rows = []
    for text, duplicates in group_rows_by(ROWS, lambda row: row[1] or "").items():
        ids = sorted(
            (doc_id for doc_id, _ in duplicates),
            key=lambda doc_id: 1 if doc_id is None else -doc_id,
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        rows += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return rows


@pytest.mark.parametrize("counters", [1, 32, None])
def test_finds_duplicates_regardless_of_broadcast_size(cluster_like, counters):
    docs_df = with_conflicting_columns(table(cluster_like, "documents", ROWS))
    assert_same_rows(find_exact_duplicates(docs_df, counters), expected_rows())


def test_finds_heavy_hitter_spread_across_partitions(spark):
    digests_df = spark.range(0, 30_000, 1, 40).selectExpr(
        "id AS doc_id", "string(if(id % 9 = 0, -1, id)) AS text_sha256"
    )
    assert_same_rows(
        find_heavy_hitters(digests_df, counters=64), [("-1", 29_997, 3334)]
    )


def test_dedup_keeps_one_unchanged_row_per_text(spark):
    docs_df = with_conflicting_columns(table(spark, "documents", ROWS))
    deduped_df = drop_exact_duplicates(docs_df, counters=32)
    assert deduped_df.schema.toNullable() == docs_df.schema.toNullable()
    rows = as_dicts(deduped_df)
    assert_same_rows(
        [(row["doc_id"],) for row in rows],
        [row[:1] for row in expected_rows() if row[3]],
    )
    assert {(row["keep_id"], row["document"], row["text_sha256"]) for row in rows} == {
        ("mine",) * 3
    }
