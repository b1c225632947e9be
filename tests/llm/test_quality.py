"""Tests for the quality classifier."""

import random
import zlib

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_prose,
    make_documents_df,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.rows import as_dicts, assert_same_rows, read_raw_rows
from weirworks.llm.quality import (
    STATISTICS,
    drop_low_quality,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from weirworks.llm.queries import quality_scores

# Synthetic prose. Even-indexed texts are deliberately corrupted.
CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text[:5]} " * 40,
)
PROSE = [generate_prose(random.Random(seed), 3 + seed % 7) for seed in range(240)]
TEXTS = [text if i % 2 else CORRUPTIONS[i % 3](text) for i, text in enumerate(PROSE)]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, doc_id % 2) for doc_id in range(180)] + [
        (1, 1),
        (3, None),
        (None, 0),
        (999, 0),
        (5, 7),
    ]
    return fit_quality_model(
        with_conflicting_columns(make_documents_df(spark, TEXTS)),
        table(spark, "labels", labels),
        150,
    )


def test_text_statistics_match_known_values():
    rows = text_statistics(pa.array(["skipped", "Go go go.\nGo go go.\n\n#1", ""])[1:])
    actual = dict(zip(STATISTICS, rows[0], strict=True))
    expected = {
        "upper_case": 2 / 23,
        "symbols": 1 / 23,
        "words_distinct": 4 / 7,
        "words_commonest": 2 / 7,
    }
    expected |= {
        "words_echoed": 0,
        "lines_echoed": 1 / 3,
        "lines_ending_a_sentence": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not rows[1].any()


def test_drops_unseen_corrupted_rows_and_preserves_clean_rows(spark, model):
    unseen_df = with_conflicting_columns(
        make_documents_df(spark, TEXTS).filter("doc_id >= 180")
    )
    assert_same_rows(
        drop_low_quality(unseen_df, model), unseen_df.filter("doc_id % 2 = 1")
    )


def test_scores_all_edge_case_and_duplicate_rows(spark, model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2
    scored = as_dicts(
        score_quality(with_conflicting_columns(table(spark, "documents", rows)), model)
    )
    assert len(scored) == len(rows) and all(0 <= row["score"] <= 1 for row in scored)
    assert (
        len({(row["text"] or "", row["score"]) for row in scored})
        == len(EDGE_CASE_TEXTS) - 1
    )


def test_text_statistics_do_not_truncate_long_text():
    prefix = "Plain words here. " * 100_000
    lowercase_stats, uppercase_stats = text_statistics(
        pa.array([prefix + "end", prefix + "END"])
    )
    assert (lowercase_stats != uppercase_stats).any()


def test_keeps_all_rows_when_labels_are_empty(spark):
    docs_df = make_documents_df(spark, TEXTS[:4])
    assert (
        drop_low_quality(
            docs_df, fit_quality_model(docs_df, table(spark, "labels", []))
        ).count()
        == 4
    )


def test_training_excludes_held_out_labels(spark, tmp_path):
    labels = [
        (doc_id, 0)
        for doc_id in range(240)
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    scored = as_dicts(
        quality_scores(
            spark,
            write_corpus(spark, tmp_path, documents=enumerate(TEXTS), labels=labels),
        )
    )
    assert {row["score"] for row in scored} == {0.5}
    assert sorted(row["doc_id"] for row in scored if row["held_out"]) == [
        doc_id for doc_id, _ in labels
    ]


def test_held_out_accuracy(spark, large_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_raw_rows(large_dir, "labels")
    }
    held_out = [
        row
        for row in as_dicts(quality_scores(spark, large_dir))
        if row["held_out"] and row["doc_id"] in labels
    ]
    for label in (0, 1):
        predictions = [
            row["predicted"] for row in held_out if labels[row["doc_id"]] == label
        ]
        assert predictions.count(label) / len(predictions) > 0.9
