"""Tests for language identification."""

import random
import zlib

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.rows import as_dicts, read_raw_rows
from weirworks.llm.language import fit_language_model, identify_languages
from weirworks.llm.queries import document_languages

# Synthetic languages. The last uses two scripts, so a single centroid would not fit it.
SCRIPTS = [
    ("aa", "aeioklmnp"),
    ("bb", "aeiurstvz"),
    ("cc", "абвгдеио"),
    ("cc", "αβγδειο"),
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_prose(rng, 8, letters), lang)
        for doc_id, (lang, letters) in enumerate(SCRIPTS * 30)
    ]
    rows += [
        rows[0],
        (None, "lost", "dd"),
        (500, None, "ee"),
        (501, "123", "ff"),
        (502, "unlabelled", None),
    ]
    return fit_language_model(
        with_conflicting_columns(table(spark, "documents", rows)),
        2,
        max_texts_per_language=40,
    )


def test_training_ignores_invalid_rows(model):
    assert model.languages == ["aa", "aa", "bb", "bb", "cc", "cc"]


@pytest.mark.parametrize(("lang", "letters"), SCRIPTS)
def test_identifies_language_of_unseen_text(model, lang, letters):
    predicted_lang, score, rejected = model.identify(
        generate_prose(random.Random(9), 8, letters).upper()
    )
    assert (predicted_lang, rejected) == (lang, False) and score > 0.6


def test_rejects_unknown_language(model):
    assert model.identify(generate_prose(random.Random(9), 8, "あいうえおかきく"))[2]


def test_prediction_uses_full_text(model):
    rng = random.Random(4)
    assert (
        model.identify("klamp " * 20_000 + generate_prose(rng, 500, SCRIPTS[1][1]))[0]
        == "bb"
    )


def test_handles_edge_case_and_duplicate_rows(spark, model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2
    predictions = as_dicts(
        identify_languages(
            with_conflicting_columns(table(spark, "documents", rows)), model
        )
    )
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["nearest_lang"] in model.languages and 0 <= row["score"] <= 1
        else:
            assert (row["nearest_lang"], row["score"], row["rejected"]) == (
                "und",
                0,
                True,
            )


def test_training_excludes_held_out_labels(spark, tmp_path):
    rows = [
        (
            doc_id,
            "some words",
            "secret" if zlib.crc32(b"%d" % doc_id) % 3 == 1 else None,
        )
        for doc_id in range(30)
    ]
    predictions = as_dicts(
        document_languages(spark, write_corpus(spark, tmp_path, documents=rows))
    )
    assert {row["lang_pred"] for row in predictions} == {"und"}
    assert {row["doc_id"] for row in predictions if row["held_out"]} == {
        row[0] for row in rows if row[2]
    }


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_raw_rows(sample_dir, "documents")
    }
    held_out = as_dicts(document_languages(spark, sample_dir).filter("held_out"))
    assert (
        sum(row["lang_pred"] == labels[row["doc_id"]] for row in held_out)
        / len(held_out)
        > 0.97
    )
    assert sum(row["rejected"] for row in held_out) / len(held_out) < 0.05
