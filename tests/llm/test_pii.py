"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.rows import as_dicts, assert_same_rows, read_raw_rows
from weirworks.llm.pii import find_personal_data, fit_span_model, redact
from weirworks.llm.pii_examples import generate_synthetic_examples
from weirworks.llm.queries import personal_data_spans


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(value)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


STRICT_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}


def expected_certain_spans(text: str) -> dict[str, list[str]]:
    return {
        kind: [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in STRICT_PII_PATTERNS.items()
    }


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_strict_spans_match_regex_reference(spark, sample_dir, tmp_path):
    rng = random.Random(4)
    fragments = [*"@@..+-_ ()\n😀é", "a", "b.c", "1", "0255", "256", "1.2.3"]
    fragments += ["4111 1111 1111 1111", "+49 30 123456", "x@y.z"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "😀 a@b.c 1.1.1.1 " * 3000,
    ]
    texts += [row["text"] for row in read_raw_rows(sample_dir, "documents")]
    actual = personal_data_spans(
        spark, write_corpus(spark, tmp_path, documents=enumerate(texts))
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        actual._jdf.queryExecution().executedPlan().toString(),
    )

    actual = sorted(as_dicts(actual), key=lambda row: row["doc_id"])
    for text, row in zip(texts, actual, strict=True):
        expected = expected_certain_spans(text or "")
        expected_spans = [span for spans in expected.values() for span in spans]
        assert [row[f"n_{kind}"] for kind in expected] == list(
            map(len, expected.values())
        )
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row["spans"].split(","))
        assert re.search("[0-9@]", text or "") or row["spans"] == ""


def test_redacts_ambiguous_spans_based_on_context(spark, model):
    cases = [
        ("Write to jo at example dot org today.", "Write to <EMAIL> today."),
        ("😀 jo@example.org, 10.0.0.1\n", "😀 <EMAIL>, <IP>\n"),
        ("Call me on 2025550143.", "Call me on <PHONE>."),
        ("or (202) 555-0143 and +1 (202) 555-0143", "or <PHONE> and <PHONE>"),
        ("Amex 3782 822463 10005", "Amex <CARD>"),
        ("Login from 2001:db8:85a3::7334 failed", "Login from <IP> failed"),
        ("+1.2.3.4 5678@example.org is odd", "<PHONE> is odd"),
        (
            "é" * 3000 + " a@b.co " + "x" * 300_000 + " c@d.co!",
            "é" * 3000 + " <EMAIL> " + "x" * 300_000 + " <EMAIL>!",
        ),
    ]
    non_pii = [
        "Order no. 2025550143.",
        "On 2024-03-15 at 12:30:45",
        "Version 10.0.19045.3803, CC BY-NC 4.0.",
        *EDGE_CASE_TEXTS,
    ]
    cases += [(text, text) for text in non_pii * 2]
    docs_df = with_conflicting_columns(
        table(spark, "documents", [(None, text, text) for text, _ in cases])
    )
    assert_same_rows(
        redact(find_personal_data(docs_df, model)).select("lang", "text"), cases
    )


def test_precision_and_recall_on_unseen_examples(spark, model):
    examples_df = generate_synthetic_examples(spark, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = as_dicts(find_personal_data(examples_df, model))
    expected, predicted = (
        {
            (row["doc_id"], span["kind"], span["start"], span["end"])
            for row in rows
            for span in row[column]
        }
        for column in ("truth", "spans")
    )
    assert (
        len(predicted & expected) / len(predicted) > 0.95
        and len(predicted & expected) / len(expected) > 0.93
    )


def test_untrained_model_detects_only_strict_spans(spark):
    untrained_model = fit_span_model(generate_synthetic_examples(spark, 0))
    redacted_df = redact(
        find_personal_data(
            make_documents_df(spark, ["Tel. 202-555-0143, a@b.co"]), untrained_model
        )
    )
    assert redacted_df.first().text == "Tel. 202-555-0143, <EMAIL>"
