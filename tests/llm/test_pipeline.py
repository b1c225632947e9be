"""Tests for the five-stage pipeline from raw documents to token IDs."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    generate_prose,
    expected_near_duplicate_rows,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.rows import as_dicts, read_parquet_rows
from weirworks.llm.bpe import decode_tokens
from weirworks.llm.queries import load_corpus_vocabulary


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    prose = [generate_prose(random.Random(seed), 10 + seed % 9) for seed in range(150)]
    # Synthetic documents: 120 clean, 30 corrupted, 10 exact duplicates, 10 near duplicates, plus edge cases.
    texts = [
        *prose[:120],
        *map(str.upper, prose[120:]),
        *prose[:10],
        *(f"{text} Yes." for text in prose[10:20]),
    ]
    rows = [
        (doc_id, text, "en", ("a", "b", None)[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[50],
        *((None, text) for text in EDGE_CASE_TEXTS[:-1]),
        (200, " ".join(prose * 3), None, "b"),
    ]
    write_corpus(
        spark,
        tmp_path,
        labels=[(doc_id, int(doc_id < 120)) for doc_id in range(0, 150, 2)],
    )
    docs_df = with_conflicting_columns(table(spark, "documents", rows))
    docs_df.write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")

    tokens_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    filtered, exact_deduped, near_deduped, mixed = (
        read_parquet_rows(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )

    def get_doc_ids(stage_rows: list[dict]) -> list[int]:
        return sorted(
            row["doc_id"] for row in stage_rows if row["doc_id"] in range(170)
        )

    assert all(
        list(stage_rows[0]) == docs_df.columns
        for stage_rows in (filtered, exact_deduped, near_deduped, mixed)
    )
    assert get_doc_ids(filtered) == sorted([*range(120), 50, *range(150, 170)])
    assert get_doc_ids(exact_deduped) == [*range(10, 120), *range(150, 170)]
    assert get_doc_ids(near_deduped) == [*range(10, 120), *range(150, 160)]
    assert len(near_deduped) == sum(
        row[3]
        for row in expected_near_duplicate_rows(
            [(row["doc_id"], row["text"]) for row in exact_deduped]
        )
    )

    def count_source_words(stage_rows: list[dict]) -> Counter:
        return Counter(
            row["source"]
            for row in stage_rows
            for _ in WORD_PATTERN.finditer(row["text"] or "")
        )

    assert (
        count_source_words(mixed)["a"] == 3 * count_source_words(near_deduped)["a"]
        and max(Counter(get_doc_ids(mixed)).values()) == 3
    )
    decoded = Counter(
        (row["doc_id"], row["decoded"])
        for row in as_dicts(decode_tokens(tokens_df, load_corpus_vocabulary()))
    )
    assert decoded == Counter(
        (row["doc_id"], (row["text"] or "").encode()) for row in mixed
    )


def test_near_dedup_similarity_threshold_is_inclusive(spark):
    words = [f"word{i}" for i in range(104)]
    # Of the first text's 100 shingles, the second shares 80 (at the 0.8 threshold) and the third shares 79.
    docs_df = table(
        spark, "documents", enumerate(map(" ".join, [words, words[:84], words[21:]]))
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.drop_near_copies(spark, docs_df, "").collect()
    ) == [0, 2]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
