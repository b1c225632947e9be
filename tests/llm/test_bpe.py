"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support.rows import assert_same_rows, read_raw_rows
from weirworks.llm import bpe
from weirworks.llm.queries import load_corpus_vocabulary, token_round_trip
from weirworks.operators.frames import create_small_df


@pytest.fixture(scope="module")
def vocabulary():
    return load_corpus_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe.Codec(vocabulary)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text(st.sampled_from("aeths'l1.= \t\n\x1c\x85\u00a0é²文😀"), max_size=50),
        min_size=1,
        max_size=30,
    )
)
def test_batch_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    [ids] = codec.encode(pa.array(["skipped", *texts])[1:])
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_round_trips_edge_cases_and_long_words(spark, vocabulary, expected_ids):
    letters = "".join(random.Random(1).choices("etaoinshr", k=50_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        "<|endoftext|>",
        letters,
        letters[:256],
        letters[:257],
        "a" * 255,
        "=" * 100_001,
    ]
    docs_df = with_conflicting_columns(
        table(spark, "documents", [(None, text) for text in texts])
    )
    decoded_df = bpe.decode_tokens(bpe.encode_texts(docs_df, vocabulary), vocabulary)
    expected = [
        (text, expected_ids(text), (text or "").encode(), "mine") for text in texts
    ]
    assert_same_rows(
        decoded_df.select("text", "token_ids", "decoded", "token"), expected
    )


def test_decode_handles_invalid_ids_and_partial_utf8(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    rows = [
        (None, None),
        ([], b""),
        ([1, None], None),
        ([10**6], None),
        ([lead_byte_id], b"\xc3"),
    ]
    encoded_df = create_small_df(
        spark, [row[:1] for row in rows], "token_ids array<int>"
    )
    assert_same_rows(bpe.decode_tokens(encoded_df, vocabulary), rows)


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        bpe.load_vocabulary(str(tmp_path / "ranks"))


def test_round_trip_digests_match_on_sample_data(spark, sample_dir, expected_ids):
    def build_expected_row(document: dict) -> tuple:
        ids = expected_ids(document["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), (document["text"] or "").encode()
        return (
            document["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    assert_same_rows(
        token_round_trip(spark, sample_dir),
        map(build_expected_row, read_raw_rows(sample_dir, "documents")),
    )
