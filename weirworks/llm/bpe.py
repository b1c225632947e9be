"""Byte-level byte-pair encoding (BPE) and decoding, run as DuckDB queries inside each Spark partition.

Texts are pre-tokenized into words, and each distinct word in a batch is exploded into one row per byte. A recursive
query joins adjacent tokens to the merge table and merges each word's leftmost lowest-rank pair until none remains.
Decoding joins token IDs to the vocabulary and concatenates the bytes in order. Neither requires a shuffle.
"""

import base64
import heapq
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from weirworks.llm.arrow_text import (
    to_list_array,
    flatten_bytes,
    offsets_of,
    iter_slices,
)

# The published pre-tokenization regex for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Words are deduplicated within slices of this size, so each distinct word is encoded once per slice.
MAX_TEXT_BYTES = 32 << 20
# Batch size, in token rows, for a single DuckDB query.
MAX_QUERY_ROWS = 1 << 16
# The query scans a word's rows once per merge, so longer words fall back to an equivalent heap-based algorithm.
MAX_QUERY_WORD_BYTES = 256

TOKEN_LIST_TYPE = pa.list_(pa.int32())

# Each row is a token spanning bytes `start` to `stop` of its word. Each iteration either merges one pair per word,
# storing the result in the right token's row, or marks the word as finished. A pair is packed into one integer that
# sorts by rank, then position: the rank and the left token's start and stop, at bit offsets 32, 16 and 0.
MERGE_WORDS_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, start, start + 1 AS stop, token, next_token, false AS finished FROM word_bytes
    UNION ALL (
        WITH best AS (
            SELECT word, min((merged::BIGINT << 32) + start * 65536 + stop) AS pair
            FROM tokens JOIN merges USING (token, next_token)
            WHERE NOT finished
            GROUP BY word
        ), chosen AS (
            SELECT word, (pair >> 32)::INT AS merged, ((pair >> 16) & 65535)::INT AS head, (pair & 65535)::INT AS seam
            FROM best
        )
        SELECT word, if(start = seam, head, start), stop, if(start = seam, merged, token),
               if(stop = head, merged, next_token), merged IS NULL
        FROM tokens LEFT JOIN chosen USING (word)
        WHERE NOT finished AND start IS DISTINCT FROM head
    )
)
SELECT word, token FROM tokens WHERE finished ORDER BY word, start
"""

# Tokens may not be valid UTF-8, so they are concatenated as hex strings.
DECODE_TOKENS_SQL = """
SELECT text_no, if(count(digits) = count(*), unhex(string_agg(digits, '' ORDER BY place)), NULL) AS decoded
FROM text_tokens LEFT JOIN vocabulary USING (token)
GROUP BY text_no
"""


class Vocabulary:
    """BPE ranks and the derived lookup tables. Two tokens can merge if their concatenation is also a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.spellings = pa.array(ranks.keys(), pa.binary())
        self.ids = pa.array(ranks.values(), pa.int32())
        merges = [
            (ranks[token[:split_idx]], ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        ]
        merge_columns = np.array(merges, np.int32).reshape(-1, 3).T
        self.tables = {
            "merges": pa.table(
                list(merge_columns), names=["token", "next_token", "merged"]
            ),
            "vocabulary": pa.table(
                {"token": self.ids, "digits": [token.hex() for token in ranks]}
            ),
        }


def load_vocabulary(path: str) -> Vocabulary:
    """Load a local `.tiktoken` file. Each line holds a Base64-encoded token and its rank, which is also its ID."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte.")
    return Vocabulary(ranks)


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full `text` into a `token_ids` column. Special-token strings are encoded as ordinary text.

    Null or empty text yields an empty array. Rows are encoded independently, so duplicates are preserved and empty
    input yields empty output. Other columns pass through, including nulls; an existing `token_ids` is overwritten.
    """

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary)
        for batch in batches:
            for texts in iter_slices(batch, MAX_TEXT_BYTES):
                yield from codec.encode(texts)

    return documents.withColumn("token_ids", encode_udf(col("text").cast("string")))


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, overwriting any existing column of that name.

    An empty array yields empty bytes. A null array, or one containing a null or unknown ID, yields null.
    """
    codec = Codec(vocabulary)

    @arrow_udf("binary")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        texts = pa.concat_arrays(
            [codec.decode(batch) for batch in iter_slices(token_ids, MAX_QUERY_ROWS)]
        )
        pa.default_memory_pool().release_unused()
        return texts

    return encoded.withColumn("decoded", decode_udf("token_ids"))


class Codec:
    """Per-task batch encoder and decoder, backed by a lazily opened DuckDB connection."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token IDs of each text, in small batches."""
        yield from _encode_by_parts(
            [_split_phrases(batch.fill_null("")) for batch in iter_slices(texts)],
            self._encode_phrases,
        )
        pa.default_memory_pool().release_unused()

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        lengths = pc.list_value_length(token_ids)
        tokens = token_ids.flatten()
        text_indices = np.arange(len(token_ids), dtype=np.int32)
        columns = {
            "text_no": np.repeat(text_indices, lengths.fill_null(0).to_numpy()),
            "place": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
        }
        joined = self._query(DECODE_TOKENS_SQL, "text_tokens", pa.table(columns))
        decoded = (
            joined["decoded"]
            .cast(pa.binary())
            .take(pc.index_in(text_indices, joined["text_no"]))
        )
        return pc.if_else(pc.equal(lengths, 0), b"", decoded.combine_chunks())

    def _encode_phrases(self, phrases: pa.Array) -> pa.ListArray:
        find_words = regex.compile(SPLIT_PATTERN).findall
        word_list_type = pa.list_(pa.binary())
        batches = (
            batch.to_numpy(zero_copy_only=False)
            for batch in iter_slices(phrases, MAX_QUERY_ROWS)
        )
        words = [
            pa.array(list(map(find_words, batch)), word_list_type) for batch in batches
        ]
        return pa.chunked_array(
            _encode_by_parts(words, self._encode_words), TOKEN_LIST_TYPE
        ).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word. Words already in the vocabulary map directly to a single token."""
        vocabulary = self._vocabulary
        whole_word_ids = vocabulary.ids.take(pc.index_in(words, vocabulary.spellings))
        is_token = whole_word_ids.is_valid().to_numpy(zero_copy_only=False)
        is_long = pc.binary_length(words).to_numpy() > MAX_QUERY_WORD_BYTES
        in_vocab_idx, short_idx, long_idx = map(
            np.flatnonzero, (is_token, ~is_token & ~is_long, ~is_token & is_long)
        )
        long_word_tokens = [
            merge_by_heap(word, vocabulary.ranks)
            for word in words.take(long_idx).to_pylist()
        ]
        encoded = [
            to_list_array(whole_word_ids.drop_null(), np.ones_like(in_vocab_idx)),
            *map(
                self._merge_by_query, iter_slices(words.take(short_idx), MAX_QUERY_ROWS)
            ),
            pa.array(long_word_tokens, TOKEN_LIST_TYPE),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([in_vocab_idx, short_idx, long_idx]))
        )

    def _merge_by_query(self, words: pa.Array) -> pa.ListArray:
        data, lengths = flatten_bytes(words)
        offsets = offsets_of(lengths)
        tokens = self._vocabulary.byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        columns = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "start": (np.arange(len(data)) - np.repeat(offsets[:-1], lengths)).astype(
                np.int32
            ),
            "token": tokens,
            "next_token": next_tokens,
        }
        merged = self._query(MERGE_WORDS_SQL, "word_bytes", pa.table(columns))
        return to_list_array(
            merged["token"].to_numpy(),
            np.bincount(merged["word"].to_numpy(), minlength=len(words)),
        )

    def _query(self, statement: str, view_name: str, table: pa.Table) -> pa.Table:
        self._database.register(view_name, table)
        return self._database.sql(statement).to_arrow_table()

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        # Each Spark task has one core, and its queries are too small to spill to disk.
        connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        for name, table in self._vocabulary.tables.items():
            connection.from_arrow(table).create(name)
        return connection


def _split_phrases(texts: pa.Array) -> pa.ListArray:
    """Split texts at each space after a visible ASCII character. This never splits a word, and most phrases repeat."""
    data, lengths = flatten_bytes(texts)
    text_offsets = offsets_of(lengths)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_boundary[text_offsets] = True
    phrase_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    phrases = pa.StringArray.from_buffers(
        len(phrase_offsets) - 1, pa.py_buffer(phrase_offsets), pa.py_buffer(data)
    )
    return to_list_array(
        phrases, np.diff(np.searchsorted(phrase_offsets, text_offsets))
    )


def _encode_by_parts(
    batches: list[pa.ListArray], encode: Callable[[pa.Array], pa.ListArray]
) -> Iterator[pa.ListArray]:
    """Encode each distinct part once across all batches, then yield each row's concatenated tokens, batch by batch."""
    if not batches:
        return
    dict_encoded = pa.chunked_array(
        [batch.values for batch in batches]
    ).dictionary_encode()
    distinct_parts = (
        dict_encoded.chunks[-1].dictionary if dict_encoded.chunks else batches[0].values
    )
    indices = pa.chunked_array(
        [chunk.indices for chunk in dict_encoded.chunks], pa.int32()
    )
    pa.default_memory_pool().release_unused()
    encoded = encode(distinct_parts)
    for batch in batches:
        batch_indices = indices[: len(batch.values)]
        indices = indices[len(batch.values) :]
        tokens = encoded.take(batch_indices.combine_chunks())
        yield pa.ListArray.from_arrays(
            tokens.offsets.take(batch.offsets), tokens.values
        )


def merge_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the leftmost lowest-rank pair until none remains. Runs in O(n log n) for a word of n bytes."""
    stops = dict(enumerate(range(1, len(word) + 1)))
    starts = {stop: start for start, stop in stops.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_pair(mid: int) -> None:
        if (
            mid in starts
            and mid in stops
            and (rank := ranks.get(word[starts[mid] : stops[mid]])) is not None
        ):
            heapq.heappush(heap, (rank, starts[mid], mid, stops[mid]))

    for mid in range(1, len(word)):
        push_pair(mid)
    while heap:
        _, start, mid, stop = heapq.heappop(heap)
        if starts.get(mid) == start and stops.get(mid) == stop:
            del starts[mid], stops[mid]
            stops[start], starts[stop] = stop, start
            push_pair(start)
            push_pair(stop)
    return [ranks[word[start:stop]] for start, stop in stops.items()]
