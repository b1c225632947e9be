"""NumPy views of Arrow string batches, for operators that process bytes and words on executors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words or lines, in order. Token `i` is `distinct[ids[i]]` and belongs to text `rows[i]`."""

    rows: np.ndarray
    ids: np.ndarray
    distinct: pa.Array


def iter_slices(values: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of at most `max_size` bytes or list items. An oversized value is yielded alone, unsplit."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = offsets_of(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield values[start:stop]
        start = stop


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets_of(lengths), pa.int32()), values)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the byte length of each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    return _dictionary_encode_non_empty(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lines, dropping empty ones."""
    return _dictionary_encode_non_empty(pc.split_pattern(texts, "\n"))


def _dictionary_encode_non_empty(token_lists: pa.ListArray) -> TokenizedTexts:
    tokens = token_lists.flatten()
    non_empty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(non_empty).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(non_empty)
    return TokenizedTexts(
        row_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
    )
