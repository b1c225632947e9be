"""Task-local word shingling, with bottom-k sketches and exact comparison of full shingle sets.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the shingle width
yields a single shingle of all its words, and a text with no words yields none.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from weirworks.llm.arrow_text import to_list_array, offsets_of, split_words

# The published multiplier of the SplitMix64 finalizer.
HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SHINGLES_PER_PRODUCT = 8192


class Shingles:
    """Shingles for a batch of texts, as sliding windows over word ids. Id 0 pads texts shorter than the window."""

    def __init__(self, texts: pa.Array, width: int):
        rows, ids, self.words = split_words(pc.ascii_lower(texts))
        lengths = np.bincount(rows, minlength=len(texts))
        padded = np.zeros(len(ids) + width * len(texts), np.int32)
        padded[np.arange(len(ids)) + width * rows] = ids + 1
        self.width, self.numbers = width, padded
        self.starts = offsets_of(lengths + width)[:-1]
        self.counts = np.maximum(lengths - width + 1, lengths > 0)

    def hash_sets(self) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes, independent of the other texts in the batch."""
        words = [b"", *self.words.cast(pa.binary()).to_numpy(zero_copy_only=False)]
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)[
            self.numbers
        ]
        hashes = np.zeros(len(word_hashes) - self.width + 1, np.uint64)
        for offset in range(self.width):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
        for start, count in zip(self.starts.tolist(), self.counts.tolist()):
            yield _sorted_unique(hashes[start : start + count].view(np.int64))

    def overlaps(self) -> np.ndarray:
        """Return the exact pairwise intersection sizes of the shingle sets. The diagonal holds the set sizes."""
        n_texts = len(self.counts)
        rows = np.repeat(np.arange(n_texts), self.counts)
        offsets = (
            np.arange(len(rows)) + (self.starts - offsets_of(self.counts)[:-1])[rows]
        )
        windows = np.ascontiguousarray(
            np.lib.stride_tricks.sliding_window_view(self.numbers, self.width)[offsets]
        )
        packed = pa.Array.from_buffers(
            pa.binary(4 * self.width), len(rows), [None, pa.py_buffer(windows.ravel())]
        )
        shingles = packed.dictionary_encode().indices.to_numpy().astype(np.int64)
        shingles, rows = np.divmod(_sorted_unique(shingles * n_texts + rows), n_texts)

        sizes = np.bincount(rows, minlength=n_texts)
        is_shared = np.bincount(shingles) > 1
        rows = rows[is_shared[shingles]]
        columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
        intersections = np.zeros((n_texts, n_texts), np.int64)
        for first_column in range(0, is_shared.sum(), SHINGLES_PER_PRODUCT):
            start, stop = np.searchsorted(
                columns, [first_column, first_column + SHINGLES_PER_PRODUCT]
            )
            incidence = np.zeros(
                (n_texts, columns[stop - 1] - first_column + 1), np.float32
            )
            incidence[rows[start:stop], columns[start:stop] - first_column] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(intersections, sizes)
        return intersections


def bottom_k_sketches(texts: pa.Array, width: int, k: int | None) -> pa.StructArray:
    """Return each text's `n_shingles` and its k smallest shingle `hashes`, or all hashes if k is None."""
    hash_sets = list(Shingles(texts, width).hash_sets())
    sketches = [hashes[:k] for hashes in hash_sets]
    columns = [
        pa.array(map(len, hash_sets), pa.int64()),
        to_list_array(np.concatenate(sketches), np.array(list(map(len, sketches)))),
    ]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "hashes"])


def cluster_by_jaccard(texts: pa.Array, width: int, threshold: Fraction) -> np.ndarray:
    """Link texts with Jaccard similarity >= `threshold` and map each to the lowest index in its connected component."""
    intersections = Shingles(texts, width).overlaps()
    sizes = intersections.diagonal()
    unions = sizes[:, None] + sizes - intersections
    is_linked = (intersections > 0) & (
        intersections * threshold.denominator >= unions * threshold.numerator
    )
    labels = np.arange(len(texts))
    while not np.array_equal(
        labels, min_labels := np.where(is_linked, labels, labels[:, None]).min(axis=1)
    ):
        labels = min_labels[min_labels]
    return labels


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]
