"""Tests for nearest neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from tests.llm.support import table, with_conflicting_columns
from tests.support.rows import assert_same_rows, read_raw_rows
from weirworks.llm.neighbours import build_index, search, iter_cells_by_distance
from weirworks.llm.queries import nearest_embeddings


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple]:
    def cosine(a: list[float], b: list[float]) -> float:
        return math.fsum(x * y for x, y in zip(a, b)) / (
            math.hypot(*a) * math.hypot(*b)
        )

    scores = {
        vec_id: cosine(vectors[query_id], vector)
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    top_k_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(top_k_ids, 1)
    ]


def test_cells_are_ordered_by_summed_distance():
    rng = np.random.default_rng(1)
    first_distances = rng.random(7)
    second_distances = rng.random(5)
    sizes = rng.integers(0, 3, 35).tolist()
    order = np.argsort((first_distances[:, None] + second_distances).ravel())
    assert list(iter_cells_by_distance(first_distances, second_distances, sizes)) == [
        cell for cell in order if sizes[cell]
    ]


def test_full_recall_matches_brute_force_with_duplicate_vectors(spark):
    samples = np.random.default_rng(2).normal(size=(240, 7)).astype(np.float32)
    samples[::3] = samples[0]
    vectors = dict(enumerate(samples.tolist()))
    invalid_vectors = [
        None,
        [],
        [0.0] * 7,
        [1.0] * 6,
        *([1.0] * 6 + [last] for last in (None, math.nan, -math.inf)),
    ]
    rows = [
        *vectors.items(),
        *enumerate(invalid_vectors, 300),
        (None, vectors[0]),
        (1, vectors[1]),
    ]
    embeddings_df = with_conflicting_columns(table(spark, "embeddings", rows))
    index = build_index(
        embeddings_df, recall=1, max_training_rows=100, trial_queries=240
    )
    result_df = search(index, embeddings_df, shard_entries=30, block_queries=100)
    assert_same_rows(
        result_df,
        [
            row
            for query_id in vectors
            for row in brute_force_neighbours(vectors, query_id, 5)
        ],
    )


@pytest.mark.parametrize("vectors", [{0: [2.0]}, {0: [2.0], 1: [-1.0], 2: [0.5]}])
def test_handles_fewer_than_k_candidates(spark, vectors):
    embeddings_df = table(spark, "embeddings", vectors.items())
    assert_same_rows(
        search(build_index(embeddings_df), embeddings_df.filter("vec_id = 0")),
        brute_force_neighbours(vectors, 0, 5),
    )


def test_handles_queries_skewed_to_one_cluster(spark):
    rng = np.random.default_rng(3)
    samples = np.repeat(rng.normal(size=(6, 8)), 60, axis=0) + rng.normal(
        scale=0.05, size=(360, 8)
    )
    vectors = dict(enumerate(samples.astype(np.float32).tolist()))
    embeddings_df = table(spark, "embeddings", vectors.items())
    index = build_index(embeddings_df, recall=1, trial_queries=360)
    result_df = search(index, embeddings_df.filter("vec_id <= 60"), block_queries=8)
    assert_same_rows(
        result_df,
        [
            row
            for query_id in range(61)
            for row in brute_force_neighbours(vectors, query_id, 5)
        ],
    )
    assert search(index, embeddings_df.filter("vec_id < 0")).collect() == []


def test_recall_on_sample_data(spark, large_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_raw_rows(large_dir, "embeddings")
    }
    expected = {
        (row[0], row[2])
        for vec_id in vectors
        if vec_id % 50 == 0
        for row in brute_force_neighbours(vectors, vec_id, 5)
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in nearest_embeddings(spark, large_dir).collect()
    }
    assert (
        len(actual) == len(expected) and len(actual & expected) / len(expected) >= 0.9
    )
