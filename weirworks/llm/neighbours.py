"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

The two halves of each unit vector are quantised separately, and each pair of centroids defines a cell. A query probes
cells in order of its summed distance to their two centroids, using a heap to avoid sorting all pairs. Entries in the
probed cells are reranked on the original vectors. The probe count is calibrated against brute-force search.

Entries and queries are cogrouped into shards of bounded size. A shard pairs the cells of one first-half centroid,
split further if they hold many entries, with one block of the queries that probe them. An entry is replicated once per
query block, and is not shuffled if no query probes its centroid. Only the codebooks, the cell sizes and a few trial
queries are broadcast.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from weirworks.llm.clustering import k_means, squared_distances
from weirworks.llm.columns import seeded_random
from weirworks.operators.frames import create_small_df, repartition_if_small
from weirworks.operators.ordering import top_k_per_group
from weirworks.storage import materialize

ENTRIES_PER_CELL = 16
MAX_CENTROIDS = 1024
# Rounding in a matrix product can vary by position, so scores within this margin of the k-th best are recomputed.
ROUNDING_MARGIN = 1e-9
MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, cell bigint"


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the two vector halves. Centroids i and j define cell i * len(second) + j."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half of the L2-normalised vectors to that half's centroids."""
        first, second = np.hsplit(_l2_normalize(vectors), [self.first.shape[1]])
        return squared_distances(first, self.first), squared_distances(
            second, self.second
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest cell for each vector."""
        first, second = self.distances(vectors)
        return first.argmin(axis=1) * len(self.second) + second.argmin(axis=1)


@dataclass(frozen=True)
class MultiIndex:
    """An index of all valid vectors as materialized `entries` (vec_id, embedding, cell), with `probes` per query."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    probes: int

    @property
    def dimensions(self) -> int:
        return self.codebooks.first.shape[1] + self.codebooks.second.shape[1]


def build_index(
    embeddings: DataFrame,
    k: int = 5,
    recall: float = 0.98,
    max_training_rows: int = 20_000,
    trial_queries: int = 200,
    seed: int = 0,
) -> MultiIndex:
    """Index every valid `embedding` by `vec_id`, tuned to reach the target `recall` for the k nearest neighbours.

    Codebooks are fitted on at most `max_training_rows` vectors, and recall is measured with at most `trial_queries`
    queries against all rows. A row is skipped if its id or vector is null, or if its vector is zero, has a null or
    non-finite component, or differs from the most common dimension. Duplicate ids keep only their greatest vector.
    Other columns are not read, and empty input produces an index that returns no matches.
    """
    vectors = materialize(_clean_embeddings(embeddings))
    length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dimensions, n_rows = length_counts.orderBy(desc("count"), "length").first() or (
        0,
        0,
    )
    vectors = vectors.filter(F.size("embedding") == dimensions)
    if not n_rows:
        return MultiIndex(
            vectors,
            Codebooks(np.empty((0, 0)), np.empty((0, 0))),
            np.empty(0),
            probes=0,
        )

    def sample(size: int, seed: int) -> pa.Table:
        return (
            vectors.orderBy(seeded_random("vec_id", seed), "vec_id")
            .limit(size)
            .toArrow()
        )

    n_centroids = min(math.ceil(math.sqrt(n_rows / ENTRIES_PER_CELL)), MAX_CENTROIDS)
    halves = np.hsplit(
        _l2_normalize(_to_scaled_matrix(sample(max_training_rows, seed)["embedding"])),
        [(dimensions + 1) // 2],
    )
    codebooks = Codebooks(*(k_means(half.copy(), n_centroids, seed) for half in halves))

    @arrow_udf("bigint")
    def assign_cells(batch: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(_to_scaled_matrix(batch)))

    entries = materialize(vectors.withColumn("cell", assign_cells("embedding")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    index = MultiIndex(entries, codebooks, cell_sizes, probes=len(cell_counts))
    return replace(
        index,
        probes=_estimate_probe_count(index, sample(trial_queries, seed + 1), k, recall),
    )


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int = 5,
    shard_entries: int = 4096,
    block_queries: int = 2048,
) -> DataFrame:
    """Return each query's approximate k nearest neighbours as `query_id`, `rank`, `vec_id` and cosine `score`.

    `queries` has the same columns as the embeddings, and queries that would be invalid for indexing return no rows.
    Self-matches are excluded and ties go to the smaller id. A query returns fewer than k rows only if the index has
    too few entries. `shard_entries` and `block_queries` bound the memory per task.
    """
    if not index.probes:
        return _rank_top_k(
            create_small_df(queries.sparkSession, [], MATCH_SCHEMA), k
        ).drop("cell")
    queries = _clean_embeddings(queries).filter(F.size("embedding") == index.dimensions)
    n_first = len(index.codebooks.first)
    n_second = len(index.codebooks.second)
    n_parts = _lookup_by_centroid(
        index.cell_sizes.reshape(n_first, n_second).sum(axis=1) // shard_entries + 1
    )
    codebooks = index.codebooks
    sizes = index.cell_sizes.tolist()
    probes = index.probes

    @arrow_udf("array<array<bigint>>")
    def route_queries(batch: pa.Array) -> pa.Array:
        probe_lists = []
        for distances in zip(*codebooks.distances(_to_scaled_matrix(batch))):
            cells = np.sort(
                _select_probe_cells(
                    iter_cells_by_distance(*distances, sizes), sizes, probes, k + 1
                )
            )
            probe_lists.append(
                np.split(cells, np.flatnonzero(np.diff(cells // n_second)) + 1)
            )
        return pa.array(probe_lists, pa.list_(pa.list_(pa.int64())))

    routed = materialize(
        repartition_if_small(materialize(queries)).withColumn(
            "cells", route_queries("embedding")
        )
    )
    exploded = routed.withColumn("cells", explode("cells")).withColumn(
        "centroid", expr(f"cells[0] DIV {n_second}")
    )
    query_counts = exploded.groupBy("centroid").count().toArrow()
    queries_per_centroid = np.bincount(
        query_counts["centroid"].to_numpy(), query_counts["count"].to_numpy(), n_first
    )
    n_blocks = _lookup_by_centroid(
        np.ceil(queries_per_centroid / block_queries).astype(int)
    )

    sharded_queries = exploded.withColumn(
        "part", explode(sequence(lit(0).cast("long"), n_parts - 1))
    )
    sharded_queries = sharded_queries.withColumn(
        "block", pmod(xxhash64("vec_id"), n_blocks)
    )
    sharded_entries = (
        index.entries.withColumn("centroid", expr(f"cell DIV {n_second}"))
        .filter(n_blocks > 0)
        .withColumn("part", pmod(xxhash64("vec_id"), n_parts))
        .withColumn("block", explode(sequence(lit(0).cast("long"), n_blocks - 1)))
    )
    shard_keys = ["centroid", "part", "block"]
    shards = sharded_queries.groupBy(*shard_keys).cogroup(
        sharded_entries.groupBy(*shard_keys)
    )
    return _rank_top_k(
        shards.applyInArrow(lambda left, right: _rerank(left, right, k), MATCH_SCHEMA),
        k,
    ).drop("cell")


def iter_cells_by_distance(
    first_dists: np.ndarray, second_dists: np.ndarray, cell_sizes: list[int]
) -> Iterator[int]:
    """Yield non-empty cells in ascending order of the query's summed distance to their two centroids."""
    rows = np.argsort(first_dists, kind="stable")
    columns = np.argsort(second_dists, kind="stable")
    row_dists = first_dists[rows].tolist()
    column_dists = second_dists[columns].tolist()
    row_offsets = (rows * len(columns)).tolist()
    columns = columns.tolist()
    frontier = [(row_dists[0] + column_dists[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        if cell_sizes[cell := row_offsets[row] + columns[column]]:
            yield cell
        if column + 1 < len(column_dists):
            heapq.heappush(
                frontier, (row_dists[row] + column_dists[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < len(row_dists):
            heapq.heappush(frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0))


def _lookup_by_centroid(values: np.ndarray) -> Column:
    """Look up the element of `values` at each row's first-half `centroid` index."""
    return get(lit(values.tolist()), col("centroid").cast("int"))


def _select_probe_cells(
    cells: Iterator[int], cell_sizes: list[int], probes: int, min_entries: int
) -> list[int]:
    """Return the first `probes` cells, adding more if they hold fewer than `min_entries` entries."""
    selected = []
    for cell in cells:
        selected.append(cell)
        min_entries -= cell_sizes[cell]
        if len(selected) >= probes and min_entries <= 0:
            break
    return selected


def _estimate_probe_count(
    index: MultiIndex, queries: pa.Table, k: int, recall: float
) -> int:
    """Return the number of cells the trial queries must probe to reach the target `recall`."""
    ids = queries["vec_id"].to_numpy()
    vectors = _to_scaled_matrix(queries["embedding"])

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = (
                _l2_normalize(vectors)
                @ _l2_normalize(_to_scaled_matrix(batch["embedding"])).T
            )
            yield from _top_k_matches(ids, vectors, batch, cosines, k).to_batches()

    exact = _rank_top_k(
        index.entries.mapInArrow(brute_force_search, MATCH_SCHEMA), k
    ).toArrow()
    match_query_ids = exact["query_id"].to_numpy()
    cells = exact["cell"].to_numpy()
    sizes = index.cell_sizes.tolist()
    depths = []
    for query_id, *distances in zip(ids, *index.codebooks.distances(vectors)):
        remaining = Counter(cells[match_query_ids == query_id].tolist())
        for depth, cell in enumerate(
            takewhile(lambda _: remaining, iter_cells_by_distance(*distances, sizes)), 1
        ):
            depths += [depth] * remaining.pop(cell, 0)
    return math.ceil(np.quantile(depths or [1], recall))


def _rerank(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's top k entries in a shard, considering only the cells that query probes."""
    if not len(queries) or not len(entries):
        return _build_matches_table(*np.empty((4, 0)))
    entries = entries.sort_by("cell")
    query_vecs = _to_scaled_matrix(queries["embedding"])
    probe_lists = queries["cells"].combine_chunks()
    unit_queries = _l2_normalize(query_vecs)
    unit_entries = _l2_normalize(_to_scaled_matrix(entries["embedding"]))
    query_indices = probe_lists.value_parent_indices().to_numpy()
    probed_cells = probe_lists.flatten().to_numpy()
    cosines = np.full((len(queries), len(entries)), -np.inf)
    for cell, start, size in zip(
        *np.unique(entries["cell"].to_numpy(), return_index=True, return_counts=True)
    ):
        rows = query_indices[probed_cells == cell]
        cosines[rows, start : start + size] = (
            unit_queries[rows] @ unit_entries[start : start + size].T
        )
    return _top_k_matches(queries["vec_id"].to_numpy(), query_vecs, entries, cosines, k)


def _top_k_matches(
    query_ids: np.ndarray,
    query_vecs: np.ndarray,
    entries: pa.Table | pa.RecordBatch,
    cosines: np.ndarray,
    k: int,
) -> pa.Table:
    """Return each query's top k finite matches, excluding itself, rescored so equal vectors get identical scores."""
    entry_ids = entries["vec_id"].to_numpy()
    entry_vecs = _to_scaled_matrix(entries["embedding"])
    cosines[query_ids[:, None] == entry_ids] = -np.inf
    kth_score = np.partition(cosines, -min(k, len(entry_vecs)), axis=1)[
        :, [-min(k, len(entry_vecs))]
    ]
    rows, columns = np.nonzero(
        np.isfinite(cosines) & (cosines >= kth_score - ROUNDING_MARGIN)
    )
    chunks = np.array_split(np.arange(len(rows)), len(rows) // 10_000 + 1)
    products = np.concatenate(
        [
            (query_vecs[rows[chunk]] * entry_vecs[columns[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )
    scores = products / (_l2_norms(query_vecs)[rows] * _l2_norms(entry_vecs)[columns])
    order = np.lexsort((entry_ids[columns], -scores, rows))
    best = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return _build_matches_table(
        query_ids[rows[best]],
        entry_ids[columns[best]],
        scores[best],
        entries["cell"].to_numpy()[columns[best]],
    )


def _build_matches_table(*columns: np.ndarray) -> pa.Table:
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
            "cell": pa.int64(),
        }
    )
    return pa.table(list(columns), schema=schema)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(
        matches, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score", "cell")


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    valid = embeddings.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return valid.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two to prevent overflow without changing cosines."""
    matrix = np.asarray(pc.list_flatten(vectors), float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _l2_norms(vectors)[:, None]
