"""Tests that link traversal has low memory overhead relative to block size, regardless of river length."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from tests.support.rows import assert_same_rows
from tests.support.sessions import session_settings
from weirworks.operators import drainage, path_doubling


def make_river_block(length: int) -> pa.Table:
    """Build a full block of unbranched rivers in random order. Each node has weight 1 and flows into the next ID."""
    node_ids = np.random.default_rng(1).permutation(drainage.MAX_BLOCK_NODES)
    target_ids = pa.array(node_ids + 1, mask=node_ids % length == length - 1)
    path_columns = {
        "terminal": node_ids,
        "ends_in_loop": np.zeros(len(node_ids), bool),
        "_lowest": node_ids,
    }
    accumulation_columns = {
        "weight": np.ones_like(node_ids),
        "loop_id": pa.nulls(len(node_ids), pa.int64()),
    }
    return pa.table(
        {"node": node_ids, "target": target_ids} | path_columns | accumulation_columns
    )


def measure_peak_bytes(func: Callable[[], pa.Table]) -> int:
    """Return the sum of peak Arrow and peak NumPy memory usage while running `func`."""
    default_pool = pa.default_memory_pool()
    tracking_pool = pa.proxy_memory_pool(default_pool)
    pa.set_memory_pool(tracking_pool)
    tracemalloc.start()
    try:
        func()
        return tracking_pool.max_memory() + tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(default_pool)


@pytest.mark.parametrize("length", [10, drainage.MAX_BLOCK_NODES])
def test_extend_paths_peak_memory_is_below_twice_block_size(length):
    block = make_river_block(length)
    combiners = {"weight": path_doubling.add_known}
    extended_paths = path_doubling.extend_paths(block, combiners)
    assert np.array_equal(
        extended_paths["weight"], length - block["node"].to_numpy() % length
    )
    assert (
        measure_peak_bytes(lambda: path_doubling.extend_paths(block, combiners))
        < 2 * block.nbytes
    )


@pytest.mark.parametrize("length", [10, drainage.MAX_BLOCK_NODES])
def test_accumulate_peak_memory_is_below_twice_block_size(length):
    block = make_river_block(length)
    totals = path_doubling.accumulate(block, ["weight"], [])
    assert np.array_equal(totals["weight"], block["node"].to_numpy() % length + 1)
    assert (
        measure_peak_bytes(lambda: path_doubling.accumulate(block, ["weight"], []))
        < 2 * block.nbytes
    )


def test_building_blocks_from_batches_is_zero_copy():
    batches = make_river_block(10).to_batches(7_000)
    baseline_bytes = pa.total_allocated_bytes()
    for block in drainage._iter_blocks(iter(batches), 100_000):
        assert len(block) == 100_000
        assert pa.total_allocated_bytes() <= baseline_bytes


def test_handles_unaligned_block_and_batch_boundaries(spark):
    value_exprs = ("1L AS weight", "if(id % 9 = 0, id, NULL) AS mark")
    links_df = spark.range(200).selectExpr(
        "id AS node", "id + 1 AS target", *value_exprs
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        upstream_df = drainage.accumulate_upstream(
            links_df, ["weight"], ["mark"], block_nodes=25
        )
        assert_same_rows(
            upstream_df,
            [(node, node + 1, node - node % 9, None) for node in range(200)],
        )
        downstream_df = drainage.trace_downstream(
            links_df, ["weight"], ["mark"], block_nodes=25
        )
        expected = [
            (node, 200 - node, node + -node % 9 if node < 199 else None)
            for node in range(200)
        ]
        assert_same_rows(downstream_df.select("node", "weight", "mark"), expected)
