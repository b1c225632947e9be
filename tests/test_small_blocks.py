"""Tests that river network jobs return the same rows when networks span multiple blocks, as on large tables."""

import inspect

import pytest

from tests.support.rows import as_dicts, assert_same_rows, run_duckdb_query
from weirworks.equivalent_sql import equivalent_sql
from weirworks.jobs import discover_jobs
from weirworks.operators import drainage

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if inspect.getmodule(job).__package__.endswith(".network")
}


@pytest.mark.parametrize("name", JOBS)
def test_results_are_independent_of_block_size(spark, odd_dir, monkeypatch, name):
    query = equivalent_sql(JOBS[name])
    expected = (
        run_duckdb_query(query, odd_dir).to_pylist()
        if query
        else as_dicts(JOBS[name](spark, odd_dir))
    )
    monkeypatch.setattr(drainage, "MAX_BLOCK_NODES", 60)
    assert_same_rows(JOBS[name](spark, odd_dir), expected)
