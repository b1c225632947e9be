"""Test that each job with an equivalent SQL query matches that query's result in DuckDB."""

import pyarrow as pa
import pytest

from tests.support.rows import assert_same_rows, run_duckdb_query
from weirworks.equivalent_sql import equivalent_sql
from weirworks.jobs import discover_jobs

JOBS = {name: job for name, job in discover_jobs().items() if equivalent_sql(job)}


def columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_equivalent_sql(spark, data_dir, name):
    actual = JOBS[name](spark, data_dir).toArrow()
    expected = run_duckdb_query(equivalent_sql(JOBS[name]), data_dir)
    assert columns(actual) == columns(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
