"""Test that every job runs successfully on empty input tables."""

import pytest

from tests.support.rows import write_tables
from weirworks.jobs import discover_jobs

JOBS = discover_jobs()

# These jobs report on tables or columns, so they return rows even for empty input.
EXPECTED_ROW_COUNTS = {
    **dict.fromkeys(
        [
            "approx_distinct_by_country",
            "count_future_dams",
            "count_rows",
            "shared_key_count",
        ],
        1,
    ),
    **dict.fromkeys(["list_tables", "row_count_audit"], 5),
    **dict.fromkeys(
        [
            "build_db_from_csv",
            "export_geoparquet",
            "list_layers",
            "overnight_ingest",
            "wrangle_to_csv",
        ],
        5,
    ),
    "explore_datasets": 2,
    "approx_key_overlap": 3,
    "fit_connectivity_regression": 4,
    "key_coverage": 6,
    "column_profile": 55,
    "describe_table": 59,
    "wrangle_to_parquet": 59,
    "sentinel_to_null_except": 62,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == EXPECTED_ROW_COUNTS.get(
        name, 0
    )
