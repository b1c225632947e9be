"""Tests for the physical plan properties needed to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.support.sessions import session_settings
from weirworks.jobs import discover_jobs
from weirworks.plans.changes.edits import (
    apply_edits,
    to_merge_target,
    get_latest_edits,
    get_valid_edits,
)
from weirworks.plans.dams.master import enrich_dams
from weirworks.sources.partitioned import PartitionedTable
from weirworks.sources.tables import read_dams, read_reaches, read_table

JOBS = discover_jobs()


def count_shuffles(df: DataFrame) -> int:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


@pytest.fixture
def plan_of(cluster_like, sample_dir, capsys):
    def explain(job: str) -> str:
        result_df: DataFrame = JOBS[job](cluster_like, sample_dir)
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_top_dams_connectivity_prunes_scans_and_avoids_global_sort(plan_of):
    plan = plan_of("top_dams_connectivity")
    assert "EqualTo(country,Turkey)" in plan and "TakeOrderedAndProject" in plan
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {
        "dam_name:string,country:string,hyriv_id:bigint,dis_avg_ls:bigint",
        "country:string,hyriv_id:bigint",
        "reach_id:bigint,csi:double",
    }


def test_top_dams_connectivity_semi_joins_reaches_before_aggregating(spark, sample_dir):
    result_df = JOBS["top_dams_connectivity"](spark, sample_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"partial_sum\(csi.*\n.*BroadcastHashJoin.*LeftSemi", plan)


def test_enrich_dams_shuffles_reaches_once(cluster_like, sample_dir):
    dams_df = read_dams(cluster_like, sample_dir)
    reaches_df = read_reaches(cluster_like, sample_dir)
    lookup_dfs = (
        read_table(cluster_like, sample_dir, name)
        for name in ("river_network", "basins", "reservoirs")
    )
    assert count_shuffles(enrich_dams(dams_df, reaches_df, *lookup_dfs)) == 7


def test_small_edit_batch_does_not_shuffle_merge_target(spark, large_dir, capsys):
    edits_df = get_latest_edits(
        get_valid_edits(read_table(spark, large_dir, "barrier_edits").limit(20))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        apply_edits(to_merge_target(read_dams(spark, large_dir)), edits_df).explain(
            "formatted"
        )
    exchange_inputs = re.findall(r"Exchange\nInput (.*)", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "comments" in columns for columns in exchange_inputs
    )


def test_partition_refresh_pushes_down_country_filter(
    spark, sample_dir, monkeypatch, capsys
):
    monkeypatch.setattr(
        PartitionedTable, "reload", lambda table, country, df: df.explain("formatted")
    )
    JOBS["refresh_country_partition"](spark, sample_dir)
    assert "EqualTo(country,Turkey)" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("filter_range", "GreaterThanOrEqual(year_dam,1900)"),
        ("year_histogram", "GreaterThanOrEqual(year_dam,1900)"),
        ("count_future_dams", "GreaterThan(year_dam,2021)"),
        ("largest_dams", "IsNotNull(cap_mcm)"),
    ],
)
def test_filters_on_cleaned_columns_are_pushed_down(plan_of, job, pushed):
    assert pushed in plan_of(job)


@pytest.mark.parametrize(
    "job",
    ["sentinel_to_null", "normalize_dates", "strip_units", "to_long", "clean_names"],
)
def test_cleaning_avoids_shuffles_and_python_udfs(plan_of, job):
    assert not re.search("Exchange|Python|Arrow", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [
        "join_inner",
        "planned_dams_to_basin",
        "reservoir_flooded_reaches",
        "register_barrier_match",
    ],
)
def test_jobs_use_equi_joins_without_forced_broadcast(plan_of, job):
    assert not re.search("Broadcast|Cartesian|BatchEvalPython", plan_of(job))


@pytest.mark.parametrize("job", ["top_dams_per_country", "stratified_reach_sample"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job))
