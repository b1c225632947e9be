"""Test that estimates stay within their error bounds and that samples are unbiased and reproducible."""

from collections import Counter

import pytest

from tests.support.rows import (
    as_dicts,
    assert_same_rows,
    group_rows_by,
    is_finite,
    read_raw_rows,
    write_tables,
)
from weirworks.operators import sampling
from weirworks.plans.dams.flagship import dam_river_preview, join_inner
from weirworks.plans.estimates import sketches
from weirworks.plans.quality.contents import (
    limit_rows,
    sample_n,
    stratified_reach_sample,
)


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request) -> str:
    """Include the large dataset, the only one with more values than the sketches can represent exactly."""
    return request.getfixturevalue(request.param)


def approx_count(count: int) -> object:
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_approx_key_overlap(spark, data_dir):
    def get_distinct_values(key: str) -> set:
        table, column = key.split(".")
        return {row[column] for row in read_raw_rows(data_dir, table)} - {
            None,
            -99 if table == "barriers" else None,
        }

    estimates = as_dicts(sketches.approx_key_overlap(spark, data_dir))
    assert len(estimates) == 3
    for row in estimates:
        left = get_distinct_values(row["left_key"])
        right = get_distinct_values(row["right_key"])
        assert (row["left_distinct"], row["right_distinct"]) == (
            approx_count(len(left)),
            approx_count(len(right)),
        )
        assert row["shared"] == pytest.approx(
            len(left & right), abs=max(2, 0.03 * len(left), 0.03 * len(right))
        )
        assert 0 <= row["shared"] <= min(row["left_distinct"], row["right_distinct"])


def test_approx_distinct_by_country(spark, data_dir):
    reaches = read_raw_rows(data_dir, "reaches")
    groups = {
        (True, None): reaches,
        **group_rows_by(reaches, lambda reach: (False, reach["country"])),
    }
    columns = ("reach_id", "bas_id", "river_name")
    estimates = sketches.approx_distinct_by_country(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in estimates} == {
        key: (
            len(rows),
            *(
                approx_count(len({row[name] for row in rows} - {None}))
                for name in columns
            ),
        )
        for key, rows in groups.items()
    }


def test_approx_connectivity_quantiles(spark, data_dir):
    values_by_group = {
        (country, measure): finite_values
        for country, reaches in group_rows_by(
            read_raw_rows(data_dir, "reaches"), "country"
        ).items()
        for measure in ("csi", "dis_av_cms")
        if (
            finite_values := [
                reach[measure] for reach in reaches if is_finite(reach[measure])
            ]
        )
    }
    estimates = sketches.approx_connectivity_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in estimates) == dict.fromkeys(values_by_group, 5)
    for country, measure, percentile, count, estimate in estimates:
        finite_values = values_by_group[country, measure]
        assert count == len(finite_values) and estimate in finite_values
        assert (
            100 * sum(value < estimate for value in finite_values)
            <= (percentile + 1) * count
        )
        assert (
            100 * sum(value <= estimate for value in finite_values)
            >= (percentile - 1) * count
        )


def test_frequent_dam_names(spark, data_dir):
    counts = Counter(
        dam["dam_name"]
        for dam in read_raw_rows(data_dir, "barriers")
        if dam["dam_name"] not in (None, "-99")
    )
    estimates = dict(sketches.frequent_dam_names(spark, data_dir).collect())
    max_error = counts.total() / 1000
    assert {
        name for name, count in counts.items() if count >= 2 * max_error
    } <= estimates.keys()
    assert all(
        counts[name] >= max_error and abs(count - counts[name]) <= max_error
        for name, count in estimates.items()
    )


def test_samples_contain_source_rows_and_ignore_input_order(
    spark, sample_dir, tmp_path
):
    reaches = read_raw_rows(sample_dir, "reaches")
    basins = read_raw_rows(sample_dir, "basins")
    reversed_dir = write_tables(tmp_path, reaches=reaches[::-1], basins=basins[::-1])

    sampled_rows = sample_n(spark, sample_dir).collect()
    source_keys = {("reaches", reach["objectid"], reach["bas_id"]) for reach in reaches}
    source_keys |= {
        ("basins", basin["hybas_id"], basin["hybas_id"]) for basin in basins
    }
    assert sorted(row[:2] for row in sampled_rows) == [
        (table, n) for table in ("basins", "reaches") for n in range(1, 6)
    ]
    assert (
        len(
            source_keys
            & {
                (table, feature_id, basin_id)
                for table, _, feature_id, basin_id in sampled_rows
            }
        )
        == 10
    )
    assert_same_rows(sample_n(spark, reversed_dir), sampled_rows)
    assert set(sample_n(spark, sample_dir, seed=1).collect()) != set(sampled_rows)

    stratified_rows = as_dicts(stratified_reach_sample(spark, sample_dir))
    assert_same_rows(stratified_reach_sample(spark, reversed_dir), stratified_rows)
    for country, rows in group_rows_by(reaches, "country").items():
        sample = group_rows_by(stratified_rows, "country")[country]
        assert sorted(row["draw_no"] for row in sample) == list(
            range(1, min(len(rows), 100) + 1)
        )
        assert len(
            group_rows_by(sample, "objectid").keys()
            & group_rows_by(rows, "objectid").keys()
        ) == len(sample)
        assert sum(row["weight"] for row in sample) == pytest.approx(len(rows))


def test_stratified_sample_is_uniform_within_strata(spark):
    df = spark.range(50_000).selectExpr(
        "id", "id div 10 AS stratum", "id % 10 AS place"
    )
    counts_df = (
        sampling.stratified_sample(df, ["stratum"], 2, "id", seed=42)
        .groupBy("place")
        .count()
    )
    assert [row["count"] for row in counts_df.collect()] == pytest.approx(
        [1000] * 10, abs=120
    )


def test_previews_return_subset_of_source_rows(spark, odd_dir):
    preview_df = dam_river_preview(spark, odd_dir)
    row_counts = Counter(preview_df.collect())
    assert row_counts.total() == 5 and row_counts <= Counter(
        join_inner(spark, odd_dir).select(*preview_df.columns).collect()
    )
    dam_ids = {dam["dam_id"] for dam in read_raw_rows(odd_dir, "barriers")}
    assert (
        len(dam_ids & {dam["dam_id"] for dam in limit_rows(spark, odd_dir).collect()})
        == 5
    )
