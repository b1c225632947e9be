"""Tests for the models on held-out data and degenerate training inputs."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support.rows import (
    as_dicts,
    assert_same_rows,
    group_rows_by,
    is_finite,
    read_raw_rows,
    read_parquet_rows,
    write_tables,
)
from tests.support.shapes import encode
from weirworks.plans.models import predictions
from weirworks.plans.models.basin_types import FEATURES, cluster_basins
from weirworks.plans.network.rescoring import rescore_connectivity_with_plans

TERMS = ("intercept", "log_discharge", "log_height", "log_capacity")
SIZE_COLUMNS = ("dis_avg_ls", "dam_hgt_m", "cap_mcm")


def split_train_test(
    scored: pd.DataFrame, label_column: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    train, test = (scored[scored["split"] == split] for split in ("train", "test"))
    assert (scored["split"] == "unlabelled").equals(scored[label_column].isna())
    assert 0.15 <= len(test) / (len(train) + len(test)) <= 0.25
    return train, test


def rmse(errors: pd.Series) -> float:
    return math.sqrt((errors**2).mean())


def test_regression_matches_least_squares_over_all_pairs(spark, data_dir):
    reaches_by_id = group_rows_by(read_raw_rows(data_dir, "reaches"), "reach_id")
    samples = np.array(
        [
            [1, *(math.log(dam[name]) for name in SIZE_COLUMNS), reach["csi"]]
            for dam in read_raw_rows(data_dir, "barriers")
            if dam["hyriv_id"] not in (None, -99)
            and all(is_finite(dam[name]) and dam[name] > 0 for name in SIZE_COLUMNS)
            for reach in reaches_by_id[dam["hyriv_id"]]
            if is_finite(reach["csi"])
        ]
    )
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        samples[:, :4], samples[:, 4]
    )
    r_squared = 1 - residual_sum_squares / len(samples) / samples[:, 4].var()
    expected = [
        (term, value, len(samples), r_squared)
        for term, value in zip(TERMS, coefficients)
    ]
    assert_same_rows(predictions.fit_connectivity_regression(spark, data_dir), expected)


def test_collinear_predictors_yield_null_coefficients(spark, tmp_path):
    dams = [
        dict(dam_id=n, hyriv_id=n, dis_avg_ls=n, dam_hgt_m=n * n, cap_mcm=n % 3 + 1)
        for n in range(1, 9)
    ]
    reaches = [{"objectid": n, "reach_id": n, "csi": 10 * n} for n in range(1, 9)]
    fit_df = predictions.fit_connectivity_regression(
        spark, write_tables(tmp_path, barriers=dams, reaches=reaches)
    )
    assert_same_rows(fit_df, [(term, None, 8, None) for term in TERMS])


def test_predicted_connectivity_beats_mean_baseline(spark, large_dir, tmp_path):
    scored = predictions.predict_reach_connectivity(
        spark, large_dir, str(tmp_path)
    ).toPandas()
    train, test = split_train_test(
        scored.merge(
            pd.read_parquet(f"{large_dir}/reaches.parquet")[["objectid", "reach_id"]]
        ),
        "csi",
    )
    model_rmse = rmse(test.csi - test.predicted_csi)
    baseline_rmse = rmse(test.csi - train.csi.mean())
    assert model_rmse <= 0.7 * baseline_rmse
    assert scored.predicted_csi.between(0, 100).all()
    assert not set(train.reach_id.dropna()) & set(test.reach_id.dropna())
    (report,) = read_parquet_rows(tmp_path / "report")
    assert (report["test_rows"], report["model"], report["baseline"]) == pytest.approx(
        (len(test), model_rmse, baseline_rmse)
    )


def test_imputed_capacity_beats_mean_baseline(spark, sample_dir):
    scored = predictions.impute_dam_capacity(spark, sample_dir).toPandas()
    train, test = split_train_test(scored, "cap_mcm")
    baseline_rmse = rmse(np.log(test.cap_mcm) - np.log(train.cap_mcm).mean())
    assert rmse(np.log(test.cap_mcm / test.predicted_mcm)) <= 0.75 * baseline_rmse
    assert scored.filled_mcm.equals(scored.cap_mcm.fillna(scored.predicted_mcm))


def test_held_out_labels_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    before = (
        predictions.impute_dam_capacity(spark, odd_dir)
        .select("dam_id", "split", "predicted_mcm")
        .collect()
    )
    assert all(0 < dam["predicted_mcm"] < math.inf for dam in before)
    test_ids = {dam["dam_id"] for dam in before if dam["split"] == "test"}
    dams = [
        {**dam, "cap_mcm": 1e9} if dam["dam_id"] in test_ids else dam
        for dam in read_raw_rows(odd_dir, "barriers")
    ]
    after_df = predictions.impute_dam_capacity(
        spark, write_tables(tmp_path, barriers=dams)
    )
    assert_same_rows(after_df.select("dam_id", "split", "predicted_mcm"), before)


def test_predicted_use_beats_majority_class_baseline(spark, large_dir):
    scored = predictions.classify_dam_use(spark, large_dir).toPandas()
    train, test = split_train_test(scored, "main_use")
    assert (test.main_use == test.predicted_use).mean() >= (
        test.main_use == train.main_use.mode()[0]
    ).mean() + 0.05
    assert set(scored.predicted_use) <= set(train.main_use)


@pytest.mark.parametrize("use", [None, "Irrigation"])
def test_models_handle_constant_or_missing_labels(spark, tmp_path, use):
    dams = [
        {"dam_id": n, "main_use": use, "cap_mcm": 5.0 if use else None}
        for n in range(20)
    ]
    input_dir = write_tables(tmp_path, barriers=dams)
    assert {
        dam["predicted_use"]
        for dam in predictions.classify_dam_use(spark, input_dir).collect()
    } == {use}
    assert all(
        dam["predicted_mcm"] > 0
        for dam in predictions.impute_dam_capacity(spark, input_dir).collect()
    )


def test_basin_clusters_are_compact_and_deterministic(spark, sample_dir, tmp_path):
    clustered_df = cluster_basins(spark, sample_dir, str(tmp_path))
    basins = clustered_df.toPandas().merge(
        pd.read_parquet(f"{sample_dir}/basins.parquet")
    )
    assert basins.is_complete.equals(basins[list(FEATURES)].notna().all(axis=1))
    assert basins.is_complete.equals(basins.cluster_id.notna())

    complete = basins[basins.is_complete]
    values = complete[list(FEATURES)].to_numpy(float)
    scaled = (values - values.mean(0)) / values.std(0)
    clusters = complete.cluster_id.to_numpy(int)
    sq_distances = np.column_stack(
        [((scaled - scaled[clusters == k].mean(0)) ** 2).sum(1) for k in range(8)]
    )
    assert complete.sq_distance.to_numpy() == pytest.approx(
        sq_distances[np.arange(len(clusters)), clusters]
    )
    assert (sq_distances.argmin(1) == clusters).mean() >= 0.98
    assert complete.sq_distance.mean() <= len(FEATURES) / 2
    assert len(read_parquet_rows(tmp_path / "cluster_means")) == 8 * len(FEATURES)

    reversed_dir = write_tables(
        tmp_path / "reversed", basins=read_raw_rows(sample_dir, "basins")[::-1]
    )
    assert_same_rows(cluster_basins(spark, reversed_dir), clustered_df)


@pytest.mark.parametrize("values", [[5], [5, 5], [1, 2], [1, 1, 2, 9]])
def test_fewer_than_k_distinct_basins_get_one_cluster_each(spark, tmp_path, values):
    basins = [
        {"hybas_id": n, **dict.fromkeys(FEATURES, value)}
        for n, value in enumerate(values)
    ]
    clustered = as_dicts(cluster_basins(spark, write_tables(tmp_path, basins=basins)))
    assert len(group_rows_by(clustered, "cluster_id")) == len(set(values))
    assert [basin["sq_distance"] for basin in clustered] == [0] * len(values)


def test_predicts_training_mean_when_features_are_missing(spark, tmp_path):
    dams = [{"dam_id": n, "cap_mcm": n} for n in range(1, 30)]
    scored = predictions.impute_dam_capacity(
        spark, write_tables(tmp_path, barriers=dams)
    ).toPandas()
    geometric_mean = np.exp(np.log(scored[scored["split"] == "train"].cap_mcm).mean())
    assert scored.predicted_mcm.to_numpy() == pytest.approx(geometric_mean)


def test_planned_dam_reduces_connectivity_like_equivalent_existing_dam(spark, tmp_path):
    """Use three identical five-reach rivers: an existing dam on the middle reach, the same dam planned, and no dam."""
    lines = {
        n: encode("LineString", [divmod(n, 10)] * 2)
        for start in (1, 11, 21)
        for n in range(start, start + 5)
    }
    input_dir = write_tables(
        tmp_path,
        river_network=[
            dict(hyriv_id=n, next_down=n + 1, dis_m3_pyr=10 ** (n % 10), shape=lines[n])
            for n in lines
        ],
        reaches=[
            {"objectid": n, "reach_id": n, "csi": 40.0 if n == 3 else 100.0}
            for n in lines
        ],
        barriers=[{"dam_id": 1, "hyriv_id": 3, "cap_mcm": 500.0, "power_mw": 10.0}],
        planned_dams=[{"row_id": 1, "lon": 1.0, "lat": 3.0, "capacity_mw": 10.0}],
    )
    rescored_df = rescore_connectivity_with_plans(spark, input_dir).select(
        "hyriv_id", "planned_csi", "loses_free_flow"
    )
    assert_same_rows(
        rescored_df, [(n, 40.0 if n in (3, 13) else 100.0, n == 13) for n in lines]
    )


def test_planned_dams_never_increase_connectivity(spark, data_dir):
    reaches = as_dicts(rescore_connectivity_with_plans(spark, data_dir))
    assert (
        len(group_rows_by(reaches, "objectid"))
        == len(reaches)
        == len(read_raw_rows(data_dir, "reaches"))
    )
    for reach in reaches:
        current_csi = reach["csi"]
        planned_csi = reach["planned_csi"]
        assert (
            planned_csi is None
            if current_csi is None
            else min(current_csi, 0) <= planned_csi <= current_csi
        )


def test_rescoring_deduplicates_planned_dams(spark, tmp_path):
    """Use three identical three-reach rivers. A dam stores 25% of the flow on the first (existing) and second (planned)."""
    lines = {
        n: encode("LineString", [divmod(n, 10)] * 2)
        for start in (1, 11, 21)
        for n in range(start, start + 3)
    }
    flows = {1: 10.0, 2: 10.0, 3: 100.0}
    scores = {1: 95.0, 2: 80.0, 3: 99.0}
    input_dir = write_tables(
        tmp_path,
        river_network=[
            dict(hyriv_id=n, next_down=n + 1, dis_m3_pyr=flows[n % 10], shape=lines[n])
            for n in lines
        ],
        reaches=[
            {"objectid": n, "reach_id": n, "csi": scores.get(n, 100.0)} for n in lines
        ],
        barriers=[{"dam_id": 1, "hyriv_id": 2, "cap_mcm": 78.84, "power_mw": 10.0}],
        planned_dams=[
            {"row_id": row_id, "lon": 1.0, "lat": 2.0, "capacity_mw": 10.0}
            for row_id in (1, 2)
        ],
    )
    rescored_df = rescore_connectivity_with_plans(spark, input_dir).select(
        "hyriv_id", "planned_csi"
    )
    assert_same_rows(
        rescored_df, [(n, scores[n % 10] if n < 20 else 100.0) for n in lines]
    )


def test_classifier_learns_rarest_of_150_classes(spark, tmp_path):
    dams = [
        {"dam_id": n, "main_use": f"use {n % 149}", "dam_hgt_m": 10.0}
        for n in range(149 * 20)
    ]
    dams += [
        {"dam_id": 10_000 + n, "main_use": "rarest", "dam_hgt_m": 300.0}
        for n in range(6)
    ]
    scored = predictions.classify_dam_use(
        spark, write_tables(tmp_path, barriers=dams), str(tmp_path)
    ).toPandas()
    [report] = read_parquet_rows(tmp_path / "report")
    assert (
        report["training_rows"] == (scored["split"] == "train").sum()
        and report["iterations"] > 0
    )
    assert set(scored[scored.dam_id >= 10_000].predicted_use) == {"rarest"}


def test_classifier_respects_max_training_rows(spark, tmp_path):
    dams = [
        {"dam_id": n, "main_use": "ab"[n % 2], "dam_hgt_m": 1.0 + n % 2}
        for n in range(200)
    ]
    input_dir = write_tables(tmp_path, barriers=dams)
    scored_df = predictions.classify_dam_use(
        spark, input_dir, input_dir, max_training_rows=40
    )
    assert scored_df.where("predicted_use = main_use").count() == 200
    assert read_parquet_rows(tmp_path / "report")[0]["training_rows"] == 40
