"""Tests for boosted trees, including parity between NumPy and SQL scoring."""

import numpy as np

from weirworks.llm.boosting import fit_boosted_trees, logistic
from weirworks.operators.frames import create_small_df

POINTS = np.random.default_rng(1).normal(size=(6000, 3))
IS_IN_RING = np.abs(np.hypot(POINTS[:, 0], POINTS[:, 1]) - 1.2) < 0.5


def test_learns_nonlinear_decision_boundary():
    model = fit_boosted_trees(POINTS[:5000], IS_IN_RING[:5000])
    assert ((model.log_odds(POINTS[5000:]) > 0) == IS_IN_RING[5000:]).mean() > 0.95


def test_sql_log_odds_match_numpy(spark):
    model = fit_boosted_trees(POINTS, IS_IN_RING, trees=10)
    features_df = create_small_df(
        spark, POINTS[:50].tolist(), "x double, y double, z double"
    )
    actual = [
        row[0] for row in features_df.selectExpr(model.log_odds_sql("xyz")).collect()
    ]
    assert np.allclose(actual, model.log_odds(POINTS[:50]))


def test_handles_empty_or_single_class_training_data():
    assert (
        logistic(fit_boosted_trees(POINTS[:0], IS_IN_RING[:0]).log_odds(POINTS)) == 0.5
    ).all()
    assert (
        logistic(fit_boosted_trees(POINTS[:20], np.ones(20)).log_odds(POINTS)) > 0.9
    ).all()
