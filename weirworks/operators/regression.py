"""Closed-form least squares from Spark aggregates. Only the normal equations are solved on the driver."""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from weirworks.functions.values import weighted_mean

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
DEPENDENCE_TOLERANCE = 1e-11


class LinearFit(NamedTuple):
    """A linear fit to `observations` rows. The other fields are None if there is no unique solution."""

    observations: int
    intercept: float | None = None
    slopes: dict[str, float] | None = None
    r_squared: float | None = None


def fit_least_squares(
    df: DataFrame,
    predictors: Sequence[str],
    response: str,
    count: Column | int = 1,
    variance: Column | int = 0,
) -> LinearFit:
    """Regress `response` on the predictors with an intercept. The columns must be non-null. `df` is read twice.

    A row may represent `count` observations with the same predictors, whose mean is `response` and whose population
    variance is `variance`. Unlike an iterative solver, this detects linearly dependent predictors.
    """
    columns, count = [*predictors, response], lit(count)
    summary_exprs = [
        struct(weighted_mean(name, count), F.min(name) < F.max(name))
        for name in columns
    ]
    observations, ss_within, *summaries = df.agg(
        F.sum(count), F.sum(count * variance), *summary_exprs
    ).first()
    means, has_variance = zip(*summaries)
    if not all(has_variance[:-1]):
        return LinearFit(observations or 0)

    # Centre the columns before taking cross products to avoid catastrophic cancellation.
    centred = [
        col(name) - mean if varies else lit(0.0)
        for name, mean, varies in zip(columns, means, has_variance)
    ]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    cross_products = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(
        index_pairs,
        df.agg(
            *(F.sum(count * centred[i] * centred[j]) for i, j in index_pairs)
        ).first(),
    ):
        cross_products[i, j] = cross_products[j, i] = total

    scale = np.sqrt(np.diag(cross_products)[:-1])
    correlations = cross_products[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlations)[0] < DEPENDENCE_TOLERANCE:
        return LinearFit(observations)
    slopes = np.linalg.solve(correlations, cross_products[:-1, -1] / scale) / scale
    ss_total = cross_products[-1, -1] + ss_within
    return LinearFit(
        observations,
        intercept=float(means[-1] - slopes @ means[:-1]),
        slopes=dict(zip(predictors, slopes.tolist())),
        r_squared=(
            float(slopes @ cross_products[:-1, -1] / ss_total) if ss_total > 0 else None
        ),
    )
