"""Validate standard errors against MLlib and reference formulas on synthetic count data."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from geopanel.operators.regression.scoring import Model
from geopanel.operators.regression.uncertainty import Uncertainty, estimate_uncertainty
from tests import brute_force
from tests.support import table

FEATURES = ["a", "b"]
RNG = np.random.default_rng(8)
X = RNG.normal([50, 0], [10, 1], (120, 2))
Y = 3.0 + RNG.poisson(np.exp(1 + X @ [0.03, -0.2]))
# Cluster sizes are skewed: the first ward contains a third of all rows.
WARDS = np.maximum(np.arange(120) // 5 - 7, 0)


def make_samples(spark, x, y, wards):
    rows = zip(wards.tolist(), *x.T.tolist(), y.tolist())
    return table(spark, "ward long, a double, b double, label double", rows).coalesce(2)


def fit_poisson_model(x, y) -> Model:
    intercept, *coefficients = brute_force.poisson(x, y).tolist()
    return Model(intercept, tuple(coefficients), "log")


@pytest.mark.parametrize("powers", [(0.0, 1.0), (1.5, 0.0), (1.2, 0.5), (2.0, -1.0)])
def test_standard_errors_match_mllib_and_sandwich_estimator(spark, powers):
    samples_df = make_samples(spark, X, Y, WARDS)
    mllib_model = GeneralizedLinearRegression(
        family="tweedie", variancePower=powers[0], linkPower=powers[1], tol=1e-9
    ).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(samples_df)
    )
    weights = [mllib_model.intercept, *mllib_model.coefficients.toArray().tolist()]
    model = Model(weights[0], tuple(weights[1:]), powers[1])

    actual = estimate_uncertainty(model, samples_df, FEATURES, "ward", powers[0])
    # MLlib lists the intercept last.
    assert actual.errors == pytest.approx(
        np.roll(mllib_model.summary.coefficientStandardErrors, 1)
    )
    assert actual.dispersion == pytest.approx(mllib_model.summary.dispersion)
    _, expected_clustered_errors = brute_force.glm_standard_errors(
        np.array(weights), X, Y, WARDS, powers
    )
    assert actual.clustered_errors == pytest.approx(expected_clustered_errors)
    assert actual.n_clusters == len(set(WARDS))


def test_duplicating_rows_within_clusters_reduces_only_unclustered_errors(spark):
    baseline, duplicated = (
        estimate_uncertainty(
            fit_poisson_model(X, Y), make_samples(spark, *columns), FEATURES, "ward"
        )
        for columns in (
            [array.repeat(n, axis=0) for array in (X, Y, WARDS)] for n in (1, 9)
        )
    )
    assert duplicated.clustered_errors == pytest.approx(baseline.clustered_errors)
    assert duplicated.errors == pytest.approx(np.array(baseline.errors) / 3, rel=0.02)


def test_standard_errors_are_none_when_not_estimable(spark):
    reduced_model = fit_poisson_model(X[:, :1], Y)
    model = Model(reduced_model.intercept, (*reduced_model.coefficients, 0.0), "log")
    x_constant_b = X * [1, 0] + [0, 7]
    actual = estimate_uncertainty(
        model, make_samples(spark, x_constant_b, Y, 0 * WARDS), FEATURES, "ward"
    )
    weights = np.array([reduced_model.intercept, *reduced_model.coefficients])
    expected_errors, _ = brute_force.glm_standard_errors(
        weights, X[:, :1], Y, WARDS, (1, 0)
    )
    assert actual.errors == pytest.approx((*expected_errors, None))
    assert actual.clustered_errors == (None,) * 3

    two_row_df = make_samples(spark, x_constant_b[:2], Y[:2], np.arange(2))
    undefined_errors = (None,) * 3
    assert estimate_uncertainty(model, two_row_df, FEATURES, "ward") == Uncertainty(
        2, None, *[undefined_errors] * 2
    )
