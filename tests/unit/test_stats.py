"""Test correlations and kernel density estimates against pandas, NumPy and MLlib."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation

from geopanel.operators.stats import correlation
from geopanel.operators.stats.correlation import (
    entity_correlations,
    lagged_correlations,
    pooled_correlations,
)
from geopanel.operators.stats.density import kernel_density
from tests.support import day, collect_sorted, settings, table

COLUMNS = ["tied", "smooth", "offset", "flat"]


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(6)
    tied = rng.poisson(0.7, 300)
    return pd.DataFrame(
        {
            "k": [*rng.choice(["a", "b"], 299).tolist(), "single"],
            "tied": tied,
            "smooth": rng.normal(size=300) - tied,
            "offset": 1e7 + rng.integers(0, 5, 300) + tied,
            "flat": 0.1,
        }
    )


def assert_matrices(rows, pdf):
    assert len(rows) == 2 * len(COLUMNS) ** 2
    expected = {"pearson": pdf[COLUMNS].corr(), "spearman": pdf[COLUMNS].rank().corr()}
    for row in rows:
        if row.col_a == row.col_b:
            assert row.coefficient == 1
        elif pdf[[row.col_a, row.col_b]].nunique().min() == 1:
            assert row.coefficient is None
        else:
            assert row.coefficient == pytest.approx(
                expected[row.method].at[row.col_a, row.col_b]
            )
        assert row.n == len(pdf)


def test_entity_correlations_match_pandas(spark, sample):
    rows = entity_correlations(
        spark.createDataFrame(sample), "k", {"m": COLUMNS}
    ).collect()
    for key, group in sample.groupby("k"):
        assert_matrices([row for row in rows if row.k == key], group)


def test_pooled_correlations_without_broadcast_ranks(spark, sample, monkeypatch):
    monkeypatch.setattr(correlation, "BROADCAST_VALUES", 0)
    repeated_pdf = pd.concat([sample] * 100, ignore_index=True).reset_index()
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, spark_conf):
        rows = pooled_correlations(
            spark.createDataFrame(repeated_pdf), COLUMNS, ["index"]
        ).collect()
    assert_matrices(rows, repeated_pdf)


def test_spearman_matches_mllib(spark):
    pairs = table(spark, "x long, y long", zip(range(6), [2, 3, 3, 8, 9, 17]))
    vectors = VectorAssembler(inputCols=["x", "y"], outputCol="v").transform(pairs)
    expected = Correlation.corr(vectors, "v", "spearman").first()[0][0, 1]
    matrices = pooled_correlations(pairs, ["x", "y"], row_keys=["x"])
    actual = matrices.where("method = 'spearman' AND col_a < col_b")
    assert actual.first().coefficient == pytest.approx(expected)


def test_lagged_correlations_use_calendar_days_and_return_all_lags_per_entity(spark):
    rows = [
        ("a", day(1), 1.0, 7),
        ("a", day(2), 2.0, None),
        ("a", day(3), 5.0, 10),
        ("a", day(4), 9.0, 20),
        ("a", day(6), 0.0, 90),
        ("unused", day(1), 1.0, None),
    ]
    daily_df = table(
        spark, "k string, report_date date, cause double, effect long", rows
    )
    zero_lag_corr = np.corrcoef([1, 5, 9, 0], [7, 10, 20, 90])[0, 1]
    assert collect_sorted(lagged_correlations(daily_df, "k", "cause", "effect", 2)) == [
        ("a", 0, 4, pytest.approx(zero_lag_corr)),
        ("a", 1, 2, pytest.approx(1)),
        ("a", 2, 3, pytest.approx(1)),
        *(("unused", lag, 0, None) for lag in range(3)),
    ]


def test_kernel_density_is_exact_and_skips_constant_samples(spark, sample):
    values = [(name, float(value)) for name in COLUMNS for value in sample[name]]
    df = table(
        spark, "name string, v double", [*values, ("tied", None), ("unknown", None)]
    )
    curves = kernel_density(df, "name", "v").toPandas().sort_values("grid_index")
    assert set(curves.name) == {"tied", "smooth", "offset"}
    for name, curve in curves.groupby("name"):
        observed = sample[name].to_numpy()
        bandwidth = 1.06 * observed.std() * len(observed) ** -0.2
        grid = np.linspace(observed.min(), observed.max(), 100, endpoint=False)
        kernels = np.exp(-(((grid[:, None] - observed) / bandwidth) ** 2) / 2)
        expected = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(curve.x, grid, rtol=1e-12, atol=1e-12)
        np.testing.assert_allclose(curve.density, expected, rtol=1e-6)
