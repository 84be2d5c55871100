"""Test the regression operators against MLlib and their defining equations."""

import hashlib

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import functions as F

from geopanel.operators.convergence import ConvergenceError
from geopanel.operators.regression import entity_glm, glm
from geopanel.operators.regression.entity_glm import fit_poisson_per_entity
from geopanel.operators.regression.glm import GlmSettings, fit_glms, held_out_errors
from geopanel.operators.regression.ridge import cross_validate_ridge, fit_ridge
from geopanel.operators.regression.scoring import Model, error_metrics, prediction
from geopanel.operators.regression.split import with_split
from geopanel.operators.regression.stage import FittedRegression
from geopanel.operators.schema import SchemaError
from tests import brute_force
from tests.support import day, collect_sorted, table

FEATURES = ["a", "b"]
RNG = np.random.default_rng(7)
X = RNG.normal([50, 0], [10, 1], (200, 2))
Y = RNG.poisson(np.exp(1 + X @ [0.03, -0.2])).astype(float)
FOLDS = np.arange(200) % 3
# Samples without a unique finite Poisson fit.
UNSOLVABLE_CASES = {
    "only zeros": (X, 0 * Y),
    "collinear": (X[:, [0, 0]] * [1, 3], Y),
    "zeros set apart": (np.column_stack([X[:, 0], FOLDS == 0]), Y * (FOLDS != 0)),
}


def make_samples(spark, **groups):
    rows = [
        (key, *map(float, features), float(label), int(fold))
        for key, (x, y) in groups.items()
        for features, label, fold in zip(x, y, FOLDS)
    ]
    return table(spark, "k string, a double, b double, label double, fold int", rows)


def weights(model) -> np.ndarray:
    return np.array([model.intercept, *model.coefficients])


@pytest.fixture(scope="module")
def rows(spark):
    return make_samples(spark, all=(X, Y))


@pytest.fixture(scope="module")
def vectors(rows):
    return (
        VectorAssembler(inputCols=FEATURES, outputCol="features")
        .transform(rows)
        .coalesce(1)
    )


def test_split_depends_only_on_seed_and_keys(spark):
    keys = [(name, day(number)) for name in ("Žed, North ", "") for number in range(40)]
    split_df = with_split(
        table(spark, "k string, on date", keys).repartition(5), ["k", "on"], 42
    )
    for name, date, is_test, fold in split_df.collect():
        key_hash = int(hashlib.md5(f"42:{name}:{date}".encode()).hexdigest()[:8], 16)
        assert (is_test, fold) == (
            (True, None) if key_hash % 5 == 0 else (False, key_hash % 3)
        )


def test_ridge_weights_and_metrics_match_mllib(rows, vectors):
    expected = LinearRegression(regParam=0.5).fit(vectors)
    assert weights(fit_ridge(rows, FEATURES, [0.5]).first()) == pytest.approx(
        weights(expected)
    )
    predictions = expected.transform(vectors)
    metrics = predictions.agg(*error_metrics(F.col("prediction"))).first()
    for name in ("mae", "rmse", "r2"):
        assert metrics[name] == pytest.approx(
            RegressionEvaluator(metricName=name).evaluate(predictions)
        )


def test_grouped_cross_validation_handles_degenerate_groups(spark):
    groups = {
        "plain": (X, Y),
        "flat_feature": (X * [1, 0] + [0, 0.1], Y),
        "flat_label": (X, 0 * Y + 0.1),
        "collinear": UNSOLVABLE_CASES["collinear"],
        "three_rows": (X[:3], Y[:3]),
        "empty_fold": (X[:2], Y[:2]),
    }
    fits = cross_validate_ridge(
        make_samples(spark, **groups), FEATURES, [0.1, 0.7], ["k"]
    ).collect()
    assert len(fits) == 2 * len(groups)
    for fit in fits:
        x, y = groups[fit.k]
        assert fit.n_train == len(y)
        assert weights(fit) == pytest.approx(brute_force.ridge(x, y, fit.reg_param))
        if fit.k == "empty_fold":
            assert fit.cv_rmse is None
        else:
            expected_rmse = brute_force.ridge_cv_rmse(
                x, y, FOLDS[: len(y)], fit.reg_param
            )
            assert fit.cv_rmse == pytest.approx(expected_rmse)


def test_batched_poisson_fits_match_mllib(rows, vectors):
    grid = [
        GlmSettings(),
        GlmSettings("identity"),
        GlmSettings(reg_param=0.5, held_out=1),
    ]
    models = fit_glms(rows, FEATURES, grid)
    for params in grid:
        estimator = GeneralizedLinearRegression(
            family="poisson", link=params.link, regParam=params.reg_param, tol=1e-9
        )
        expected = estimator.fit(
            vectors.filter(~F.col("fold").eqNullSafe(params.held_out))
        )
        assert weights(models[params]) == pytest.approx(weights(expected))


def test_batched_tweedie_fits_with_power_links_match_mllib(spark):
    positive_df = make_samples(spark, all=(X, Y + 3))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        positive_df
    )
    powers = [
        (0, 1),
        (0, 0),
        (1, 0.5),
        (1.5, 0.25),
        (1.5, -0.5),
        (1.5, 1),
        (2, -1),
        (3, 0),
    ]
    grid = [GlmSettings(link, variance_power=variance) for variance, link in powers]
    for params, model in fit_glms(positive_df, FEATURES, grid).items():
        expected = GeneralizedLinearRegression(
            family="tweedie",
            variancePower=params.variance_power,
            linkPower=params.link,
            tol=1e-9,
        ).fit(vectors.coalesce(1))
        assert weights(model) == pytest.approx(weights(expected))
        predictions = expected.transform(vectors).select(
            "prediction", prediction(model, FEATURES)
        )
        np.testing.assert_allclose(*np.array(predictions.collect()).T, rtol=1e-6)


def test_gaussian_identity_fit_matches_least_squares_with_negative_predictions(spark):
    y = np.maximum(X[:, 0] - 55, 0)
    grid = [GlmSettings("identity", variance_power=0)]
    (model,) = fit_glms(make_samples(spark, all=(X, y)), FEATURES, grid).values()
    assert weights(model) == pytest.approx(brute_force.ridge(X, y, 0))


def test_saved_custom_and_sql_stages_give_identical_predictions(spark, tmp_path):
    model = Model(0.1 + 0.2, (1 / 3, -1e-7), link=0.25)
    features = ["a.b", "c`"]
    stage = FittedRegression.of(model, "deaths", features, {"reg_param": 0.5})
    PipelineModel([stage]).save(str(tmp_path / "own"))
    PipelineModel([stage.as_sql_stage()]).save(str(tmp_path / "portable"))
    custom_pipeline, sql_pipeline = (
        PipelineModel.load(str(tmp_path / name)) for name in ("own", "portable")
    )
    (loaded_stage,) = custom_pipeline.stages
    assert (loaded_stage.as_model(), loaded_stage.getLabelCol()) == (model, "deaths")
    assert loaded_stage.getOrDefault("tuning") == {"reg_param": 0.5}

    values = [(7, 3.0), (0, -9.0), (None, 1.0)]
    df = table(spark, "c long, a float", values).toDF(*reversed(features))
    expected = [None, 0, pytest.approx((1.3 - 7e-7) ** 4, rel=1e-12)]
    assert [row[-1] for row in collect_sorted(stage.transform(df))] == expected
    assert collect_sorted(custom_pipeline.transform(df)) == collect_sorted(
        stage.transform(df)
    )
    assert collect_sorted(sql_pipeline.transform(df)) == collect_sorted(
        stage.transform(df)
    )
    with pytest.raises(SchemaError, match="predict deaths for lacks .* a.b"):
        custom_pipeline.transform(df.toDF("c`", "other"))
    with pytest.raises(SchemaError, match="no numbers .* a.b"):
        custom_pipeline.transform(df.withColumn("a.b", F.lit("3")))


def test_tweedie_solves_score_equations_and_gives_constant_feature_zero_weight(spark):
    x = X * [1, 0] + [0, 0.1]
    y = Y * (FOLDS > 0) / 1000
    grid = [GlmSettings(variance_power=1.5)]
    (model,) = fit_glms(make_samples(spark, all=(x, y)), FEATURES, grid).values()
    assert brute_force.relative_score_residual(weights(model), x, y, 1.5) < 1e-10
    assert model.coefficients[1] == 0


def test_explicit_max_iter_returns_unconverged_model(rows):
    unconverged, converged = fit_glms(
        rows, FEATURES, [GlmSettings(max_iter=1), GlmSettings()]
    ).values()
    assert 1e-4 < brute_force.relative_score_residual(weights(unconverged), X, Y) < 0.1
    assert brute_force.relative_score_residual(weights(converged), X, Y) < 1e-10


@pytest.mark.parametrize("case", UNSOLVABLE_CASES)
def test_model_is_none_without_unique_finite_solution(spark, case):
    models = fit_glms(
        make_samples(spark, all=UNSOLVABLE_CASES[case]).coalesce(1),
        FEATURES,
        [GlmSettings()],
    )
    assert list(models.values()) == [None]


def test_invalid_labels_and_settings_raise_value_error(spark):
    with pytest.raises(ValueError, match="negative"):
        fit_glms(make_samples(spark, all=(X, -Y)), FEATURES, [GlmSettings()])
    with pytest.raises(ValueError, match="links"):
        GlmSettings("logit")
    with pytest.raises(ValueError, match="No family"):
        GlmSettings(variance_power=0.5)
    with pytest.raises(ValueError, match="above 0"):
        fit_glms(
            make_samples(spark, all=(X, Y * FOLDS)),
            FEATURES,
            [GlmSettings(variance_power=2)],
        )


def test_held_out_errors_are_none_for_overflow_missing_model_or_empty_fold(rows):
    constant = Model(3.0, (0.0, 0.0))
    overflowing = Model(0.0, (100.0, 0.0), "log")
    models_by_fold = {0: constant, 1: overflowing, 2: None, 9: constant}
    models = {
        GlmSettings(held_out=fold): model for fold, model in models_by_fold.items()
    }
    errors = held_out_errors(rows, FEATURES, models)
    rmse = brute_force.errors(Y[FOLDS == 0], 3.0)["rmse"]
    assert list(errors.values()) == [pytest.approx(rmse), None, None, None]


def test_per_entity_poisson_fits_only_solvable_entities(spark):
    solvable = {
        "plain": (X, Y),
        "short": (X[:40], 1e6 * Y[:40]),
        "flat": (X * [0, 1] + [5, 0], Y),
    }
    fits = fit_poisson_per_entity(
        make_samples(spark, **solvable, **UNSOLVABLE_CASES), "k", FEATURES
    )
    fits_by_key = {key: rest for key, *rest in collect_sorted(fits)}
    assert {key: fits_by_key[key] for key in UNSOLVABLE_CASES} == dict.fromkeys(
        UNSOLVABLE_CASES, [200, None, None]
    )
    for key, (x, y) in solvable.items():
        n, intercept, coefficients = fits_by_key[key]
        assert n == len(y)
        assert (
            brute_force.relative_score_residual(
                np.array([intercept, *coefficients]), x, y
            )
            < 1e-10
        )
    assert fits_by_key["flat"][2][0] == 0


def test_non_convergence_raises_instead_of_returning_none(rows, monkeypatch):
    monkeypatch.setattr(glm, "MAX_ITERATIONS", 2)
    monkeypatch.setattr(entity_glm, "MAX_ITERATIONS", 2)
    with pytest.raises(ConvergenceError):
        fit_glms(rows, FEATURES, [GlmSettings()])
    with pytest.raises(Exception, match="The model of k all did not settle"):
        fit_poisson_per_entity(rows, "k", FEATURES).collect()
