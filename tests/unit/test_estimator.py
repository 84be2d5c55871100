"""Test TunedRegression against MLlib's CrossValidator on synthetic count data."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from geopanel.operators.regression.estimator import TunedRegression, TuningError
from geopanel.operators.regression.split import assign_fold
from geopanel.operators.schema import SchemaError
from tests import brute_force
from tests.support import collect_sorted, table

SAMPLE_SCHEMA = "ward int, a double, b double, label double"
RNG = np.random.default_rng(9)
X = RNG.uniform(0, 4, (150, 2))
Y = RNG.poisson((2 + X @ [3, 1]) ** 2).astype(float)
ROWS = [(n // 10, *x, y) for n, (x, y) in enumerate(zip(X.tolist(), Y.tolist()))]


def test_scores_and_best_model_match_cross_validator(spark):
    df = table(spark, SAMPLE_SCHEMA, ROWS).coalesce(1)
    grid = {"regParams": [0], "variancePowers": [1.5], "linkPowers": [0, 0.5]}
    fitted = TunedRegression(
        inputCols=["a", "b"], keyCols=["ward"], seed=4, **grid
    ).fit(df)

    folds_df = df.withColumn("fold", assign_fold(["ward"], 4))
    glm = GeneralizedLinearRegression(family="tweedie", variancePower=1.5)
    expected = CrossValidator(
        estimator=glm,
        estimatorParamMaps=[{glm.linkPower: power} for power in (0.0, 0.5)],
        evaluator=RegressionEvaluator(),
        foldCol="fold",
    ).fit(
        VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(folds_df)
    )
    ridge_rmse = brute_force.ridge_cv_rmse(X, Y, folds_df.toPandas().fold.to_numpy(), 0)

    tuning = fitted.getOrDefault("tuning")
    scores = [trial["cv_rmse"] for trial in tuning["trials"]]
    assert scores == pytest.approx([ridge_rmse, *expected.avgMetrics], rel=1e-5)
    assert (tuning["family"], tuning["link"], tuning["n_train"]) == (
        "tweedie",
        "sqrt",
        len(Y),
    )
    assert fitted.as_model().coefficients == pytest.approx(
        list(expected.bestModel.coefficients)
    )


def test_saved_pipeline_handles_any_column_names_and_skips_invalid_rows(
    spark, tmp_path, losses
):
    invalid = [
        (1, None, 1.0, 1.0),
        (1, 1.0, float("nan"), 1.0),
        (1, 1.0, 1.0, float("-inf")),
    ]
    # These column names either collide with the estimator's internal columns or need quoting.
    df = table(spark, SAMPLE_SCHEMA, ROWS + invalid).toDF("fold", "label", "b.`c", "x0")
    stage = TunedRegression(
        inputCols=["label", "b.`c"],
        labelCol="x0",
        predictionCol="guess",
        variancePowers=[],
    )
    Pipeline(stages=[stage]).save(str(tmp_path / "unfitted"))
    fitted = Pipeline.load(str(tmp_path / "unfitted")).fit(
        df.withColumn("x0", -F.col("x0"))
    )
    fitted.save(str(tmp_path / "fitted"))

    loaded = PipelineModel.load(str(tmp_path / "fitted"))
    assert loaded.stages[0].getOrDefault("tuning") == fitted.stages[0].getOrDefault(
        "tuning"
    )
    predictions = collect_sorted(loaded.transform(df.where("fold = 0")).select("guess"))
    expected = brute_force.predict(brute_force.ridge(X, -Y, 0.1), X[:10])
    assert [prediction for (prediction,) in predictions] == pytest.approx(
        sorted(expected)
    )


@pytest.mark.parametrize(
    ("n_rows", "params", "error", "message"),
    [
        (0, {}, TuningError, "every fold"),
        (10, {"keyCols": ["ward"], "variancePowers": []}, TuningError, "every fold"),
        (10, {"keyCols": ["region"]}, SchemaError, "lacks .* region"),
        (10, {"labelCol": "a"}, SchemaError, "no column twice"),
    ],
)
def test_fit_rejects_empty_folds_and_invalid_columns(
    spark, n_rows, params, error, message
):
    with pytest.raises(error, match=message):
        TunedRegression(inputCols=["a", "b"], **params).fit(
            table(spark, SAMPLE_SCHEMA, ROWS[:n_rows])
        )
