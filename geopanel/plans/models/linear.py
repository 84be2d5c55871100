"""Ridge regression models of new cases: pooled, per country, per capita and backtested."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel.operators.ranking import first_per_key
from geopanel.operators.regression.ridge import (
    cross_validate_ridge,
    fit_ridge,
    fit_ridge_on_history,
)
from geopanel.operators.regression.scoring import (
    error_metrics,
    linear_predictor,
    named_coefficients,
)
from geopanel.plans.defaults import REG_PARAMS
from geopanel.plans.models.samples import FEATURES, held_out, filter_training_rows

# Scores within this relative tolerance of the best are tied; the lowest reg_param breaks the tie.
_SCORE_TOLERANCE = 1e-9


def fit_pooled_models(
    samples: DataFrame, reg_params: Sequence[float] = REG_PARAMS
) -> DataFrame:
    """Fit one model on all training rows for each regularisation parameter."""
    fits = fit_ridge(filter_training_rows(samples), FEATURES, reg_params)
    return fits.select(
        "reg_param", "n_train", "intercept", *named_coefficients(FEATURES)
    )


def fit_country_models(
    samples: DataFrame, reg_params: Sequence[float] = REG_PARAMS
) -> DataFrame:
    """Tune and evaluate a model for each country that has training rows in every fold."""
    best_score = F.min("cv_rmse").over(Window.partitionBy("country"))
    top_candidates = (
        cross_validate_ridge(
            filter_training_rows(samples), FEATURES, reg_params, by=["country"]
        )
        .withColumn("best_score", best_score)
        .filter(f"cv_rmse <= best_score * (1 + {_SCORE_TOLERANCE})")
    )
    best_models = first_per_key(top_candidates, ["country"], ["reg_param"])
    test_groups = best_models.join(held_out(samples), "country", "left").groupBy(
        *best_models.columns
    )
    return test_groups.agg(*error_metrics(linear_predictor(FEATURES))).select(
        "country",
        "n_train",
        "n_test",
        "reg_param",
        "cv_rmse",
        "intercept",
        *named_coefficients(FEATURES),
        "mae",
        "r2",
    )


def population_comparison(
    samples: DataFrame, reg_param: float = REG_PARAMS[0]
) -> DataFrame:
    """Compare test metrics of models fitted on raw cases (``plain``) and cases ``per_million``.

    Both are evaluated on raw case counts. Every row must have a positive ``population``.
    """
    variants = samples.selectExpr(
        "*", "stack(2, 'plain', 1D, 'per_million', population / 1e6) AS (model, unit)"
    )
    scaled = filter_training_rows(variants).withColumn("label", F.expr("label / unit"))
    # Small enough to broadcast: one row for each of the two models.
    fits = F.broadcast(fit_ridge(scaled, FEATURES, [reg_param], by=["model"]))
    metrics = (
        variants.withColumn("label", F.expr("if(is_test, label, NULL)"))
        .join(fits.drop("n_train"), "model", "left")
        .groupBy("model")
        .agg(
            F.expr("count_if(NOT is_test) AS n_train"),
            *error_metrics(linear_predictor(FEATURES) * F.col("unit")),
        )
    )
    model_names = samples.sparkSession.sql(
        "VALUES ('plain'), ('per_million') AS models (model)"
    )
    comparison = model_names.join(metrics, "model", "left").fillna(
        0, ["n_train", "n_test"]
    )
    return comparison.select("model", "n_train", "n_test", "mae", "r2")


def monthly_backtest(samples: DataFrame, reg_param: float = REG_PARAMS[0]) -> DataFrame:
    """Evaluate each month with a model trained only on earlier months.

    A random split overestimates performance, since adjacent days' rolling windows mostly overlap.
    """
    by_month = samples.withColumn("month_start", F.trunc("report_date", "month"))
    # Small enough to broadcast: one row per calendar month.
    fits = F.broadcast(
        fit_ridge_on_history(by_month, FEATURES, reg_param, "month_start")
    )
    test_groups = by_month.join(fits, "month_start").groupBy("month_start", "n_train")
    return test_groups.agg(*error_metrics(linear_predictor(FEATURES)))
