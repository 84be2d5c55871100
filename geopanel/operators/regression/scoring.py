"""Fitted model parameters, prediction expressions and evaluation metrics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from geopanel.operators.regression.families import Link, link_power, mean_sql
from geopanel.operators.schema import quoted


@dataclass(frozen=True)
class Model:
    """A fitted model with coefficients on the original feature scale."""

    intercept: float
    coefficients: tuple[float, ...]
    link: Link = "identity"


def prediction(model: Model | None, features: Sequence[str]) -> Column:
    """Return the unclipped predicted mean, or null if ``model`` is None."""
    return (
        F.expr(prediction_sql(model, features)) if model else F.lit(None).cast("double")
    )


def prediction_sql(model: Model, features: Sequence[str]) -> str:
    """Build the SQL expression for ``prediction``, preserving full floating-point precision."""
    terms = [
        f"{weight!r}D * {quoted(name)}"
        for weight, name in zip(model.coefficients, features)
    ]
    return mean_sql(
        " + ".join([f"{model.intercept!r}D", *terms]), f"{link_power(model.link)!r}D"
    )


def linear_predictor(features: Sequence[str]) -> Column:
    """Compute ``intercept + dot(coefficients, features)`` for rows joined to their model."""
    terms = [f"coefficients[{i}] * {name}" for i, name in enumerate(features)]
    return F.expr(" + ".join(["intercept", *terms]))


def model_columns(model: Model | None) -> dict[str, Column]:
    """Return literal ``intercept`` and ``coefficients`` columns, null if ``model`` is None."""
    return {
        "intercept": F.lit(model and model.intercept).cast("double"),
        "coefficients": F.lit(model and list(model.coefficients)).cast("array<double>"),
    }


def named_coefficients(features: Sequence[str]) -> list[Column]:
    """Expand the ``coefficients`` array into one ``coef_<feature>`` column per feature."""
    return [
        F.expr(f"coefficients[{i}] AS coef_{name}") for i, name in enumerate(features)
    ]


def mean_absolute_error(label: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the mean absolute error (MAE)."""
    return F.avg(F.abs(label - predicted))


def root_mean_squared_error(label: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the root mean squared error (RMSE)."""
    return F.sqrt(F.avg(F.pow(label - predicted, 2)))


def r_squared(label: Column, predicted: Column) -> Column:
    """Return an aggregate expression for R-squared, which is null for a constant label."""
    unexplained_ratio = F.try_divide(
        F.avg(F.pow(label - predicted, 2)), F.var_pop(label)
    )
    return F.when(F.min(label) < F.max(label), 1 - unexplained_ratio)


def poisson_deviance(label: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the total Poisson deviance."""
    log_term = F.when(
        label > 0, label * F.log(F.try_divide(label, predicted))
    ).otherwise(0.0)
    return 2 * F.sum(log_term - (label - predicted))


def error_metrics(predicted: Column) -> list[Column]:
    """Return the aggregates ``n_test``, ``mae``, ``rmse`` and ``r2`` against ``label``."""
    label = F.col("label")
    return [
        F.count(label).alias("n_test"),
        mean_absolute_error(label, predicted).alias("mae"),
        root_mean_squared_error(label, predicted).alias("rmse"),
        r_squared(label, predicted).alias("r2"),
    ]
