"""Cross-validated grid search for linear models and GLMs, and evaluation of the best models."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product, zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.operators.regression.glm import GlmSettings, cross_validate_glms
from geopanel.operators.regression.ridge import cross_validate_ridge
from geopanel.operators.regression.scoring import (
    Model,
    error_metrics,
    mean_absolute_error,
    model_columns,
    prediction,
    r_squared,
)
from geopanel.plans.defaults import LINKS, MAX_ITERS, REG_PARAMS
from geopanel.plans.models.counts import fit_pooled_glm
from geopanel.plans.models.samples import FEATURES, held_out, filter_training_rows
from geopanel.sources import schemas
from geopanel.sources.inline import create_inline_table

_CANDIDATE_SCHEMA = schemas.record(
    family=schemas.TEXT,
    link=schemas.TEXT,
    max_iter=schemas.INT,
    reg_param=schemas.DOUBLE,
    cv_rmse=schemas.DOUBLE,
    is_best=schemas.BOOLEAN,
)


@dataclass(frozen=True)
class ParamGrid:
    """Hyperparameter values to search, each listed in tie-break order, and the feature columns."""

    links: Sequence[str] = LINKS
    max_iters: Sequence[int] = MAX_ITERS
    reg_params: Sequence[float] = REG_PARAMS
    features: Sequence[str] = FEATURES


DEFAULT_GRID = ParamGrid()


@dataclass(frozen=True)
class Candidate:
    """A hyperparameter combination, its mean RMSE across folds and its fit on all training rows.

    ``cv_rmse`` is None if a fold is empty or a fit failed.
    """

    family: str
    link: str
    max_iter: int
    reg_param: float
    cv_rmse: float | None
    model: Model | None


def fit_linear_candidates(
    train: DataFrame, grid: ParamGrid = DEFAULT_GRID
) -> list[Candidate]:
    """Fit the ridge candidates. They are solved exactly, so ``max_iter`` has no effect."""
    fits = cross_validate_ridge(train, grid.features, grid.reg_params).collect()
    fits_by_reg_param = {fit.reg_param: fit for fit in fits}
    candidates = []
    for reg_param, max_iter in product(grid.reg_params, grid.max_iters):
        fit = fits_by_reg_param[reg_param]
        model = (
            None
            if fit.intercept is None
            else Model(fit.intercept, tuple(fit.coefficients))
        )
        candidates.append(
            Candidate("linear", "identity", max_iter, reg_param, fit.cv_rmse, model)
        )
    return candidates


def fit_glm_candidates(
    train: DataFrame, linear: Sequence[Candidate], grid: ParamGrid = DEFAULT_GRID
) -> list[Candidate]:
    """Return the fitted Tweedie and Poisson candidates.

    The Tweedie candidates use variance power 0 and ignore their link, matching MLlib's default.
    They are therefore equivalent to the ``linear`` candidates, which are reused without refitting.
    """
    tweedie = [
        replace(candidate, family="tweedie", link=link)
        for candidate in linear
        for link in grid.links
    ]
    return tweedie + fit_poisson_candidates(train, grid)


def fit_poisson_candidates(
    train: DataFrame, grid: ParamGrid = DEFAULT_GRID
) -> list[Candidate]:
    """Fit the Poisson candidates. Per-fold and final fits share the same passes over the data."""
    param_sets = [
        GlmSettings(link, reg_param, max_iter)
        for reg_param, max_iter, link in product(
            grid.reg_params, grid.max_iters, grid.links
        )
    ]
    fits = cross_validate_glms(train, grid.features, param_sets)
    return [
        Candidate("poisson", p.link, p.max_iter, p.reg_param, *fits[p])
        for p in param_sets
    ]


def search_tweedie_powers(
    train: DataFrame,
    variance_powers: Sequence[float],
    link_powers: Sequence[float],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Cross-validate an unregularised Tweedie model for each pair of variance and link powers.

    ``is_best`` flags the lowest RMSE. Model columns are null if there is no unique finite solution.
    """
    param_sets = [
        GlmSettings(
            float(link), max_iter=max(MAX_ITERS), variance_power=float(variance)
        )
        for variance, link in product(variance_powers, link_powers)
    ]
    fits = cross_validate_glms(train, features, param_sets)
    rmse_by_params = {
        params: rmse for params, (rmse, _) in fits.items() if rmse is not None
    }
    best_params = min(rmse_by_params, key=rmse_by_params.get, default=None)
    col_names = ["variance_power", "link_power", "cv_rmse", "intercept"]
    col_names += [f"coef_{name}" for name in features]
    rows = []
    for params, (rmse, model) in fits.items():
        weights = (model.intercept, *model.coefficients) if model else ()
        fields = zip_longest(
            col_names, (params.variance_power, params.link, rmse, *weights)
        )
        rows.append(dict(fields, is_best=params == best_params))
    schema = schemas.record(
        **dict.fromkeys(col_names, schemas.DOUBLE), is_best=schemas.BOOLEAN
    )
    return create_inline_table(train.sparkSession, rows, schema)


def winner(candidates: Sequence[Candidate]) -> Candidate | None:
    """Return the first candidate with the lowest ``cv_rmse``, or None if none has a score."""
    scored = [candidate for candidate in candidates if candidate.cv_rmse is not None]
    return min(scored, key=lambda candidate: candidate.cv_rmse, default=None)


def candidate_table(spark: SparkSession, candidates: Sequence[Candidate]) -> DataFrame:
    """Return one row per candidate, flagging the best one with ``is_best``."""
    best = winner(candidates)
    rows = [
        {**vars(candidate), "is_best": candidate is best} for candidate in candidates
    ]
    return create_inline_table(spark, rows, _CANDIDATE_SCHEMA)


def compare_tuned_models(
    samples: DataFrame, grid: ParamGrid = DEFAULT_GRID, with_coefficients: bool = False
) -> DataFrame:
    """Return one row with the hyperparameters and test metrics of the best linear model and GLM.

    ``with_coefficients`` adds the linear model's intercept and coefficients. If the test set or
    any fold is empty, all columns except the row counts are null.
    """
    train = filter_training_rows(samples)
    linear = fit_linear_candidates(train, grid)
    best_linear = winner(linear)
    best_glm = winner(fit_glm_candidates(train, linear, grid))
    columns = _summary_columns(
        "linear", best_linear, ["reg_param", "cv_rmse"], grid.features
    )
    if with_coefficients:
        columns |= _coefficient_columns(
            best_linear and best_linear.model, grid.features
        )
    glm_fields = ["family", "link", "reg_param", "max_iter", "cv_rmse"]
    columns |= _summary_columns("glm", best_glm, glm_fields, grid.features)
    return samples.agg(
        F.expr("count_if(NOT is_test) AS n_train"),
        F.expr("count_if(is_test) AS n_test"),
        *(
            F.when(F.bool_or("is_test"), value).alias(name)
            for name, value in columns.items()
        ),
    )


def _summary_columns(
    prefix: str, best: Candidate | None, fields: Sequence[str], features: Sequence[str]
) -> dict[str, Column]:
    label = F.expr("if(is_test, label, NULL)")
    predicted = prediction(best and best.model, features)
    columns = {
        name: F.lit(best and getattr(best, name)).cast(_CANDIDATE_SCHEMA[name].dataType)
        for name in fields
    }
    columns |= {
        "mae": mean_absolute_error(label, predicted),
        "r2": r_squared(label, predicted),
    }
    return {f"{prefix}_{name}": value for name, value in columns.items()}


def _coefficient_columns(
    model: Model | None, features: Sequence[str]
) -> dict[str, Column]:
    columns = model_columns(model)
    coef_cols = {
        f"coef_{name}": columns["coefficients"][i] for i, name in enumerate(features)
    }
    return {"intercept": columns["intercept"], **coef_cols}


def held_out_predictions(
    samples: DataFrame, grid: ParamGrid = DEFAULT_GRID
) -> DataFrame:
    """Return the test rows with predictions from the tuned linear model and the Poisson model."""
    train = filter_training_rows(samples)
    best_linear = winner(fit_linear_candidates(train, grid))
    return held_out(samples).select(
        "country",
        "report_date",
        "label",
        prediction(best_linear and best_linear.model, FEATURES).alias(
            "linear_prediction"
        ),
        prediction(fit_pooled_glm(train), FEATURES).alias("poisson_prediction"),
    )


def scores_by_country(predictions: DataFrame) -> DataFrame:
    """Compute error metrics per country and ``model`` from ``held_out_predictions``."""
    prediction_cols = [
        F.expr(f"{name}_prediction AS {name}") for name in ("linear", "poisson")
    ]
    unpivoted = predictions.unpivot(
        ["country", "label"], prediction_cols, "model", "predicted"
    )
    return unpivoted.groupBy("country", "model").agg(*error_metrics(F.col("predicted")))
