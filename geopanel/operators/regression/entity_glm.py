"""Per-entity Poisson regression for large numbers of entities."""

import sys
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.operators.regression.newton import (
    MAX_ITERATIONS,
    NewtonSearch,
    inverse_scales,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_poisson_per_entity(
    df: DataFrame, entity_col: str, features: Sequence[str]
) -> DataFrame:
    """Fit an unpenalised Poisson GLM with a log link for each entity.

    Returns ``n``, ``intercept`` and ``coefficients`` per entity. The last two are null if there is
    no unique finite solution, and constant features get a coefficient of 0. If a fit is still
    running at the iteration limit, the job fails with an error that names the entity.

    Each entity's rows are collected into one array, so groups must be small (e.g. one row per day).
    Each task then fits a whole batch of entities at once, with no further shuffle.
    """
    n_cols = len(features) + 1

    @F.arrow_udf("array<double>")
    def fit(samples: pa.Array) -> pa.Array:
        return _fit_batch(samples, n_cols)

    values = F.array(*features, "label").cast("array<double>")
    samples_df = df.groupBy(entity_col).agg(
        F.count("*").alias("n"), F.flatten(F.collect_list(values)).alias("sample")
    )
    error_message_expr = (
        f"concat('The model of {entity_col} ', {entity_col}, ' did not settle')"
    )
    validated_fit = F.expr(
        f"if(size(fitted) = 0, raise_error({error_message_expr}), fitted)"
    )
    fitted_df = samples_df.withColumn("fitted", fit("sample")).withColumn(
        "fitted", validated_fit
    )
    return fitted_df.selectExpr(
        entity_col,
        "n",
        "fitted[0] AS intercept",
        f"slice(fitted, 2, {n_cols - 1}) AS coefficients",
    )


def _fit_batch(samples: pa.Array, n_cols: int) -> pa.Array:
    """Fit one model per sample, where a sample is a flattened list of (features, label) rows.

    Each result holds the intercept followed by the coefficients. It is null if the fit failed, and
    empty if the fit was still running at the iteration limit.
    """
    sizes = samples.value_lengths().to_numpy() // n_cols
    data = samples.flatten().to_numpy().reshape(-1, n_cols)
    starts = np.cumsum(sizes) - sizes
    expand_to_rows = partial(np.repeat, repeats=sizes, axis=0)

    means = _segment_means(data, sizes)
    centred = data - expand_to_rows(means)
    mins = np.minimum.reduceat(data, starts)
    maxs = np.maximum.reduceat(data, starts)
    scales = inverse_scales(mins, maxs, _segment_means(centred**2, sizes))[:, :-1]
    inputs = np.column_stack(
        [np.ones(len(data)), centred[:, :-1] * expand_to_rows(scales)]
    )

    # Penalise constant features to keep their coefficients at 0.
    penalty = np.column_stack([np.zeros(len(sizes)), scales == 0])
    solver = NewtonSearch(np.zeros(penalty.shape), penalty)
    with np.errstate(all="ignore"):
        labels = data[:, -1] / expand_to_rows(means[:, -1])
        for _ in range(MAX_ITERATIONS):
            if not solver.running.size:
                break
            is_active = expand_to_rows(~(solver.converged | solver.failed))
            loss_terms = _evaluate_loss(
                inputs[is_active],
                labels[is_active],
                sizes[solver.running],
                solver.trials(),
            )
            solver.advance(*loss_terms)
        coefficients = solver.estimates[:, 1:] * scales
        intercept_offsets = np.log(means[:, -1]) - (coefficients * means[:, :-1]).sum(
            axis=1
        )
    fitted = np.column_stack([solver.estimates[:, 0] + intercept_offsets, coefficients])
    models = [
        model if converged else model[:0]
        for model, converged in zip(fitted, solver.converged)
    ]
    return pa.array(models, pa.list_(pa.float64()), mask=solver.failed)


def _evaluate_loss(
    inputs: np.ndarray, labels: np.ndarray, sizes: np.ndarray, parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean Poisson loss, gradient and Hessian of each sample at its own parameters."""
    eta = (inputs * np.repeat(parameters, sizes, axis=0)).sum(axis=1, keepdims=True)
    mean, counts = np.exp(eta), labels[:, None]
    loss = mean - counts * eta
    gradient = mean - counts
    curvature = mean
    hessian = [
        _segment_means(curvature * inputs * column[:, None], sizes)
        for column in inputs.T
    ]
    return (
        _segment_means(loss, sizes)[:, 0],
        _segment_means(gradient * inputs, sizes),
        np.stack(hessian, axis=1),
    )


def _segment_means(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the column means of consecutive row segments with the given ``sizes``."""
    return np.add.reduceat(values, np.cumsum(sizes) - sizes) / sizes[:, None]
