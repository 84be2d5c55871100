"""Standard errors for the coefficients of an unpenalised generalised linear model.

Classical standard errors assume independent rows. Daily observations within a country are
correlated, especially with rolling features. Cluster-robust errors (Liang and Zeger 1986) assume
independence only between clusters: they sum the scores per cluster and use those sums' covariance.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from geopanel.operators.regression.families import link_power, with_loss_terms
from geopanel.operators.regression.newton import inverse_scales
from geopanel.operators.regression.scoring import Model, linear_predictor, model_columns
from geopanel.operators.stats.moments import compute_moments


@dataclass(frozen=True)
class Uncertainty:
    """Standard errors for the intercept, followed by those for each coefficient.

    ``dispersion`` is the label's variance divided by ``mean ** variance_power``. The dispersion and
    all standard errors are None unless there are more rows than parameters. ``clustered_errors``
    also require at least two clusters. Standard errors for constant features are None.
    """

    n_clusters: int
    dispersion: float | None
    errors: tuple[float | None, ...]
    clustered_errors: tuple[float | None, ...]


def estimate_uncertainty(
    model: Model,
    df: DataFrame,
    features: Sequence[str],
    cluster: str,
    variance_power: float = 1,
) -> Uncertainty:
    """Estimate a model's standard errors in two passes over its training data ``df``.

    Rows are partially aggregated by ``cluster`` before the shuffle, so clusters can be any size.
    Rows with a null cluster key are treated as one cluster.
    """
    moments = df.agg(compute_moments([*features, "label"])).first()[0]
    means = np.array(moments.mean[:-1])
    y_scale = moments.mean[-1]
    mins = np.array(moments.low)
    maxs = np.array(moments.high)
    scales = inverse_scales(mins, maxs, np.diag(moments.cov))[:-1]
    scaling = zip(features, means.tolist(), scales.tolist())
    inputs = [
        "1D",
        *(f"({name} - {mean!r}D) * {scale!r}D" for name, mean, scale in scaling),
    ]
    loss_df = _loss_terms(model, df, features, cluster, variance_power, y_scale)
    sums = _aggregate_by_cluster(loss_df, inputs)

    is_free = np.r_[True, scales > 0]
    shape = len(inputs), len(inputs)
    inv_information = np.linalg.inv(
        np.reshape(sums.information, shape) + np.diag(~is_free)
    )
    # Maps the standardised parameters back to the model's original scale.
    jacobian = np.diag(np.r_[1, scales])
    jacobian[0, 1:] = -means * scales
    jacobian *= y_scale ** link_power(model.link)

    def compute_std_errors(covariance: np.ndarray) -> tuple[float | None, ...]:
        variances = np.maximum(np.diag(jacobian @ covariance @ jacobian.T), 0)
        return tuple(
            math.sqrt(var) if free else None for var, free in zip(variances, is_free)
        )

    undefined = (None,) * len(inputs)
    n_clusters = sums.n_clusters
    residual_dof = moments.n - int(is_free.sum())
    if residual_dof <= 0:
        return Uncertainty(n_clusters, None, undefined, undefined)
    dispersion = sums.pearson / residual_dof
    sandwich = inv_information @ np.reshape(sums.pulls, shape) @ inv_information
    return Uncertainty(
        n_clusters,
        dispersion * y_scale ** (2 - variance_power),
        compute_std_errors(dispersion * inv_information),
        (
            compute_std_errors(sandwich * n_clusters / (n_clusters - 1))
            if n_clusters > 1
            else undefined
        ),
    )


def _loss_terms(
    model: Model,
    df: DataFrame,
    features: Sequence[str],
    cluster: str,
    variance_power: float,
    y_scale: float,
) -> DataFrame:
    """Compute per-row loss terms with the label divided by ``y_scale``, as during fitting."""
    power = link_power(model.link)
    eta = linear_predictor(features)
    scaled_df = df.withColumns(model_columns(model)).select(
        *features,
        F.col(cluster).alias("cluster"),
        (F.col("label") / y_scale).alias("label"),
        (eta / y_scale**power if power else eta - math.log(y_scale)).alias("eta"),
        F.lit(float(variance_power)).alias("variance_power"),
        F.lit(power).alias("link_power"),
    )
    return with_loss_terms(scaled_df)


def _aggregate_by_cluster(loss_df: DataFrame, inputs: Sequence[str]) -> Row:
    """Return ``n_clusters``, Pearson's chi-squared statistic and two flattened matrices.

    ``information`` is the Fisher information, and ``pulls`` is the sum of outer products of the
    per-cluster score vectors.
    """
    indices = range(len(inputs))
    pairs = [(min(i, j), max(i, j)) for i in indices for j in indices]
    info_exprs = {
        (i, j): f"information * ({inputs[i]}) * ({inputs[j]})" for i, j in pairs
    }
    clusters_df = loss_df.groupBy("cluster").agg(
        F.expr("sum(try_divide(slope * slope, information)) AS pearson"),
        *(F.expr(f"sum(slope * {inputs[i]}) AS pull_{i}") for i in indices),
        *(
            F.expr(f"sum({expr}) AS information_{i}_{j}")
            for (i, j), expr in info_exprs.items()
        ),
    )
    return clusters_df.selectExpr(
        "count(*) AS n_clusters",
        "sum(pearson) AS pearson",
        f"array({', '.join(f'sum(information_{i}_{j})' for i, j in pairs)}) AS information",
        f"array({', '.join(f'sum(pull_{i} * pull_{j})' for i, j in pairs)}) AS pulls",
    ).first()
