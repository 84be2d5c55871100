"""Distributed Tweedie regression with any power link, fitting many configurations at once.

Each Newton iteration is one Spark aggregation that sums the loss and its derivatives for every
active model. A cross-validated grid search therefore takes about a dozen passes over the data,
compared with hundreds when fitting the models sequentially. Labels must be non-negative.
"""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from geopanel.operators.convergence import ConvergenceError
from geopanel.operators.regression.families import (
    Link,
    is_convex,
    link_power,
    mean_sql,
    with_loss_terms,
)
from geopanel.operators.regression.newton import (
    MAX_ITERATIONS,
    NewtonSearch,
    inverse_scales,
)
from geopanel.operators.regression.scoring import (
    Model,
    linear_predictor,
    root_mean_squared_error,
)
from geopanel.operators.regression.split import N_FOLDS
from geopanel.operators.stats.moments import compute_moments

# Below this many (model, row) evaluations, task startup overhead outweighs the computation.
_MIN_TERMS_PER_TASK = 200_000
_MODEL_ARRAY_TYPE = (
    "array<struct<model int, held_out int, variance_power double, link_power double, "
    "intercept double, coefficients array<double>>>"
)


@dataclass(frozen=True)
class GlmSettings:
    """Configuration for one fit. Rows whose ``fold`` equals ``held_out`` are excluded from it.

    ``reg_param`` is an L2 penalty on the unstandardised coefficients; with the log link it matches
    MLlib's ``GeneralizedLinearRegression``. If ``max_iter`` is set, fitting stops after at most
    that many iterations and returns the current estimate; otherwise the fit must converge.
    ``variance_power`` must be 0 or at least 1, and defaults to the Poisson family.
    """

    link: Link = "log"
    reg_param: float = 0.0
    max_iter: int | None = None
    held_out: int | None = None
    variance_power: float = 1.0

    def __post_init__(self) -> None:
        link_power(self.link)
        if not (self.variance_power == 0 or self.variance_power >= 1):
            raise ValueError(f"No family has the variance power {self.variance_power}")


def fit_glms(
    df: DataFrame, features: Sequence[str], settings: Iterable[GlmSettings]
) -> dict[GlmSettings, Model | None]:
    """Fit one model per configuration, with None for any that has no unique finite solution.

    Constant features get a coefficient of 0. For a non-convex loss, the result is the local minimum
    reached by starting from the mean label. Raises ``ConvergenceError`` if a fit without
    ``max_iter`` is still running after ``MAX_ITERATIONS``.
    """
    settings = list(settings)
    fold_expr = "fold" if "fold" in df.columns else "0 AS fold"
    design_df = df.selectExpr(*features, "label", fold_expr).persist()
    try:
        moments = design_df.agg(compute_moments([*features, "label"])).first()[0]
        if moments.n and moments.low[-1] < 0:
            raise ValueError("Poisson and Tweedie labels must not be negative")
        if (
            moments.n
            and moments.low[-1] == 0
            and any(cfg.variance_power >= 2 for cfg in settings)
        ):
            raise ValueError("From variance power 2 on, labels must be above 0")
        if not moments.n or moments.high[-1] == 0:
            return dict.fromkeys(settings)
        convex = all(is_convex(cfg.variance_power, cfg.link) for cfg in settings)
        return _run_newton_search(
            _ScaledProblem(design_df, features, moments, convex), settings
        )
    finally:
        design_df.unpersist()


def held_out_errors(
    df: DataFrame, features: Sequence[str], models: Mapping[GlmSettings, Model | None]
) -> dict[GlmSettings, float | None]:
    """Compute each model's RMSE on its ``held_out`` fold in a single pass.

    The RMSE is None if the model is missing, the fold is empty or the predictions overflow.
    """
    by_cfg = {
        cfg: (model, GlmSettings(held_out=cfg.held_out))
        for cfg, model in models.items()
    }
    trials = list({trial for trial in by_cfg.values() if trial[0]})
    rmse_df = (
        _cross_join_models(df, trials)
        .filter("fold = held_out")
        .withColumn("eta", linear_predictor(features))
        .groupBy("model")
        .agg(
            root_mean_squared_error(
                F.col("label"), F.expr(mean_sql("eta", "link_power"))
            )
        )
    )
    errors = {
        trials[index]: rmse for index, rmse in rmse_df.collect() if math.isfinite(rmse)
    }
    return {cfg: errors.get(trial) for cfg, trial in by_cfg.items()}


def cross_validate_glms(
    df: DataFrame, features: Sequence[str], settings: Sequence[GlmSettings]
) -> dict[GlmSettings, tuple[float | None, Model | None]]:
    """Return each configuration's mean RMSE across folds and its model fitted on all rows.

    All fits share the same passes. The RMSE is None if a fold is empty or any of its fits failed.
    """
    folds = {
        cfg: [replace(cfg, held_out=fold) for fold in range(N_FOLDS)]
        for cfg in settings
    }
    trials = [trial for cfg in settings for trial in folds[cfg]]
    models = fit_glms(df, features, [*settings, *trials])
    errors = held_out_errors(df, features, {trial: models[trial] for trial in trials})

    def compute_cv_rmse(cfg: GlmSettings) -> float | None:
        scores = [errors[trial] for trial in folds[cfg]]
        return fmean(scores) if models[cfg] and None not in scores else None

    return {cfg: (compute_cv_rmse(cfg), models[cfg]) for cfg in settings}


class _ScaledProblem:
    """The GLM objective for standardised features and a label scaled to a mean of 1."""

    def __init__(
        self, design_df: DataFrame, features: Sequence[str], moments: Row, convex: bool
    ):
        self.mean_label = moments.mean[-1]
        self.means = np.array(moments.mean[:-1])
        mins = np.array(moments.low)
        maxs = np.array(moments.high)
        self.scales = inverse_scales(mins, maxs, np.diag(moments.cov))[:-1]
        self._design, self._n_rows = design_df, moments.n

        # These expressions are the same in every iteration, so Spark compiles them once.
        scaling = zip(features, self.means.tolist(), self.scales.tolist())
        inputs = [
            "1D",
            *(f"({name} - {mean!r}D) * {scale!r}D" for name, mean, scale in scaling),
        ]
        self._inputs = {
            "eta": linear_predictor(features),
            "label": F.col("label") / self.mean_label,
            **{f"z{i}": F.expr(expr) for i, expr in enumerate(inputs)},
        }
        names = [f"z{i}" for i in range(len(inputs))]
        sums = [f"sum(slope * {z})" for z in names]
        for weight in ["curvature"] if convex else ["curvature", "information"]:
            sums += [
                f"sum({weight} * {min(a, b)} * {max(a, b)})"
                for a in names
                for b in names
            ]
        self._n_sums = 1 + len(sums)
        self._sums = F.expr(f"array(sum(label), sum(loss), {', '.join(sums)})")

    def model(self, params: np.ndarray, link: Link, y_scale: float = 1) -> Model:
        """Build a model on the raw features that predicts the scaled label times ``y_scale``."""
        coefficients = params[1:] * self.scales
        intercept = params[0] - coefficients @ self.means
        if power := link_power(link):
            intercept = intercept * y_scale**power
            coefficients = coefficients * y_scale**power
        else:
            intercept += math.log(y_scale)
        return Model(float(intercept), tuple(coefficients.tolist()), link)

    def evaluate(
        self, settings: Sequence[GlmSettings], params: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each model's loss, gradient and Hessian, normalised by the sum of its labels.

        Results are NaN for a model with no rows or only zero labels. If the observed Hessian is not
        positive definite, the expected Hessian is used instead, as in Fisher scoring.
        """
        trials = [
            (self.model(beta, cfg.link), cfg) for cfg, beta in zip(settings, params)
        ]
        n_partitions = math.ceil(self._n_rows * len(trials) / _MIN_TERMS_PER_TASK)
        inputs_df = (
            _cross_join_models(self._design.coalesce(n_partitions), trials)
            .filter("NOT fold <=> held_out")
            .withColumns(self._inputs)
            .select("model", "variance_power", "link_power", *self._inputs)
        )
        sums_df = with_loss_terms(inputs_df).groupBy("model").agg(self._sums)
        means = np.full((len(trials), self._n_sums), np.nan)
        for index, (label_sum, *sums) in sums_df.collect():
            if label_sum:
                means[index] = np.array(sums) / label_sum

        n_params = params.shape[1]
        hessians = means[:, 1 + n_params :].reshape(len(trials), -1, n_params, n_params)
        observed = hessians[:, 0]
        expected = hessians[:, -1]
        min_eigval = np.linalg.eigvalsh(np.where(np.isfinite(observed), observed, 0))[
            :, :1, None
        ]
        return (
            means[:, 0],
            means[:, 1 : 1 + n_params],
            np.where(min_eigval > 0, observed, expected),
        )


def _run_newton_search(
    problem: _ScaledProblem, settings: Sequence[GlmSettings]
) -> dict[GlmSettings, Model | None]:
    """Share a search among settings that differ only in ``max_iter``, snapshotting each limit."""
    configs = list(dict.fromkeys(replace(cfg, max_iter=None) for cfg in settings))
    # Initialise each search at the mean label. A penalty keeps constant features' weights at 0.
    start = np.zeros((len(configs), 1 + len(problem.scales)))
    start[:, 0] = [link_power(cfg.link) != 0 for cfg in configs]
    penalty = np.array(
        [
            [0, *(cfg.reg_param * problem.scales**2 + (problem.scales == 0))]
            for cfg in configs
        ]
    )
    search = NewtonSearch(start, penalty)

    models = {}
    # The first pass only evaluates the initial parameters, so it does not count as an iteration.
    iteration = -1
    while pending := [cfg for cfg in settings if cfg not in models]:
        search.advance(
            *problem.evaluate([configs[i] for i in search.running], search.trials())
        )
        iteration += 1
        for cfg in pending:
            i = configs.index(replace(cfg, max_iter=None))
            if search.failed[i]:
                models[cfg] = None
            elif search.converged[i] or iteration == cfg.max_iter:
                models[cfg] = problem.model(
                    search.estimates[i], cfg.link, problem.mean_label
                )
            elif cfg.max_iter is None and iteration >= MAX_ITERATIONS:
                raise ConvergenceError(
                    f"{cfg} did not settle within {MAX_ITERATIONS} iterations"
                )
    return models


def _cross_join_models(
    df: DataFrame, trials: Sequence[tuple[Model, GlmSettings]]
) -> DataFrame:
    """Cross join ``df`` with a small set of models and their settings, indexed by ``model``.

    The models enter the query plan as a single array literal, which the generated code references
    as data rather than inlining into its source.
    """
    records = [
        {
            "model": index,
            "held_out": cfg.held_out,
            "variance_power": cfg.variance_power,
            "link_power": link_power(model.link),
            "intercept": model.intercept,
            "coefficients": model.coefficients,
        }
        for index, (model, cfg) in enumerate(trials)
    ]
    return df.select(
        "*", F.inline(F.from_json(F.lit(json.dumps(records)), _MODEL_ARRAY_TYPE))
    )
