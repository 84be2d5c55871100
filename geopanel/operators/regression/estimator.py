"""A ``pyspark.ml`` estimator that tunes regression models with a cross-validated grid search."""

import math
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark import ml
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasSeed,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.operators.regression.families import link_name
from geopanel.operators.regression.glm import GlmSettings, cross_validate_glms
from geopanel.operators.regression.newton import MAX_ITERATIONS
from geopanel.operators.regression.ridge import cross_validate_ridge
from geopanel.operators.regression.scoring import Model
from geopanel.operators.regression.split import assign_fold
from geopanel.operators.regression.stage import FittedRegression
from geopanel.operators.schema import (
    SchemaError,
    quoted,
    require_columns,
    require_numbers,
)
from geopanel.storage import checkpoint

_NAMES = TypeConverters.toListString
_NUMBERS = TypeConverters.toListFloat


class TuningError(ValueError):
    """Raised when no candidate can be scored, e.g. because a fold has no valid rows."""


class Trial(NamedTuple):
    """A candidate's hyperparameters and mean RMSE across folds (None if a fit failed)."""

    family: str
    variance_power: float
    link: str
    reg_param: float
    cv_rmse: float | None


class TunedRegression(
    ml.Estimator,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasMaxIter,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Combines feature assembly, grid search and cross-validation in one pipeline stage.

    Fits a ridge model for each penalty, and a Tweedie model for each combination of variance power,
    link power and penalty. All folds and final fits share the same passes over the data. The result
    is a ``FittedRegression`` for the candidate with the lowest RMSE (the first, if tied). Its
    ``tuning`` param holds the best hyperparameters, ``n_train`` and all ``trials``.

    Rows with the same ``keyCols`` are assigned to the same fold, so keying by entity prevents data
    leakage between its overlapping windows. Without keys, duplicate rows share a fold. Rows with a
    null or non-finite label or feature are dropped. Arbitrary column names are supported. Tweedie
    models reject negative labels, so set ``variancePowers`` to an empty list for such data. Raises
    ``TuningError`` if no candidate can be scored.
    """

    keyCols = Param(
        Params._dummy(), "keyCols", "the columns that decide a row's fold", _NAMES
    )
    regParams = Param(Params._dummy(), "regParams", "the L2 penalties to try", _NUMBERS)
    variancePowers = Param(
        Params._dummy(), "variancePowers", "the families to try", _NUMBERS
    )
    linkPowers = Param(
        Params._dummy(), "linkPowers", "the links to try; 0 is the log", _NUMBERS
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._setDefault(keyCols=[], seed=0, maxIter=MAX_ITERATIONS)
        self._setDefault(regParams=[0.1], variancePowers=[1.0], linkPowers=[0.0])
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> FittedRegression:
        label = self.getLabelCol()
        features = self.getInputCols()
        aliases = [f"x{i}" for i in range(len(features))]
        train_df = checkpoint(self._design(dataset, aliases))
        models = self._ridge_trials(train_df, aliases) | self._tweedie_trials(
            train_df, aliases
        )
        scored_trials = [trial for trial in models if trial.cv_rmse is not None]
        if not scored_trials:
            raise TuningError(
                f"No model of {label} can be scored; every fold needs usable rows"
            )
        best = min(scored_trials, key=lambda trial: trial.cv_rmse)
        trials = [trial._asdict() for trial in models]
        metadata = {
            "max_iter": self.getMaxIter(),
            "n_train": train_df.count(),
            "trials": trials,
        }
        fitted = FittedRegression.of(
            models[best], label, features, best._asdict() | metadata
        )
        return fitted.copy({fitted.predictionCol: self.getPredictionCol()})

    def _design(self, dataset: DataFrame, aliases: Sequence[str]) -> DataFrame:
        """Return valid rows with ``fold``, ``label`` and the features renamed to ``aliases``."""
        label = self.getLabelCol()
        features = self.getInputCols()
        if not features or len({label, *features}) <= len(features):
            raise SchemaError(
                "A model needs a feature besides its label, and no column twice"
            )
        keys = self.getOrDefault("keyCols") or [label, *features]
        require_numbers(dataset, [label, *features], "The table to learn from")
        require_columns(dataset, keys, "The table to learn from")

        names = ["label", *aliases]
        columns = (F.col(quoted(name)).cast("double") for name in (label, *features))
        fold = assign_fold(list(map(quoted, keys)), self.getSeed())
        # Spark orders NaN above all other numbers, so this comparison also filters out NaN.
        is_finite = " AND ".join(f"abs({name}) < double('inf')" for name in names)
        return dataset.select(fold, *columns).toDF("fold", *names).filter(is_finite)

    def _ridge_trials(
        self, df: DataFrame, features: Sequence[str]
    ) -> dict[Trial, Model | None]:
        reg_params = list(dict.fromkeys(self.getOrDefault("regParams")))
        cv_results = cross_validate_ridge(df, features, reg_params).collect()
        models = {}
        for row in sorted(cv_results, key=lambda row: reg_params.index(row.reg_param)):
            is_valid = None not in (row.intercept, row.cv_rmse) and math.isfinite(
                row.cv_rmse
            )
            rmse = row.cv_rmse if is_valid else None
            trial = Trial("linear", 0.0, "identity", row.reg_param, rmse)
            models[trial] = (
                Model(row.intercept, tuple(row.coefficients)) if is_valid else None
            )
        return models

    def _tweedie_trials(
        self, df: DataFrame, features: Sequence[str]
    ) -> dict[Trial, Model | None]:
        grid = product(
            *map(self.getOrDefault, ("variancePowers", "linkPowers", "regParams"))
        )
        settings = [
            GlmSettings(
                link, reg_param, self.getMaxIter(), variance_power=variance_power
            )
            for variance_power, link, reg_param in grid
        ]
        cv_results = cross_validate_glms(df, features, settings) if settings else {}
        return {
            Trial(
                "tweedie", cfg.variance_power, link_name(cfg.link), cfg.reg_param, rmse
            ): model
            for cfg, (rmse, model) in cv_results.items()
        }
