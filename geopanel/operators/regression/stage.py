"""A custom ``pyspark.ml`` regression model, since MLlib's cannot be built from coefficients."""

from collections.abc import Mapping, Sequence
from typing import Self

from pyspark import ml
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from geopanel.operators.regression.scoring import Model, prediction, prediction_sql
from geopanel.operators.schema import quoted, require_numbers


class FittedRegression(
    ml.Model,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Predicts from named feature columns, standalone or as a stage of a ``PipelineModel``.

    ``save`` and ``load`` preserve full precision, so a reloaded model gives identical predictions.
    The input needs only the feature columns, in any order and of any numeric type. Missing columns
    are reported in a ``SchemaError``. A null feature produces a null prediction.
    """

    intercept = Param(
        Params._dummy(), "intercept", "the linear predictor where all inputs are 0"
    )
    coefficients = Param(
        Params._dummy(), "coefficients", "one for each input, in its own unit"
    )
    link = Param(Params._dummy(), "link", "the name or the power of the link")
    tuning = Param(
        Params._dummy(), "tuning", "the settings and the score that chose the model"
    )

    @classmethod
    def of(
        cls,
        model: Model,
        label: str,
        features: Sequence[str],
        tuning: Mapping | None = None,
    ) -> Self:
        """Create a stage from ``model``, with optional JSON-serialisable ``tuning`` metadata."""
        if len(features) != len(model.coefficients):
            raise ValueError(
                f"{len(model.coefficients)} coefficients do not fit {list(features)}"
            )
        return cls()._set(
            labelCol=label,
            inputCols=list(features),
            intercept=model.intercept,
            coefficients=list(model.coefficients),
            link=model.link,
            tuning=dict(tuning or {}),
        )

    def as_model(self) -> Model:
        """Return the intercept, coefficients and link as a ``Model``."""
        intercept, weights, link = map(
            self.getOrDefault, ("intercept", "coefficients", "link")
        )
        return Model(intercept, tuple(weights), link)

    def as_sql_stage(self) -> SQLTransformer:
        """Return an equivalent ``SQLTransformer`` for applications without this library."""
        prediction_expr = prediction_sql(self.as_model(), self.getInputCols())
        select_expr = f"{prediction_expr} AS {quoted(self.getPredictionCol())}"
        return SQLTransformer(statement=f"SELECT *, {select_expr} FROM __THIS__")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self.getInputCols()
        require_numbers(
            dataset, features, f"The table to predict {self.getLabelCol()} for"
        )
        return dataset.withColumn(
            self.getPredictionCol(), prediction(self.as_model(), features)
        )
