"""Select the model of new cases that generalises best to unseen countries."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from geopanel.operators.regression.estimator import TunedRegression, TuningError
from geopanel.plans.defaults import REG_PARAMS, SEED, VARIANCE_POWERS
from geopanel.plans.models import export
from geopanel.plans.models.samples import FEATURES


def build_transfer_pipeline(
    variance_powers: Sequence[float] = VARIANCE_POWERS, seed: int = SEED
) -> Pipeline:
    """Build a pipeline that predicts ``label`` from log ``population`` and mobility.

    Cross-validation folds are grouped by ``country``. Countries with zero population have a null
    ``log_population``, so they are excluded from training and get no prediction.
    """
    log_transformer = SQLTransformer(
        statement="SELECT *, ln(population) AS log_population FROM __THIS__"
    )
    estimator = TunedRegression(
        inputCols=["log_population", *FEATURES],
        keyCols=["country"],
        regParams=REG_PARAMS,
        variancePowers=variance_powers,
        seed=seed,
    )
    return Pipeline(stages=[log_transformer, estimator])


def fit_and_save(pipeline: Pipeline, samples: DataFrame, folder: str) -> DataFrame:
    """Fit the pipeline, save it as ``transfer`` in a new version and return the saved trials.

    If there are too few countries to fill every fold, nothing is saved and the result is empty.
    """
    spark = samples.sparkSession
    try:
        fitted_model = pipeline.fit(samples)
    except TuningError:
        return export.describe_trials(spark, None)
    export.save_version(spark, {"transfer": fitted_model}, folder)
    loaded_model = PipelineModel.load(
        export.get_latest_model_paths(spark, folder)["transfer"]
    )
    return export.describe_trials(spark, loaded_model.stages[-1])
