"""Save the best models from a grid search as numbered versions and load them for later scoring."""

import re
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel import storage
from geopanel.operators.regression.scoring import error_metrics
from geopanel.operators.regression.stage import FittedRegression
from geopanel.operators.reshape import union_all
from geopanel.plans.models import search
from geopanel.plans.models.samples import FEATURES
from geopanel.sources import schemas
from geopanel.sources.inline import create_inline_table

BEST_MODEL_NAMES = ("linear", "glm")

_VERSION_PATTERN = re.compile("version-([0-9]+)")
_TUNING_FIELDS = {
    "family": schemas.TEXT,
    "link": schemas.TEXT,
    "max_iter": schemas.INT,
    "reg_param": schemas.DOUBLE,
    "cv_rmse": schemas.DOUBLE,
}
_MODEL_SUMMARY_SCHEMA = schemas.record(
    model=schemas.TEXT, label=schemas.TEXT, features=schemas.TEXT, **_TUNING_FIELDS
)
_TRIAL_SCHEMA = schemas.record(
    family=schemas.TEXT,
    variance_power=schemas.DOUBLE,
    link=schemas.TEXT,
    reg_param=schemas.DOUBLE,
    cv_rmse=schemas.DOUBLE,
    n_train=schemas.LONG,
    is_best=schemas.BOOLEAN,
)


def tune_best_models(
    train: DataFrame, label: str, features: Sequence[str]
) -> dict[str, FittedRegression]:
    """Return the best ``linear`` and ``glm`` models, or neither if a training fold is empty."""
    grid = search.ParamGrid(features=features)
    linear = search.fit_linear_candidates(train, grid)
    best_candidates = map(
        search.winner, (linear, search.fit_glm_candidates(train, linear, grid))
    )
    return {
        name: _to_pipeline_stage(best, label, features)
        for name, best in zip(BEST_MODEL_NAMES, best_candidates)
        if best
    }


def save_version(
    spark: SparkSession, models: Mapping[str, Transformer], folder: str
) -> None:
    """Save ``models`` by name as a new version under ``folder``.

    Earlier versions are retained, since other applications may be using them. The completion
    marker is written only after all models are saved, so an interrupted run is safe to retry.
    """
    version_path = storage.child_path(
        folder, f"version-{max(_list_versions(spark, folder), default=0) + 1}"
    )
    for name, model in models.items():
        model.save(storage.child_path(version_path, name))
    storage.write_marker(spark, version_path)


def get_latest_model_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return model paths by name for the latest complete version under ``folder``."""
    for _, version_path in sorted(_list_versions(spark, folder).items(), reverse=True):
        if storage.is_complete(spark, version_path):
            names = sorted(
                set(storage.list_names(spark, version_path))
                - {storage.COMPLETION_MARKER}
            )
            return {name: storage.child_path(version_path, name) for name in names}
    raise FileNotFoundError(f"{folder} holds no complete version of the models")


def load_best_models(spark: SparkSession, folder: str) -> dict[str, FittedRegression]:
    """Load the latest version of the ``tune_best_models`` results saved under ``folder``."""
    paths = get_latest_model_paths(spark, folder)
    return {name: FittedRegression.load(path) for name, path in paths.items()}


def describe_best_models(
    spark: SparkSession, best_models: Mapping[str, FittedRegression]
) -> DataFrame:
    """Return one row per ``model`` with its label, features and selected hyperparameters."""
    rows = [
        {
            "model": name,
            "label": model.getLabelCol(),
            "features": " ".join(model.getInputCols()),
        }
        | model.getOrDefault("tuning")
        for name, model in best_models.items()
    ]
    return create_inline_table(spark, rows, _MODEL_SUMMARY_SCHEMA)


def describe_trials(
    spark: SparkSession, best_model: FittedRegression | None
) -> DataFrame:
    """Return one row per ``TunedRegression`` trial, or no rows if ``best_model`` is None."""
    tuning = best_model.getOrDefault("tuning") if best_model else {}
    rows = [
        {
            **trial,
            "n_train": tuning["n_train"],
            "is_best": trial.items() <= tuning.items(),
        }
        for trial in tuning.get("trials", [])
    ]
    return create_inline_table(spark, rows, _TRIAL_SCHEMA)


def with_predictions(
    df: DataFrame, best_models: Mapping[str, FittedRegression]
) -> DataFrame:
    """Add ``linear_prediction``, ``glm_family``, ``glm_link`` and ``glm_prediction``.

    A model's columns are null if it is missing from ``best_models``. This requires no fitting or
    shuffle, and predictions are not clipped.
    """
    tuning = best_models["glm"].getOrDefault("tuning") if "glm" in best_models else {}
    null_prediction = F.lit(None).cast("double")
    glm_cols = {
        f"glm_{key}": F.lit(tuning.get(key)).cast("string")
        for key in ("family", "link")
    }
    df = df.withColumns(
        {
            "linear_prediction": null_prediction,
            **glm_cols,
            "glm_prediction": null_prediction,
        }
    )
    for name, model in best_models.items():
        df = model.transform(df, {model.predictionCol: f"{name}_prediction"})
    return df


def save_tuned_models(train: DataFrame, folder: str) -> dict[str, str]:
    """Save the best linear and Poisson models as portable Spark pipelines; return their paths."""
    search_results = search.fit_linear_candidates(train), search.fit_poisson_candidates(
        train
    )
    pipelines = {
        best.family: PipelineModel(
            [_to_pipeline_stage(best, "label", FEATURES).as_sql_stage()]
        )
        for best in filter(None, map(search.winner, search_results))
    }
    if not pipelines:
        raise ValueError("No model can be tuned, since a training fold is empty")
    save_version(train.sparkSession, pipelines, folder)
    return get_latest_model_paths(train.sparkSession, folder)


def score_saved_models(samples: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Load each saved ``model`` and compute its error metrics on ``samples``."""
    return union_all(
        [
            PipelineModel.load(path)
            .transform(samples)
            .select(F.lit(name).alias("model"), *error_metrics(F.col("prediction")))
            for name, path in paths.items()
        ]
    )


def _to_pipeline_stage(
    best: search.Candidate, label: str, features: Sequence[str]
) -> FittedRegression:
    tuning = {name: getattr(best, name) for name in _TUNING_FIELDS}
    return FittedRegression.of(best.model, label, features, tuning)


def _list_versions(spark: SparkSession, folder: str) -> dict[int, str]:
    matches = filter(
        None, map(_VERSION_PATTERN.fullmatch, storage.list_names(spark, folder))
    )
    return {int(match[1]): storage.child_path(folder, match[0]) for match in matches}
