"""Tune and save models, then reuse them for batch scoring in later runs.

``python -m geopanel.jobs.stored_models`` provides ``train`` and ``score_days`` for the raw tables,
and ``train_table`` and ``score_table`` for any Parquet table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel import cli
from geopanel.operators.regression.estimator import TunedRegression
from geopanel.plans.defaults import LINK_POWERS, REG_PARAMS, SEED, VARIANCE_POWERS
from geopanel.plans.mobility.load import load_features_for_measures
from geopanel.plans.models import export, samples
from geopanel.sources import schemas
from geopanel.sources.tables import Inputs, RawTables
from geopanel.storage import checkpoint


def train(
    spark: SparkSession,
    inputs: Inputs,
    models: str,
    label: str = samples.DEATHS_LABEL,
    features: Sequence[str] = samples.DEATHS_FEATURES,
    last_day: date = date.max,
    seed: int = SEED,
) -> DataFrame:
    """Tune both regressions on all countries' data up to ``last_day`` and list the best models.

    The best models are saved as a new version under ``models``. Test rows and later dates are
    excluded from training.
    """
    samples.require_measures(schemas.FEATURES, label, features)
    daily_df = load_features_for_measures(
        RawTables(spark, inputs), ["confirmed", label, *features]
    )
    history_df = daily_df.filter(F.col("report_date") <= last_day)
    train_df = checkpoint(
        samples.filter_training_rows(
            samples.build_custom_samples(history_df, label, features, seed)
        )
    )
    best_models = export.tune_best_models(train_df, label, features)
    export.save_version(spark, best_models, models)
    return export.describe_best_models(spark, best_models)


def train_table(
    spark: SparkSession,
    path: str,
    models: str,
    label: str,
    features: Sequence[str],
    keys: Sequence[str] = (),
    variance_powers: Sequence[float] = VARIANCE_POWERS,
    link_powers: Sequence[float] = LINK_POWERS,
    reg_params: Sequence[float] = REG_PARAMS,
    seed: int = SEED,
) -> DataFrame:
    """Tune both regressions on a Parquet table, across GLM families and links, and list all trials.

    Rows with the same ``keys`` are assigned to the same fold. The best ridge model is saved as
    ``linear`` and the best overall model as ``glm``, in a new version under ``models``. Labels must
    be non-negative.
    """
    df = spark.read.parquet(path)
    params = dict(
        labelCol=label,
        inputCols=features,
        keyCols=keys,
        regParams=reg_params,
        seed=seed,
    )
    glm = TunedRegression(
        variancePowers=variance_powers, linkPowers=link_powers, **params
    )
    linear = TunedRegression(variancePowers=[], **params)
    best_models = {"glm": glm.fit(df), "linear": linear.fit(df)}
    export.save_version(spark, best_models, models)
    return export.describe_trials(spark, best_models["glm"])


def score_days(
    spark: SparkSession,
    inputs: Inputs,
    models: str,
    after: date,
    also: Sequence[str] = (),
) -> DataFrame:
    """Score all countries for dates later than ``after``, passing through the ``also`` measures.

    The models saved under ``models`` determine which features are built. Rolling windows still
    include rows from before the cutoff.
    """
    best_models = export.load_best_models(spark, models)
    features = [name for model in best_models.values() for name in model.getInputCols()]
    df = load_features_for_measures(RawTables(spark, inputs), [*features, *also])
    drop_cols = set(df.columns) - {"country", "report_date", *also}
    return export.with_predictions(
        df.filter(F.col("report_date") > after), best_models
    ).drop(*drop_cols)


def score_table(spark: SparkSession, path: str, models: str) -> DataFrame:
    """Score a Parquet table that has the feature columns used by the models under ``models``."""
    return export.with_predictions(
        spark.read.parquet(path), export.load_best_models(spark, models)
    )


COMMANDS = {
    func.__name__: func for func in (train, train_table, score_days, score_table)
}

if __name__ == "__main__":
    cli.main(queries=COMMANDS)
