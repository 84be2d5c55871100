"""Unregularised Poisson and Tweedie models of new cases, with a log link by default.

Model columns are null when there is no unique finite solution, e.g. when all labels are zero.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel.operators.regression.entity_glm import fit_poisson_per_entity
from geopanel.operators.regression.families import Link
from geopanel.operators.regression.glm import GlmSettings, fit_glms
from geopanel.operators.regression.scoring import (
    Model,
    model_columns,
    named_coefficients,
    poisson_deviance,
    prediction,
)
from geopanel.operators.regression.uncertainty import estimate_uncertainty
from geopanel.plans.models.samples import FEATURES
from geopanel.sources import schemas
from geopanel.sources.inline import create_inline_table

# Between the Poisson and gamma families; suits non-negative data with many exact zeros.
TWEEDIE_POWER = 1.5
# Minimum number of days with both new cases and non-zero mobility to fit a per-entity model.
MIN_INFORMATIVE_DAYS = 30

_EFFECT_SCHEMA = schemas.record(
    term=schemas.TEXT,
    estimate=schemas.DOUBLE,
    std_error=schemas.DOUBLE,
    clustered_error=schemas.DOUBLE,
    dispersion=schemas.DOUBLE,
    n_clusters=schemas.LONG,
)


def fit_pooled_glm(
    samples: DataFrame, variance_power: float = 1, link: Link = "log"
) -> Model | None:
    """Fit a single GLM on all ``samples``. The default ``variance_power`` gives a Poisson model."""
    settings = GlmSettings(link, variance_power=variance_power)
    return fit_glms(samples, FEATURES, [settings])[settings]


def poisson_summary(samples: DataFrame) -> DataFrame:
    """Fit a Poisson model and return one row with ``n_train``, coefficients and ``deviance``."""
    model = fit_pooled_glm(samples)
    deviance = poisson_deviance(F.col("label"), prediction(model, FEATURES))
    summary = samples.agg(F.count("*").alias("n_train"), deviance.alias("deviance"))
    return summary.withColumns(model_columns(model)).select(
        "n_train", "intercept", *named_coefficients(FEATURES), "deviance"
    )


def tweedie_summary(
    samples: DataFrame, variance_power: float = TWEEDIE_POWER, link: Link = "log"
) -> DataFrame:
    """Fit a Tweedie model and return one row with the row count ``n`` and the coefficients."""
    model = fit_pooled_glm(samples, variance_power, link)
    summary = samples.agg(F.count("*").alias("n")).withColumns(model_columns(model))
    return summary.select("n", "intercept", *named_coefficients(FEATURES))


def estimate_standard_errors(
    samples: DataFrame,
    entity_col: str,
    variance_power: float = TWEEDIE_POWER,
    link: Link = "log",
) -> DataFrame:
    """Return each ``term`` of the pooled model with its model-based and clustered standard errors.

    Clusters are defined by ``entity_col``. The result is empty if no model can be fitted.
    """
    model = fit_pooled_glm(samples, variance_power, link)
    rows = []
    if model:
        uncertainty = estimate_uncertainty(
            model, samples, FEATURES, entity_col, variance_power
        )
        estimates = model.intercept, *model.coefficients
        terms = zip(
            ("intercept", *FEATURES),
            estimates,
            uncertainty.errors,
            uncertainty.clustered_errors,
        )
        model_stats = uncertainty.dispersion, uncertainty.n_clusters
        rows = [
            dict(zip(_EFFECT_SCHEMA.names, (*term, *model_stats))) for term in terms
        ]
    return create_inline_table(samples.sparkSession, rows, _EFFECT_SCHEMA)


def fit_entity_models(
    samples: DataFrame, entity_col: str, min_days: int = MIN_INFORMATIVE_DAYS
) -> DataFrame:
    """Fit a Poisson model per entity with at least ``min_days`` informative days.

    Each model is fitted on all of the entity's days, not just the informative ones.
    """
    informative_days = F.expr("count_if(label > 0 AND mobility <> 0)").over(
        Window.partitionBy(entity_col)
    )
    eligible = samples.withColumn("evidence", informative_days).filter(
        F.col("evidence") >= min_days
    )
    return fit_poisson_per_entity(eligible, entity_col, FEATURES)


def fit_place_models(
    place_days: DataFrame, min_days: int = MIN_INFORMATIVE_DAYS
) -> DataFrame:
    """Run ``fit_entity_models`` on places and return one column per coefficient."""
    models = fit_entity_models(place_days, "uid", min_days)
    return models.select("uid", "n", "intercept", *named_coefficients(FEATURES))
