"""Build training and test samples with daily new cases as ``label`` and mobility as features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from geopanel.functions.numbers import per_capita
from geopanel.operators.regression.split import with_split
from geopanel.operators.schema import SchemaError
from geopanel.plans.defaults import SEED
from geopanel.plans.mobility.features import MOBILITY_FEATURES, drop_correction_days
from geopanel.plans.places.reports import with_place_attributes

FEATURES = MOBILITY_FEATURES
# Defaults for user-configurable models: predict new deaths from recent cases and mobility.
DEATHS_LABEL = "deaths_change"
DEATHS_FEATURES = ("confirmed_week", "confirmed_month", *FEATURES)


def build_labelled_samples(features: DataFrame, entity_col: str) -> DataFrame:
    """Label each entity-day with its new cases.

    Correction days are dropped because count models require non-negative labels.
    """
    return drop_correction_days(features).selectExpr(
        entity_col, "report_date", "double(confirmed_change) AS label", *FEATURES
    )


def country_samples(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Build labelled country samples, each assigned to the test set or a training ``fold``."""
    return with_split(
        build_labelled_samples(features, "country"), ["country", "report_date"], seed
    )


def require_measures(schema: StructType, label: str, features: Sequence[str]) -> None:
    """Raise ``SchemaError`` unless the label and features are numeric columns of ``schema``.

    ``features`` must also be non-empty and contain no duplicates.
    """
    numeric_cols = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    errors = [
        f"{name} is {'not numeric' if name in schema.names else 'missing'}"
        for name in (label, *features)
        if name not in numeric_cols
    ]
    if errors:
        raise SchemaError(
            f"{', '.join(errors)}; choose among {', '.join(numeric_cols)}"
        )
    if not features or len(set(features)) < len(features):
        raise SchemaError("A model needs at least one feature, and none twice")


def build_custom_samples(
    country_days: DataFrame, label: str, features: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Build samples like ``country_samples`` from custom columns, also dropping negative labels."""
    valid_days = drop_correction_days(country_days).filter(F.col(label) >= 0)
    samples = valid_days.selectExpr(
        "country", "report_date", f"double({label}) AS label", *features
    )
    return with_split(samples, ["country", "report_date"], seed)


def filter_training_rows(samples: DataFrame) -> DataFrame:
    """Return the training set."""
    return samples.filter("NOT is_test")


def held_out(samples: DataFrame) -> DataFrame:
    """Return the test set, which is excluded from both model selection and fitting."""
    return samples.filter("is_test")


def with_feature_arrays(samples: DataFrame) -> DataFrame:
    """Combine the ``country_samples`` features into one array column for use in other tools."""
    feature_array = F.array(*FEATURES).alias("features")
    return samples.select(
        "country", "report_date", "label", feature_array, "is_test", "fold"
    )


def incidence_samples(place_features: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build samples labelled with new cases per 1,000 people, for places with population > 0."""
    samples = with_place_attributes(
        build_labelled_samples(place_features, "uid"), lookup
    ).filter("population > 0")
    return samples.withColumn("label", per_capita(F.col("label"), F.col("population")))
