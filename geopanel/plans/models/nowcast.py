"""Nowcast new cases for days that have mobility data but no published case counts yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.operators.regression.scoring import linear_predictor
from geopanel.operators.timeseries import with_rolling_features
from geopanel.plans.mobility.index import daily_index
from geopanel.plans.models.counts import MIN_INFORMATIVE_DAYS, fit_entity_models
from geopanel.plans.models.samples import FEATURES, build_labelled_samples


def find_unreported_days(features: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the days with ``mobility`` after each country's last row, with ``days_ahead``."""
    last_dates = features.groupBy("country", "cc").agg(
        F.max("report_date").alias("last_day")
    )
    mobility_index = daily_index(totals.filter("total IS NOT NULL"), "cc")
    return (
        last_dates.join(mobility_index, "cc")
        .withColumn("days_ahead", F.datediff("report_date", "last_day"))
        .filter("days_ahead > 0")
        .select("country", "report_date", "days_ahead", "mobility")
    )


def predict_unreported_days(
    features: DataFrame, totals: DataFrame, min_days: int = MIN_INFORMATIVE_DAYS
) -> DataFrame:
    """Predict new cases on unreported days with a Poisson model per country.

    Countries with fewer than ``min_days`` informative days are excluded. Rolling means span both
    reported and unreported days. ``predicted_change`` is null where the model has no unique
    finite solution.
    """
    reported = features.selectExpr(
        "country", "report_date", "0 AS days_ahead", "mobility"
    )
    timeline = reported.unionByName(find_unreported_days(features, totals))
    unreported = with_rolling_features(timeline, "country", [], ["mobility"]).filter(
        "days_ahead > 0"
    )
    models = fit_entity_models(
        build_labelled_samples(features, "country"), "country", min_days
    )
    predicted = F.exp(linear_predictor(FEATURES)).alias("predicted_change")
    return unreported.join(models, "country").select(*unreported.columns, predicted)
