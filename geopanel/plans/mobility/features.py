"""Per-country daily changes, weekly and monthly rolling features, and reports built on them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel.operators.ranking import top_k
from geopanel.operators.timeseries import with_rolling_features
from geopanel.plans.defaults import DECIMALS, MIN_CASES_FOR_MOBILITY, TOP_K
from geopanel.plans.mobility.index import daily_index
from geopanel.plans.panel.merge import join_by_country_code
from geopanel.sources.schemas import PANEL_COUNTERS

MOBILITY_FEATURES = ("mobility", "mobility_week", "mobility_month")


def build_country_features(panel: DataFrame, totals: DataFrame) -> DataFrame:
    """Build one feature row per panel row from its counters and the ``with_row_totals`` output.

    Mobility is joined on country code, regardless of the country name in the report. Missing
    mobility is filled with 0 (the baseline) before the rolling means are computed.
    """
    counters = [name for name in PANEL_COUNTERS if name in panel.columns]
    joined = join_by_country_code(
        panel, daily_index(totals.filter("total IS NOT NULL"), "cc")
    ).selectExpr(
        "cc", "country", "report_date", "coalesce(mobility, 0) AS mobility", *counters
    )
    return with_rolling_features(joined, "country", counters, levels=["mobility"])


def drop_correction_days(features: DataFrame) -> DataFrame:
    """Drop days where the confirmed total decreased. Later rolling windows still include them."""
    return features.filter("confirmed_change >= 0")


def filter_by_country(df: DataFrame, country: str) -> DataFrame:
    """Return the rows whose country name matches ``country`` exactly."""
    return df.filter(F.col("country") == country)


def daily_series(features: DataFrame, country: str) -> DataFrame:
    """Return one country's features, excluding correction days, numbered newest first."""
    newest_first = Window.partitionBy("country").orderBy(F.desc("report_date"))
    country_days = drop_correction_days(filter_by_country(features, country))
    return country_days.select(F.row_number().over(newest_first).alias("pos"), "*")


def least_mobile_countries(
    features: DataFrame, min_cases: int = MIN_CASES_FOR_MOBILITY, k: int = TOP_K
) -> DataFrame:
    """Return peak counts and mean mobility for the ``k`` least mobile countries.

    Only countries with more than ``min_cases`` confirmed cases are ranked.
    """
    summaries = features.groupBy("country").agg(
        *(F.max(name).alias(name) for name in PANEL_COUNTERS),
        F.avg("mobility").alias("mobility")
    )
    eligible = summaries.filter(F.col("confirmed") > min_cases)
    return top_k(eligible, [F.round("mobility", DECIMALS), "country"], k)
