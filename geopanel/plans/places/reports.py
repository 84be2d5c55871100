"""Analyses of the daily reports, which may contain several revisions per place and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.operators.ranking import latest_per_key, top_k_per_key
from geopanel.operators.skew import salted_join
from geopanel.operators.timeseries import (
    entity_date_window,
    with_changes,
    with_rolling_features,
)
from geopanel.plans.cases import outcomes
from geopanel.plans.defaults import MIN_CASES_FOR_RATES, TOP_K
from geopanel.plans.mobility.index import daily_index
from geopanel.sources.schemas import CASE_FEEDS

REPORT_KEY = ("uid", "report_date")
HAS_REPORT_KEY = "uid IS NOT NULL AND report_date IS NOT NULL"
_REVISION_ORDER = ("updated_at", "report_id")


def current_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate to the latest revision per place and day, keeping any null counts it has."""
    return latest_per_key(reports.filter(HAS_REPORT_KEY), REPORT_KEY, _REVISION_ORDER)


def with_place_attributes(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``country`` and ``population`` by ``uid``; null if unmatched."""
    places = lookup.selectExpr("uid", "country_region AS country", "population")
    return df.join(places, "uid", "left")


def get_latest_status(reports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the latest report for each place, with its rates and cases per 1,000 people."""
    order_cols = ["report_date", *_REVISION_ORDER]
    latest = latest_per_key(reports.filter(HAS_REPORT_KEY), ["uid"], order_cols)
    return with_place_attributes(latest, lookup).select(
        "uid",
        "country",
        "report_date",
        *CASE_FEEDS,
        "population",
        *map(outcomes.rate, outcomes.RATES),
        outcomes.infections_per_1000(),
    )


def get_top_places_by_death_rate(
    status: DataFrame, min_cases: int = MIN_CASES_FOR_RATES, k: int = TOP_K
) -> DataFrame:
    """Return each country's top ``k`` places by death rate, among those above ``min_cases``."""
    eligible = status.filter(F.isnotnull("country") & (F.col("confirmed") > min_cases))
    top_places = top_k_per_key(eligible, ["country"], [F.desc("death_rate"), "uid"], k)
    return top_places.select(
        "country", "pos", "uid", "confirmed", "deaths", "death_rate"
    )


def rank_places_by_first_death(current: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rank places by first death date. ``country_dsfd`` is days since the country's first death."""
    first_deaths = with_place_attributes(outcomes.first_deaths(current, "uid"), lookup)
    ranked = outcomes.rank_by_first_death(
        first_deaths.select("uid", "country", "first_death_date", "deaths"), "uid"
    )
    country_onsets = ranked.groupBy("country").agg(
        F.min("first_death_date").alias("national_onset")
    )
    return salted_join(
        ranked, country_onsets, ["country"], by=["uid"], how="left"
    ).select(
        *ranked.columns,
        F.datediff("first_death_date", "national_onset").alias("country_dsfd"),
    )


def with_daily_changes(current: DataFrame) -> DataFrame:
    """Add ``previous_date`` and the count changes since that report, regardless of any gap."""
    lagged = current.withColumn(
        "previous_date", F.lag("report_date").over(entity_date_window("uid"))
    )
    return with_changes(lagged, "uid", CASE_FEEDS)


def find_reporting_gaps(current: DataFrame) -> DataFrame:
    """Find gaps between a place's consecutive reports, with the change in cases across each."""
    return (
        with_daily_changes(current)
        .selectExpr(
            "uid",
            "date_add(previous_date, 1) AS gap_start",
            "date_sub(report_date, 1) AS gap_end",
            "datediff(report_date, previous_date) - 1 AS missing_days",
            "confirmed_change AS confirmed_jump",
        )
        .filter("missing_days > 0")
    )


def place_features(
    current: DataFrame, mobility_totals: DataFrame, counters: Sequence[str] = CASE_FEEDS
) -> DataFrame:
    """Compute rolling features per current report, using the place's own mobility (0 if absent)."""
    mobility = daily_index(mobility_totals.filter("total IS NOT NULL"), "uid")
    # Sort-merge join: both sides grow with the data and are already partitioned by place and day.
    joined = current.join(mobility.hint("merge"), list(REPORT_KEY), "left").selectExpr(
        *REPORT_KEY, "coalesce(mobility, 0) AS mobility", *counters
    )
    return with_rolling_features(joined, "uid", counters, levels=["mobility"])
