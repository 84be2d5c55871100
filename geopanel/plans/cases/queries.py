"""Queries on each country's deaths and recoveries."""

from pyspark.sql import DataFrame, SparkSession

from geopanel.plans.cases import outcomes
from geopanel.plans.defaults import MIN_CASES_FOR_RATES, TOP_K
from geopanel.plans.panel import load, merge
from geopanel.sources.tables import Inputs, RawTables


def first_death_order(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank countries by the date of their first recorded death."""
    deaths = RawTables(spark, inputs).series(["deaths"])
    return outcomes.country_onsets(merge.panel_counts(deaths, ["deaths"]))


def daily_rates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute death and recovery rates per country and day."""
    return outcomes.country_rates(load.counts(RawTables(spark, inputs)))


def global_daily_rates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute daily global totals with death and recovery rates."""
    return outcomes.world_rates(
        merge.build_world_counts(RawTables(spark, inputs).case_series())
    )


def death_rate_ranking(
    spark: SparkSession,
    inputs: Inputs,
    min_cases: int = MIN_CASES_FOR_RATES,
    k: int = TOP_K,
) -> DataFrame:
    """Return the top ``k`` countries by latest death rate, among those above ``min_cases``."""
    latest = merge.latest_counts(RawTables(spark, inputs).case_series())
    return outcomes.rate_ranking(latest, "death_rate", min_cases, k)


def recovery_rate_ranking(
    spark: SparkSession,
    inputs: Inputs,
    min_cases: int = MIN_CASES_FOR_RATES,
    k: int = TOP_K,
) -> DataFrame:
    """Return the top ``k`` countries by latest recovery rate, among those above ``min_cases``."""
    latest = merge.latest_counts(RawTables(spark, inputs).case_series())
    return outcomes.rate_ranking(latest, "recovery_rate", min_cases, k)
