"""First deaths and outcome rates from cumulative counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.functions.numbers import per_capita, safe_ratio
from geopanel.operators.ranking import number_rows, top_k
from geopanel.plans.defaults import MIN_CASES_FOR_RATES, TOP_K

# Numerator column for each rate. The denominator is always confirmed cases.
RATES = {"death_rate": "deaths", "recovery_rate": "recovered"}
_COUNT_COLUMNS = ("confirmed", "recovered", "deaths")


def rate(name: str) -> Column:
    """Compute the named rate from ``RATES``. It is 0 with no cases and is not capped at 1."""
    return safe_ratio(F.col(RATES[name]), F.col("confirmed")).alias(name)


def infections_per_1000() -> Column:
    """Compute ``confirmed`` cases per 1,000 ``population``."""
    return per_capita(F.col("confirmed"), F.col("population")).alias(
        "infections_per_1000"
    )


def first_deaths(daily_counts: DataFrame, entity_col: str) -> DataFrame:
    """Return each entity's ``first_death_date`` and its ``deaths`` on that date."""
    return (
        daily_counts.filter("deaths > 0")
        .groupBy(entity_col)
        .agg(
            F.min("report_date").alias("first_death_date"),
            F.min_by("deaths", "report_date").alias("deaths"),
        )
    )


def rank_by_first_death(
    onsets: DataFrame, entity_col: str, position_type: str = "bigint"
) -> DataFrame:
    """Rank ``first_deaths`` rows by date and add ``dsfd``, days since the first death overall."""
    ranked = number_rows(onsets, ["first_death_date", entity_col], position_type)
    min_date = ranked.agg(F.min("first_death_date")).scalar()
    return ranked.withColumn("dsfd", F.datediff("first_death_date", min_date))


def country_onsets(panel: DataFrame) -> DataFrame:
    """Rank countries by the date of their first recorded death."""
    return rank_by_first_death(first_deaths(panel, "country"), "country", "int")


def country_rates(panel: DataFrame) -> DataFrame:
    """Compute recovery and death rates per country and day."""
    return panel.select(
        "country",
        "report_date",
        *_COUNT_COLUMNS,
        rate("recovery_rate"),
        rate("death_rate")
    )


def world_rates(panel: DataFrame) -> DataFrame:
    """Compute daily global totals. Rates are ratios of these totals, not means of country rates."""
    totals = panel.groupBy("report_date").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return totals.select("*", *map(rate, RATES))


def rate_ranking(
    latest: DataFrame, name: str, min_cases: int = MIN_CASES_FOR_RATES, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` countries by latest rate, among those with over ``min_cases`` cases."""
    eligible = latest.filter(F.col("confirmed") > min_cases)
    rates = eligible.select("country", "confirmed", RATES[name], rate(name))
    return top_k(rates, [F.desc(name), "country"], k)
