"""Queries on mobility by country."""

from pyspark.sql import DataFrame, SparkSession

from geopanel.plans.defaults import FOCUS_COUNTRY, MIN_CASES_FOR_MOBILITY, TOP_K
from geopanel.plans.mobility import features, index, load
from geopanel.plans.panel import load as panel_load
from geopanel.plans.panel.merge import with_country_codes
from geopanel.sources.csv_store import CsvStore
from geopanel.sources.tables import Inputs, RawTables


def mobility_index(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the mobility index by country code, country name and day."""
    return index.daily_index(
        index.with_row_totals(RawTables(spark, inputs).mobility()), "cc", "country"
    )


def mobility_features(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write daily changes and rolling features per country as CSV under ``output``."""
    return CsvStore(spark, output).write(
        "features", load.features(RawTables(spark, inputs))
    )


def mobility_ranking(
    spark: SparkSession,
    inputs: Inputs,
    min_cases: int = MIN_CASES_FOR_MOBILITY,
    k: int = TOP_K,
) -> DataFrame:
    """Return the ``k`` least mobile countries with more than ``min_cases`` confirmed cases."""
    return features.least_mobile_countries(
        load.features(RawTables(spark, inputs)), min_cases, k
    )


def country_daily_series(
    spark: SparkSession, inputs: Inputs, focus: str = FOCUS_COUNTRY
) -> DataFrame:
    """Return one country's daily features, newest first, excluding negative correction days."""
    return features.daily_series(load.features(RawTables(spark, inputs), focus), focus)


def mobility_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the days per country where mobility is observed, zero-filled or lost in the join."""
    tables = RawTables(spark, inputs)
    panel = with_country_codes(panel_load.counts(tables, measures=()), tables.lookup())
    return index.summarise_coverage(panel, index.with_row_totals(tables.mobility()))


def area_mobility_ranking(
    spark: SparkSession, inputs: Inputs, k: int = TOP_K
) -> DataFrame:
    """Return the ``k`` least mobile provinces and districts per country."""
    report = RawTables(spark, inputs).mobility("sub_region_1", "sub_region_2")
    return index.least_mobile_areas(index.with_row_totals(report), k)
