"""Queries for correlations and distributions."""

from pyspark.sql import DataFrame, SparkSession

from geopanel.plans.defaults import FOCUS_COUNTRY
from geopanel.plans.mobility import load as mobility_load
from geopanel.plans.mobility.index import with_row_totals
from geopanel.plans.panel import load as panel_load
from geopanel.plans.places import load as places_load
from geopanel.plans.places.reports import current_reports
from geopanel.plans.statistics import correlations, distributions
from geopanel.sources.tables import Inputs, RawTables


def mobility_correlation(
    spark: SparkSession, inputs: Inputs, focus: str = FOCUS_COUNTRY
) -> DataFrame:
    """Compute four full correlation matrices of mobility, new cases and deaths for ``focus``."""
    features = mobility_load.load_case_features(
        RawTables(spark, inputs), correlations.COUNTERS, focus
    )
    return correlations.focus_matrices(features, focus)


def correlation_by_country(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the four mobility correlation matrices for each country."""
    features = mobility_load.load_case_features(
        RawTables(spark, inputs), correlations.COUNTERS
    )
    return correlations.compute_country_correlations(features)


def lagged_mobility_correlation(
    spark: SparkSession, inputs: Inputs, max_lag: int = correlations.MAX_LAG_DAYS
) -> DataFrame:
    """Correlate each country's mobility with its new cases up to ``max_lag`` days later."""
    features = mobility_load.load_case_features(RawTables(spark, inputs), ["confirmed"])
    return correlations.compute_lagged_correlations(features, max_lag)


def place_pooled_correlation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Correlate mobility with new cases (Pearson and Spearman), pooling all places and days."""
    features = places_load.features(RawTables(spark, inputs), ["confirmed"])
    return correlations.compute_pooled_correlations(features)


def category_correlation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute pairwise correlations between the six mobility categories."""
    return correlations.compute_category_correlations(
        RawTables(spark, inputs).mobility()
    )


def new_case_samples(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each country's daily new cases with summary statistics and kernel bandwidth."""
    panel = panel_load.counts(RawTables(spark, inputs), ["confirmed"])
    return distributions.summarize_new_cases(panel)


def new_case_density(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the density of daily new cases for each country."""
    panel = panel_load.counts(RawTables(spark, inputs), ["confirmed"])
    return distributions.estimate_new_case_densities(panel)


def mobility_density_estimate(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the density of each mobility category."""
    return distributions.estimate_category_densities(
        RawTables(spark, inputs).mobility()
    )


def incidence_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate daily quantiles of cases per 1,000 people across places."""
    tables = RawTables(spark, inputs)
    latest_reports = current_reports(tables.reports())
    return distributions.estimate_daily_incidence_quantiles(
        latest_reports, tables.lookup("uid")
    )


def reporting_places_estimate(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the monthly count of places in the mobility index, by country and worldwide."""
    report = RawTables(spark, inputs).mobility("place_id")
    return distributions.estimate_monthly_place_counts(with_row_totals(report))
