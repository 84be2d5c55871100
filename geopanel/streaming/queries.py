"""Entry points for the streaming jobs.

Each processes the available files, stops and returns its stored result. Calling it again with
the same ``output`` resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from geopanel.sources.tables import Inputs
from geopanel.streaming import mobility, reports, series_files


def stream_report_upsert(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Upsert the current report per place and day, handling revisions, duplicates and late data."""
    return reports.ReportUpsert(spark, inputs, output).catch_up()


def stream_daily_changes(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Compute daily changes per place, correcting them for late or revised reports."""
    return reports.DailyChanges(spark, inputs, output).catch_up()


def stream_global_rates(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Compute daily global totals and rates, with revisions replacing earlier counts."""
    return reports.GlobalRates(spark, inputs, output).catch_up()


def stream_first_deaths(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Track each country's first death date, accounting for late reports and retractions."""
    return reports.FirstDeaths(spark, inputs, output).catch_up()


def stream_mobility_index(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Incrementally compute the mobility index per country and day."""
    return mobility.MobilityIndex(spark, inputs, output).catch_up()


def stream_weekly_mobility(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Compute mean mobility per country over a sliding seven-day window."""
    return mobility.WeeklyMobility(spark, inputs, output).catch_up()


def stream_case_mobility_join(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Join case reports with mobility by place and day, regardless of arrival order."""
    return mobility.CaseMobilityJoin(spark, inputs, output).catch_up()


def stream_series_files(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Update country totals from new and revised wide-format CSV case files."""
    return series_files.SeriesFiles(spark, inputs, output).catch_up()
