"""Streaming jobs over daily reports, where each revision supersedes the previous version."""

from functools import cached_property

from pyspark.sql import DataFrame

from geopanel.jobs.incremental import CurrentReports
from geopanel.operators.ranking import first_per_key
from geopanel.plans.cases.outcomes import RATES, rate
from geopanel.plans.places.reports import (
    HAS_REPORT_KEY,
    REPORT_KEY,
    with_daily_changes,
    with_place_attributes,
)
from geopanel.sources.keyed_table import KeyedTable
from geopanel.sources.schemas import CASE_FEEDS, DAILY_REPORTS, DATE, LONG, TEXT, record
from geopanel.streaming.job import StreamJob


class ReportStreamJob(StreamJob):
    """Base class for jobs backed by the current reports table."""

    SOURCES = {"daily_reports": DAILY_REPORTS}

    @cached_property
    def reports(self) -> CurrentReports:
        """The current report for each place and day."""
        return CurrentReports(self.spark, self.folder)


class ReportUpsert(ReportStreamJob):
    """Upsert the current reports and quarantine those missing a place or date."""

    NAME = "report_upsert_stream"

    @cached_property
    def quarantine(self) -> KeyedTable:
        """Deduplicated reports that are missing a place or date."""
        return self.keyed_table("quarantine", DAILY_REPORTS, ["report_id"])

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.quarantine.upsert(
            version, batch_df.filter(f"NOT ({HAS_REPORT_KEY})").distinct()
        )
        self.reports.merge(version, batch_df)

    def result(self) -> DataFrame:
        return self.reports.table.read()


class DailyChanges(ReportStreamJob):
    """Compute changes since each place's previous report. Late reports also update the next row."""

    NAME = "daily_changes_stream"

    @cached_property
    def changes(self) -> KeyedTable:
        """The changes by place and day."""
        change_fields = {f"{name}_change": LONG for name in CASE_FEEDS}
        schema = record(uid=LONG, report_date=DATE, previous_date=DATE, **change_fields)
        return self.keyed_table("daily_changes", schema, REPORT_KEY)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.reports.merge(version, batch_df)
        self.changes.upsert(
            version, self.reports.rederive(version, with_daily_changes, reach=1)
        )

    def result(self) -> DataFrame:
        return self.changes.read()


class GlobalRates(ReportStreamJob):
    """Maintain daily global totals and rates, adding new reports and subtracting replaced ones."""

    NAME = "global_rates_stream"

    @cached_property
    def totals(self) -> KeyedTable:
        """Daily sums, with non-null counts to distinguish zero from unknown."""
        metric_fields = {
            prefix + name: LONG for name in CASE_FEEDS for prefix in ("", "n_")
        }
        schema = record(report_date=DATE, n_places=LONG, **metric_fields)
        return self.keyed_table("world_totals", schema, ["report_date"])

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.reports.merge(version, batch_df)
        deltas_df = self.reports.table.signed_changes(version).selectExpr(
            "report_date",
            "sign AS n_places",
            *(f"sign * {name} AS {name}" for name in CASE_FEEDS),
            *(f"if({name} IS NULL, 0, sign) AS n_{name}" for name in CASE_FEEDS),
        )
        self.totals.accumulate(version, deltas_df)

    def result(self) -> DataFrame:
        total_exprs = [
            f"if(n_{name} > 0, {name}, NULL) AS {name}" for name in CASE_FEEDS
        ]
        totals_df = self.totals.read().selectExpr(
            "report_date", "n_places", *total_exprs
        )
        return totals_df.select("*", *map(rate, RATES))


class FirstDeaths(ReportStreamJob):
    """Track each country's first death date. Late reports can move it earlier, retractions later.

    The lookup's place-to-country mapping must not change for the lifetime of the job.
    """

    NAME = "first_deaths_stream"

    @cached_property
    def death_days(self) -> KeyedTable:
        """The number of places reporting deaths and the total deaths, per country and day."""
        schema = record(country=TEXT, report_date=DATE, n_places=LONG, deaths=LONG)
        return self.keyed_table(
            "death_days", schema, ["country", "report_date"], "n_places > 0"
        )

    @cached_property
    def firsts(self) -> KeyedTable:
        """The earliest ``death_days`` row for each country."""
        schema = record(country=TEXT, first_death_date=DATE, n_places=LONG, deaths=LONG)
        return self.keyed_table("first_deaths", schema, ["country"], "n_places > 0")

    def plan(self, reports_df: DataFrame) -> DataFrame:
        # Fail before any batch is written if the lookup has no uid column.
        self.inputs.lookup("uid")
        return reports_df

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.reports.merge(version, batch_df)
        death_changes_df = self.reports.table.signed_changes(version).filter(
            "deaths > 0"
        )
        enriched_df = with_place_attributes(
            death_changes_df, self.inputs.lookup("uid")
        ).dropna(subset="country")
        deltas_df = enriched_df.selectExpr(
            "country", "report_date", "sign AS n_places", "sign * deaths AS deaths"
        )
        self.death_days.accumulate(version, deltas_df)

        affected_df = self.death_days.written(version).select("country").distinct()
        earliest_df = first_per_key(
            self._contenders(affected_df, version), ["country"], ["report_date"]
        )
        # A country whose deaths were all retracted gets a row of nulls, which acts as a tombstone.
        updates_df = affected_df.join(earliest_df, "country", "left")
        self.firsts.upsert(
            version, updates_df.withColumnRenamed("report_date", "first_death_date")
        )

    def result(self) -> DataFrame:
        return self.firsts.read()

    def _contenders(self, affected_df: DataFrame, version: int) -> DataFrame:
        """Return candidate first death dates, reading full history only where one was retracted."""
        join_keys = list(self.death_days.keys)
        written_df = self.death_days.written(version)
        previous_df = self.firsts.read(affected_df, before=version).toDF(
            *written_df.columns
        )
        candidates_df = written_df.filter("n_places > 0").unionByName(
            previous_df.join(written_df, join_keys, "anti")
        )
        retracted_df = (
            written_df.filter("n_places = 0")
            .join(previous_df, join_keys, "semi")
            .select("country")
        )
        if retracted_df.isEmpty():
            return candidates_df
        return candidates_df.unionByName(self.death_days.read(retracted_df))
