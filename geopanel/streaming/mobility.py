"""Jobs on the stream of mobility rows, in which every row counts, however late or repeated."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.plans.mobility.index import with_row_totals
from geopanel.plans.places.reports import HAS_REPORT_KEY, REPORT_KEY
from geopanel.sources.keyed_table import KeyedTable
from geopanel.sources.schemas import (
    COUNTRY_MOBILITY,
    DAILY_REPORTS,
    DATE,
    DOUBLE,
    LONG,
    PLACE_MOBILITY,
    TEXT,
    TIMESTAMP,
    record,
)
from geopanel.streaming.job import StreamJob

WINDOW_DAYS = 7


class MobilityIndex(StreamJob):
    """The mobility index per country code, name and day, as a stateful aggregation."""

    NAME = "mobility_index_stream"
    SOURCES = {"mobility_report": COUNTRY_MOBILITY}

    @cached_property
    def table(self) -> KeyedTable:
        """The index. Each batch upserts the groups that it changed."""
        schema = record(
            cc=TEXT,
            country=TEXT,
            report_date=DATE,
            n_rows=LONG,
            n_complete=LONG,
            mobility=DOUBLE,
        )
        return self.keyed_table(
            "mobility_index", schema, ["cc", "country", "report_date"]
        )

    def plan(self, report: DataFrame) -> DataFrame:
        dated = with_row_totals(report).filter("report_date IS NOT NULL")
        return dated.groupBy(*self.table.keys).agg(
            F.count("*").alias("n_rows"),
            F.count("total").alias("n_complete"),
            F.avg("total").alias("mobility"),
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        if self.table.has(version):
            # A replayed batch has to run to its end all the same, for its state to be saved.
            batch.write.format("noop").mode("append").save()
        else:
            self.table.upsert(version, batch)

    def result(self) -> DataFrame:
        return self.table.read()


class WeeklyMobility(StreamJob):
    """The mean mobility per country code over the seven days that end on each day.

    A batch is summed by day before it is added to its windows. They are counted in dates, where
    ``window()`` would copy every row seven times and tie it to the session's time zone.
    """

    NAME = "weekly_mobility_stream"
    SOURCES = {"mobility_report": COUNTRY_MOBILITY}

    @cached_property
    def table(self) -> KeyedTable:
        """The rows and the sum of every window."""
        schema = record(cc=TEXT, week_end=DATE, n_rows=LONG, total=DOUBLE)
        return self.keyed_table("weekly_mobility", schema, ["cc", "week_end"])

    def plan(self, report: DataFrame) -> DataFrame:
        return with_row_totals(report).select("cc", "report_date", "total").dropna()

    def apply(self, batch: DataFrame, version: int) -> None:
        days = batch.groupBy("cc", "report_date").agg(
            F.count("*").alias("n_rows"), F.sum("total").alias("total")
        )
        week_ends = F.array(
            *(F.date_add("report_date", ahead) for ahead in range(WINDOW_DAYS))
        )
        self.table.accumulate(
            version, days.withColumn("week_end", F.explode(week_ends))
        )

    def result(self) -> DataFrame:
        windows = self.table.read()
        return windows.selectExpr(
            "cc", "week_end", "n_rows", "total / n_rows AS mobility"
        )


class CaseMobilityJoin(StreamJob):
    """Every current report with its place's mobility on that day, whichever came first.

    An outer join of two streams would need a watermark and could not take back a revised report.
    So both streams are merged into one stored row per place and day, which keeps the current
    report and the mobility sums, and appears in the result once it has a report.
    """

    NAME = "case_mobility_join_stream"
    SOURCES = {"daily_reports": DAILY_REPORTS, "mobility_report": PLACE_MOBILITY}

    @cached_property
    def table(self) -> KeyedTable:
        """What has arrived for each place and day."""
        report = record(updated_at=TIMESTAMP, report_id=LONG, confirmed=LONG)
        schema = record(
            uid=LONG, report_date=DATE, report=report, n_totals=LONG, total=DOUBLE
        )
        return self.keyed_table("cases_with_mobility", schema, REPORT_KEY)

    def plan(self, reports: DataFrame, mobility: DataFrame) -> DataFrame:
        report = "struct(updated_at, report_id, confirmed) AS report"
        cases = reports.selectExpr(*REPORT_KEY, report)
        totals = (
            with_row_totals(mobility)
            .filter("total IS NOT NULL")
            .selectExpr(*REPORT_KEY, "1L AS n_totals", "total")
        )
        return cases.unionByName(totals, allowMissingColumns=True).filter(
            HAS_REPORT_KEY
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.table.merge(version, batch, self._combine)

    def result(self) -> DataFrame:
        reported = self.table.read().filter("report IS NOT NULL")
        return reported.selectExpr(
            *REPORT_KEY,
            "report.confirmed",
            "coalesce(n_totals, 0) AS n_mobility_rows",
            "coalesce(total / n_totals, 0) AS mobility",
        )

    @staticmethod
    def _combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*REPORT_KEY).agg(
            F.max("report").alias("report"),
            F.sum("n_totals").alias("n_totals"),
            F.sum("total").alias("total"),
        )
