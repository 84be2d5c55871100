"""Tables that are updated incrementally, without a full rebuild."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from geopanel.operators.reshape import Feeds, select_day_range
from geopanel.operators.timeseries import (
    FRAME_ROWS,
    entity_date_window,
    with_rolling_features,
)
from geopanel.plans.panel.merge import build_panel, series_cells
from geopanel.plans.places.reports import REPORT_KEY, current_reports
from geopanel.sources import schemas
from geopanel.sources.keyed_table import KeyedTable
from geopanel.storage import checkpoint, child_path


class PanelTable:
    """The panel table, loaded incrementally by date range."""

    def __init__(self, spark: SparkSession, base_dir: str):
        path = child_path(base_dir, "panel_table")
        self.table = KeyedTable(spark, path, schemas.PANEL, ["country", "report_date"])

    def load(
        self,
        series: Feeds,
        lookup: DataFrame,
        first: date = date.min,
        last: date = date.max,
    ) -> None:
        """Upsert the dates from ``first`` to ``last``. No other dates are read or written."""
        batch = {
            feed: select_day_range(wide_df, first, last)
            for feed, wide_df in series.items()
        }
        self.table.upsert(
            self.table.next_version(), build_panel(series_cells(batch), lookup)
        )


class CurrentReports:
    """The latest report for each place and date, used to refresh downstream tables."""

    SCHEMA = schemas.select_fields(
        schemas.DAILY_REPORTS,
        *REPORT_KEY,
        "report_id",
        "updated_at",
        *schemas.CASE_FEEDS,
    )

    def __init__(self, spark: SparkSession, base_dir: str):
        path = child_path(base_dir, "current_reports")
        self.table = KeyedTable(spark, path, self.SCHEMA, REPORT_KEY)
        # Window frames are row-based, so the lookback range depends on each place's report dates.
        schema = schemas.record(uid=schemas.LONG, days=ArrayType(schemas.DATE))
        self._calendars = KeyedTable(
            spark, child_path(base_dir, "reported_days"), schema, ["uid"]
        )

    def merge(self, version: int, reports: DataFrame) -> None:
        """Merge reports that may arrive out of order. Older reports never overwrite newer ones."""
        self.table.merge(version, reports, current_reports)

    def rederive(
        self, version: int, transform: Callable[[DataFrame], DataFrame], reach: int
    ) -> DataFrame:
        """Recompute each row written in ``version`` and the ``reach`` rows that follow it.

        ``transform`` receives only the rows within ``reach`` rows of an updated row, regardless of
        history length or gaps, and must preserve its input columns. Call this for every version.
        """
        updates = self.table.written(version).selectExpr(*REPORT_KEY, "true AS arrived")
        new_days = updates.groupBy("uid").agg(
            F.collect_list("report_date").alias("new_days")
        )
        self._calendars.merge(version, new_days.toDF("uid", "days"), _merge_calendars)
        calendars = self._calendars.written(version).join(new_days, "uid")
        window_keys = checkpoint(_affected_days(calendars, reach)) if version else None
        history = self.table.read(matching=window_keys, before=version + 1)
        derived = transform(history.join(updates, list(REPORT_KEY), "left"))
        is_affected = F.max("arrived").over(
            entity_date_window("uid").rowsBetween(-reach, 0)
        )
        return derived.withColumn("affected", is_affected).filter("affected")


def _merge_calendars(calendars: DataFrame) -> DataFrame:
    days = F.sort_array(F.array_distinct(F.flatten(F.collect_list("days"))))
    return calendars.groupBy("uid").agg(days.alias("days"))


def _affected_days(calendars: DataFrame, reach: int) -> DataFrame:
    """Return the ``(uid, report_date)`` keys within ``reach`` rows of any date in ``new_days``."""
    start = f"greatest(1, place - {reach})"
    indices = "transform(new_days, day -> int(array_position(days, day)))"
    frames = f"transform({indices}, place -> slice(days, {start}, place + {reach} + 1 - {start}))"
    return calendars.selectExpr(
        "uid", f"explode(array_distinct(flatten({frames}))) AS report_date"
    )


class PlaceFeatureTable:
    """Daily changes and rolling sums per place, updated for late-arriving and revised reports."""

    COUNTERS = ("confirmed", "deaths")
    SCHEMA = schemas.record(
        uid=schemas.LONG,
        report_date=schemas.DATE,
        **schemas.counter_feature_types(COUNTERS),
    )

    def __init__(self, spark: SparkSession, base_dir: str):
        self.reports = CurrentReports(spark, base_dir)
        path = child_path(base_dir, "place_features")
        self.table = KeyedTable(spark, path, self.SCHEMA, REPORT_KEY)

    def load(self, reports: DataFrame) -> None:
        """Merge a batch of reports and upsert only the affected feature rows.

        If an earlier load failed between the two table writes, its features are backfilled first.
        """
        version = self.reports.table.next_version()
        self.reports.merge(version, reports)
        for pending in range(self.table.next_version(), version + 1):
            updates = self.reports.rederive(
                pending, self._features, reach=max(FRAME_ROWS.values())
            )
            self.table.upsert(pending, updates)

    def _features(self, history: DataFrame) -> DataFrame:
        return with_rolling_features(history, "uid", self.COUNTERS)
