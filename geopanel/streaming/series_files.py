"""Streaming country totals from case files, where each file version supersedes the previous one."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.plans.deliveries.ingest import issue_totals, filter_by_feeds
from geopanel.sources.deliveries import FILE_KEY, FILE_VERSION_ORDER, newest_issues
from geopanel.sources.keyed_table import KeyedTable
from geopanel.sources.schemas import (
    DATE,
    FEED_FILES,
    LONG,
    SERIES_FEEDS,
    TEXT,
    record,
    select_fields,
)
from geopanel.storage import checkpoint
from geopanel.streaming.job import StreamJob

_TOTAL_KEY = ("feed", "country", "report_date")
_TEXT_KEY = ("received_on", "file_id")


class SeriesFiles(StreamJob):
    """Maintain totals by feed, country and day, adding new files and subtracting replaced ones."""

    NAME = "series_files_stream"
    SOURCES = {"feed_files": FEED_FILES}

    @cached_property
    def issues(self) -> KeyedTable:
        """Metadata for the latest version of each file."""
        schema = select_fields(FEED_FILES, *FILE_KEY, *FILE_VERSION_ORDER)
        return self.keyed_table("newest_issues", schema, FILE_KEY)

    @cached_property
    def texts(self) -> KeyedTable:
        """The CSV text of every file version ever applied, reread only when it is superseded."""
        schema = record(received_on=DATE, file_id=LONG, csv_text=TEXT)
        return self.keyed_table("issue_texts", schema, _TEXT_KEY)

    @cached_property
    def totals(self) -> KeyedTable:
        """The totals, with counts of files covering each day and of those with a non-null value."""
        schema = record(
            feed=TEXT,
            country=TEXT,
            report_date=DATE,
            n_files=LONG,
            n_totals=LONG,
            total=LONG,
        )
        return self.keyed_table("country_totals", schema, _TOTAL_KEY, "n_files > 0")

    def plan(self, files_df: DataFrame) -> DataFrame:
        return filter_by_feeds(files_df, SERIES_FEEDS)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.issues.merge(version, batch_df, newest_issues)
        changes_df = checkpoint(self._changed_issues(version))
        new_files_df = batch_df.join(
            changes_df.filter("sign > 0").select(*_TEXT_KEY), "file_id"
        )
        self.texts.upsert(version, new_files_df.dropDuplicates(["file_id"]))
        texts_df = self.texts.read(
            matching=changes_df.select(*_TEXT_KEY), before=version + 1
        )
        deltas_df = issue_totals(
            changes_df.join(texts_df, list(_TEXT_KEY)), "sign"
        ).selectExpr(
            *_TOTAL_KEY,
            "sign AS n_files",
            "if(total IS NULL, 0, sign) AS n_totals",
            "sign * total AS total",
        )
        self.totals.accumulate(version, deltas_df)

    def result(self) -> DataFrame:
        total_expr = "if(n_totals > 0, total, NULL) AS total"
        return self.totals.read().selectExpr(*_TOTAL_KEY, "n_files", total_expr)

    def _changed_issues(self, version: int) -> DataFrame:
        """Return the file versions a batch made current (``sign`` 1) or superseded (-1)."""
        grouped_changes = self.issues.signed_changes(version).groupBy(
            *FILE_KEY, *FILE_VERSION_ORDER
        )
        net_changes_df = grouped_changes.agg(F.sum("sign").alias("sign")).filter(
            "sign <> 0"
        )
        # Use the UTC date so that ``texts`` keys stay stable after a restart in another time zone.
        received_date = F.expr(
            "date_from_unix_date(int(unix_seconds(received_at) div 86400))"
        )
        return net_changes_df.withColumn("received_on", received_date)
