"""Readers for raw tables stored as Parquet or as CSV in the publisher's format."""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from geopanel import storage
from geopanel.operators.reshape import day_columns
from geopanel.operators.schema import (
    SchemaError,
    conform_to_schema,
    quoted,
    require_columns,
)
from geopanel.session import run_concurrently
from geopanel.sources import schemas
from geopanel.sources.csv_store import NULL_SENTINEL
from geopanel.sources.day_headers import DayHeaders

TABLE_NAMES = (
    *(f"{feed}_series" for feed in schemas.SERIES_FEEDS),
    "place_lookup",
    "mobility_report",
    "daily_reports",
    "place_links",
    "feed_files",
)

_MALFORMED_LINE = "_malformed_line"
_DATE_LIKE_PATTERN = re.compile(r"[0-9]+[\W_][^\W_]+[\W_][0-9]+")

# A folder containing ``<table>.parquet`` or ``<table>.csv``, or a mapping of table name to path.
Locations = str | Mapping[str, str]


@dataclass(frozen=True)
class Sources:
    """Table locations and read options for non-standard formats.

    ``day_headers`` maps feeds to their date header formats. ``multi_line`` allows line breaks in
    quoted CSV fields, but makes files unsplittable, so each is read by a single task.
    ``keep_empty_text`` reads quoted empty fields as empty strings rather than null.
    """

    locations: Locations
    day_headers: Mapping[str, DayHeaders] = field(default_factory=dict)
    multi_line: bool = False
    keep_empty_text: bool = False


Inputs = Locations | Sources


def is_csv(path: str) -> bool:
    """Return whether ``path`` has a CSV extension. All other paths are treated as Parquet."""
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def read_published_csv(
    spark: SparkSession,
    path: str,
    day_headers: DayHeaders | None = None,
    multi_line: bool = False,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read header CSV as text, dropping lines with too few or too many fields.

    Headers become the raw tables' column names: ``Country/Region`` turns into ``country_region``
    and ``3/9/20`` into ``d_3_9_20``. All files under ``path`` must share one header. The options
    are those of ``Sources``. Without ``multi_line``, a line break inside quotes fails the read.
    """
    # With column pruning, malformed lines go undetected by queries that skip the bad fields.
    read_csv = partial(
        spark.read.option("columnPruning", False).csv,
        path,
        header=True,
        escape='"',
        enforceSchema=False,
        multiLine=multi_line,
        nullValue=NULL_SENTINEL if keep_empty_text else None,
    )
    df = read_csv(mode="DROPMALFORMED")
    if not multi_line:
        schema = StructType([*df.schema, StructField(_MALFORMED_LINE, schemas.TEXT)])
        lines = read_csv(
            mode="PERMISSIVE", schema=schema, columnNameOfCorruptRecord=_MALFORMED_LINE
        )
        df = _drop_malformed_lines(lines, path)
    df = day_headers.standardize(df, path) if day_headers else df
    return df.toDF(*map(_column_name, df.columns))


def _column_name(header: str) -> str:
    name = re.sub(r"\W", "_", header.lower())
    if re.fullmatch(r"\d+/\d+/\d+", header):
        return f"d_{name}"
    return "report_date" if name == "date" else name


def _drop_malformed_lines(lines: DataFrame, path: str) -> DataFrame:
    """Drop malformed lines, but fail on records split by a line break inside quotes."""
    malformed = F.col(_MALFORMED_LINE)
    has_unbalanced_quotes = F.regexp_count(malformed, F.lit('"')) % 2 == 1
    is_fragment = has_unbalanced_quotes & malformed.rlike('(^|,)"|"(,|$)')
    # After a line break in the first field, the remainder has enough fields to parse as valid.
    first_field = F.col(quoted(lines.columns[0]))
    is_split_record = is_fragment | first_field.rlike(r'^[^"]*"\z')
    error = F.raise_error(
        f"{path} has a line break inside quotes; read it with multi_line"
    )
    return lines.filter(
        F.when(is_split_record, error).otherwise(malformed.isNull())
    ).drop(malformed)


@dataclass(frozen=True)
class RawTables:
    """Readers for a run's input tables, each stored as a file or a folder of files.

    Readers raise a ``SchemaError`` if a column is missing that all analyses of the table require,
    or that the caller lists in ``extra_required``. Missing optional columns are not added.
    """

    spark: SparkSession
    inputs: Inputs

    def series(
        self, feeds: Iterable[str] = schemas.SERIES_FEEDS
    ) -> dict[str, DataFrame]:
        """Read wide-format cumulative counts by feed name, each with one string column per day."""
        return run_concurrently(
            self.spark, {feed: partial(self._wide, feed) for feed in feeds}
        )

    def case_series(self) -> dict[str, DataFrame]:
        """Read the ``series`` for confirmed cases, deaths and recoveries."""
        return self.series(schemas.CASE_FEEDS)

    def lookup(self, *extra_required: str) -> DataFrame:
        """Read the codes, coordinates and populations of countries, provinces and districts."""
        required = [
            "iso2",
            "province_state",
            "country_region",
            "lat",
            "long_",
            "population",
        ]
        return self._typed(
            "place_lookup", schemas.PLACE_LOOKUP, [*required, *extra_required]
        )

    def mobility(self, *extra_required: str) -> DataFrame:
        """Read percent changes in visits per area and day.

        Percentages are read as doubles because some sources report one decimal place.
        """
        percent_cols = schemas.PERCENT_COLUMNS.values()
        widened_fields = [
            (
                StructField(column.name, schemas.DOUBLE)
                if column.name in percent_cols
                else column
            )
            for column in schemas.MOBILITY_REPORT
        ]
        required = [*schemas.COUNTRY_MOBILITY.names, *extra_required]
        return self._typed("mobility_report", StructType(widened_fields), required)

    def reports(self) -> DataFrame:
        """Read cumulative counts as reported by places, including revisions and redeliveries."""
        return self._typed(
            "daily_reports", schemas.DAILY_REPORTS, schemas.DAILY_REPORTS.names
        )

    def links(self) -> DataFrame:
        """Read directed travel connections between places."""
        return self._typed("place_links", schemas.PLACE_LINKS, ["src", "dst"])

    def deliveries(self) -> DataFrame:
        """Read unparsed CSV files, one row per file version."""
        return self._typed("feed_files", schemas.FEED_FILES, schemas.FEED_FILES.names)

    def as_stored(self, table: str) -> DataFrame:
        """Read any input table without applying a declared schema."""
        return self._read(table)

    def together(self, *readers: Callable[[], Any]) -> list:
        """Call several readers concurrently, since each runs a Spark job to infer its schema."""
        return list(
            run_concurrently(
                self.spark, {reader.__name__: reader for reader in readers}
            ).values()
        )

    def path(self, table: str) -> str:
        """Resolve the input path of ``table``."""
        locations = self._sources.locations
        if isinstance(locations, Mapping):
            if table not in locations:
                raise FileNotFoundError(f"No path was given for {table}")
            return locations[table]
        for suffix in (".parquet", ".csv"):
            path = storage.child_path(locations, table + suffix)
            if storage.exists(self.spark, path):
                return path
        raise FileNotFoundError(
            f"{locations} holds neither {table}.parquet nor {table}.csv"
        )

    @property
    def _sources(self) -> Sources:
        return self.inputs if isinstance(self.inputs, Sources) else Sources(self.inputs)

    def _wide(self, feed: str) -> DataFrame:
        table = f"{feed}_series"
        wide_df = self._read(table, self._sources.day_headers.get(feed))
        require_columns(wide_df, ["country_region"], table)
        day_cols = day_columns(wide_df)
        unrecognized = [
            name
            for name in filter(_DATE_LIKE_PATTERN.search, wide_df.columns)
            if name not in day_cols
        ]
        if unrecognized:
            raise SchemaError(
                f"{table} has days in an unknown format: {', '.join(unrecognized)}"
            )
        if not day_cols:
            raise SchemaError(f"{table} has no day column such as d_3_9_20 or 3/9/20")
        return wide_df

    def _typed(
        self, table: str, schema: StructType, required: Iterable[str]
    ) -> DataFrame:
        df = self._read(table)
        require_columns(df, required, table)
        present_cols = {name.lower() for name in df.columns}
        return conform_to_schema(
            df, StructType([column for column in schema if column.name in present_cols])
        )

    def _read(self, table: str, day_headers: DayHeaders | None = None) -> DataFrame:
        path, sources = self.path(table), self._sources
        if is_csv(path):
            csv_options = sources.multi_line, sources.keep_empty_text
            return read_published_csv(self.spark, path, day_headers, *csv_options)
        df = self.spark.read.parquet(path)
        return day_headers.standardize(df, table) if day_headers else df
