"""Parsing of delivered CSV files, each using its own header.

A delivery is one row with a ``file_id``, ``feed``, ``file_name``, ``received_at`` and the full
``csv_text``. A data line is well-formed if it has as many fields as its header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.functions.csv_text import content_lines, field_value, split_fields
from geopanel.functions.dates import us_date
from geopanel.operators.ranking import latest_per_key
from geopanel.operators.skew import is_small_scan, spread

FILE_KEY = ("feed", "file_name")
FILE_VERSION_ORDER = ("received_at", "file_id")
_COUNTRY_HEADER = "country/region"


def newest_issues(files: DataFrame) -> DataFrame:
    """Return each file's latest version, which fully replaces earlier ones even if empty."""
    return latest_per_key(files, FILE_KEY, FILE_VERSION_ORDER)


def with_header(files: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with its lowercase ``header`` names and its data ``lines``."""
    if is_small_scan(files):
        files = spread(files, "file_id")
    headers = F.transform(
        split_fields(F.get("lines", 0)), lambda name: F.lower(field_value(name))
    )
    return (
        files.withColumn("lines", content_lines(F.col("csv_text")))
        .withColumns(
            {
                "header": F.coalesce(headers, F.array()),
                "lines": F.slice("lines", 2, F.size("lines")),
            }
        )
        .drop("csv_text")
    )


def records(files: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Parse well-formed lines into ``file_id`` and a string column per lowercase header.

    Columns missing from a file are null, and columns not listed in ``headers`` are ignored.
    """
    positions = F.transform(F.lit(list(headers)), _header_index)
    lines = _parse_valid_lines(with_header(files).withColumn("positions", positions))
    values = F.transform(
        "positions", lambda position: field_value(F.get("fields", position))
    )
    return lines.withColumn("texts", values).selectExpr(
        "file_id", *(f"texts[{i}] AS `{name}`" for i, name in enumerate(headers))
    )


def parse_day_cells(files: DataFrame) -> DataFrame:
    """Unpivot wide files into ``country``, ``report_date`` and ``cell``, dropping null cells.

    Headers such as ``3/9/20`` identify the date columns. Malformed lines and lines without a
    country are dropped. All columns of ``files`` except ``csv_text`` are passed through.
    """
    metadata_cols = [name for name in files.columns if name != "csv_text"]
    parsed_files = with_header(files).withColumns(
        {
            "days": F.transform("header", us_date),
            "country_position": _header_index(F.lit(_COUNTRY_HEADER)),
        }
    )
    return (
        _parse_valid_lines(parsed_files)
        .withColumn("country", field_value(F.get("fields", "country_position")))
        .selectExpr(
            *metadata_cols, "country", "days", "posexplode(fields) AS (position, field)"
        )
        .withColumn("cell", field_value(F.col("field")))
        .selectExpr(
            *metadata_cols, "country", "get(days, position) AS report_date", "cell"
        )
        .filter("country IS NOT NULL AND report_date IS NOT NULL AND cell IS NOT NULL")
    )


def _header_index(name: Column) -> Column:
    """Return the zero-based index of the first header matching ``name``, or -1 if absent."""
    return (F.array_position("header", name) - 1).cast("int")


def _parse_valid_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per well-formed line, split into ``fields``."""
    return (
        files.withColumn("n_columns", F.size("header"))
        .withColumn("fields", F.explode(F.transform("lines", split_fields)))
        .filter("size(fields) = n_columns")
    )
