"""Data quality checks for delivered files, including the lines that ingestion would drop."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.functions.csv_text import split_fields
from geopanel.sources.deliveries import newest_issues, with_header

# Maps each output column to the operator that compares a line's field count with the header's.
_LINE_WIDTH_OPERATORS = {"good_lines": "=", "short_lines": "<", "long_lines": ">"}


def summarise_files(files: DataFrame) -> DataFrame:
    """Count columns and valid, short and long lines per file version, and flag the latest."""
    line_counts = _with_field_counts(files).selectExpr(
        "file_id",
        "feed",
        "file_name",
        "n_columns",
        *(
            f"bigint(size(filter(widths, width -> width {comparison} n_columns))) AS {name}"
            for name, comparison in _LINE_WIDTH_OPERATORS.items()
        ),
    )
    latest = newest_issues(files).selectExpr("file_id", "true AS is_newest")
    return line_counts.join(latest, "file_id", "left").selectExpr(
        "file_id",
        "feed",
        "file_name",
        "isnotnull(is_newest) AS is_newest",
        "n_columns",
        *_LINE_WIDTH_OPERATORS,
    )


def malformed_lines(files: DataFrame) -> DataFrame:
    """Return the lines dropped during ingestion, with file id, data line number and reason."""
    return (
        _with_field_counts(files)
        .selectExpr(
            "file_id", "n_columns", "lines", "posexplode_outer(widths) AS (i, n_fields)"
        )
        .filter("n_fields <> n_columns")
        .selectExpr(
            "file_id",
            "i + 1 AS data_line",
            "if(n_fields < n_columns, 'too few fields', 'too many fields') AS reason",
            "n_fields",
            "n_columns",
            "lines[i] AS line",
        )
    )


def missing_columns(files: DataFrame, expected_headers: Sequence[str]) -> DataFrame:
    """Return one row per file and missing column. ``expected_headers`` must be lowercase."""
    missing = F.explode(F.array_except(F.lit(list(expected_headers)), "header"))
    return with_header(files).select(
        "file_id", "file_name", missing.alias("missing_column")
    )


def _with_field_counts(files: DataFrame) -> DataFrame:
    field_counts = F.transform("lines", lambda line: F.size(split_fields(line)))
    return with_header(files).withColumns(
        {"n_columns": F.size("header"), "widths": field_counts}
    )
