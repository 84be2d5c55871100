"""Parse delivered files into typed tables. Invalid values become null; their rows are kept."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.functions.numbers import whole_number
from geopanel.operators.ranking import number_rows
from geopanel.operators.schema import conform_to_schema
from geopanel.sources import schemas
from geopanel.sources.deliveries import (
    FILE_KEY,
    FILE_VERSION_ORDER,
    parse_day_cells,
    newest_issues,
    records,
)

MOBILITY_SCHEMA = schemas.record(
    cc=schemas.TEXT,
    country=schemas.TEXT,
    sub_region_1=schemas.TEXT,
    sub_region_2=schemas.TEXT,
    report_date=schemas.DATE,
    **dict.fromkeys(schemas.MOBILITY_CATEGORIES, schemas.DOUBLE),
)
# Maps schema column names to mobility CSV headers where the two differ.
_MOBILITY_HEADERS = {
    "cc": "country_region_code",
    "country": "country_region",
    "report_date": "date",
    **schemas.PERCENT_COLUMNS,
}


def filter_by_feeds(files: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Return all file versions in the given feeds."""
    return files.filter(F.col("feed").isin(*feeds))


def get_latest_files(files: DataFrame, *feeds: str) -> DataFrame:
    """Return the latest version of each file in the given feeds."""
    return newest_issues(filter_by_feeds(files, feeds))


def parse_lookup_files(lookup_files: DataFrame) -> DataFrame:
    """Parse each well-formed line into a place record with its ``file_id``."""
    return conform_to_schema(
        records(lookup_files, schemas.PLACE_LOOKUP.names), schemas.PLACE_LOOKUP
    )


def mobility_rows(mobility_files: DataFrame) -> DataFrame:
    """Parse each well-formed line into ``file_id``, region, date and six mobility categories."""
    headers = [_MOBILITY_HEADERS.get(name, name) for name in MOBILITY_SCHEMA.names]
    raw_records = records(mobility_files, headers).toDF(
        "file_id", *MOBILITY_SCHEMA.names
    )
    return conform_to_schema(raw_records, MOBILITY_SCHEMA)


def issue_totals(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute ``total`` and ``n_cells`` per case file version, country and day.

    ``extra_cols`` are additional columns of ``files`` to keep.
    """
    version_cols = ["file_id", *FILE_KEY, *extra_cols]
    return (
        parse_day_cells(
            filter_by_feeds(files, schemas.SERIES_FEEDS).select(
                *version_cols, "csv_text"
            )
        )
        .groupBy(*version_cols, "country", "report_date")
        .agg(
            F.count("*").alias("n_cells"),
            F.sum(whole_number(F.col("cell"))).alias("total"),
        )
    )


def diff_file_versions(files: DataFrame) -> DataFrame:
    """Return the totals added, revised or removed between consecutive versions of each case file.

    Only files with multiple versions are parsed. Each version is parsed once, and its cells are
    aggregated directly into the one or two comparisons that involve it.
    """
    series_files = filter_by_feeds(files, schemas.SERIES_FEEDS)
    pairs_by_file = (
        _pair_consecutive_versions(series_files)
        .selectExpr(
            "explode(array(newer, older)) AS file_id", "struct(newer, older) AS pair"
        )
        .groupBy("file_id")
        .agg(F.collect_list("pair").alias("pairs"))
    )
    file_contents = series_files.select("file_id", "feed", "csv_text")
    return (
        parse_day_cells(file_contents.join(pairs_by_file.hint("merge"), "file_id"))
        .withColumn("amount", whole_number(F.col("cell")))
        .selectExpr("*", "inline(pairs)")
        .groupBy("newer", "older", "feed", "country", "report_date")
        .agg(
            F.expr("sum(if(file_id = older, amount, NULL)) AS old_total"),
            F.expr("sum(if(file_id = newer, amount, NULL)) AS new_total"),
        )
        .filter("NOT old_total <=> new_total")
        .selectExpr(
            "newer AS file_id",
            "older AS previous_file_id",
            "feed",
            "country",
            "report_date",
            "CASE WHEN old_total IS NULL THEN 'added' WHEN new_total IS NULL THEN 'removed' "
            "ELSE 'revised' END AS change_kind",
            "old_total",
            "new_total",
        )
    )


def _pair_consecutive_versions(files: DataFrame) -> DataFrame:
    """Return the file ids of each version (``newer``) and its predecessor (``older``).

    Versions are numbered globally, so a file with many versions does not become a hot key.
    """
    sort_keys = [*FILE_KEY, *FILE_VERSION_ORDER]
    versions = number_rows(files.select(*sort_keys), sort_keys)
    newer = versions.selectExpr(*FILE_KEY, "pos", "file_id AS newer")
    older = versions.selectExpr(*FILE_KEY, "pos + 1 AS pos", "file_id AS older")
    return newer.join(older, [*FILE_KEY, "pos"]).select("newer", "older")
