"""Merge the wide case feeds and the place lookup into one row per country and day.

Country names are matched exactly, including case and whitespace. Countries missing from the lookup
stay in the panel with null attributes; ``quality.find_unmatched_names`` lists them.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.functions.dates import us_date_label
from geopanel.functions.numbers import whole_number
from geopanel.operators.ranking import first_per_key, latest_per_key, top_k
from geopanel.operators.reshape import (
    Feeds,
    day_columns,
    melt_blanked_days,
    melt_days,
    melt_last_days,
    union_all,
    sum_cells,
    sum_days,
)
from geopanel.operators.schema import require_columns
from geopanel.plans.defaults import TOP_K
from geopanel.sources.day_headers import DayHeaders
from geopanel.sources.inline import create_inline_table
from geopanel.sources.schemas import CASE_FEEDS, DATE, PANEL, TEXT, record
from geopanel.storage import checkpoint


def aggregate_countries(lookup: DataFrame) -> DataFrame:
    """Sum population and average coordinates of country-level lookup rows by code and name."""
    return (
        lookup.filter("province_state IS NULL")
        .groupBy(F.expr("iso2 AS cc"), F.expr("country_region AS country"))
        .agg(
            F.sum("population").alias("population"),
            F.avg("lat").alias("lat"),
            F.avg("long_").alias("lon"),
        )
    )


def most_populous(countries: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` rows of the ``aggregate_countries`` output by population."""
    return top_k(countries, [F.desc("population"), "country", "cc"], k)


def country_attributes(lookup: DataFrame) -> DataFrame:
    """Deduplicate aggregated countries by name, keeping the lowest code, to avoid join fan-out."""
    countries = aggregate_countries(lookup).filter("country IS NOT NULL")
    return first_per_key(countries, ["country"], [F.asc_nulls_last("cc")])


def country_codes(lookup: DataFrame) -> DataFrame:
    """Return ``country`` and ``cc`` as in ``country_attributes``, with one fewer shuffle."""
    country_rows = lookup.filter("province_state IS NULL")
    return country_rows.groupBy(F.expr("country_region AS country")).agg(
        F.min("iso2").alias("cc")
    )


def series_cells(
    series: Feeds, *id_cols: str, melt: Callable[..., DataFrame] = melt_days
) -> DataFrame:
    """Melt the day columns of the wide feeds, keeping ``feed``, ``country`` and ``id_cols``."""
    for feed, wide_df in series.items():
        require_columns(wide_df, ["country_region", *id_cols], f"The {feed} series")
    return melt(series, ["country_region", *id_cols]).withColumnRenamed(
        "country_region", "country"
    )


def typed_cells(wide_df: DataFrame, feed: str) -> DataFrame:
    """Melt one feed to long format, with each raw ``cell`` and its parsed count."""
    return series_cells({feed: wide_df}, "province_state").select(
        "province_state",
        "country",
        us_date_label(F.col("report_date")).alias("day_label"),
        "report_date",
        "cell",
        whole_number(F.col("cell")).alias(feed),
    )


def place_totals(series: Feeds, day_headers: Mapping[str, DayHeaders]) -> DataFrame:
    """Combine feeds with different date header formats into one long table.

    A place is keyed by country and string coordinates, which are null for feeds that have none.
    Each place and day with a cell gets the ``total`` of its numeric values and the original
    ``day_header``.
    """
    coord_cols = ("lat", "long_")
    # Grouping by a column that is a null literal in every feed would cost a second shuffle.
    present_cols = [
        name
        for name in coord_cols
        if any(name in wide_df.columns for wide_df in series.values())
    ]
    standardized, headers = {}, {}
    for feed, wide_df in series.items():
        header_format = day_headers[feed]
        table_label = f"The {feed} series"
        days = header_format.days(wide_df.columns, table_label)
        headers |= {(feed, day): header for header, day in days.items()}
        standardized[feed] = _add_missing_columns(
            header_format.standardize(wide_df, table_label), present_cols
        )
    totals = _add_missing_columns(
        series_cells(standardized, *present_cols, melt=sum_days), coord_cols
    )
    schema = record(feed=TEXT, report_date=DATE, day_header=TEXT)
    rows = [dict(zip(schema.names, (*key, header))) for key, header in headers.items()]
    # Small enough to broadcast: one row per day column.
    header_lookup = F.broadcast(create_inline_table(totals.sparkSession, rows, schema))
    return totals.join(header_lookup, ["feed", "report_date"]).select(
        "feed", "country", *coord_cols, "day_header", "report_date", "total"
    )


def _add_missing_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    missing_cols = [name for name in names if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_cols, F.lit(None).cast("string")))


def country_counts(cells: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the feeds in ``measures`` for each non-null country and day that has a cell."""
    return sum_cells(cells.filter("country IS NOT NULL"), measures, ["country"])


def panel_counts(series: Feeds, measures: Sequence[str]) -> DataFrame:
    """Sum wide feeds by country and day. Feeds outside ``measures`` add rows but are not parsed."""
    measure_feeds = {feed: series[feed] for feed in measures}
    other_feeds = {
        feed: wide_df for feed, wide_df in series.items() if feed not in measures
    }
    feed_groups = ((other_feeds, melt_blanked_days), (measure_feeds, melt_days))
    cells = union_all(
        [series_cells(feeds, melt=melt) for feeds, melt in feed_groups if feeds]
    )
    return country_counts(cells, measures)


def get_latest_rows(panel: DataFrame) -> DataFrame:
    """Return the latest row for each country, even if its counts are null."""
    return latest_per_key(panel, ["country"], ["report_date"])


def latest_counts(series: Feeds) -> DataFrame:
    """Return each country's latest counts, which only requires the last cell of each wide row."""
    return get_latest_rows(
        country_counts(series_cells(series, melt=melt_last_days), list(series))
    )


def build_province_counts(series: Feeds) -> DataFrame:
    """Aggregate like ``panel_counts``, but by province. A null province forms its own group."""
    counts = series_cells(
        series, "province_state", melt=partial(sum_days, aligned=True)
    )
    return counts.filter("country IS NOT NULL")


def build_world_counts(series: Feeds) -> DataFrame:
    """Aggregate like ``panel_counts``, but across all non-null countries."""
    return sum_cells(
        series_cells(series).filter("country IS NOT NULL"), list(series), []
    )


def get_reporting_countries(series: Feeds) -> DataFrame:
    """Return the panel's distinct country names without melting or parsing any cells."""
    country_dfs = [
        wide_df.filter(
            f"coalesce({', '.join([*day_columns(wide_df), 'NULL'])}) IS NOT NULL"
        )
        .filter("country_region IS NOT NULL")
        .selectExpr("country_region AS country")
        for wide_df in series.values()
    ]
    return union_all(country_dfs).distinct()


def with_country_attributes(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``cc``, ``population``, ``lat`` and ``lon`` by ``country``; null if unmatched."""
    return df.join(country_attributes(lookup), "country", "left")


def with_country_codes(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add only the country code ``cc``, joining on ``country``."""
    return df.join(country_codes(lookup), "country", "left")


def country_code_matches(code_col: str) -> Column:
    """Build a join condition matching ``cc`` to ``code_col``. A null code never matches.

    Countries without a code are partitioned by name instead, to avoid skew on the null join key.
    """
    return F.expr(f"cc IS NOT NULL AND coalesce(cc, country) = {code_col}")


def join_by_country_code(df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Left-join ``daily_df``, which has one row per ``cc`` and ``report_date``, onto ``df``."""
    daily_df = daily_df.withColumnsRenamed({"cc": "code", "report_date": "day"})
    joined = df.join(
        daily_df, country_code_matches("code") & F.expr("report_date = day"), "left"
    )
    return joined.drop("code", "day")


def build_panel(
    cells: DataFrame, lookup: DataFrame, feeds: Sequence[str] = CASE_FEEDS
) -> DataFrame:
    """Join the counts of ``feeds`` with country attributes and the health agency's case count.

    Agency data is joined on country code. If one code appears under several names, the maximum is
    used, since summing would double-count cases. Agency data adds no countries or days.
    """
    attributes = checkpoint(country_attributes(lookup))
    agency_counts = (
        country_counts(cells.filter("feed = 'agency'"), ["agency"])
        .join(attributes.select("country", "cc"), "country")
        .groupBy("cc", "report_date")
        .agg(F.max("agency").alias("agency_cases"))
    )
    counts = country_counts(cells.filter("feed <> 'agency'"), feeds)
    panel = join_by_country_code(
        counts.join(attributes, "country", "left"), agency_counts
    )
    return panel.select(*(name for name in PANEL.names if name in panel.columns))
