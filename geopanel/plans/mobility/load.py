"""Country features straight from the raw tables, for all countries or for one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.plans.mobility.features import build_country_features, filter_by_country
from geopanel.plans.mobility.index import with_row_totals
from geopanel.plans.panel import merge
from geopanel.sources.schemas import CASE_FEEDS, PANEL_COUNTERS
from geopanel.sources.tables import RawTables


def features(tables: RawTables, country: str | None = None) -> DataFrame:
    """The features of all four counters."""
    series, lookup, report = tables.together(
        tables.series, tables.lookup, tables.mobility
    )
    return _features(
        merge.build_panel(merge.series_cells(series), lookup), lookup, report, country
    )


def load_case_features(
    tables: RawTables, counters: Sequence[str], country: str | None = None
) -> DataFrame:
    """The same rows with the features of only some of the case feeds."""
    series, lookup, report = tables.together(
        tables.case_series, tables.lookup, tables.mobility
    )
    panel = merge.with_country_codes(merge.panel_counts(series, counters), lookup)
    return _features(panel, lookup, report, country)


def load_features_for_measures(tables: RawTables, measures: Sequence[str]) -> DataFrame:
    """Features that include ``measures``. Feeds that none of them comes from are not parsed."""
    counters = [
        name for name in PANEL_COUNTERS if any(m.startswith(name) for m in measures)
    ]
    return (
        load_case_features(tables, counters)
        if set(counters) <= set(CASE_FEEDS)
        else features(tables)
    )


def _features(
    panel: DataFrame, lookup: DataFrame, report: DataFrame, country: str | None
) -> DataFrame:
    totals = with_row_totals(report)
    if country is not None:
        # The name reaches the feeds' scans by itself, but the report knows countries by code.
        panel = filter_by_country(panel, country)
        code = (
            filter_by_country(merge.country_codes(lookup), country)
            .select("cc")
            .scalar()
        )
        totals = totals.filter(F.col("cc") == code)
    return build_country_features(panel, totals)
