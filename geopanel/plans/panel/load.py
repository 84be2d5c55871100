"""Load the panel from the raw tables, limited to the data each query needs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from geopanel.plans.panel import merge
from geopanel.sources.schemas import CASE_FEEDS
from geopanel.sources.tables import RawTables


def counts(tables: RawTables, measures: Sequence[str] = CASE_FEEDS) -> DataFrame:
    """Load ``country``, ``report_date`` and the ``measures`` counts for every panel row."""
    return merge.panel_counts(tables.case_series(), measures)


def load_latest_panel(tables: RawTables) -> DataFrame:
    """Load the latest panel row for each country, excluding the health agency's count."""
    series, lookup = tables.together(tables.case_series, tables.lookup)
    return merge.with_country_attributes(merge.latest_counts(series), lookup)


def load_countries(tables: RawTables) -> DataFrame:
    """Load the panel's countries and their attributes, without counts."""
    series, lookup = tables.together(tables.case_series, tables.lookup)
    return merge.with_country_attributes(merge.get_reporting_countries(series), lookup)
