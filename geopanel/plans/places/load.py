"""Load place-level tables from the raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from geopanel.plans.mobility.index import with_row_totals
from geopanel.plans.places.reports import current_reports, place_features
from geopanel.sources.schemas import CASE_FEEDS
from geopanel.sources.tables import RawTables


def features(tables: RawTables, counters: Sequence[str] = CASE_FEEDS) -> DataFrame:
    """Load the mobility and ``counters`` features for each place and report date."""
    current = current_reports(tables.reports())
    return place_features(
        current, with_row_totals(tables.mobility("place_id")), counters
    )
