"""Build and write the panel from the wide tables or the delivered CSV files."""

from pyspark.sql import DataFrame

from geopanel.jobs.stages import PANEL
from geopanel.plans.deliveries import ingest
from geopanel.plans.panel import merge
from geopanel.sources.csv_store import CsvStore
from geopanel.sources.deliveries import parse_day_cells
from geopanel.sources.schemas import SERIES_FEEDS
from geopanel.sources.tables import RawTables
from geopanel.storage import checkpoint


def merge_tables(tables: RawTables, store: CsvStore) -> DataFrame:
    """Build the panel from the four wide feeds and the lookup table, write it and read it back."""
    return _write_panel(merge.series_cells(tables.series()), tables.lookup(), store)


def merge_deliveries(files: DataFrame, store: CsvStore) -> DataFrame:
    """Build the panel from the latest version of each file, write it and read it back."""
    places = ingest.parse_lookup_files(ingest.get_latest_files(files, "lookup"))
    country_rows = checkpoint(places.filter("province_state IS NULL"))
    return _write_panel(
        parse_day_cells(ingest.get_latest_files(files, *SERIES_FEEDS)),
        country_rows,
        store,
    )


def _write_panel(cells: DataFrame, lookup: DataFrame, store: CsvStore) -> DataFrame:
    store.write_all(
        {
            PANEL.name: merge.build_panel(cells, lookup),
            "most_populous": merge.most_populous(merge.aggregate_countries(lookup)),
        }
    )
    return PANEL.read(store)
