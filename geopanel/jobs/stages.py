"""Pipeline stages for the three tables shared by the studies: panel, edges and features."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geopanel import storage
from geopanel.operators.reshape import union_all
from geopanel.plans.mobility.features import build_country_features
from geopanel.plans.mobility.index import with_row_totals
from geopanel.plans.panel.merge import build_panel, get_latest_rows, series_cells
from geopanel.plans.proximity.network import build_neighbour_edges
from geopanel.sources import schemas
from geopanel.sources.csv_store import CsvStore
from geopanel.sources.tables import RawTables

log = logging.getLogger(__name__)

_BUILD_MARKER = "_BUILD-"


@dataclass(frozen=True)
class Stage:
    """A materialized table, with its compute function and the columns used for control totals."""

    name: str
    schema: StructType
    compute: Callable[[RawTables, CsvStore], DataFrame]
    country_column: str
    total_column: str

    def write(self, tables: RawTables, store: CsvStore) -> DataFrame:
        """Compute the table, write it and read it back."""
        store.write(self.name, self.compute(tables, store))
        return self.read(store)

    def read(self, store: CsvStore) -> DataFrame:
        """Read the stored table and validate it against the declared schema."""
        return store.read(self.name, self.schema)


def _build_panel_stage(tables: RawTables, _: CsvStore) -> DataFrame:
    return build_panel(series_cells(tables.series()), tables.lookup())


def _build_edges_stage(_: RawTables, store: CsvStore) -> DataFrame:
    return build_neighbour_edges(get_latest_rows(PANEL.read(store)))


def _features(tables: RawTables, store: CsvStore) -> DataFrame:
    return build_country_features(PANEL.read(store), with_row_totals(tables.mobility()))


PANEL = Stage("panel", schemas.PANEL, _build_panel_stage, "country", "confirmed")
EDGES = Stage("edges", schemas.EDGES, _build_edges_stage, "country1", "distance_km")
FEATURES = Stage("features", schemas.FEATURES, _features, "country", "confirmed_change")
STAGES = (PANEL, EDGES, FEATURES)


def run_stages(
    tables: RawTables, store: CsvStore, stages: Sequence[Stage] = STAGES
) -> list[str]:
    """Run the incomplete ``stages`` in order and return the names of those written.

    Each completed stage has a marker identifying the panel build it was derived from. This ensures
    that partially written stages and stages downstream of a rebuilt panel are recomputed.
    """
    build_marker = _find_build_marker(PANEL, store) or _BUILD_MARKER + uuid.uuid4().hex
    written = []
    for stage in stages:
        if _find_build_marker(stage, store) == build_marker:
            log.info("Skipping the finished stage %s", stage.name)
            continue
        stage.write(tables, store)
        storage.write_marker(store.spark, store.path(stage.name), build_marker)
        written.append(stage.name)
    return written


def _find_build_marker(stage: Stage, store: CsvStore) -> str | None:
    if not store.has(stage.name):
        return None
    return storage.find_name(store.spark, store.path(stage.name), _BUILD_MARKER)


def control_totals(store: CsvStore) -> DataFrame:
    """Return each stored stage's row count, country count and column sum, for reconciling runs."""
    return union_all(
        [
            stage.read(store).select(
                F.lit(stage.name).alias("stage"),
                F.count("*").alias("n_rows"),
                F.count_distinct(stage.country_column).alias("n_countries"),
                F.expr(f"coalesce(sum({stage.total_column}), 0) AS total"),
            )
            for stage in STAGES
        ]
    )
