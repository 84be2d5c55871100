"""Tests that a missing key column fails only the queries that require it."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from geopanel.catalog import discover_queries
from geopanel.operators.schema import SchemaError
from geopanel.sources.tables import TABLE_NAMES
from tests.support import assert_same_table, run_reference_sql

QUERIES_BY_COLUMN = {
    ("place_lookup", "uid"): """
        place_latest_status place_death_rate_leaders place_first_death_order place_radius_pairs
        place_nearest_neighbours place_nearby_exposure place_proximity_clusters link_distances
        link_graph_degrees incidence_quantiles tweedie_fit stream_first_deaths
        place_distance_extremes place_mean_distance place_nearest_reporter""",
    ("mobility_report", "place_id"): """
        place_mobility_features place_pooled_correlation reporting_places_estimate tweedie_fit
        poisson_per_place stream_case_mobility_join""",
    ("mobility_report", "sub_region_1"): "area_mobility_ranking",
    ("mobility_report", "sub_region_2"): "area_mobility_ranking",
    ("mobility_report", "report_date"): "stream_weekly_mobility",
    ("mobility_report", "parks_percent_change_from_baseline"): "stream_mobility_index",
    ("daily_reports", "updated_at"): "stream_daily_changes",
    ("feed_files", "feed"): "stream_series_files",
}


def copy_without_columns(
    data: str, output_dir: Path, **columns: list[str]
) -> dict[str, str]:
    """Copy the given tables with the listed columns dropped and return the paths of all tables."""
    paths = {table: f"{data}/{table}.parquet" for table in TABLE_NAMES}
    for table, drop_cols in columns.items():
        pq.write_table(
            pq.read_table(paths[table]).drop_columns(drop_cols), output_dir / table
        )
    return paths | {table: str(output_dir / table) for table in columns}


@pytest.mark.parametrize(
    ("table", "column", "query"),
    [
        (*key, query)
        for key, queries in QUERIES_BY_COLUMN.items()
        for query in queries.split()
    ],
)
def test_missing_required_column_raises_schema_error(
    spark, data, tmp_path, table, column, query
):
    with pytest.raises(SchemaError, match=f"lacks .* {column}"):
        discover_queries()[query](
            spark, copy_without_columns(data, tmp_path, **{table: [column]})
        )


@pytest.mark.parametrize("query", ["mobility_ranking", "stream_mobility_index"])
def test_country_queries_do_not_require_place_columns(
    spark, data, duck, tmp_path, query
):
    place_columns = {
        "place_lookup": ["uid"],
        "mobility_report": ["place_id", "sub_region_1"],
    }
    result = discover_queries()[query](
        spark, copy_without_columns(data, tmp_path, **place_columns)
    )
    assert_same_table(result.toArrow(), run_reference_sql(duck, query))
