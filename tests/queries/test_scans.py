"""Test predicate pushdown and column pruning in Parquet scans."""

import re

from geopanel.operators.reshape import select_day_range
from geopanel.plans.mobility.queries import mobility_ranking
from geopanel.plans.panel.merge import panel_counts
from geopanel.plans.statistics.queries import mobility_correlation
from geopanel.sources.tables import RawTables
from tests.support import day, get_physical_plan, settings


def find_file_scans(df, table_name: str) -> list[str]:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        lines = get_physical_plan(df).splitlines()
    return [
        line for line in lines if "FileScan" in line and f"{table_name}.parquet" in line
    ]


def test_country_filter_is_pushed_down_to_all_large_scans(spark, data):
    correlation_df = mobility_correlation(spark, data, focus="Alpha")
    series_scans = find_file_scans(correlation_df, "_series")
    assert len(series_scans) == 3
    assert all("EqualTo(country_region,Alpha)" in scan for scan in series_scans)
    (mobility_scan,) = find_file_scans(correlation_df, "mobility_report")
    assert re.search(
        r"DataFilters: .*country_region_code#\d+ = (Reused)?Subquery", mobility_scan
    )


def test_mobility_report_is_scanned_once_with_place_columns_pruned(spark, data):
    (scan,) = find_file_scans(mobility_ranking(spark, data), "mobility_report")
    assert not re.search(
        "sub_region|place_id|country_region:", scan.split("ReadSchema")[1]
    )


def test_date_columns_outside_load_range_are_pruned(spark, data):
    wide_df = RawTables(spark, data).series(["deaths"])["deaths"]
    counts_df = panel_counts(
        {"deaths": select_day_range(wide_df, day(1), day(2))}, ["deaths"]
    )
    (scan,) = find_file_scans(counts_df, "deaths_series")
    assert scan.endswith(
        "struct<country_region:string,d_3_1_20:string,d_3_2_20:string>"
    )
