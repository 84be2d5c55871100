"""Tests for parsing and validating delivered files. The malformed data is synthetic."""

from datetime import UTC, datetime

import pytest

from geopanel.plans.deliveries import ingest, queries, validation
from geopanel.sources.schemas import FEED_FILES, PLACE_LOOKUP
from tests.support import day, collect_sorted, read_stored_csv, table

ORIGINAL_CSV = "\r\n".join(
    [
        "  ",
        '"COUNTRY/REGION",3/1/20,03/02/20,2/30/20,Notes',
        '"Alpha, ""East""",1,2.9,7,"open quote, to the end',
        '"Alpha, ""East""",1,,7,',
        " Beta ,n/a,4,7,",
        ",5,5,5,no country",
        "short,1",
        "long,1,2,3,4,5",
    ]
)
REVISED_CSV = 'Country/Region,3/1/20,3/2/20\n"Alpha, ""East""",2,3\n Beta ,6,'
ALPHA = 'Alpha, "East"'


@pytest.fixture(scope="module")
def files(spark):
    delivered_at = datetime(2020, 3, 3, 12, tzinfo=UTC)
    deliveries = [
        (1, "a.csv", "deaths", ORIGINAL_CSV),
        (2, "a.csv", "deaths", REVISED_CSV),
        (3, "a.csv", "deaths", REVISED_CSV),
        (4, "a.csv", "agency", None),
        (5, "b.csv", "agency", "Nation,3/1/20\nAlpha,1"),
        (
            6,
            "c.csv",
            "lookup",
            'Population,ISO2,uid,Lat\n1.0E7,NA,007,NaN\n"1,204","",1e30,-.5',
        ),
        (
            7,
            "d.csv",
            "mobility",
            "date,parks_percent_change_from_baseline\n2020-3-1, -7.5 ",
        ),
    ]
    return table(
        spark, FEED_FILES, [(*row[:3], delivered_at, row[3]) for row in deliveries]
    )


def test_validates_each_file_against_its_own_header(files):
    assert [row[3:] for row in collect_sorted(validation.summarise_files(files))][
        :4
    ] == [
        (False, 5, 4, 1, 1),
        (False, 3, 2, 0, 0),
        (True, 3, 2, 0, 0),
        (True, 0, 0, 0, 0),
    ]
    assert collect_sorted(validation.malformed_lines(files)) == [
        (1, 5, "too few fields", 2, 5, "short,1"),
        (1, 6, "too many fields", 6, 5, "long,1,2,3,4,5"),
    ]


def test_totals_skip_missing_countries_invalid_dates_and_empty_cells(files):
    totals = ingest.issue_totals(files.filter("file_id NOT IN (2, 3)"))
    assert [row[3:] for row in collect_sorted(totals)] == [
        (" Beta ", day(1), 1, None),
        (" Beta ", day(2), 1, 4),
        (ALPHA, day(1), 2, 2),
        (ALPHA, day(2), 1, 2),
    ]


def test_diffs_each_file_against_previous_version(files):
    assert collect_sorted(ingest.diff_file_versions(files)) == [
        (2, 1, "deaths", " Beta ", day(1), "added", None, 6),
        (2, 1, "deaths", " Beta ", day(2), "removed", 4, None),
        (2, 1, "deaths", ALPHA, day(2), "revised", 2, 3),
    ]


def test_invalid_values_and_missing_columns_become_null(files):
    lookups = ingest.get_latest_files(files, "lookup")
    places = ingest.parse_lookup_files(lookups).select(
        "uid", "iso2", "iso3", "lat", "population"
    )
    assert collect_sorted(places) == [
        (None, None, None, -0.5, None),
        (7, "NA", None, None, 10**7),
    ]
    assert collect_sorted(validation.missing_columns(lookups, ["iso2", "iso3"])) == [
        (6, "c.csv", "iso3")
    ]
    mobility = ingest.mobility_rows(ingest.get_latest_files(files, "mobility"))
    assert collect_sorted(mobility.select("report_date", "parks", "workplaces")) == [
        (None, -7.5, None)
    ]


def test_writes_quarantined_lines_and_missing_columns_report(spark, files, tmp_path):
    files.write.parquet(str(tmp_path / "feed_files.parquet"))
    queries.csv_file_validation(spark, str(tmp_path), str(tmp_path))
    queries.lookup_csv_conform(spark, str(tmp_path), str(tmp_path))
    assert sorted(read_stored_csv(tmp_path / "malformed_lines").line) == [
        "long,1,2,3,4,5",
        "short,1",
    ]
    expected_missing = set(PLACE_LOOKUP.names) - {"population", "iso2", "uid", "lat"}
    assert (
        set(read_stored_csv(tmp_path / "missing_columns").missing_column)
        == expected_missing
    )
