"""End-to-end tests from published CSV files to stored results. All data is synthetic."""

import pytest

from geopanel.catalog import discover_queries
from geopanel.cli import main
from geopanel.jobs.incremental import PanelTable
from geopanel.jobs.queries import case_panel_merge
from geopanel.operators.schema import SchemaError
from geopanel.plans.mobility.queries import country_daily_series
from geopanel.plans.panel.merge import place_totals
from geopanel.plans.panel.queries import series_melt
from geopanel.sources.csv_store import CsvStore
from geopanel.sources.day_headers import DayHeaders
from geopanel.sources.schemas import PERCENT_COLUMNS
from geopanel.sources.tables import RawTables, Sources, read_published_csv
from tests.support import (
    assert_same_table,
    day,
    collect_sorted,
    run_reference_sql,
    read_stored_csv,
    table,
)

PUBLISHED_CSVS = {
    "confirmed_series": """\
Province/State,Country/Region,3/1/20,3/2/20
North,Alpha,1,4
South,Alpha,0,2.0
,"Beta, East",0,
,Ship,7,7
,Truncated,1
""",
    "deaths_series": 'Province/State,Country/Region,3/1/20,3/2/20\n,Alpha,0,1\n,"Beta, East",0,0\n',
    "recovered_series": "Province/State,Country/Region,03/02/20\n,Alpha,3\n",
    "agency_series": """\
Province/States,Country/Region,Agency region,3/1/20,3/2/20
,Alpha,Zone 1,,5
,Republic of Beta,Zone 1,1,2
""",
    "place_lookup": """\
iso2,Province_State,Country_Region,Lat,Long_,Population
AA,,Alpha,0,0,5.0E9
AA,North,Alpha,1,1,500
NA,,"Beta, East",0,1,1000
""",
}


@pytest.fixture
def published(tmp_path):
    for name, text in PUBLISHED_CSVS.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return tmp_path


def test_builds_panel_from_published_csvs(spark, published, capsys):
    output = published / "output"
    main(
        ["case_panel_merge", "--input", str(published), "--output", str(output)], spark
    )
    assert "Beta, East" in capsys.readouterr().out
    assert collect_sorted(
        spark.read.parquet(str(output / "case_panel_merge.parquet"))
    ) == [
        (None, day(1), "Ship", 7, None, None, None, None, None, None),
        (None, day(2), "Ship", 7, None, None, None, None, None, None),
        ("AA", day(1), "Alpha", 1, 0, None, 5 * 10**9, 0, 0, None),
        ("AA", day(2), "Alpha", 6, 1, 3, 5 * 10**9, 0, 0, 5),
        ("NA", day(1), "Beta, East", 0, 0, None, 1000, 0, 1, None),
        ("NA", day(2), "Beta, East", None, 0, None, 1000, 0, 1, None),
    ]
    assert len(read_stored_csv(output / "panel")) == 6
    assert list(read_stored_csv(output / "most_populous").cc) == ["AA", "NA"]


def test_builds_features_from_mobility_report_csv(spark, published):
    header = ",".join(
        ["country_region_code", "country_region", "date", *PERCENT_COLUMNS.values()]
    )
    lines = [
        "AA,Alpha,2020-03-02,-1,-2,-3,-4,-5,6",
        "AA,Republic of Alpha,2020-03-02,-0.5,0,0,0,0,0",
        "AA,Alpha,2020-03-01,-9,,-9,-9,-9,9",
    ]
    (published / "mobility_report.csv").write_text("\n".join([header, *lines]))
    series = country_daily_series(spark, str(published), focus="Alpha")
    assert collect_sorted(
        series.select("pos", "mobility", "mobility_week", "confirmed_change")
    ) == [
        (1, -4.75, -2.375, 5),
        (2, 0.0, 0.0, 0),
    ]


def test_cli_accepts_table_paths_and_query_parameters(spark, published, capsys):
    lookup_arg = f"place_lookup={published / 'place_lookup.csv'}"
    main(["most_populous_countries", "--table", lookup_arg, "--k", "1"], spark)
    stdout = capsys.readouterr().out
    assert "Alpha" in stdout
    assert "Beta" not in stdout


def test_missing_tables_and_columns_raise_descriptive_errors(spark, published):
    with pytest.raises(FileNotFoundError, match="mobility_report.csv"):
        main(["mobility_index", "--input", str(published)], spark)
    (published / "deaths_series.csv").write_text("Nation,3/1/20\nAlpha,1\n")
    with pytest.raises(SchemaError, match="deaths_series lacks .* country_region"):
        main(["case_panel_merge", "--input", str(published)], spark)
    (published / "deaths_series.csv").write_text("Country/Region,1 March\nAlpha,1\n")
    with pytest.raises(SchemaError, match="deaths_series has no day column"):
        main(["case_panel_merge", "--input", str(published)], spark)


def test_drops_malformed_lines_regardless_of_column_pruning(spark, tmp_path):
    (tmp_path / "lines.csv").write_text(
        'k,a,b\nNA,1,2\nshort,1\nlong,1,2,3\n"x, y",,4\n'
    )
    df = read_published_csv(spark, str(tmp_path / "lines.csv"))
    assert collect_sorted(df.select("k")) == [("NA",), ("x, y",)]
    assert df.count() == 2


def test_incremental_upsert_loads_only_new_days(spark, published):
    command = [
        "panel_incremental_upsert",
        f"--input={published}",
        f"--output={published}",
    ]
    main([*command, "--last-day", "2020-03-01"], spark)
    main([*command, "--first-day", "2020-03-02"], spark)
    panel = PanelTable(spark, str(published)).table
    assert (panel.next_version(), panel.read().count()) == (2, 6)
    assert collect_sorted(panel.written(1).select("report_date")) == [(day(2),)] * 3


def test_unrecognised_day_headers_require_explicit_format(spark, published):
    feed_path = published / "deaths_series.csv"
    feed_path.write_text("Province/State,Country/Region,3/1/20,3/2/2020\n,Alpha,0,1\n")
    assert series_melt(spark, str(published), "deaths").count() == 2
    feed_path.write_text(
        "Province/State,Country/Region,2020-03-01,2020-03-02\n,Alpha,0,1\n"
    )
    command = [
        "series_melt",
        f"--input={published}",
        f"--output={published}",
        "--feed=deaths",
    ]
    with pytest.raises(SchemaError, match="unknown format: 2020_03_01, 2020_03_02"):
        main(command, spark)
    main([*command, "--day-headers", "deaths=20:%Y-%m-%d"], spark)
    melted = spark.read.parquet(str(published / "series_melt.parquet"))
    assert collect_sorted(melted.select("report_date", "deaths")) == [
        (day(1), 0),
        (day(2), 1),
    ]


def test_place_totals_combines_feeds_with_different_header_formats(spark):
    place_schema = "country_region string, lat string, long_ string"
    rows = [
        ("A", "1.0", None, "2.9", "n/a"),
        ("A", "1.0", None, "2", None),
        (None,) * 5,
    ]
    series = {
        "deaths": table(
            spark, f"{place_schema}, `1.3.2020` string, `2.3.2020` string", rows
        ),
        "agency": table(spark, "country_region string, `3/1/75` string", [(None, "7")]),
    }
    headers = {
        "deaths": DayHeaders("20", "%d.%m.%Y"),
        "agency": DayHeaders("/", "%m/%d/%y"),
    }
    assert collect_sorted(place_totals(series, headers)) == [
        ("agency", None, None, None, "3/1/75", day(1).replace(year=2075), 7),
        ("deaths", "A", "1.0", None, "1.3.2020", day(1), 4),
        ("deaths", "A", "1.0", None, "2.3.2020", day(2), None),
    ]


@pytest.mark.parametrize(
    ("headers", "complaint"),
    [
        (
            ["3/1/20", "2/30/20", "Total/20"],
            "no date in the format %m/%d/%y: 2/30/20, Total/20",
        ),
        (["3/1/20", "03/01/20"], "several headers for one day: 3/1/20, 03/01/20"),
        (["Country"], "no header with '/20'"),
    ],
)
def test_invalid_day_headers_raise_schema_error(headers, complaint):
    with pytest.raises(SchemaError, match=complaint):
        DayHeaders("/20", "%m/%d/%y").days(headers, "agency_series")


def test_empty_strings_and_multiline_fields_are_opt_in(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_text('k,n\n"",1\n,2\n"North\nEast",3\n')
    with pytest.raises(Exception, match="line break inside quotes"):
        read_published_csv(spark, str(path)).collect()
    multiline_df = read_published_csv(spark, str(path), multi_line=True)
    assert collect_sorted(multiline_df) == [
        (None, "1"),
        (None, "2"),
        ("North\nEast", "3"),
    ]
    keep_empty_df = read_published_csv(
        spark, str(path), multi_line=True, keep_empty_text=True
    )
    assert collect_sorted(keep_empty_df) == [
        (None, "2"),
        ("", "1"),
        ("North\nEast", "3"),
    ]


@pytest.mark.parametrize(
    "record", ['"a\nb",c,d', 'a,"b\nc",d', 'a,b,"c\nd"', 'a,"b, ""x""\n",d']
)
def test_line_break_in_any_column_requires_multi_line(spark, tmp_path, record):
    path = tmp_path / "lines.csv"
    base_csv = 'k.1,m,n\n"x, y",1,2\nRain: 5" in all\n"short",1\n'
    path.write_text(base_csv)
    assert collect_sorted(read_published_csv(spark, str(path))) == [("x, y", "1", "2")]
    path.write_text(f"{base_csv}{record}\n")
    with pytest.raises(Exception, match="line break inside quotes"):
        read_published_csv(spark, str(path)).count()
    assert read_published_csv(spark, str(path), multi_line=True).count() == 2


def test_panel_from_csv_matches_reference_sql(spark, data, duck, tmp_path):
    tables = RawTables(spark, data)
    files = {f"{feed}_series.csv": wide_df for feed, wide_df in tables.series().items()}
    CsvStore(spark, str(tmp_path)).write_all(
        {**files, "place_lookup.csv": tables.lookup()}
    )
    panel = case_panel_merge(spark, Sources(str(tmp_path), keep_empty_text=True))
    assert_same_table(panel.toArrow(), run_reference_sql(duck, "case_panel_merge"))


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())
