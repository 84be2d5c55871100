"""End-to-end tests for job outputs, incremental loads and restart recovery."""

import shutil
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from geopanel.cli import main
from geopanel.jobs import queries, stages
from geopanel.jobs.incremental import PanelTable, PlaceFeatureTable
from geopanel.operators.reshape import union_all
from geopanel.operators.timeseries import with_rolling_features
from geopanel.plain_sql import build_statement
from geopanel.sources.csv_store import CsvStore, IncompleteOutputError
from geopanel.sources.schemas import DAILY_REPORTS
from geopanel.sources.tables import RawTables
from tests import brute_force
from tests.support import (
    assert_same_table,
    day,
    collect_sorted,
    count_scanned_rows,
    run_reference_sql,
    read_stored_csv,
    table,
)


def get_file_mtimes(directory: Path) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.fixture(scope="module")
def stored_panel(spark, data, tmp_path_factory):
    panel_dir = tmp_path_factory.mktemp("panel")
    stages.run_stages(
        RawTables(spark, data), CsvStore(spark, str(panel_dir)), [stages.PANEL]
    )
    return panel_dir


@pytest.fixture
def output(stored_panel, tmp_path):
    """Return an output directory that simulates a run interrupted after the panel stage."""
    return shutil.copytree(stored_panel, tmp_path / "output")


def test_case_study_summarises_reports(spark, duck, output):
    summary = queries.cases_and_graph_study(spark, {}, str(output), reuse_panel=True)
    rankings = ["death_rate_ranking", "recovery_rate_ranking", "neighbourhood_exposure"]
    for name in (
        "latest_country_rows",
        "first_death_order",
        "proximity_edges",
        *rankings,
    ):
        duck.register(f"sql_{name}", run_reference_sql(duck, name))
    expected = duck.sql("""
        SELECT country, first_death_date, dsfd, d.pos AS death_rate_pos, r.pos AS recovery_rate_pos,
               (SELECT count(*) FROM sql_proximity_edges WHERE country1 = country) AS neighbours,
               hops, e.infections_per_1000
        FROM sql_latest_country_rows
        LEFT JOIN sql_first_death_order USING (country)
        LEFT JOIN sql_death_rate_ranking d USING (country)
        LEFT JOIN sql_recovery_rate_ranking r USING (country)
        LEFT JOIN sql_neighbourhood_exposure e USING (country)""")
    assert_same_table(summary.drop("pagerank").toArrow(), expected.to_arrow_table())

    edges = read_stored_csv(output / "edges")
    ranks = dict(summary.select("country", "pagerank").dropna().collect())
    expected_ranks = brute_force.pagerank(list(zip(edges.country1, edges.country2)))
    assert ranks == pytest.approx(expected_ranks, rel=0.0014)
    for report in (
        "daily_rates",
        "global_daily_rates",
        "nearest_countries",
        "transition_weights",
    ):
        assert (
            len(read_stored_csv(output / report))
            == run_reference_sql(duck, report).num_rows
        )


def test_mobility_study_summarises_reports(spark, data, duck, output):
    summary = queries.mobility_study(spark, data, str(output), reuse_panel=True)
    duck.register("regression", read_stored_csv(output / "regression"))
    expected = duck.sql(f"""
        SELECT 'ranking' AS section, country AS item, mobility AS figure, NULL AS glm_figure
        FROM ({build_statement("mobility_ranking")})
        UNION ALL
        SELECT 'correlation', concat_ws('/', measure, method, col_a, col_b), coefficient, NULL
        FROM ({build_statement("mobility_correlation")})
        UNION ALL SELECT 'regression', 'mae', linear_mae, glm_mae FROM regression
        UNION ALL SELECT 'regression', 'r2', linear_r2, glm_r2 FROM regression""")
    assert_same_table(summary.toArrow(), expected.to_arrow_table())

    series = read_stored_csv(output / "daily_series")
    regression = read_stored_csv(output / "regression")
    assert list(series.report_date) == sorted(series.report_date, reverse=True)
    assert len(series) == run_reference_sql(duck, "country_daily_series").num_rows
    assert (regression.n_train + regression.n_test).item() == len(series)
    assert regression.notna().all(axis=None)


def test_reuse_panel_raises_when_panel_is_missing(spark, tmp_path):
    with pytest.raises(IncompleteOutputError):
        queries.cases_and_graph_study(spark, {}, str(tmp_path), reuse_panel=True)


def test_restart_reruns_only_incomplete_and_downstream_stages(
    spark, data, duck, output
):
    tables = RawTables(spark, data)
    store = CsvStore(spark, str(output))
    (output / "edges").mkdir()
    (output / "edges" / "part-0.csv").write_text(
        "country1,country2,distance_km\ncut,short"
    )
    assert stages.run_stages(tables, store) == ["edges", "features"]

    mtimes_before = get_file_mtimes(output)
    assert stages.run_stages(tables, store) == []
    assert get_file_mtimes(output) == mtimes_before

    (output / "panel" / "_SUCCESS").unlink()
    assert stages.run_stages(tables, store) == ["panel", "edges", "features"]
    totals = stages.control_totals(store).toArrow()
    assert_same_table(totals, run_reference_sql(duck, "staged_tables_restart"))


def test_panel_load_writes_only_requested_date_range(spark, data, tmp_path):
    tables = RawTables(spark, data)
    panel = PanelTable(spark, str(tmp_path))
    series, lookup = tables.series(), tables.lookup()
    panel.load(series, lookup, day(1), day(3))
    mtimes_before = get_file_mtimes(tmp_path)
    panel.load(series, lookup, day(3), day(4))
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert {row.report_date for row in panel.table.written(1).collect()} == {
        day(3),
        day(4),
    }


def make_reports(spark, counts: dict[date, int], hour: int):
    updated_at = datetime(2020, 8, 1, hour, tzinfo=UTC)
    rows = [
        (hour, 7, dt, updated_at, confirmed, None, None)
        for dt, confirmed in counts.items()
    ]
    return table(spark, DAILY_REPORTS, rows)


def test_revision_rewrites_only_affected_feature_rows(spark, tmp_path):
    features = PlaceFeatureTable(spark, str(tmp_path))
    features.load(make_reports(spark, {day(n): 10 * n for n in range(60)}, hour=1))
    # Simulate a load interrupted after merging its reports, then load only a stale report.
    features.reports.merge(1, make_reports(spark, {day(10): 95}, hour=2))
    features.load(make_reports(spark, {day(59): 0}, hour=0))

    rewritten_dates = collect_sorted(features.table.written(1).select("report_date"))
    assert rewritten_dates == [(day(n),) for n in range(10, 42)]
    monthly_counts = dict(
        features.table.read().select("report_date", "confirmed_month").collect()
    )
    assert monthly_counts == {day(n): 10 * min(n, 31) for n in range(60)} | {
        day(10): 95,
        day(41): 315,
    }


def test_window_frames_span_date_gaps_and_reload_is_idempotent(spark, tmp_path):
    features = PlaceFeatureTable(spark, str(tmp_path))
    features.load(
        make_reports(spark, {day(n): n * n for n in range(0, 500, 5)}, hour=1)
    )
    late_batch = make_reports(
        spark, {day(-400): 1, day(12): 7, day(15): None, day(900): 10**6}, hour=2
    )
    features.load(late_batch)
    counts = features.reports.table.read().select(
        "uid", "report_date", *features.COUNTERS
    )
    recomputed_rows = collect_sorted(
        with_rolling_features(counts, "uid", features.COUNTERS)
    )
    assert collect_sorted(features.table.read()) == recomputed_rows
    features.load(late_batch)
    assert collect_sorted(features.table.read()) == recomputed_rows


def test_rows_scanned_for_new_day_do_not_grow_with_history(spark, tmp_path):
    def measure_rows_scanned(n_days: int) -> int:
        features = PlaceFeatureTable(spark, str(tmp_path / str(n_days)))
        features.load(make_reports(spark, {day(-n): 0 for n in range(n_days)}, hour=1))
        features.reports.merge(1, make_reports(spark, {day(1): 5}, hour=2))
        affected = features.reports.rederive(1, lambda history: history, reach=31)
        assert len(affected.collect()) == 1
        return count_scanned_rows(affected)

    assert 31 < measure_rows_scanned(200) == measure_rows_scanned(400) < 70


def test_cli_loads_only_reports_issued_in_time_range(spark, tmp_path):
    batches = [make_reports(spark, {day(hour): hour}, hour) for hour in (1, 2, 3)]
    union_all(batches).write.parquet(str(tmp_path / "daily_reports.parquet"))
    range_args = [
        "--issued-from",
        "2020-08-01T02:00",
        "--issued-before",
        "2020-08-01T05:00+02:00",
    ]
    main(
        [
            "place_features_refresh",
            f"--input={tmp_path}",
            f"--output={tmp_path}",
            *range_args,
        ],
        spark,
    )
    feature_table = PlaceFeatureTable(spark, str(tmp_path)).table
    assert (
        collect_sorted(feature_table.read().select("report_date")),
        feature_table.next_version(),
    ) == ([(day(2),)], 1)
