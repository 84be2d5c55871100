"""Test that streams match the reference SQL regardless of arrival order, batch size or restarts."""

from datetime import UTC, datetime
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from geopanel.catalog import discover_queries
from geopanel.operators.schema import SchemaError
from geopanel.sources.schemas import DAILY_REPORTS, FEED_FILES, PLACE_LOOKUP
from geopanel.streaming import mobility, reports, series_files
from tests.support import (
    make_arrow_table,
    assert_same_table,
    day,
    collect_sorted,
    run_reference_sql,
)

JOBS = {
    "stream_report_upsert": reports.ReportUpsert,
    "stream_daily_changes": reports.DailyChanges,
    "stream_global_rates": reports.GlobalRates,
    "stream_first_deaths": reports.FirstDeaths,
    "stream_mobility_index": mobility.MobilityIndex,
    "stream_weekly_mobility": mobility.WeeklyMobility,
    "stream_case_mobility_join": mobility.CaseMobilityJoin,
    "stream_series_files": series_files.SeriesFiles,
}
FILE_NUMBERS = count()


def deliver_file(input_dir: Path, name: str, rows: pa.Table) -> None:
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{next(FILE_NUMBERS)}.parquet")


def at(hour: int) -> datetime:
    return datetime(2020, 8, 1, hour, tzinfo=UTC)


def run_shuffled_with_a_stop(spark, data: str, folder: Path, name: str) -> pa.Table:
    """Stream each source in three random batches, fail before the second commit, then restart."""
    job_class = JOBS[name]
    input_dir = folder / name
    output_dir = str(folder / "output")
    deliver_file(
        input_dir, "place_lookup", pq.read_table(f"{data}/place_lookup.parquet")
    )
    for source in job_class.SOURCES:
        rows = pq.read_table(f"{data}/{source}.parquet")
        for indices in np.array_split(
            np.random.default_rng(8).permutation(rows.num_rows), 3
        ):
            deliver_file(input_dir, source, rows.take(indices))

    class FailBeforeCommitJob(job_class):
        def apply(self, batch_df, version):
            super().apply(batch_df, version)
            if version == 1:
                raise RuntimeError("stopped on purpose")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        FailBeforeCommitJob(spark, str(input_dir), output_dir).catch_up(
            files_per_batch=1
        )
    return discover_queries()[name](spark, str(input_dir), output_dir).toArrow()


@pytest.fixture(scope="module")
def troubled_runs(spark, data, start_all, tmp_path_factory):
    folder = tmp_path_factory.mktemp("streams")
    return start_all(partial(run_shuffled_with_a_stop, spark, data, folder))


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_arrival_with_replayed_batch(troubled_runs, duck, name):
    assert_same_table(troubled_runs[name].result(), run_reference_sql(duck, name))


def test_streams_single_file_and_quarantines_null_keys(spark, data, duck):
    job = reports.ReportUpsert(spark, data)
    assert (
        job.catch_up().count()
        == run_reference_sql(duck, "stream_report_upsert").num_rows
    )
    invalid = duck.sql(
        "FROM daily_reports WHERE uid IS NULL OR report_date IS NULL"
    ).distinct()
    assert_same_table(job.quarantine.read().toArrow(), invalid.to_arrow_table())


def test_retractions_update_then_delete_first_death(spark, tmp_path):
    place = (7, *[None] * 6, "Alpha", *[None] * 4)
    deliver_file(tmp_path, "place_lookup", make_arrow_table(PLACE_LOOKUP, [place]))
    job = reports.FirstDeaths(spark, str(tmp_path))

    def ingest_reports(hour, deaths_by_day):
        rows = [
            (10 * hour + n, 7, day(n), at(hour), 9, d, 0)
            for n, d in deaths_by_day.items()
        ]
        deliver_file(tmp_path, "daily_reports", make_arrow_table(DAILY_REPORTS, rows))
        return collect_sorted(job.catch_up())

    assert ingest_reports(1, {2: 1, 3: 4}) == [("Alpha", day(2), 1, 1)]
    assert ingest_reports(2, {2: 0}) == [("Alpha", day(3), 1, 4)]
    assert ingest_reports(3, {3: None}) == []


def test_running_stream_applies_revision_to_null_count(spark, tmp_path):
    def write_report(hour, deaths):
        record = (hour, 7, day(1), at(hour), 10, deaths, 0)
        deliver_file(
            tmp_path, "daily_reports", make_arrow_table(DAILY_REPORTS, [record])
        )

    write_report(1, deaths=2)
    job = reports.GlobalRates(spark, str(tmp_path))
    query = job.start(interval="1 second")
    try:
        query.processAllAvailable()
        assert collect_sorted(job.result()) == [(day(1), 1, 10, 2, 0, 0.2, 0.0)]
        write_report(2, deaths=None)
        # The first call may return after a directory listing that began before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_sorted(job.result()) == [(day(1), 1, 10, None, 0, None, 0.0)]
    finally:
        query.stop()


def test_empty_file_version_deletes_rows_even_if_older_version_arrives_late(
    spark, tmp_path
):
    job = series_files.SeriesFiles(spark, str(tmp_path))

    def ingest_file(hour, text):
        record = (hour, "deaths.csv", "deaths", at(hour), text)
        deliver_file(tmp_path, "feed_files", make_arrow_table(FEED_FILES, [record]))
        return collect_sorted(job.catch_up())

    assert ingest_file(1, "Country/Region,3/1/20\nAlpha,?") == [
        ("deaths", "Alpha", day(1), 1, None)
    ]
    assert ingest_file(3, "") == []
    assert ingest_file(2, "Country/Region,3/1/20\nAlpha,5") == []


def test_new_file_version_reads_only_superseded_content(spark, tmp_path):
    job = series_files.SeriesFiles(spark, str(tmp_path), str(tmp_path))

    def make_record(file_id, name, month):
        received_at = datetime(2020, month, 1, tzinfo=UTC)
        return (
            file_id,
            name,
            "deaths",
            received_at,
            f"Country/Region,3/1/20\nAlpha,{file_id}",
        )

    deliver_file(
        tmp_path,
        "feed_files",
        make_arrow_table(FEED_FILES, [make_record(1, "a", 3), make_record(20, "b", 7)]),
    )
    job.catch_up()
    (march_file,) = tmp_path.glob("*/issue_texts/*/*/month=202003/*.parquet")
    march_file.write_text("unreadable on purpose, made up for the test")
    deliver_file(
        tmp_path,
        "feed_files",
        make_arrow_table(FEED_FILES, [make_record(300, "b", 8)] * 2),
    )
    assert collect_sorted(job.catch_up()) == [("deaths", "Alpha", day(1), 2, 301)]


def test_new_file_missing_key_column_fails_stream_until_fixed(spark, tmp_path):
    rows = make_arrow_table(
        DAILY_REPORTS, [(n, 7, day(n), at(n), 1, 0, 0) for n in (1, 2)]
    )
    job = reports.ReportUpsert(spark, str(tmp_path))
    deliver_file(tmp_path, "daily_reports", rows[:1])
    assert job.catch_up().count() == 1
    invalid_file = tmp_path / "daily_reports.parquet" / "faulty.parquet"
    pq.write_table(rows[1:].drop_columns("uid"), invalid_file)
    with pytest.raises(
        SchemaError, match="faulty.parquet lacks the required column: uid"
    ):
        job.catch_up()
    pq.write_table(rows[1:], invalid_file)
    assert job.catch_up().count() == 2
