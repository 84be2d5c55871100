"""Fixtures for tables with injected nulls and duplicates, their DuckDB views and query results."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from geopanel.catalog import discover_queries
from geopanel.sources.tables import TABLE_NAMES
from tests.support import connect_duckdb, scalable_plans_only

NON_NULLABLE_COLUMNS = {
    "place_lookup": {"uid"},
    "daily_reports": {"report_id", "updated_at"},
    "feed_files": {"feed", "file_id", "file_name", "received_at"},
}
TABLES_WITHOUT_DUPLICATES = {"place_lookup", "feed_files"}


def inject_nulls_and_duplicates(name: str, table: pa.Table) -> pa.Table:
    """Set about 1% of values to null and duplicate some rows, where table constraints allow."""
    rng = random.Random(name)
    # Duplicate deliveries of a report must stay identical, so choose nulls by report_id.
    row_keys = (
        table["report_id"].to_pylist()
        if name == "daily_reports"
        else range(table.num_rows)
    )
    for index, field in enumerate(table.schema):
        if field.name not in NON_NULLABLE_COLUMNS.get(name, ()):
            keys_to_null = {key for key in row_keys if rng.random() < 0.01}
            take_indices = pa.array(
                [None if key in keys_to_null else i for i, key in enumerate(row_keys)]
            )
            table = table.set_column(index, field, table[index].take(take_indices))
    if name in TABLES_WITHOUT_DUPLICATES:
        return table
    return pa.concat_tables([table, table.take(list(range(0, table.num_rows, 25)))])


@pytest.fixture(scope="module", autouse=True)
def checked_plans():
    with scalable_plans_only():
        yield


@pytest.fixture(scope="session")
def data(tmp_path_factory) -> str:
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    output_dir = tmp_path_factory.mktemp("tables")
    for name in TABLE_NAMES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            inject_nulls_and_duplicates(name, table), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def duck(data):
    with connect_duckdb(data) as connection:
        yield connection


@pytest.fixture(scope="module")
def start_all(request):
    """Yield a function that submits ``task(name)`` for each ``name`` in the module's selected tests.

    Query planning dominates runtime on small tables, so running several queries concurrently takes
    little longer than running one. Each test then blocks on its own future.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield lambda task: {name: pool.submit(task, name) for name in dict.fromkeys(names)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def pending_results(spark, data, start_all):
    def run_query(name):
        result_df = discover_queries()[name](spark, data)
        # Execute the query now so that later actions rerun only the final stage.
        result_df.toArrow()
        return result_df

    return start_all(run_query)


@pytest.fixture
def result(pending_results, name):
    """Wait for and return the result of the query specified by the test's ``name`` parameter."""
    return pending_results[name].result()
