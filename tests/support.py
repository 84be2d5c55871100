"""Helpers for building small test tables and comparing results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geopanel.plain_sql import build_statement

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def parametrize_queries(*names: str) -> pytest.MarkDecorator:
    """Run a test once per query, passing the query's output through the ``result`` fixture."""
    return pytest.mark.parametrize("name", names)


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2020-03-01."""
    return date(2020, 3, 1) + timedelta(days=day_number - 1)


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sort_rows(df.collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows read by the Parquet scans of an already collected DataFrame."""
    return sum(get_operator_metrics(df, "Scan parquet", "numOutputRows"))


def get_operator_metrics(df: DataFrame, operator_prefix: str, metric: str) -> list[int]:
    """Return ``metric``, summed over tasks, for each matching operator of a collected ``df``."""
    values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().startswith(operator_prefix):
            values.append(node.metrics().apply(metric).value())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return values


@contextmanager
def scalable_plans_only() -> Iterator[None]:
    """Fail on cross joins or row-at-a-time Python UDFs when writing, checkpointing or collecting."""

    def with_plan_check(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            assert [
                operator for operator in UNSCALABLE_OPERATORS if operator in plan
            ] == []
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(
                ClassicDataFrame, name, with_plan_check(getattr(ClassicDataFrame, name))
            )
        patch.setattr(
            ClassicDataFrame,
            "write",
            property(with_plan_check(ClassicDataFrame.write.fget)),
        )
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate losing all executors by dropping cached blocks and unregistering shuffle outputs."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def read_stored_csv(output_dir: Path) -> pd.DataFrame:
    """Read the CSV part files with pandas, as a consumer outside Spark would."""
    parts = sorted(output_dir.glob("part-*.csv"))
    return pd.concat(
        pd.read_csv(part, keep_default_na=False, na_values="") for part in parts
    )


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def run_reference_sql(
    connection: duckdb.DuckDBPyConnection, query_name: str
) -> pa.Table:
    return connection.sql(build_statement(query_name)).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_column(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_column(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), name
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(expected.value_lengths()), name
        _assert_same_column(name, actual.flatten(), expected.flatten())
    elif pa.types.is_floating(actual.type):
        assert actual.type == expected.type, name
        values = [
            column.to_numpy(zero_copy_only=False) for column in (actual, expected)
        ]
        np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-10, err_msg=name)
    elif pa.types.is_timestamp(actual.type):
        assert actual.equals(expected.cast(actual.type)), name
    else:
        assert actual.equals(expected), f"{name}: {actual.diff(expected)[:500]}"
