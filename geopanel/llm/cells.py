"""Stream any number of queries through an index whose cells each fit in a single task."""

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.session import get_parallelism

VISITORS_AT_ONCE = 1_024
# A cell holds one core's share of the rows, subject to a minimum row and maximum value count.
MIN_CELL_ROWS = 4_096
MAX_CELL_VALUES = 1 << 22

CellQueryFn = Callable[[pa.Table], pa.Table]


def rows_per_cell(spark: SparkSession, n_rows: int, n_dimensions: int) -> int:
    """Return a cell size that uses all cores and fits in a task. Extra cells replicate queries."""
    n_tasks = min(get_parallelism(spark), spark.sparkContext.defaultParallelism)
    return min(
        max(MIN_CELL_ROWS, math.ceil(n_rows / n_tasks)),
        MAX_CELL_VALUES // n_dimensions + 1,
    )


def query_cells(
    index_df: DataFrame,
    query_df: DataFrame,
    build_query_fn: Callable[[pa.Table], CellQueryFn],
    schema: str,
) -> DataFrame:
    """Run each query against the index rows in its ``cell``. Cells are numbered from 0.

    ``build_query_fn`` takes one cell's index rows and returns a function that processes a batch of
    queries. Each index row is shuffled once regardless of the number of queries, and a task holds
    one cell and one batch at a time. Cells with no index rows or no queries are skipped.
    """

    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(_runs(batches), itemgetter(0)):
            index_tables, query_fn = [], None
            for _, is_query, rows in runs:
                if not is_query:
                    index_tables.append(rows)
                elif index_tables:
                    query_fn = query_fn or build_query_fn(
                        pa.concat_tables(index_tables)
                    )
                    for start in range(0, len(rows), VISITORS_AT_ONCE):
                        yield from query_fn(
                            rows.slice(start, VISITORS_AT_ONCE)
                        ).to_batches()

    def pack_side(df: DataFrame, name: str) -> DataFrame:
        fields = F.struct(*df.drop("cell").columns).alias(name)
        return df.select("cell", F.lit(name == "visitor").alias("is_visitor"), fields)

    combined = pack_side(index_df, "resident").unionByName(
        pack_side(query_df, "visitor"), True
    )
    # Assign cells to partitions round-robin, since hash partitioning so few keys would cause skew.
    partitioned = combined.repartitionById(
        get_parallelism(combined.sparkSession), F.col("cell").cast("int")
    )
    return partitioned.sortWithinPartitions("cell", "is_visitor").mapInArrow(
        query_partition, schema
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.Table]]:
    """Split batches into runs by cell and side (index or query), unpacking that side's columns."""
    for batch in filter(len, batches):
        cells = batch["cell"].to_numpy()
        is_query = batch["is_visitor"].to_numpy(zero_copy_only=False)
        boundaries = (
            np.flatnonzero((cells[1:] != cells[:-1]) | (is_query[1:] != is_query[:-1]))
            + 1
        )
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            rows = batch["visitor" if is_query[start] else "resident"][start:stop]
            yield cells[start], is_query[start], pa.Table.from_struct_array(rows)
