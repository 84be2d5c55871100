"""Range join for mapping intervals planned from row counts back onto the rows."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_intervals(
    df: DataFrame,
    pos_col: str,
    intervals: Sequence[tuple[int, ...]],
    names: Sequence[str],
) -> DataFrame:
    """Join each row to the interval that contains its ``pos_col`` value.

    ``intervals`` are integer tuples with field names ``names``, of which ``first`` and ``count``
    define the range. They are broadcast, so their number must not grow with the row count. The join
    uses as many equal-width buckets as there are intervals, so uniformly distributed rows are each
    compared with about two intervals.
    """
    columns = {
        name: pa.array([interval[i] for interval in intervals], pa.int64())
        for i, name in enumerate(names)
    }
    width = sum(columns["count"].to_pylist()) // max(1, len(intervals)) + 1
    bucketed_intervals = df.sparkSession.createDataFrame(pa.table(columns)).selectExpr(
        "*",
        f"explode(sequence(first div {width}, (first + count - 1) div {width})) AS bucket",
    )
    condition = f"{pos_col} div {width} = bucket AND {pos_col} BETWEEN first AND first + count - 1"
    return df.join(F.broadcast(bucketed_intervals), F.expr(condition)).drop("bucket")
