"""Differences and rolling window aggregates over daily time series.

The input has at most one row per entity and day, so window partition size is bounded by the number
of days, regardless of an entity's raw row count. All windows share one shuffle and one sort.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from geopanel.operators.skew import spread

# Rolling window sizes by column suffix. Sizes are in rows, so missing days widen the date range.
FRAME_ROWS = {"week": 7, "month": 31}


def entity_date_window(entity_col: str) -> WindowSpec:
    """Return a window partitioned by ``entity_col`` and ordered by ``report_date``."""
    return Window.partitionBy(entity_col).orderBy("report_date")


def with_changes(df: DataFrame, entity_col: str, counters: Sequence[str]) -> DataFrame:
    """Add ``<counter>_change``, the difference from the previous row; null if either is null."""
    window = entity_date_window(entity_col)
    return df.withColumns(
        {f"{name}_change": F.col(name) - F.lag(name).over(window) for name in counters}
    )


def with_rolling_features(
    df: DataFrame,
    entity_col: str,
    counters: Sequence[str],
    levels: Sequence[str] = (),
    frame_rows: Mapping[str, int] = FRAME_ROWS,
) -> DataFrame:
    """Add differences and their rolling sums for ``counters``, and rolling means for ``levels``.

    Windows include the current row and are partial at the start of a series. Null counts are
    filled with 0 only after differencing, so growth across a null is dropped rather than reported
    as a one-day spike. Non-measure columns come first, then each measure and its derived columns.

    Spark recomputes a sliding window for every row, so rolling sums are computed as the difference
    of two running totals instead. To avoid losing precision in that subtraction, levels are split
    into an integer part, which sums exactly, and a small fractional part.
    """
    over_clause = f"OVER (PARTITION BY {entity_col} ORDER BY report_date)"

    def rolling_sum(total_col: str, size: int) -> str:
        return f"({total_col} - coalesce(lag({total_col}, {size}) {over_clause}, 0))"

    running_totals = []
    columns = [name for name in df.columns if name not in (*counters, *levels)]
    for name in levels:
        int_col = f"{name}_whole"
        frac_col = f"{name}_rest"
        count_col = f"{name}_count"
        running_totals += [
            f"sum(rint({name})) {over_clause} AS {int_col}",
            f"sum({name} - rint({name})) {over_clause} AS {frac_col}",
            f"count({name}) {over_clause} AS {count_col}",
        ]
        columns.append(name)
        for suffix, size in frame_rows.items():
            sum_sql = f"{rolling_sum(int_col, size)} + {rolling_sum(frac_col, size)}"
            columns.append(
                f"try_divide({sum_sql}, {rolling_sum(count_col, size)}) AS {name}_{suffix}"
            )
    for name in counters:
        change_col = f"{name}_change"
        growth_col = f"{name}_growth"
        running_totals.append(
            f"sum(coalesce({change_col}, 0)) {over_clause} AS {growth_col}"
        )
        columns += [
            f"coalesce({name}, 0) AS {name}",
            f"coalesce({change_col}, 0) AS {change_col}",
        ]
        for suffix, size in frame_rows.items():
            columns.append(f"{rolling_sum(growth_col, size)} AS {name}_{suffix}")

    changes = with_changes(spread(df, entity_col), entity_col, counters)
    return changes.selectExpr("*", *running_totals).selectExpr(*columns)
