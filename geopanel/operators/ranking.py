"""Top-k selection, row numbering and running totals without a single-partition table sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopanel.storage import checkpoint

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index in this many low bits, below the partition id.
_ROW_NUMBER_BITS = 33


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``pos``. Only those rows are ranked in one task."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("pos"), "*"
    )


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows for each key with a 1-based ``pos``.

    Spark also applies the limit before the shuffle, so even a heavily skewed key sends at most
    ``k`` rows from each task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("pos", position).filter(F.col("pos") <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_k_per_key(df, keys, order_by, 1).drop("pos")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the latest row according to ``recency_cols``."""
    return first_per_key(df, keys, [F.desc(name) for name in recency_cols])


def running_total(
    df: DataFrame, order_by: Order, amount: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of the integer ``amount`` through the current row.

    Rows are range-partitioned and summed in parallel, then each partition is offset by the total
    of the preceding ones. Range boundaries come from sampling, so a checkpoint ensures that both
    steps read the same partitions.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    offset = _compute_range_offsets(partitioned_df, F.col("range"), amount)
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.withColumn(
        output_col, offset + F.sum(amount).over(window)
    ).drop("range")


def number_rows(
    df: DataFrame, order_by: Order, position_type: str = "bigint"
) -> DataFrame:
    """Prepend a 1-based global row number ``pos`` using one distributed sort."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = checkpoint(
        sorted_df.withColumn("pos", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("pos", _ROW_NUMBER_BITS).cast("int")
    offset = _compute_range_offsets(partitioned_df, partition_id, F.lit(1))
    position = offset + F.col("pos") % (1 << _ROW_NUMBER_BITS) + 1
    return partitioned_df.select(position.cast(position_type).alias("pos"), *df.columns)


def _compute_range_offsets(
    partitioned_df: DataFrame, partition_id: Column, amount: Column
) -> Column:
    totals = dict(partitioned_df.groupBy(partition_id).agg(F.sum(amount)).collect())
    offsets = accumulate(
        (totals.get(i) or 0 for i in range(max(totals, default=0))), initial=0
    )
    return F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
