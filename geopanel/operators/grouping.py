"""Aggregation over high-cardinality keys without exhausting task memory.

Spark runs partial aggregation in the scan task, which then holds every key in its file split.
Splits are sized by compressed bytes and can decompress to gigabytes.
"""

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from geopanel.session import get_shuffle_partitions

# Target number of key and aggregation buffer values per task, across all its groups.
VALUES_PER_TASK = 7_500_000
# Up to this many partitions a shuffle writes rows straight to disk. With more, it buffers them.
_UNBUFFERED_PARTITIONS = 200
# Top-k sketch size. A key outside the top k accounts for at most about 1/k of the rows.
_MAX_HOT_KEYS = 1_000
# With fewer series per task than this, partitioning by series would cause skew.
_MIN_SERIES_PER_TASK = 100
# Types that cannot be hashed, or whose equal values can hash differently.
_UNHASHABLE = re.compile(r"\b(map<|variant\b|collate )")


def aggregate_high_cardinality(
    df: DataFrame,
    keys: Sequence[str],
    values_per_group: int,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``aggregate``, which groups by ``keys``, repartitioning first if memory requires it.

    A first pass estimates key cardinality. If the groups exceed one task's budget, rows are
    repartitioned before aggregation into as many tasks as needed, capped at the larger of 200 and
    the session's shuffle partitions. Hot keys keep map-side partial aggregation so their rows are
    never shuffled to a single task. The estimates affect only partitioning, not the result.

    Rows whose keys differ only in date columns form a series and are usually adjacent. Where
    possible, a series stays in one partition so its repeated keys compress well in the shuffle.
    """
    hashable_keys = [
        key for key in keys if not _UNHASHABLE.search(dict(df.dtypes)[key])
    ]
    if not hashable_keys:
        return aggregate(df)
    groups_per_task = VALUES_PER_TASK / values_per_group
    n_groups, partition_keys, hot_hashes = _sketch_keys(
        df, hashable_keys, groups_per_task
    )
    if n_groups <= groups_per_task:
        return aggregate(df)

    spark = df.sparkSession
    target_tasks = max(
        math.ceil(n_groups / groups_per_task), spark.sparkContext.defaultParallelism
    )
    n_tasks = min(
        target_tasks, max(_UNBUFFERED_PARTITIONS, get_shuffle_partitions(spark))
    )
    if not hot_hashes:
        return aggregate(df.repartition(n_tasks, *partition_keys))
    is_hot = F.xxhash64(*partition_keys).isin(hot_hashes)
    non_hot_df = df.filter(~is_hot).repartition(n_tasks, *partition_keys)
    return aggregate(non_hot_df).union(aggregate(df.filter(is_hot)))


def _sketch_keys(
    df: DataFrame, keys: list[str], groups_per_task: float
) -> tuple[int, list[str], list[int]]:
    """Return the group count to plan for, the partition keys, and their hot values' hashes."""

    def get_hot_hashes(frequencies: list[Row]) -> list[int]:
        return [
            key_hash for key_hash, n_rows in frequencies if n_rows > groups_per_task
        ]

    date_keys = [key for key in keys if dict(df.dtypes)[key] == "date"]
    series_keys = [key for key in keys if key not in date_keys]
    key_sets = {"keys": keys}
    sketches = ["approx_count_distinct(keys)", f"approx_top_k(keys, {_MAX_HOT_KEYS})"]
    if date_keys and series_keys:
        key_sets |= {"dates": date_keys, "series": series_keys}
        sketches += [
            "approx_count_distinct(dates)",
            f"approx_top_k(series, {_MAX_HOT_KEYS})",
        ]
    hashed_df = df.select(
        *(F.xxhash64(*columns).alias(name) for name, columns in key_sets.items())
    )
    n_groups, key_frequencies, *series_stats = hashed_df.selectExpr(*sketches).first()

    if series_stats and n_groups > groups_per_task:
        n_days = series_stats[0]
        hot_series = get_hot_hashes(series_stats[1])
        # A series has at most one group per day, and any scan task may hold all the hot series.
        if n_days * max(_MIN_SERIES_PER_TASK, len(hot_series)) <= groups_per_task:
            # Partitioning by series is less even, so add three standard deviations of headroom.
            return (
                math.ceil(n_groups * (1 + 3 * math.sqrt(n_days / groups_per_task))),
                series_keys,
                hot_series,
            )
    return n_groups, keys, get_hot_hashes(key_frequencies)
