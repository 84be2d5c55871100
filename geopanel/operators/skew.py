"""Helpers for mitigating data skew by distributing hot keys across tasks.

Adaptive Query Execution (AQE) only splits a skewed join when both sides read directly from a
shuffle, and it detects skew by input size in bytes. These helpers cover the remaining cases: joins
against an aggregate, joins with high fan-out, and groups collected into arrays.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.session import get_parallelism
from geopanel.storage import checkpoint

ROWS_PER_SALT = 10_000
# Maximum row count for broadcasting a narrow table (a few columns of bounded width).
BROADCAST_ROWS = 250_000
# Caps the broadcast hot key list. Any excluded key holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000
# Keys with up to this multiple of tile_rows are cheaper to join directly than to detect and salt.
_UNTILED_SIDES = 5
# A Parquet file up to this size may be a single row group, which only one task can read.
_UNSPLIT_SCAN_BYTES = 128 << 20


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` before a step that is expensive relative to its input size.

    The explicit partition count prevents AQE from coalescing the partitions.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def is_small_scan(rows: DataFrame) -> bool:
    """Return whether the estimated size is small enough to need ``spread`` before costly work."""
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < _UNSPLIT_SCAN_BYTES
    )


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a DataFrame and the number of salt buckets each one needs."""

    keys: Sequence[str]
    table: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
    ) -> Self:
        """Count ``rows`` by key and allocate one salt bucket per ``rows_per_salt`` rows."""
        return cls.of_counts(rows.groupBy(*keys).count(), keys, rows_per_salt)

    @classmethod
    def of_counts(
        cls, counts: DataFrame, keys: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
    ) -> Self:
        """Detect hot keys like ``of``, using a precomputed per-key ``count`` column."""
        hot_key_cols = [f"hot_{key}" for key in keys]
        num_salts_expr = f"int(ceil(count / {rows_per_salt}))"
        salt_counts_df = counts.selectExpr(*keys, num_salts_expr).toDF(
            *hot_key_cols, "salts"
        )
        # Break ties by key so the limit is deterministic and both join sides see the same keys.
        hot_keys_df = salt_counts_df.filter("salts > 1").orderBy(
            F.desc("salts"), *hot_key_cols
        )
        return cls(keys, hot_keys_df.limit(MAX_HOT_KEYS))

    def pinned(self) -> Self:
        """Return a copy with the hot key table checkpointed for reuse across jobs."""
        return replace(self, table=checkpoint(self.table))

    def split(
        self, rows: DataFrame, by: Sequence[str], name: str = "salt"
    ) -> DataFrame:
        """Salt each row by hashing the ``by`` columns, so task retries assign the same salt."""
        salt_col = F.expr(
            f"int(pmod(xxhash64({', '.join(by)}), coalesce(salts, 1))) AS {name}"
        )
        return self._with_salts(rows).select(*rows.columns, salt_col)

    def copy(self, rows: DataFrame, name: str = "salt") -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        salt_col = F.expr(f"explode(sequence(0, coalesce(salts, 1) - 1)) AS {name}")
        return self._with_salts(rows).select(*rows.columns, salt_col)

    def _with_salts(self, rows: DataFrame) -> DataFrame:
        join_condition = F.expr(
            " AND ".join(f"{key} <=> hot_{key}" for key in self.keys)
        )
        return rows.join(F.broadcast(self.table), join_condition, "left")


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting hot keys in ``skewed`` by hashing the ``by`` columns."""
    hot_keys = HotKeys.of(skewed, keys)
    return (
        hot_keys.split(skewed, by)
        .join(hot_keys.copy(other), [*keys, "salt"], how)
        .drop("salt")
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a small ``table`` to avoid a shuffle; otherwise use ``salted_join``."""
    lookup_df = checkpoint(table)
    if lookup_df.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, by, how)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint a narrow ``table`` and add a broadcast hint if it is within ``BROADCAST_ROWS``."""
    df = checkpoint(table)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_by: Sequence[str],
    right_by: Sequence[str],
    tile_rows: int,
    max_key_rows: float = math.inf,
) -> DataFrame:
    """Inner join many-to-many, salting hot keys into tiles of about ``tile_rows`` rows per side.

    Hot key detection is skipped if ``max_key_rows``, an upper bound on rows per key, is low enough.
    """
    keys = [key]
    if max_key_rows > _UNTILED_SIDES * tile_rows:
        left_hot_keys = HotKeys.of(left, [key], tile_rows)
        right_hot_keys = HotKeys.of(right, [key], tile_rows)
        left = right_hot_keys.copy(
            left_hot_keys.split(left, left_by, "left_salt"), "right_salt"
        )
        right = left_hot_keys.copy(
            right_hot_keys.split(right, right_by, "right_salt"), "left_salt"
        )
        keys += ["left_salt", "right_salt"]
    return (
        spread(left, *keys)
        .join(spread(right, *keys).hint("merge"), keys)
        .drop(*keys[1:])
    )
