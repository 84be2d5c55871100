"""Deterministic, hash-based train/test splitting and cross-validation fold assignment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One row in five is held out for testing, and the rest are split into three folds. The two numbers
# are coprime, so a single hash can determine both assignments without bias.
TEST_SPLIT_MODULUS = 5
N_FOLDS = 3


def with_split(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Add an ``is_test`` flag and a ``fold`` column, which is null for test rows.

    Both depend only on a hash of the seed and the row's keys. Unlike with ``randomSplit``,
    assignments are stable across repartitioning, task retries and newly added rows.
    """
    is_test = f"draw % {TEST_SPLIT_MODULUS} = 0"
    return df.withColumn("draw", _hash_keys(keys, seed)).selectExpr(
        *df.columns,
        f"{is_test} AS is_test",
        f"if({is_test}, NULL, int(draw % {N_FOLDS})) AS fold",
    )


def assign_fold(keys: Sequence[str], seed: int) -> Column:
    """Assign folds as in ``with_split``, without holding out a test set."""
    return (_hash_keys(keys, seed) % N_FOLDS).cast("int")


def _hash_keys(keys: Sequence[str], seed: int) -> Column:
    hash_input = F.concat_ws(
        ":", F.lit(str(seed)), *(F.col(key).cast("string") for key in keys)
    )
    return F.conv(F.substring(F.md5(hash_input), 1, 8), 16, 10).cast("bigint")
