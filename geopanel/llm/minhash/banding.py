"""Tensored LSH banding: many hash tables from few MinHash values (Andoni and Indyk 2006).

Each signature is split into half-bands, and each half-band is hashed to a half key. Every pair of
half keys forms the key of one table, so signature length grows with the square root of the table
count: 25 half-bands of 5 values give 300 tables with 10-value keys, for which standard banding
needs 3,000 values.
"""

import math
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.llm.minhash.shingles import mix64
from geopanel.operators.skew import HotKeys, spread
from geopanel.storage import checkpoint

FALSE_NEGATIVE_RATE = 1e-5

# Use the longest half-band on which sets at the threshold collide with at least this probability.
_HALF_COLLISION_PROBABILITY = 0.4
_MAX_HALF_VALUES = 8
_SEED = 13
# Small enough for a batch to stay in the CPU cache while all hash functions are applied to it.
_SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Banding:
    """An LSH scheme with ``n_halves`` half-bands of ``half_values`` MinHash values each."""

    n_halves: int
    half_values: int

    @classmethod
    def for_threshold(
        cls, threshold: float, max_miss_rate: float = FALSE_NEGATIVE_RATE
    ) -> Self:
        """Choose the fewest half-bands that meet ``max_miss_rate`` for pairs at ``threshold``."""
        lengths = range(1, _MAX_HALF_VALUES + 1)
        half_values = max(
            (n for n in lengths if threshold**n >= _HALF_COLLISION_PROBABILITY),
            default=1,
        )
        schemes = (cls(n_halves, half_values) for n_halves in count(2))
        return next(
            scheme
            for scheme in schemes
            if scheme.miss_chance(threshold) <= max_miss_rate
        )

    @property
    def n_tables(self) -> int:
        """Number of hash tables, one per pair of half-bands."""
        return math.comb(self.n_halves, 2)

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that sets of this Jaccard similarity share under two half keys."""
        p_match = similarity**self.half_values
        return (1 - p_match) ** (self.n_halves - 1) * (
            1 + (self.n_halves - 1) * p_match
        )

    def halves(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of half keys per set. Keys of different half-bands never collide."""
        signatures = _minhash_signatures(sets, self.n_halves * self.half_values)
        keys = mix64(np.arange(self.n_halves, dtype=np.uint64))[:, None]
        for values in signatures.reshape(self.half_values, self.n_halves, len(sets)):
            keys = mix64(keys + values)
        return keys.view(np.int64).T


def find_candidate_groups(sets: DataFrame) -> DataFrame:
    """Return candidate groups as distinct (``pivot``, ``id``) rows, given ``id`` and ``halves``.

    A bucket's pivot is its minimum id, and buckets with the same pivot are merged. Any two sets
    that collide in a table therefore share a pivot, without enumerating pairs. Half keys unique to
    one set cannot cause a collision, so they are dropped before table keys are built.
    """
    shared = _with_pivots(sets.selectExpr("id", "explode(halves) AS key")).select(
        "id", "key"
    )
    half_keys = F.expr("sort_array(collect_list(key)) AS halves")
    table_keys = (
        spread(shared, "id")
        .groupBy("id")
        .agg(half_keys)
        .selectExpr("id", "halves", "posexplode(halves) AS (place, second)")
        .selectExpr("id", "second", "explode(slice(halves, 1, place)) AS first")
        .selectExpr("id", "xxhash64(first, second) AS key")
    )
    return _with_pivots(table_keys).select("pivot", "id").distinct()


def _with_pivots(df: DataFrame) -> DataFrame:
    """Keep rows with a duplicated ``key`` and add that key's minimum ``id`` as ``pivot``."""
    key_counts = df.groupBy("key").agg(
        F.count("*").alias("count"), F.min("id").alias("pivot")
    )
    buckets = checkpoint(key_counts.filter("count > 1"))
    hot_keys = HotKeys.of_counts(buckets, ["key"])
    return hot_keys.split(df, ["id"]).join(
        hot_keys.copy(buckets).hint("merge"), ["key", "salt"]
    )


def _minhash_signatures(sets: list[np.ndarray], n_hashes: int) -> np.ndarray:
    """Compute each set's MinHash signature. Each hash function multiplies by an odd constant."""
    factors = (
        np.random.default_rng(_SEED).integers(1 << 32, size=n_hashes, dtype=np.uint32)
        | 1
    )
    signatures = np.full((n_hashes, len(sets)), np.iinfo(np.uint32).max, np.uint32)
    shingles = np.concatenate([np.empty(0, np.uint64), *sets]).astype(np.uint32)
    set_ids = np.arange(len(sets)).repeat([len(shingle_set) for shingle_set in sets])
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        offsets = np.flatnonzero(np.diff(set_ids[batch], prepend=-1))
        minima = [
            np.minimum.reduceat(shingles[batch] * factor, offsets) for factor in factors
        ]
        batch_set_ids = set_ids[batch][offsets]
        signatures[:, batch_set_ids] = np.minimum(signatures[:, batch_set_ids], minima)
    return signatures
