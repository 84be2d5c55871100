"""Tests for consistent hashing: parity with a per-key reference, balance and low data movement."""

from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geopanel.llm.sharding import (
    RING_BITS,
    assign_shards,
    build_hash_ring,
    write_shards,
)
from tests.llm.support import DOCUMENT_SCHEMA, with_clashing_columns
from tests.support import collect_sorted, settings, table


def get_shard_assignments(df, n_shards, **options) -> dict:
    return dict(
        assign_shards(df, n_shards, "id", **options).select("id", "shard").collect()
    )


def assert_contiguous_positions(sharded_df) -> None:
    positions = collect_sorted(sharded_df.select("shard", "slot"))
    shard_sizes = sorted(Counter(shard for shard, _ in positions).items())
    assert positions == [
        (shard, slot) for shard, size in shard_sizes for slot in range(size)
    ]


def test_assigns_keys_to_next_clockwise_shard_with_capacity(spark):
    nodes = build_hash_ring(5, virtual_nodes=4)
    keys_df = spark.range(503)
    hashed_keys = collect_sorted(
        keys_df.select(F.shiftrightunsigned(F.xxhash64("id"), 64 - RING_BITS), "id")
    )
    capacity, expected = [101, 101, 101, 100, 100], {}
    for step in range(len(nodes)):
        for key_hash, key in hashed_keys:
            shard = nodes[(bisect_left(nodes, (key_hash,)) + step) % len(nodes)].shard
            if key not in expected and capacity[shard]:
                expected[key], capacity[shard] = shard, capacity[shard] - 1
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert (
            get_shard_assignments(keys_df.repartition(7), 5, virtual_nodes=4)
            == expected
        )


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.2), (0.25, 0.12)])
def test_adding_shard_reassigns_few_rows(spark, slack, most_moved):
    before, after = (
        get_shard_assignments(spark.range(20_000), n, slack=slack) for n in (10, 11)
    )
    assert max(Counter(before.values()).values()) <= 2_000 * (1 + slack)
    reassigned_keys = [key for key in before if before[key] != after[key]]
    assert len(reassigned_keys) < most_moved * len(before)
    if slack:
        assert {after[key] for key in reassigned_keys} == {10}


def test_null_and_duplicate_keys_respect_shard_capacity(spark, losses):
    rows = (
        [(None, None)] * 40
        + [(7, "")] * 40
        + [(i, "x" * 100_000 * (i == 9)) for i in range(21)]
    )
    sharded_df = assign_shards(table(spark, DOCUMENT_SCHEMA, rows), 4)
    assert sorted(
        row["count"] for row in sharded_df.groupBy("shard").count().collect()
    ) == [
        *[25] * 3,
        26,
    ]
    assert Counter(
        map(tuple, sharded_df.select("doc_id", "text").collect())
    ) == Counter(rows)
    assert_contiguous_positions(sharded_df)


def test_preserves_other_columns_and_writes_shards_in_slot_order(spark, tmp_path):
    df = with_clashing_columns(
        spark.range(30).selectExpr("id AS doc_id", "'old' AS shard")
    )
    sharded_df = assign_shards(df, 3)
    assert sharded_df.columns == [*df.columns, "slot"]
    assert collect_sorted(sharded_df.drop("shard", "slot")) == collect_sorted(
        df.drop("shard")
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards" / "shard=2"))
    assert [row.slot for row in stored_df.collect()] == list(range(10))


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(table(spark, DOCUMENT_SCHEMA, []), 24).collect() == []
    with pytest.raises(ValueError, match="needs a shard"):
        assign_shards(table(spark, DOCUMENT_SCHEMA, []), 0)
