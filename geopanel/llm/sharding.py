"""Sharding by consistent hashing with virtual nodes and bounded loads.

Each key maps to the first virtual node clockwise from its hash. Once a shard is full, further keys
overflow clockwise to the next node whose shard has capacity (Mirrokni, Thorup and Zadimoghaddam
2018). Keys between two adjacent nodes share the same probe sequence, so overflow is computed from
one row count per node, regardless of table size.
"""

import math
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.llm.intervals import join_intervals
from geopanel.operators.ranking import number_rows

RING_BITS = 62
VIRTUAL_NODES = 256


class VirtualNode(NamedTuple):
    """One of a shard's positions on the hash ring."""

    point: int
    shard: int


class _SlotAssignment(NamedTuple):
    """A contiguous range of rows in ring order, assigned to consecutive slots of one shard."""

    first: int
    count: int
    shard: int
    first_slot: int


def build_hash_ring(
    n_shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> list[VirtualNode]:
    """Return all virtual nodes in ring order. Each shard's nodes are independent of other shards."""
    return sorted(
        VirtualNode(
            xxhash.xxh64_intdigest(f"{shard}/{replica}".encode()) >> 64 - RING_BITS,
            shard,
        )
        for shard in range(n_shards)
        for replica in range(virtual_nodes)
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Shard size is capped at ``1 + slack`` times the mean row count, rounded up. With zero slack,
    counts differ by at most one. More slack reassigns fewer rows when shards or rows are added.

    Null keys are hashed like any other key. Rows with duplicate keys share a ring position, in
    unspecified order, and overflow normally, so the cap still holds. Empty input gives empty output.
    Existing ``shard`` and ``slot`` columns are replaced; all other columns are kept.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Sharding needs a shard, a virtual node and a slack of 0 or more"
        )
    nodes = build_hash_ring(n_shards, virtual_nodes)
    hashed_df = df.select(
        F.shiftrightunsigned(F.xxhash64(key), 64 - RING_BITS).alias("point"),
        F.col(key).alias("key"),
        F.struct("*").alias("row"),
    )
    ranked_df = number_rows(hashed_df, ["point", "key"])
    arc_sizes = _arc_sizes(ranked_df, nodes)
    capacities = _shard_capacities(sum(arc_sizes.values()), n_shards, slack)
    assignments = _overflow_clockwise(arc_sizes, nodes, capacities)
    output_row = (
        F.col("row")
        .withField("shard", F.col("shard").cast("int"))
        .withField("slot", F.expr("first_slot + pos - first"))
    )
    assigned_df = join_intervals(ranked_df, "pos", assignments, _SlotAssignment._fields)
    return assigned_df.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as a new Parquet dataset, partitioned by shard in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _arc_sizes(hashed_df: DataFrame, nodes: list[VirtualNode]) -> dict[int, int]:
    """Count rows on the arc ending at each node, plus the wraparound arc after the last node."""
    boundaries = [0, *(node.point + 1 for node in nodes), 1 << RING_BITS]
    arcs = [
        (low, high - low, arc)
        for arc, (low, high) in enumerate(pairwise(boundaries))
        if high > low
    ]
    joined_df = join_intervals(hashed_df, "point", arcs, ["first", "count", "arc"])
    return dict(joined_df.groupBy("arc").count().collect())


def _shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    base_capacity, remainder = divmod(n_rows + math.floor(n_rows * slack), n_shards)
    return [base_capacity + (shard < remainder) for shard in range(n_shards)]


def _overflow_clockwise(
    arc_sizes: Mapping[int, int], nodes: list[VirtualNode], capacities: list[int]
) -> list[_SlotAssignment]:
    """Assign slots, advancing overflow one node per round so a shard's own keys take priority."""
    pending, start_pos = [], 1
    for arc, size in sorted(arc_sizes.items()):
        pending.append((arc, start_pos, size))
        start_pos += size

    assignments, loads = [], [0] * len(capacities)
    while pending:
        overflow = []
        for node_index, start_pos, count in pending:
            shard = nodes[node_index % len(nodes)].shard
            n_assigned = min(count, capacities[shard] - loads[shard])
            if n_assigned:
                assignments.append(
                    _SlotAssignment(start_pos, n_assigned, shard, loads[shard])
                )
                loads[shard] += n_assigned
            if n_assigned < count:
                overflow.append(
                    (node_index + 1, start_pos + n_assigned, count - n_assigned)
                )
        pending = overflow
    return assignments
