"""Partition edges into blocks of connected regions that a single task can traverse to any depth.

A block-based search needs one iteration per block boundary on a path instead of one per edge, and
is exact for any partitioning. Regions are built by graph contraction, so they do not rely on ids
or positions reflecting graph locality.
"""

import heapq
import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.operators.graph.components import contraction_levels
from geopanel.operators.skew import salted_join, spread
from geopanel.storage import checkpoint

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of edges per region, and the approximate number per block.
BLOCK_EDGES = 200_000

_MESSAGE_COLUMNS = ["id", "source", "cost"]


@dataclass(frozen=True)
class GraphBlocks:
    """``edges`` by ``block``, with ``entrances`` mapping each ``id`` to its out-edges' blocks."""

    edges: DataFrame
    entrances: DataFrame

    def offers(self, news: DataFrame) -> DataFrame:
        """Expand the frontier ``news`` to each block's min ``cost`` per ``id`` and ``source``."""
        frontier = checkpoint(news.join(self.entrances, "id"))
        active_blocks = frontier.selectExpr("entrance AS block").distinct()
        edge_groups = self.edges.join(active_blocks, "block", "left_semi").groupBy(
            "block"
        )
        # toDF assigns new attribute ids; without them Spark detects an ambiguous self-join.
        frontier_groups = spread(frontier.toDF(*frontier.columns), "entrance").groupBy(
            "entrance"
        )
        return frontier_groups.cogroup(edge_groups).applyInArrow(
            _propagate_within_block, news.select(_MESSAGE_COLUMNS).schema
        )


@contextmanager
def open_blocks(edges: DataFrame, n_edges: int) -> Iterator[GraphBlocks]:
    """Partition ``edges`` into blocks and cache them for the duration of the context.

    Expects distinct ``src``, ``dst`` pairs with an ``amount``. The cache is backed by a checkpoint,
    from which partitions are recomputed if an executor is lost.
    """
    n_blocks = math.ceil(n_edges / BLOCK_EDGES)
    regions = _assign_regions(edges, may_grow=n_blocks > 1)
    # Salt hubs that exceed the region size limit across several blocks.
    salt_expr = f"pmod(xxhash64(dst), ceil(degree / {BLOCK_EDGES}))"
    assigned_edges = checkpoint(
        salted_join(edges, regions, ["src"], by=["dst"]).selectExpr(
            "src",
            "dst",
            "amount",
            f"pmod(xxhash64(region, {salt_expr}), {n_blocks}) AS block",
        )
    )
    cached_edges = spread(assigned_edges, "block").persist()
    vertex_blocks = cached_edges.selectExpr("src AS id", "block AS entrance")
    try:
        yield GraphBlocks(cached_edges, checkpoint(vertex_blocks.distinct()))
    finally:
        cached_edges.unpersist()


def _assign_regions(edges: DataFrame, may_grow: bool) -> DataFrame:
    """Return the ``degree`` and ``region`` (largest cluster within the limit) of each ``src``."""
    degrees = edges.groupBy("src").agg(F.count("*").alias("degree"))
    regions = degrees.withColumn("region", F.xxhash64("src"))
    hashed_edges = edges.selectExpr("xxhash64(src) AS src", "xxhash64(dst) AS dst")
    for level in contraction_levels(hashed_edges) if may_grow else []:
        # Regions that have stopped growing do not appear in later levels.
        labelled = regions.join(level.toDF("region", "label"), "region", "left")
        labelled = checkpoint(
            labelled.withColumn("label", F.coalesce("label", "region"))
        )
        sizes = labelled.groupBy("label").agg(F.sum("degree").alias("n_edges"))
        regions = salted_join(labelled, sizes, ["label"], by=["src"]).selectExpr(
            "src", "degree", f"if(n_edges <= {BLOCK_EDGES}, label, region) AS region"
        )
    return regions


def _propagate_within_block(news: pa.Table, edges: pa.Table) -> pa.Table:
    adjacency = defaultdict(list)
    seeds_by_source = defaultdict(list)
    for src, dst, weight in zip(
        *edges.select(["src", "dst", "amount"]).to_pydict().values()
    ):
        adjacency[src].append((dst, weight))
    news = news.select(_MESSAGE_COLUMNS)
    for vertex, source, cost in zip(*news.to_pydict().values()):
        seeds_by_source[source].append((cost, vertex))

    def compute_source_costs(source: int) -> pa.Table:
        costs = _run_dijkstra(adjacency, seeds_by_source[source])
        columns = [list(costs), [source] * len(costs), list(costs.values())]
        return pa.table(columns, schema=news.schema)

    return pa.concat_tables(map(compute_source_costs, seeds_by_source))


def _run_dijkstra(adjacency: Mapping, queue: list[tuple]) -> dict:
    """Run multi-source Dijkstra from the initial ``(cost, vertex)`` pairs in ``queue``."""
    heapq.heapify(queue)
    costs = {}
    while queue:
        cost, vertex = heapq.heappop(queue)
        if vertex not in costs:
            costs[vertex] = cost
            for neighbour, weight in adjacency.get(vertex, ()):
                if neighbour not in costs:
                    heapq.heappush(queue, (cost + weight, neighbour))
    return costs
