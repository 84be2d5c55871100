"""Shortest paths from every vertex to a few landmarks, following edges from ``src`` to ``dst``.

A landmark is at distance 0 from itself, provided that it is an edge endpoint. Vertices that cannot
reach a landmark have no row for it.

The search advances one hop per step, which converges quickly on graphs with hubs. On high-diameter
graphs it switches to block-based traversal so the number of shuffles no longer tracks the depth.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.operators.graph.blocks import open_blocks
from geopanel.operators.graph.messaging import MessageGraph, open_channels
from geopanel.operators.ranking import Order, first_per_key, number_rows
from geopanel.operators.skew import lookup_join, salted_join
from geopanel.storage import checkpoint

# An unbounded search switches to block-based traversal if unfinished after this many steps.
SHALLOW_STEPS = 18

_STEPS_PER_CHECKPOINT = 6
# A route's cost packs its leg count into this many low bits, with the primary sort key above them.
_LEG_BITS = 28


def hop_counts(
    edges: DataFrame, landmarks: Sequence, max_hops: int | None = None
) -> DataFrame:
    """Return the minimum ``hops`` per ``id`` and ``landmark``, optionally up to ``max_hops``."""
    limit = math.inf if max_hops is None else max_hops
    costs = _compute_landmark_costs(edges, landmarks, "1", limit).filter(
        F.col("cost") <= limit
    )
    return costs.selectExpr("id", "landmark", "int(cost) AS hops")


def shortest_routes(
    edges: DataFrame, landmarks: Sequence, length_col: str
) -> DataFrame:
    """Return the minimum ``route_length`` and its ``legs`` per ``id`` and ``landmark``.

    Ties are broken by fewest legs. ``length_col`` names an edge column of non-negative integers.
    """
    costs = _compute_landmark_costs(
        edges, landmarks, f"{length_col} * {1 << _LEG_BITS}L + 1", math.inf
    )
    return costs.selectExpr(
        "id",
        "landmark",
        f"shiftright(cost, {_LEG_BITS}) AS route_length",
        f"int(cost % {1 << _LEG_BITS}) AS legs",
    )


def first_ancestors(
    vertices: DataFrame, edges: DataFrame, order_by: Order
) -> DataFrame:
    """Add each vertex's first ``ancestor`` by ``order_by``, and the minimum ``hops`` from it.

    ``ancestor`` is a struct of that vertex's full row. Every vertex is its own ancestor at 0 hops.
    ``order_by`` must define a total order. The search starts from all vertices at once, using each
    one's row number as its initial cost.
    """
    ranked = number_rows(vertices, order_by)

    def init_state(_: DataFrame) -> DataFrame:
        return ranked.selectExpr("id", f"shiftleft(pos, {_LEG_BITS}) AS cost")

    costs = _compute_min_costs(
        edges.selectExpr("src", "dst", "1 AS edge_cost"), init_state, math.inf
    )
    with_ancestor_pos = ranked.join(costs, "id", "left").selectExpr(
        *vertices.columns,
        f"coalesce(shiftright(cost, {_LEG_BITS}), pos) AS pos",
        f"coalesce(int(cost % {1 << _LEG_BITS}), 0) AS hops",
    )
    ancestors = ranked.select("pos", F.struct(*vertices.columns).alias("ancestor"))
    return lookup_join(with_ancestor_pos, ancestors, ["pos"], by=["id"]).drop("pos")


def as_distance_maps(hops: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return one row per vertex with ``distances``, a map of reachable landmarks to hop counts."""
    entries = F.expr(
        "sort_array(collect_list(if(isnull(hops), NULL, struct(landmark, hops))))"
    )
    vertex_hops = vertices.select("id").join(hops, "id", "left")
    return vertex_hops.groupBy("id").agg(F.map_from_entries(entries).alias("distances"))


def next_hops(edges: DataFrame, hops: DataFrame) -> DataFrame:
    """Build a routing table of ``id``, ``landmark``, ``hops`` and next hop from ``hop_counts``.

    ``next_id`` is the lowest of the ``n_choices`` distinct neighbours that are one hop closer, so
    following it traces a shortest path. A landmark has no row for itself. If the counts were capped
    by ``max_hops``, the table extends one hop past that limit. Each edge is joined once for all
    landmarks, and hub edges are salted across tasks.
    """
    distance_map = F.expr("map_from_entries(collect_list(struct(landmark, hops)))")
    distances = checkpoint(hops.groupBy("id").agg(distance_map))
    distinct_edges = checkpoint(
        edges.filter("src <> dst").select("src", "dst").distinct()
    )
    candidates = (
        salted_join(distinct_edges, distances.toDF("dst", "ahead"), ["dst"], by=["src"])
        .selectExpr("src AS id", "dst", "explode(ahead) AS (landmark, remaining)")
        .filter("id <> landmark")
        .groupBy("id", "landmark", F.expr("remaining + 1 AS hops"))
        .agg(F.min("dst").alias("next_id"), F.count("*").alias("n_choices"))
    )
    return first_per_key(candidates, ["id", "landmark"], ["hops"])


def _compute_landmark_costs(
    edges: DataFrame, landmarks: Sequence, edge_cost: str, max_steps: float
) -> DataFrame:
    """Search backwards from the landmarks, returning ``id``, ``landmark`` and ``cost``."""
    # If there are no landmarks, use a null placeholder that matches no vertex.
    targets = list(dict.fromkeys(landmarks)) or [None]

    def init_state(vertices: DataFrame) -> DataFrame:
        costs = (F.when(F.col("id") == target, F.expr("0L")) for target in targets)
        return vertices.filter(F.col("id").isin(targets)).select("id", *costs)

    reversed_edges = edges.selectExpr(
        "dst AS src", "src AS dst", f"{edge_cost} AS edge_cost"
    )
    costs = _compute_min_costs(reversed_edges, init_state, max_steps)
    landmark_ids = F.array(
        *(F.lit(target).cast(costs.schema["id"].dataType) for target in targets)
    )
    return costs.select("id", F.get(landmark_ids, "source").alias("landmark"), "cost")


def _compute_min_costs(
    edges: DataFrame, start: Callable[[DataFrame], DataFrame], max_steps: float
) -> DataFrame:
    """Relax edges until no cost decreases, returning ``id``, ``source`` and ``cost``.

    ``start`` maps the edge endpoints to the initial state: an ``id`` and a cost column per source.
    Each vertex stores all its costs in one row, so a step traverses each edge only once, and only
    updated vertices send messages. The search may stop after ``max_steps`` hops.
    """
    with open_channels(edges, "edge_cost", merge="min", frontier_only=True) as graph:
        state = start(graph.vertices)
        cost_cols = [f"cost_{source}" for source in range(len(state.columns) - 1)]
        state = state.toDF("id", *cost_cols).withColumn("is_news", F.lit(True))
        n_steps = 0
        while True:
            for _ in range(min(_STEPS_PER_CHECKPOINT, max_steps - n_steps)):
                state = _relax(graph, state, cost_cols)
                n_steps += 1
            state = checkpoint(state)
            is_finished = n_steps == max_steps or state.filter("is_news").isEmpty()
            if is_finished or n_steps >= SHALLOW_STEPS:
                break

        exploded_costs = F.posexplode(F.array(*cost_cols)).alias("source", "cost")
        costs = state.select("id", exploded_costs, "is_news").filter("cost IS NOT NULL")
        return (costs if is_finished else _propagate_across_blocks(graph, costs)).drop(
            "is_news"
        )


def _relax(
    graph: MessageGraph, state: DataFrame, cost_cols: Sequence[str]
) -> DataFrame:
    unchanged = [
        f"min({cost} + amount) <=> min(if(src = dst, {cost}, NULL))"
        for cost in cost_cols
    ]
    return (
        graph.send(state)
        .groupBy(F.expr("dst AS id"))
        .agg(
            *(F.expr(f"min({cost} + amount) AS {cost}") for cost in cost_cols),
            F.expr(f"NOT ({' AND '.join(unchanged)}) AS is_news"),
        )
    )


def _propagate_across_blocks(graph: MessageGraph, costs: DataFrame) -> DataFrame:
    """Expand the frontier of ``costs`` through whole blocks until no cost decreases."""
    edges = graph.edges.filter("src <> dst").select("src", "dst", "amount")
    with open_blocks(edges, graph.n_edges) as blocks:
        while not (frontier := costs.filter("is_news")).isEmpty():
            candidates = blocks.offers(frontier).selectExpr("*", "NULL AS earlier")
            costs = checkpoint(
                candidates.union(
                    costs.selectExpr("id", "source", "cost", "cost AS earlier")
                )
                .groupBy("id", "source")
                .agg(
                    F.expr("min(cost) AS cost"),
                    F.expr("NOT min(cost) <=> min(earlier) is_news"),
                )
            )
    return costs
