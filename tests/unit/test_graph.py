"""Test graph algorithms against reference implementations, with broadcast and partitioned edges."""

import random

import pytest
from pyspark.sql import functions as F

from geopanel.operators.convergence import ConvergenceError
from geopanel.operators.graph import blocks, messaging, paths
from geopanel.operators.graph.components import connected_components
from geopanel.operators.graph.neighbourhoods import two_hop_reach, two_hop_totals
from geopanel.operators.graph.pagerank import pagerank
from geopanel.operators.graph.paths import (
    as_distance_maps,
    first_ancestors,
    hop_counts,
    next_hops,
    shortest_routes,
)
from geopanel.operators.graph.structure import Graph, with_transition_weights
from geopanel.operators.schema import SchemaError
from tests import brute_force
from tests.support import get_physical_plan, collect_sorted, settings, table

EDGE_SCHEMA = "src long, dst long"


def make_pathological_edges() -> list[tuple]:
    """Build directed edges with a hub, chain, disconnected cycle, sinks, loops and duplicates."""
    rng = random.Random(4)
    edges = [(rng.randrange(40), rng.randrange(50)) for _ in range(70)]
    edges += [(0, i) for i in range(1, 30)] + [(i, 0) for i in range(15, 40)]
    edges += [(i + 1, i) for i in range(100, 109)] + [(100, 0)]
    edges += [(200 + i, 200 + (i + 1) % 7) for i in range(7)] + [(210, 200)]
    return [*edges, (3, 3), (3, 3), (300, 300), (0, 1)]


EDGES = make_pathological_edges()


@pytest.fixture(params=["broadcast", "partitioned", "split hubs"])
def layout(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(messaging, "BROADCAST_EDGES", 0)
    if request.param == "split hubs":
        monkeypatch.setattr(messaging, "HUB_EDGES", 8)
        monkeypatch.setattr(messaging, "HUB_PARTITIONS", 0)


def test_degrees_include_isolated_vertices_and_unknown_endpoints(spark):
    vertices = table(spark, "id long, name string", [(1, "linked"), (2, "isolated")])
    edges = table(spark, EDGE_SCHEMA, [(1, 1), (1, 9), (1, 9), (None, 2)])
    assert collect_sorted(Graph.from_tables(vertices, edges).degrees()) == [
        (1, "linked", True, 3, 1),
        (2, "isolated", True, 0, 0),
        (9, None, False, 0, 2),
    ]
    assert collect_sorted(Graph.from_edges(edges).vertices) == [(1,), (9,)]
    with pytest.raises(SchemaError, match="vertex table .* id"):
        Graph.from_tables(vertices.drop("id"), edges)
    with pytest.raises(SchemaError, match="edge table .* dst"):
        Graph.from_tables(vertices, edges.drop("dst"))


def test_transition_weights_are_normalised_per_source(spark):
    weights = with_transition_weights(
        table(spark, EDGE_SCHEMA, [(1, 2), (1, 3), (2, 1)])
    )
    assert collect_sorted(weights) == [(1, 2, 0.5), (1, 3, 0.5), (2, 1, 1.0)]


def test_hop_counts(spark, layout):
    landmarks = [0, 203, 300, 999]
    unit_edges = [(*edge, 1) for edge in EDGES]
    expected = sorted(
        (vertex, landmark, hops)
        for landmark in landmarks
        for vertex, (hops, _) in brute_force.shortest_paths(
            unit_edges, landmark
        ).items()
    )
    assert (
        collect_sorted(hop_counts(table(spark, EDGE_SCHEMA, EDGES), landmarks))
        == expected
    )


def test_hop_counts_respect_max_hops_and_convert_to_distance_maps(spark):
    graph = Graph.from_edges(table(spark, EDGE_SCHEMA, [(4, 3), (3, 2), (2, 1)]))
    maps = as_distance_maps(hop_counts(graph.edges, [1, 2], max_hops=1), graph.vertices)
    assert dict(maps.collect()) == {1: {1: 0}, 2: {1: 1, 2: 0}, 3: {2: 1}, 4: {}}


def test_next_hops_count_distinct_closer_neighbours(spark, losses):
    hop_rows, expected = [], []
    for landmark in (0, 203, 300):
        routes = brute_force.shortest_paths([(*edge, 1) for edge in EDGES], landmark)
        hops = {vertex: length for vertex, (length, _) in routes.items()}
        hop_rows += [(vertex, landmark, n) for vertex, n in hops.items()]
        for vertex in hops.keys() - {landmark}:
            closer = {
                b for a, b in EDGES if a == vertex and hops.get(b) == hops[vertex] - 1
            }
            expected.append((vertex, landmark, hops[vertex], min(closer), len(closer)))
    hops_df = table(spark, "id long, landmark long, hops int", hop_rows)
    assert collect_sorted(
        next_hops(table(spark, EDGE_SCHEMA, EDGES * 2), hops_df)
    ) == sorted(expected)


def test_shortest_routes_break_ties_by_fewest_hops(spark, layout):
    rng = random.Random(5)
    weighted_edges = [(*edge, rng.randrange(4)) for edge in EDGES]
    routes = shortest_routes(
        table(spark, f"{EDGE_SCHEMA}, km int", weighted_edges), [0], "km"
    )
    actual = {row.id: (row.route_length, row.legs) for row in routes.collect()}
    assert actual == brute_force.shortest_paths(weighted_edges, 0)


@pytest.fixture
def steps(monkeypatch):
    """Record one entry per message-passing superstep, over either edges or blocks."""
    calls = []

    def spy_on(cls, name):
        original = getattr(cls, name)
        monkeypatch.setattr(
            cls, name, lambda *args: calls.append(name) or original(*args)
        )

    spy_on(messaging.MessageGraph, "send")
    spy_on(blocks.GraphBlocks, "offers")
    return calls


@pytest.mark.parametrize(
    ("block_edges", "most_steps"), [(blocks.BLOCK_EDGES, 20), (400, 60)]
)
def test_long_chain_converges_in_few_supersteps(
    spark, monkeypatch, steps, block_edges, most_steps
):
    monkeypatch.setattr(blocks, "BLOCK_EDGES", block_edges)
    names = [
        f"stop {number}" for number in random.Random(6).sample(range(9_999), 1_001)
    ]
    chain = table(spark, "src string, dst string", zip(names[1:], names))
    expected = sorted((name, names[0], hops) for hops, name in enumerate(names))
    assert collect_sorted(hop_counts(chain, names[:1])) == expected
    assert len(steps) <= most_steps


def test_block_search_is_exact_with_hubs_and_cycles(spark, monkeypatch, steps, losses):
    monkeypatch.setattr(paths, "SHALLOW_STEPS", 0)
    monkeypatch.setattr(paths, "_STEPS_PER_CHECKPOINT", 1)
    monkeypatch.setattr(blocks, "BLOCK_EDGES", 20)
    rng = random.Random(5)
    weighted_edges = [(*edge, rng.randrange(4)) for edge in EDGES]
    routes = shortest_routes(
        table(spark, f"{EDGE_SCHEMA}, km int", weighted_edges), [0, 203], "km"
    )
    assert collect_sorted(routes) == sorted(
        (vertex, landmark, *route)
        for landmark in (0, 203)
        for vertex, route in brute_force.shortest_paths(
            weighted_edges, landmark
        ).items()
    )
    assert steps.count("offers") > 2


def test_deep_search_respects_max_hops(spark):
    chain = spark.range(50).selectExpr("id + 1 AS src", "id AS dst")
    assert collect_sorted(hop_counts(chain, [0], max_hops=30)) == [
        (n, 0, n) for n in range(31)
    ]


def test_block_size_is_bounded_with_hub_vertex(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_EDGES", 100)
    edges_expr = "stack(2, 0L, id, id, id + 1) AS (src, dst)"
    edges = spark.range(1, 1_500).selectExpr(edges_expr, "1 AS amount")
    with blocks.open_blocks(edges, edges.count()) as graph_blocks:
        sizes = [
            row["count"]
            for row in graph_blocks.edges.groupBy("block").count().collect()
        ]
    assert sum(sizes) == edges.count()
    assert max(sizes) < 500


def test_first_ancestors_prioritise_sort_order_over_distance(spark):
    ranks = [(1, "b"), (2, "a"), (3, "c"), (4, "c"), (5, "a"), (6, "z")]
    edges = table(spark, EDGE_SCHEMA, [(1, 4), (2, 3), (3, 4), (5, 4), (4, 3), (4, 9)])
    ancestors = first_ancestors(
        table(spark, "id long, rank string", ranks), edges, ["rank", "id"]
    )
    expected = [(1, 1, 0), (2, 2, 0), (3, 2, 1), (4, 2, 2), (5, 5, 0), (6, 6, 0)]
    assert collect_sorted(ancestors.select("id", "ancestor.id", "hops")) == expected


def test_pagerank(spark, layout):
    ranks = dict(pagerank(table(spark, EDGE_SCHEMA, EDGES)).collect())
    assert ranks == pytest.approx(brute_force.pagerank(EDGES), rel=2 * 0.0001 / 0.15)
    assert sum(ranks.values()) == pytest.approx(len(ranks))


def test_pagerank_handles_regular_and_empty_graphs(spark):
    assert collect_sorted(pagerank(table(spark, EDGE_SCHEMA, [(1, 2), (2, 1)]))) == [
        (1, 1.0),
        (2, 1.0),
    ]
    assert collect_sorted(pagerank(table(spark, EDGE_SCHEMA, []))) == []


def test_pagerank_raises_when_not_converged(spark):
    with pytest.raises(ConvergenceError):
        pagerank(table(spark, EDGE_SCHEMA, EDGES), max_steps=1)


def test_partitioned_edges_are_not_reshuffled(spark, monkeypatch):
    monkeypatch.setattr(messaging, "BROADCAST_EDGES", 0)
    with messaging.open_channels(table(spark, EDGE_SCHEMA, EDGES)) as graph:
        plan = get_physical_plan(
            graph.send(spark.range(0, 9, numPartitions=2).selectExpr("id + 1 AS id"))
        )
        assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]
    assert not graph.edges.is_cached


def test_skewed_hub_edges_are_salted(spark, monkeypatch):
    monkeypatch.setattr(messaging, "BROADCAST_EDGES", 0)
    monkeypatch.setattr(messaging, "HUB_EDGES", 100)
    edges = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id % 2999) AS src", "id DIV 3 AS dst"
    )
    with (
        settings(spark, {"spark.sql.shuffle.partitions": 24}),
        messaging.open_channels(edges) as graph,
    ):
        bucket_sizes = graph.edges.groupBy("src", "salt").count()
        assert bucket_sizes.agg(F.max("count")).first()[0] < 1.2 * graph.n_edges / 24


def test_connected_components_handle_long_chain_and_pathological_edges(spark, layout):
    edges = EDGES + [(i, i + 1) for i in range(1000, 1400)]
    vertices = {endpoint for edge in edges for endpoint in edge} | {-7}
    actual = connected_components(
        table(spark, "id long", [(vertex,) for vertex in vertices]),
        table(spark, EDGE_SCHEMA, edges),
    )
    assert collect_sorted(actual) == brute_force.components(vertices, edges)


def test_only_frontier_vertices_are_joined_to_edges(spark, layout):
    state = table(spark, "id long, is_news boolean", [(0, False), (200, True)])
    with messaging.open_channels(
        table(spark, EDGE_SCHEMA, EDGES), frontier_only=True
    ) as graph:
        assert collect_sorted(graph.send(state)["src", "dst"]) == [
            (0, 0),
            (200, 200),
            (200, 201),
        ]


def test_two_hop_totals_count_each_vertex_once(spark):
    # The ids reachable from vertex 400 fill some bitmap words and bytes fully, others partially.
    fan_out = [(400, i) for i in range(437, 601)] + [
        (i, 3 * i) for i in range(430, 610)
    ]
    edges = [*EDGES, *fan_out, (-1, 63), (63, 64), (64, -65), (399, 400)]
    graph = Graph.from_edges(table(spark, EDGE_SCHEMA, edges))
    vertices = graph.vertices.selectExpr(
        "id", "1 AS n", "id * id AS square", "-id AS negated"
    )
    assert collect_sorted(
        two_hop_totals(vertices, graph.edges, ["n", "square"], ["negated"])
    ) == [
        (
            source,
            len(reachable),
            sum(vertex**2 for vertex in reachable),
            -max(reachable),
        )
        for source, reachable in sorted(
            brute_force.reachable_within_hops(edges, 2).items()
        )
    ]


def test_two_hop_reach_estimates_cardinality_through_large_hub(spark):
    n = 30_000
    star_edges = spark.range(1, n).selectExpr("stack(2, 0L, id, id, 0L) AS (src, dst)")
    reach = two_hop_reach(star_edges).groupBy("one_hop", "two_hop_estimate").count()
    expected = pytest.approx(n, rel=0.1)
    assert all(row.two_hop_estimate == expected for row in reach.collect())
    assert collect_sorted(reach.groupBy("one_hop").sum("count")) == [(2, n - 1), (n, 1)]
