"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.operators.graph.messaging import MessageGraph, open_channels
from geopanel.operators.skew import salted_join
from geopanel.storage import checkpoint

_STEPS_PER_LEVEL = 5


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each vertex's ``component`` (the lowest connected ``id``) and ``component_size``.

    Edges are treated as undirected, and ids must be integers. At each level, vertices are labelled
    with the minimum hash within a few hops, and vertices that share a label are contracted into one
    vertex of the next level. Hashing randomises the id order, so even a long chain needs only a
    logarithmic number of levels (randomised contraction, Bögeholz et al. 2020).
    """
    # Isolated vertices are their own roots, at level -1 to avoid collisions with other roots.
    vertex_roots = checkpoint(
        vertices.join(
            _resolve_roots(contraction_levels(edges)), "id", "left"
        ).selectExpr("id", "coalesce(level, -1) AS level", "coalesce(root, id) AS root")
    )
    components = vertex_roots.groupBy("level", "root").agg(
        F.expr("min(id) AS component"), F.expr("count(*) AS component_size")
    )
    joined = salted_join(vertex_roots, components, ["level", "root"], by=["id"])
    return joined.select("id", "component", "component_size")


def contraction_levels(edges: DataFrame) -> list[DataFrame]:
    """Return one mapping per level from each ``id`` to ``label``, its vertex in the next level."""
    levels = []
    edges = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    while True:
        with open_channels(edges) as graph:
            labels = checkpoint(_propagate_min_labels(graph))
            levels.append(labels.select("id", "label"))
            if labels.filter("is_news").isEmpty():
                return levels
            edges = checkpoint(_contract_edges(graph, levels[-1]))


def _propagate_min_labels(graph: MessageGraph) -> DataFrame:
    # xxhash64 is a bijection on a single 64-bit integer, so labels never collide.
    state = graph.vertices.selectExpr("id", "xxhash64(bigint(id)) AS label")
    for _ in range(_STEPS_PER_LEVEL):
        state = (
            graph.send(state)
            .groupBy(F.expr("dst AS id"))
            .agg(
                F.expr("min(label) AS label"),
                F.expr("min(label) < min(if(src = dst, label, NULL)) AS is_news"),
            )
        )
    return state


def _contract_edges(graph: MessageGraph, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels and drop the resulting self-loops."""
    messages = graph.send(labels).selectExpr("dst AS id", "label AS src").distinct()
    return (
        messages.join(labels, "id")
        .filter("src <> label")
        .selectExpr("src", "label AS dst")
    )


def _resolve_roots(levels: list[DataFrame]) -> DataFrame:
    """Resolve each original vertex to its final label, returning ``id``, ``level`` and ``root``."""
    roots = levels[-1].selectExpr("id", f"{len(levels) - 1} AS level", "label AS root")
    for level in reversed(range(len(levels) - 1)):
        parent_roots = roots.withColumnRenamed("id", "label")
        joined = salted_join(
            levels[level], parent_roots, ["label"], by=["id"], how="left"
        )
        roots = joined.selectExpr(
            "id", f"coalesce(level, {level}) AS level", "coalesce(root, label) AS root"
        )
    return roots
