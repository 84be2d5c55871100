"""Fixed-radius neighbour search: pairs, aggregates and clusters.

Two points are neighbours when their distance, truncated to whole kilometres, is above 0 and below
``max_km``. Points without valid coordinates have no neighbours.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.operators.graph.components import connected_components
from geopanel.operators.spatial.patches import (
    build_patches,
    member_distance,
    patch_pairs,
    filter_valid_points,
)
from geopanel.storage import checkpoint

# Column name to aggregate function. Each must give the same result when reapplied to partials.
MergeableAggregates = Mapping[str, Callable[[str], Column]]


def radius_pairs(points: DataFrame, max_km: int) -> DataFrame:
    """Return ``id1``, ``id2`` and ``distance_km`` for all neighbour pairs, in both directions."""
    pairs = _patch_pairs_within_radius(
        build_patches(_select_valid_positions(points)), max_km
    )
    return (
        pairs.selectExpr("explode(a.members) AS one", "explode(b.members) AS other")
        .withColumn("distance_km", member_distance())
        .filter(f"distance_km > 0 AND distance_km < {max_km}")
        .selectExpr("one.id AS id1", "other.id AS id2", "distance_km")
    )


def radius_totals(
    points: DataFrame, max_km: int, aggregates: MergeableAggregates
) -> DataFrame:
    """Aggregate over the neighbours of each ``id`` that has any, e.g. ``{"people": F.sum}``.

    A patch entirely within the radius contributes its pre-aggregated values, so dense areas cost
    far less than their pair count suggests, and point pairs are never shuffled.
    """
    neighbours = _join_neighbours(
        _select_valid_positions(points, *aggregates), max_km, aggregates
    )
    return neighbours.groupBy("one.id").agg(
        *(agg_fn(f"other.{name}").alias(name) for name, agg_fn in aggregates.items())
    )


def radius_clusters(points: DataFrame, max_km: int) -> DataFrame:
    """Label each valid point with ``component``, the minimum ``id`` in its connected component.

    ``component_size`` is the number of points in the component. Ids must be integers. Each point
    is first linked to an anchor, the minimum id among itself and its neighbours. Beyond that, only
    edges between distinct anchors are kept, so the graph scales with points rather than pairs.
    """
    positions = _select_valid_positions(points)
    min_ids = radius_totals(
        positions.selectExpr("*", "id AS anchor"), max_km, {"anchor": F.min}
    )
    anchors = min_ids.withColumn("anchor", F.least("id", "anchor"))
    anchored = checkpoint(positions.join(anchors, "id"))
    anchor_edges = (
        _join_neighbours(anchored, max_km, {"anchor": F.min})
        .select("one.anchor", "other.anchor")
        .toDF("src", "dst")
        .filter("src <> dst")
    )
    edges = anchor_edges.distinct().union(anchored.select("id", "anchor"))
    return connected_components(positions.select("id"), edges)


def _select_valid_positions(points: DataFrame, *extra_cols: str) -> DataFrame:
    return filter_valid_points(points).select("id", "lat", "lon", *extra_cols)


def _patch_pairs_within_radius(patches: DataFrame, max_km: int) -> DataFrame:
    probes = patches.selectExpr("*", f"{max_km} AS limit_km", "0 AS level")
    return patch_pairs(probes, patches, cell_sides=[2 * max_km + 2])


def _join_neighbours(
    positions: DataFrame, max_km: int, aggregates: MergeableAggregates
) -> DataFrame:
    """Pair each point ``one`` with every ``other``: a neighbour or a patch representative.

    The representative (``delegate``) replaces a patch whose members are all neighbours and holds
    its aggregates. Both patches are joined to each other's representative, so these edges give the
    same connected components as linking all pairs.
    """
    patch_aggs = {"id": F.min, "lat": F.min, "lon": F.min, **aggregates}
    delegate = F.struct(
        *(agg_fn(name).alias(name) for name, agg_fn in patch_aggs.items())
    )
    pairs = _patch_pairs_within_radius(
        build_patches(positions, delegate.alias("delegate")), max_km
    )
    return (
        pairs.selectExpr(
            "all_pair",
            "explode(a.members) AS one",
            "explode(if(all_pair, array(b.delegate), b.members)) AS other",
        )
        .filter(F.col("all_pair") | member_distance().between(1, max_km - 1))
        .select("one", "other")
    )
