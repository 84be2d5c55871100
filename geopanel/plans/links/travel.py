"""Travel graph analyses. Any link with both endpoints is an edge, regardless of relationship."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.functions.geo import haversine_km
from geopanel.operators.graph.paths import first_ancestors
from geopanel.operators.graph.structure import Graph, drop_incomplete_edges
from geopanel.operators.spatial.patches import filter_valid_points
from geopanel.plans.places.surroundings import to_place_points

N_HUBS = 5


def with_distances(links: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``distance_km`` (null if coordinates are unknown) per linked pair.

    If the lookup is too large to broadcast, both joins are plain shuffle joins, where Spark's skew
    join handling splits a hub's rows.
    """
    positions = filter_valid_points(to_place_points(lookup))
    pairs = (
        drop_incomplete_edges(links)
        .groupBy("src", "dst")
        .agg(F.count("*").alias("n_links"))
    )
    with_coords = pairs.join(positions.toDF("src", "lat1", "lon1"), "src", "left").join(
        positions.toDF("dst", "lat2", "lon2"), "dst", "left"
    )
    distance = haversine_km(*map(F.col, ("lat1", "lon1", "lat2", "lon2")))
    return with_coords.select("src", "dst", "n_links", distance.alias("distance_km"))


def place_degrees(links: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute in- and out-degree per place, including isolated places and unknown endpoints."""
    graph = Graph.from_tables(lookup, links, id_column="uid")
    return graph.degrees().selectExpr(
        "id AS uid", "is_vertex AS in_lookup", "combined_key", "out_degree", "in_degree"
    )


def busiest_hubs(links: DataFrame, k: int = N_HUBS) -> list[int]:
    """Return the ``k`` vertices linked from the most other places, breaking ties by lowest id."""
    in_edges = drop_incomplete_edges(links).selectExpr(
        "stack(2, dst, src, src, src) AS (id, origin)"
    )
    in_degrees = (
        in_edges.distinct()
        .groupBy("id")
        .agg(F.expr("count_if(origin <> id) AS n_origins"))
    )
    return [hub.id for hub in in_degrees.orderBy(F.desc("n_origins"), "id").take(k)]


def hub_access(distance_maps: DataFrame) -> DataFrame:
    """Return ``hubs_reached`` per place, with the nearest hub and its ``hops`` (null if none)."""
    nearest_hub = "array_min(transform(map_entries(distances), hub -> struct(hub.value, hub.key)))"
    return distance_maps.selectExpr(
        "id AS uid",
        "size(distances) AS hubs_reached",
        f"{nearest_hub}.key AS nearest_hub_uid",
        f"{nearest_hub}.value AS hops",
    )


def trace_origins(onsets: DataFrame, links: DataFrame) -> DataFrame:
    """Trace each ``uid`` with a ``first_death_date`` back to its earliest possible origin.

    Only edges whose destination has a strictly later first death are followed. Ties between
    origins are broken by lowest id. A place with no such incoming edge is its own origin.
    """
    onset_dates = onsets.select("uid", "first_death_date")
    forward_edges = (
        drop_incomplete_edges(links)
        .join(onset_dates.toDF("src", "left_on"), "src")
        .join(onset_dates.toDF("dst", "reached_on"), "dst")
        .filter("left_on < reached_on")
    )
    origins = first_ancestors(
        onset_dates.toDF("id", "onset"), forward_edges, ["onset", "id"]
    )
    return origins.selectExpr(
        "id AS uid",
        "onset AS first_death_date",
        "ancestor.id AS origin_uid",
        "hops",
        "datediff(onset, ancestor.onset) AS days_since_origin",
    )
