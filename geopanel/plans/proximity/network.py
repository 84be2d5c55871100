"""Analyses of the proximity graph.

``countries`` has one row per country with its coordinates, ``latest`` adds its latest counts and
population, and ``edges`` is the output of ``build_neighbour_edges``. Countries without edges are
not part of the graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.functions.geo import haversine_km
from geopanel.operators.graph.neighbourhoods import two_hop_totals
from geopanel.operators.graph.pagerank import pagerank
from geopanel.operators.graph.paths import hop_counts, shortest_routes
from geopanel.operators.graph.structure import with_transition_weights
from geopanel.operators.ranking import number_rows, top_k
from geopanel.operators.spatial.extremes import distance_extremes
from geopanel.operators.spatial.patches import filter_valid_points, with_cubes
from geopanel.operators.spatial.radius import radius_pairs
from geopanel.operators.spatial.remoteness import distance_summary
from geopanel.plans.cases.outcomes import infections_per_1000
from geopanel.plans.defaults import NEIGHBOUR_KM, NEIGHBOURHOOD_HOPS, TOP_CENTRAL, TOP_K
from geopanel.sources.schemas import EDGES

_LOCATION_COLUMNS = ("country", "lat", "lon")


def build_neighbour_edges(
    countries: DataFrame, max_km: int = NEIGHBOUR_KM
) -> DataFrame:
    """Build edges in both directions between countries at least 1 km and under ``max_km`` apart."""
    return radius_pairs(_to_points(countries), max_km).toDF(*EDGES.names)


def around(countries: DataFrame, focus: str, max_km: int) -> DataFrame:
    """Filter to countries under ``max_km`` from ``focus``.

    Adds the focus country's location as ``origin`` and the distance to it as ``distance_km``.
    """
    geolocated = filter_valid_points(countries)
    origin = (
        geolocated.filter(F.col("country") == focus)
        .select(F.struct(*_LOCATION_COLUMNS))
        .scalar()
    )
    distance = haversine_km(*map(F.col, ("origin.lat", "origin.lon", "lat", "lon")))
    with_distance = geolocated.withColumn("origin", origin).withColumn(
        "distance_km", distance
    )
    return with_distance.filter(f"distance_km < {max_km}")


def nearest_to(
    countries: DataFrame, focus: str, k: int = TOP_K, max_km: int = NEIGHBOUR_KM
) -> DataFrame:
    """Find the focus country's ``k`` nearest neighbours without building an edge list.

    Each row includes the coordinates of both countries.
    """
    neighbours = around(countries, focus, max_km).filter("distance_km > 0")
    pairs = neighbours.selectExpr(
        *(f"origin.{name} AS {name}1" for name in _LOCATION_COLUMNS),
        *(f"{name} AS {name}2" for name in _LOCATION_COLUMNS),
        "distance_km",
    )
    return top_k(pairs, ["distance_km", "country2"], k)


def find_nearest_and_farthest(countries: DataFrame) -> DataFrame:
    """Find each geolocated country's nearest and farthest country without comparing all pairs."""
    return distance_extremes(_to_points(countries)).withColumnsRenamed(
        {
            "id": "country",
            "nearest_id": "nearest_country",
            "farthest_id": "farthest_country",
        }
    )


def summarize_distances(countries: DataFrame) -> DataFrame:
    """Return each geolocated country's nearest country and min, max and mean distance to others."""
    return distance_summary(_to_points(countries)).withColumnsRenamed(
        {"id": "country", "nearest_id": "nearest_country"}
    )


def edge_weights(edges: DataFrame) -> DataFrame:
    """Return each edge with its random-walk transition probability, which ignores distance."""
    return with_transition_weights(_to_directed_edges(edges)).select(
        "src", "dst", "distance_km", "weight"
    )


def compute_hop_counts(
    edges: DataFrame, focus: str, max_hops: int | None = None
) -> DataFrame:
    """Compute the minimum hop count to ``focus`` from each country that can reach it."""
    return hop_counts(_to_directed_edges(edges), [focus], max_hops).selectExpr(
        "id AS country", "hops"
    )


def compute_shortest_routes(edges: DataFrame, focus: str) -> DataFrame:
    """Compute the shortest path in kilometres to ``focus`` from each country that can reach it."""
    routes = shortest_routes(_to_directed_edges(edges), [focus], "distance_km")
    return routes.selectExpr("id AS country", "route_length AS route_km", "legs")


def centrality(edges: DataFrame) -> DataFrame:
    """Compute each country's PageRank: how often a random walk on the graph visits it."""
    return pagerank(_to_directed_edges(edges)).withColumnRenamed("id", "country")


def build_centrality_listings(
    ranks: DataFrame, k: int = TOP_CENTRAL
) -> dict[str, DataFrame]:
    """Return the top ``k`` countries by PageRank and the first ``k`` by name, with their scores."""
    return {
        "most_central": top_k(ranks, [F.desc("pagerank"), "country"], k),
        "centrality_by_name": top_k(ranks, ["country"], k),
    }


def neighbourhood_incidence(
    latest: DataFrame, edges: DataFrame, focus: str, max_hops: int = NEIGHBOURHOOD_HOPS
) -> DataFrame:
    """Rank ``focus`` and the countries within ``max_hops`` by latest incidence, descending."""
    incidence = latest.select("country", infections_per_1000())
    neighbourhood = compute_hop_counts(edges, focus, max_hops).join(
        incidence, "country", "left"
    )
    return number_rows(neighbourhood, [F.desc("infections_per_1000"), "country"], "int")


def summarize_neighbourhoods(
    latest: DataFrame, max_km: int = NEIGHBOUR_KM
) -> DataFrame:
    """Compute each two-hop neighbourhood's size, pooled incidence and highest-incidence country.

    Only countries with a case count and a positive population contribute to the incidence.
    """
    has_incidence = "confirmed IS NOT NULL AND population > 0"
    geolocated = filter_valid_points(latest).select("*", infections_per_1000())
    members = geolocated.selectExpr(
        *_LOCATION_COLUMNS,
        "1 AS n_countries",
        f"if({has_incidence}, confirmed, 0) AS confirmed",
        f"if({has_incidence}, population, 0) AS population",
        f"if({has_incidence}, struct(-infections_per_1000 AS negated, country), NULL) AS worst",
    )
    # Assign vertex IDs along a space-filling curve so that neighbours get nearby IDs.
    vertices = number_rows(with_cubes(members), ["cube", "country"])
    vertices = vertices.selectExpr("pos AS id", *members.columns)
    edges = radius_pairs(vertices, max_km).selectExpr("id1 AS src", "id2 AS dst")
    totals = two_hop_totals(
        vertices, edges, ["n_countries", "confirmed", "population"], ["worst"]
    )
    return totals.join(vertices.selectExpr("id AS centre", "country"), "centre").select(
        "country",
        "n_countries",
        infections_per_1000(),
        F.expr("worst.country AS worst_country"),
        F.expr("-worst.negated AS worst_per_1000"),
    )


def _to_points(countries: DataFrame) -> DataFrame:
    return countries.selectExpr("country AS id", "lat", "lon")


def _to_directed_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumnsRenamed({"country1": "src", "country2": "dst"})
