"""Spatial analyses of all places in the lookup, across administrative levels and countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.operators.skew import lookup_join
from geopanel.operators.spatial.extremes import distance_extremes, nearest_sites
from geopanel.operators.spatial.mean_distance import CELL_KM, mean_distances
from geopanel.operators.spatial.nearest import nearest_neighbours
from geopanel.operators.spatial.radius import (
    radius_clusters,
    radius_pairs,
    radius_totals,
)
from geopanel.plans.cases.outcomes import infections_per_1000
from geopanel.plans.defaults import NEARBY_KM, NEIGHBOUR_KM, TOP_K
from geopanel.storage import checkpoint


def to_place_points(lookup: DataFrame) -> DataFrame:
    """Project the lookup to the ``id``, ``lat``, ``lon`` schema the spatial operators expect."""
    return lookup.selectExpr("uid AS id", "lat", "long_ AS lon")


def find_nearby_pairs(lookup: DataFrame, max_km: int = NEARBY_KM) -> DataFrame:
    """Find all pairs of places at least 1 km and under ``max_km`` apart, in both directions."""
    return radius_pairs(to_place_points(lookup), max_km).toDF(
        "uid1", "uid2", "distance_km"
    )


def find_nearest_places(
    lookup: DataFrame, k: int = TOP_K, max_km: int = NEIGHBOUR_KM
) -> DataFrame:
    """Find each place's ``k`` nearest neighbours less than ``max_km`` away."""
    nearest = nearest_neighbours(to_place_points(lookup), k, max_km)
    return nearest.toDF("uid", "pos", "neighbour_uid", "distance_km")


def cluster_places(lookup: DataFrame, max_km: int = NEARBY_KM) -> DataFrame:
    """Find the connected components of ``find_nearby_pairs``, labelled by their lowest ``uid``."""
    return radius_clusters(to_place_points(lookup), max_km).toDF(
        "uid", "cluster_uid", "cluster_size"
    )


def find_nearest_and_farthest(lookup: DataFrame) -> DataFrame:
    """Find each geolocated place's nearest and farthest other place, with their distances."""
    return distance_extremes(to_place_points(lookup)).withColumnsRenamed(
        {"id": "uid", "nearest_id": "nearest_uid", "farthest_id": "farthest_uid"}
    )


def find_nearest_reporting_places(status: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each geolocated place's incidence and the nearest other place with a known incidence.

    The neighbour's value can be used to impute a missing one; its distance indicates reliability.
    """
    incidence = status.filter("infections_per_1000 IS NOT NULL")
    incidence = checkpoint(incidence.selectExpr("uid AS id", "infections_per_1000"))
    points = to_place_points(lookup)
    nearest = checkpoint(
        nearest_sites(points, points.join(incidence, "id", "left_semi"))
    )
    reporter_incidence = incidence.toDF("nearest_id", "reporter_per_1000")
    joined = lookup_join(
        nearest.join(incidence, "id", "left"),
        reporter_incidence,
        ["nearest_id"],
        ["id"],
        "left",
    )
    return joined.selectExpr(
        "id AS uid",
        "infections_per_1000",
        "nearest_id AS reporter_uid",
        "nearest_km AS reporter_km",
        "reporter_per_1000",
    )


def estimate_mean_distances(lookup: DataFrame, cell_km: float = CELL_KM) -> DataFrame:
    """Estimate each geolocated place's mean distance to all others, with an error bound."""
    return mean_distances(to_place_points(lookup), cell_km).withColumnRenamed(
        "id", "uid"
    )


def compute_nearby_exposure(
    status: DataFrame, lookup: DataFrame, max_km: int = NEARBY_KM
) -> DataFrame:
    """Count each place's neighbours and compute the pooled incidence of the reporting ones.

    A place counts as reporting if its ``status`` has a case count and a positive population. A
    place is not its own neighbour.
    """
    reporting = status.filter("confirmed IS NOT NULL AND population > 0").selectExpr(
        "uid AS id",
        "1L AS reporting_neighbours",
        "confirmed",
        "population",
        "infections_per_1000 AS worst_per_1000",
    )
    points = to_place_points(lookup)
    sum_aggs = dict.fromkeys(
        ["neighbours", "reporting_neighbours", "confirmed", "population"], F.sum
    )
    neighbour_totals = radius_totals(
        points.selectExpr("*", "1L AS neighbours").join(reporting, "id", "left"),
        max_km,
        {**sum_aggs, "worst_per_1000": F.max},
    )
    return points.join(neighbour_totals, "id", "left").select(
        F.expr("id AS uid"),
        F.expr("coalesce(neighbours, 0) AS neighbours"),
        F.expr("coalesce(reporting_neighbours, 0) AS reporting_neighbours"),
        infections_per_1000(),
        "worst_per_1000",
    )
