"""Queries on provinces and districts."""

from pyspark.sql import DataFrame, SparkSession

from geopanel.operators.spatial.mean_distance import CELL_KM
from geopanel.plans.defaults import MIN_CASES_FOR_RATES, NEARBY_KM, NEIGHBOUR_KM, TOP_K
from geopanel.plans.places import load, reports, surroundings
from geopanel.sources.tables import Inputs, RawTables


def place_latest_status(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each reporting place's latest counts, rates and cases per 1,000 people."""
    tables = RawTables(spark, inputs)
    return reports.get_latest_status(tables.reports(), tables.lookup("uid"))


def place_death_rate_leaders(
    spark: SparkSession,
    inputs: Inputs,
    min_cases: int = MIN_CASES_FOR_RATES,
    k: int = TOP_K,
) -> DataFrame:
    """Return the top ``k`` places in each country by current death rate."""
    return reports.get_top_places_by_death_rate(
        place_latest_status(spark, inputs), min_cases, k
    )


def place_first_death_order(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank places worldwide by first death date, with the days since their country's first."""
    tables = RawTables(spark, inputs)
    return reports.rank_places_by_first_death(
        reports.current_reports(tables.reports()), tables.lookup("uid")
    )


def reporting_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each place's reporting gaps, which make its rolling windows span more days."""
    return reports.find_reporting_gaps(
        reports.current_reports(RawTables(spark, inputs).reports())
    )


def place_mobility_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute daily changes and rolling case and mobility features for each reporting place."""
    return load.features(RawTables(spark, inputs))


def place_radius_pairs(
    spark: SparkSession, inputs: Inputs, max_km: int = NEARBY_KM
) -> DataFrame:
    """Find all pairs of places within ``max_km`` of each other."""
    return surroundings.find_nearby_pairs(
        RawTables(spark, inputs).lookup("uid"), max_km
    )


def place_nearest_neighbours(
    spark: SparkSession, inputs: Inputs, k: int = TOP_K, max_km: int = NEIGHBOUR_KM
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each place."""
    return surroundings.find_nearest_places(
        RawTables(spark, inputs).lookup("uid"), k, max_km
    )


def place_distance_extremes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each place's nearest and farthest place, to spot isolated places and bad coordinates."""
    return surroundings.find_nearest_and_farthest(
        RawTables(spark, inputs).lookup("uid")
    )


def place_nearest_reporter(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each place's nearest neighbour with a known incidence, to spot coverage gaps."""
    tables = RawTables(spark, inputs)
    lookup = tables.lookup("uid")
    return surroundings.find_nearest_reporting_places(
        reports.get_latest_status(tables.reports(), lookup), lookup
    )


def place_mean_distance(
    spark: SparkSession, inputs: Inputs, cell_km: float = CELL_KM
) -> DataFrame:
    """Estimate each place's mean distance to all other places, with an error bound."""
    return surroundings.estimate_mean_distances(
        RawTables(spark, inputs).lookup("uid"), cell_km
    )


def place_nearby_exposure(
    spark: SparkSession, inputs: Inputs, max_km: int = NEARBY_KM
) -> DataFrame:
    """Compute the pooled incidence of each place's neighbours within ``max_km``."""
    tables = RawTables(spark, inputs)
    lookup = tables.lookup("uid")
    status = reports.get_latest_status(tables.reports(), lookup)
    return surroundings.compute_nearby_exposure(status, lookup, max_km)


def place_proximity_clusters(
    spark: SparkSession, inputs: Inputs, max_km: int = NEARBY_KM
) -> DataFrame:
    """Cluster places into connected components, linking those within ``max_km`` of each other."""
    return surroundings.cluster_places(RawTables(spark, inputs).lookup("uid"), max_km)
