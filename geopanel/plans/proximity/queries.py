"""Queries on neighbouring countries."""

from pyspark.sql import DataFrame, SparkSession

from geopanel.plans.defaults import (
    FOCUS_COUNTRY,
    NEIGHBOUR_KM,
    NEIGHBOURHOOD_HOPS,
    TOP_K,
)
from geopanel.plans.panel import load
from geopanel.plans.proximity import network
from geopanel.sources.csv_store import CsvStore
from geopanel.sources.tables import Inputs, RawTables
from geopanel.storage import checkpoint


def proximity_edges(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    max_km: int = NEIGHBOUR_KM,
) -> DataFrame:
    """Build the edge list of neighbouring countries and write it as CSV under ``output``."""
    return CsvStore(spark, output).write("edges", _load_edges(spark, inputs, max_km))


def nearest_countries(
    spark: SparkSession,
    inputs: Inputs,
    focus: str = FOCUS_COUNTRY,
    k: int = TOP_K,
    max_km: int = NEIGHBOUR_KM,
) -> DataFrame:
    """Find the focus country's ``k`` nearest direct neighbours."""
    return network.nearest_to(_load_countries(spark, inputs), focus, k, max_km)


def country_distance_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize each country's distances to all others, including countries without edges."""
    return network.summarize_distances(load.load_countries(RawTables(spark, inputs)))


def country_distance_extremes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each country's nearest and farthest country, with no distance limit."""
    return network.find_nearest_and_farthest(
        load.load_countries(RawTables(spark, inputs))
    )


def transition_weights(
    spark: SparkSession, inputs: Inputs, max_km: int = NEIGHBOUR_KM
) -> DataFrame:
    """Return each proximity edge with its random-walk transition probability."""
    return network.edge_weights(checkpoint(_load_edges(spark, inputs, max_km)))


def country_hops(
    spark: SparkSession,
    inputs: Inputs,
    focus: str = FOCUS_COUNTRY,
    max_km: int = NEIGHBOUR_KM,
) -> DataFrame:
    """Compute the hop count from each country to the focus country, with no depth limit."""
    return network.compute_hop_counts(_load_edges(spark, inputs, max_km), focus)


def shortest_route_km(
    spark: SparkSession,
    inputs: Inputs,
    focus: str = FOCUS_COUNTRY,
    max_km: int = NEIGHBOUR_KM,
) -> DataFrame:
    """Compute the shortest path from each country to the focus country on the proximity graph."""
    return network.compute_shortest_routes(_load_edges(spark, inputs, max_km), focus)


def country_centrality(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    max_km: int = NEIGHBOUR_KM,
) -> DataFrame:
    """Compute PageRank on the proximity graph and write the top countries under ``output``."""
    ranks = network.centrality(_load_edges(spark, inputs, max_km))
    CsvStore(spark, output).write_all(network.build_centrality_listings(ranks))
    return ranks


def neighbourhood_exposure(
    spark: SparkSession,
    inputs: Inputs,
    focus: str = FOCUS_COUNTRY,
    max_hops: int = NEIGHBOURHOOD_HOPS,
    max_km: int = NEIGHBOUR_KM,
) -> DataFrame:
    """Return the latest incidence of each country within ``max_hops`` of the focus country."""
    latest = checkpoint(load.load_latest_panel(RawTables(spark, inputs)))
    # Search at least one hop: the focus country is only in the graph if it has an edge.
    candidates = checkpoint(network.around(latest, focus, max(1, max_hops) * max_km))
    edges = network.build_neighbour_edges(candidates, max_km)
    return network.neighbourhood_incidence(candidates, edges, focus, max_hops)


def all_neighbourhood_exposure(
    spark: SparkSession, inputs: Inputs, max_km: int = NEIGHBOUR_KM
) -> DataFrame:
    """Summarize the incidence in every country's two-hop neighbourhood."""
    return network.summarize_neighbourhoods(
        load.load_latest_panel(RawTables(spark, inputs)), max_km
    )


def _load_countries(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return checkpoint(load.load_countries(RawTables(spark, inputs)))


def _load_edges(spark: SparkSession, inputs: Inputs, max_km: int) -> DataFrame:
    return network.build_neighbour_edges(_load_countries(spark, inputs), max_km)
