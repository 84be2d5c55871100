"""Queries on the travel graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.operators.graph.neighbourhoods import two_hop_reach
from geopanel.operators.graph.pagerank import pagerank
from geopanel.operators.graph.paths import as_distance_maps, hop_counts, next_hops
from geopanel.operators.graph.structure import Graph, drop_incomplete_edges
from geopanel.operators.ranking import top_k
from geopanel.plans.cases.outcomes import first_deaths
from geopanel.plans.defaults import TOP_CENTRAL
from geopanel.plans.links import travel
from geopanel.plans.places.reports import current_reports
from geopanel.sources.csv_store import CsvStore
from geopanel.sources.tables import Inputs, RawTables
from geopanel.storage import materialize_as_parquet


def link_distances(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the great-circle distance between each pair of linked places."""
    tables = RawTables(spark, inputs)
    return travel.with_distances(tables.links(), tables.lookup("uid"))


def link_graph_degrees(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute in- and out-degree per place, including isolated places and unknown endpoints."""
    tables = RawTables(spark, inputs)
    return travel.place_degrees(tables.links(), tables.lookup("combined_key"))


def link_landmark_hops(
    spark: SparkSession, inputs: Inputs, k: int = travel.N_HUBS
) -> DataFrame:
    """Compute the hop count from each place to each of the top ``k`` hubs it can reach."""
    edges = _load_edges(spark, inputs)
    return hop_counts(edges, travel.busiest_hubs(edges, k)).toDF(
        "uid", "landmark_uid", "hops"
    )


def link_hub_access(
    spark: SparkSession, inputs: Inputs, k: int = travel.N_HUBS
) -> DataFrame:
    """Find the nearest hub for each linked place, keeping places that cannot reach any hub."""
    graph = Graph.from_edges(RawTables(spark, inputs).links())
    hops = hop_counts(graph.edges, travel.busiest_hubs(graph.edges, k))
    return travel.hub_access(as_distance_maps(hops, graph.vertices))


def link_hub_routes(
    spark: SparkSession, inputs: Inputs, k: int = travel.N_HUBS
) -> DataFrame:
    """Find the next hop on a shortest path from each place to each hub, and count tied choices."""
    edges = _load_edges(spark, inputs)
    routes = next_hops(edges, hop_counts(edges, travel.busiest_hubs(edges, k)))
    return routes.toDF("uid", "hub_uid", "hops", "next_uid", "n_choices")


def link_pagerank(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Compute PageRank on the travel graph and write the top-ranked places under ``output``."""
    ranks = pagerank(_load_edges(spark, inputs)).withColumnRenamed("id", "uid")
    top_places = top_k(ranks, [F.desc("pagerank"), "uid"], TOP_CENTRAL)
    CsvStore(spark, output).write("most_central_places", top_places)
    return ranks


def link_two_hop_reach(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the places within one hop (exact) and two hops (approximate) of each place."""
    return two_hop_reach(_load_edges(spark, inputs)).withColumnRenamed("id", "uid")


def first_death_spread(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Trace each place's first death back along travel links to the earliest possible origin."""
    tables = RawTables(spark, inputs)
    onsets = materialize_as_parquet(
        first_deaths(current_reports(tables.reports()), "uid")
    )
    return travel.trace_origins(onsets, tables.links())


def _load_edges(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return drop_incomplete_edges(RawTables(spark, inputs).links())
