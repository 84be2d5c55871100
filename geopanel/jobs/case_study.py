"""Analysis of deaths, recoveries and neighbouring countries, based on the stored panel."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.jobs.stages import EDGES, PANEL
from geopanel.plans.cases import outcomes
from geopanel.plans.panel.merge import get_latest_rows
from geopanel.plans.proximity import network
from geopanel.sources.csv_store import CsvStore
from geopanel.storage import checkpoint


def run_case_study(store: CsvStore, focus: str) -> DataFrame:
    """Write all reports alongside the panel and return a summary with one row per country."""
    panel = PANEL.read(store)
    latest = checkpoint(get_latest_rows(panel))
    store.write(EDGES.name, network.build_neighbour_edges(latest))
    edges = EDGES.read(store)
    reports = store.build_all(
        {
            "centrality": partial(network.centrality, edges),
            "neighbourhood": partial(
                network.neighbourhood_incidence, latest, edges, focus
            ),
            "nearest_countries": partial(network.nearest_to, latest, focus),
            "transition_weights": partial(network.edge_weights, edges),
            "first_death_order": partial(outcomes.country_onsets, panel),
            "daily_rates": partial(outcomes.country_rates, panel),
            "global_daily_rates": partial(outcomes.world_rates, panel),
            "death_rate_ranking": partial(outcomes.rate_ranking, latest, "death_rate"),
            "recovery_rate_ranking": partial(
                outcomes.rate_ranking, latest, "recovery_rate"
            ),
        }
    )
    store.write_all(network.build_centrality_listings(reports["centrality"]))
    return _build_country_summary(latest, edges, reports)


def _build_country_summary(
    latest: DataFrame, edges: DataFrame, reports: dict[str, DataFrame]
) -> DataFrame:
    metric_dfs = [
        reports["first_death_order"].select("country", "first_death_date", "dsfd"),
        reports["death_rate_ranking"].selectExpr("country", "pos AS death_rate_pos"),
        reports["recovery_rate_ranking"].selectExpr(
            "country", "pos AS recovery_rate_pos"
        ),
        edges.groupBy(F.expr("country1 AS country")).agg(
            F.count("*").alias("neighbours")
        ),
        reports["neighbourhood"].drop("pos"),
        reports["centrality"],
    ]
    joined = reduce(
        lambda a, b: a.join(b, "country", "left"), metric_dfs, latest.select("country")
    )
    return joined.fillna(0, "neighbours")
