"""Tests that approximate results stay within their documented error bounds."""

import numpy as np
import pytest

from geopanel.operators.spatial.mean_distance import CELL_KM
from geopanel.plain_sql import build_statement
from geopanel.plans.links.queries import link_pagerank
from geopanel.plans.proximity.queries import country_centrality
from geopanel.plans.statistics.distributions import estimate_monthly_place_counts
from tests import brute_force
from tests.support import parametrize_queries, collect_sorted, read_stored_csv


def test_country_centrality_scores_and_reports(spark, data, duck, tmp_path):
    edges = [
        edge[:2] for edge in duck.sql(build_statement("proximity_edges")).fetchall()
    ]
    ranks = dict(country_centrality(spark, data, str(tmp_path)).collect())
    assert ranks == pytest.approx(brute_force.pagerank(edges), rel=0.0014)
    ranked_countries = sorted(ranks, key=lambda country: (-ranks[country], country))
    assert (
        list(read_stored_csv(tmp_path / "most_central").country)
        == ranked_countries[:10]
    )
    assert (
        list(read_stored_csv(tmp_path / "centrality_by_name").country)
        == sorted(ranks)[:10]
    )


def test_link_pagerank_scores_and_report(spark, data, duck, tmp_path):
    ranks = dict(link_pagerank(spark, data, str(tmp_path)).collect())
    expected = brute_force.pagerank(duck.sql(build_statement("link_edges")).fetchall())
    assert ranks == pytest.approx(expected, rel=0.0014)
    ranked_uids = sorted(ranks, key=lambda uid: (-ranks[uid], uid))
    assert (
        list(read_stored_csv(tmp_path / "most_central_places").uid) == ranked_uids[:10]
    )


@parametrize_queries("link_two_hop_reach")
def test_link_two_hop_reach(result, duck):
    edges = duck.sql(build_statement("link_edges")).fetchall()
    one_hop, two_hop = (
        brute_force.reachable_within_hops(edges, hops) for hops in (1, 2)
    )
    assert collect_sorted(result) == [
        (uid, len(one_hop[uid]), pytest.approx(len(two_hop[uid]), rel=0.1))
        for uid in sorted(one_hop)
    ]


@parametrize_queries("incidence_quantiles")
def test_incidence_quantiles(result, duck):
    values = duck.sql(f"""
        SELECT report_date, list(confirmed::DOUBLE * 1000 / population)
        FROM ({build_statement("current_reports")}) JOIN place_lookup USING (uid)
        WHERE confirmed IS NOT NULL AND population > 0
        GROUP BY report_date""").fetchall()
    incidences_by_day = {day: np.sort(incidences) for day, incidences in values}
    quantiles = result.collect()
    assert len(quantiles) == 4 * len(incidences_by_day)
    for day, percentile, n, value in quantiles:
        ranks = 1 + np.flatnonzero(incidences_by_day[day] == value)
        assert n == len(incidences_by_day[day])
        assert np.abs(ranks - n * percentile / 100).min() <= n / 1000 + 1


@parametrize_queries("reporting_places_estimate")
def test_reporting_places_estimate(result, duck):
    exact = duck.sql(f"""
        SELECT cc, date_trunc('month', report_date)::DATE AS month_start, count(*),
               count(DISTINCT place_id)
        FROM ({build_statement("mobility_totals")})
        WHERE COLUMNS(['cc', 'place_id', 'report_date', 'total']) IS NOT NULL
        GROUP BY month_start, ROLLUP (cc)""").fetchall()
    estimates = {row[:2]: row[2:] for row in result.collect()}
    assert estimates == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.1)) for row in exact
    }


def test_large_place_count_estimate_is_invariant_to_duplicates_and_partitioning(spark):
    n = 50_000

    def estimate_counts(n_copies, n_partitions):
        totals = spark.range(0, n_copies * n, numPartitions=n_partitions).selectExpr(
            "'AA' AS cc",
            f"id % {n} AS uid",
            "DATE'2020-03-05' AS report_date",
            "0D AS total",
        )
        return collect_sorted(
            estimate_monthly_place_counts(totals).select("places_estimate")
        )

    assert (
        estimate_counts(1, 1)
        == estimate_counts(3, 7)
        == [(pytest.approx(n, rel=0.05),)] * 2
    )


@parametrize_queries("place_mean_distance")
def test_place_mean_distance(result, duck):
    valid = "lat BETWEEN -90 AND 90 AND long_ BETWEEN -180 AND 180"
    places = duck.sql(
        f"SELECT uid, lat, long_ FROM place_lookup WHERE {valid} ORDER BY uid"
    )
    exact = brute_force.mean_distances_km([coords for _, *coords in places.fetchall()])
    for row, place, exact_km in zip(
        collect_sorted(result), places.fetchall(), exact, strict=True
    ):
        uid, mean_km, error_km = row
        assert uid == place[0]
        assert abs(mean_km - exact_km) <= error_km < CELL_KM / 10
