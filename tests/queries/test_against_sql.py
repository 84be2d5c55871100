"""Verify that every query expressible in plain SQL matches its reference SQL."""

import pytest

from geopanel import plain_sql
from geopanel.catalog import discover_queries
from geopanel.operators import skew
from geopanel.plans.proximity.queries import neighbourhood_exposure
from geopanel.storage import checkpoint
from tests.support import (
    assert_same_table,
    parametrize_queries,
    collect_sorted,
    run_reference_sql,
)

# Streaming queries are checked against reference SQL in test_streaming, under stricter conditions.
BATCH_QUERIES = [
    name
    for name in discover_queries()
    if name in plain_sql.names() and not name.startswith("stream_")
]


@parametrize_queries(*BATCH_QUERIES)
def test_query_matches_reference_sql(result, duck, name):
    expected = run_reference_sql(duck, name)
    assert expected.num_rows > 0
    assert_same_table(result.toArrow(), expected)


@pytest.mark.parametrize(
    "query", ["daily_rates", "series_quality_audit", "series_csv_ingest"]
)
def test_large_input_plans_match_reference_sql(spark, data, duck, monkeypatch, query):
    monkeypatch.setattr(skew, "_UNSPLIT_SCAN_BYTES", 0)
    assert_same_table(
        discover_queries()[query](spark, data).toArrow(), run_reference_sql(duck, query)
    )


def test_zero_hop_neighbourhood_contains_only_focus_country(spark, data, duck):
    (country,) = run_reference_sql(duck, "proximity_edges")["country1"][:1].to_pylist()
    exposure_df = neighbourhood_exposure(spark, data, focus=country, max_hops=0)
    assert collect_sorted(exposure_df.select("country", "hops")) == [(country, 0)]


def test_plan_check_rejects_checkpointed_cross_join(spark):
    with pytest.raises(AssertionError):
        checkpoint(spark.range(2).crossJoin(spark.range(2)))
