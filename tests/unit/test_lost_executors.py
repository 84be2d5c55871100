"""Test that results remain correct after all executor state is lost."""

from geopanel.operators.graph import messaging
from geopanel.operators.graph.paths import hop_counts
from geopanel.operators.ranking import number_rows
from tests.support import simulate_executor_loss, collect_sorted, settings


def test_path_search_recomputes_lost_cached_edges(spark, losses, monkeypatch):
    monkeypatch.setattr(messaging, "BROADCAST_EDGES", 0)
    chain = spark.range(8).selectExpr("id + 1 AS src", "id AS dst")
    assert collect_sorted(hop_counts(chain, [0])) == [
        (vertex, 0, vertex) for vertex in range(9)
    ]


def test_row_numbers_are_stable_after_recomputation(spark, losses):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = number_rows(spark.range(5000).repartition(7), ["id"])
        initial_rows = collect_sorted(numbered_df)
        simulate_executor_loss(spark)
        assert (
            collect_sorted(numbered_df)
            == initial_rows
            == [(i + 1, i) for i in range(5000)]
        )
