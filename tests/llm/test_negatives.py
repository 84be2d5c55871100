"""Tests for hard negative mining against brute-force scoring of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from geopanel.llm import cells
from geopanel.llm.negatives.mining import Mining, mine_hard_negatives
from geopanel.llm.negatives.rtree import NO_SCORE, RTree, SearchBatch
from tests.llm import brute_force
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted, table

LABELLED_EMBEDDING_SCHEMA = "vec_id long, label int, embedding array<double>"


@pytest.mark.parametrize("same_label", [True, False])
@pytest.mark.parametrize(
    ("n_dimensions", "extent"), [(1, 3), (2, 1_000), (3, 10**9), (40, 2)]
)
def test_rtree_returns_top_k_per_score_window(same_label, n_dimensions, extent):
    rng = np.random.default_rng(extent)
    ids = rng.permutation(3_000) - 99
    labels = rng.integers(3, size=3_000)
    vectors = rng.integers(-extent, extent, (3_000, n_dimensions))
    scores = vectors[:20] @ vectors.T
    lows, highs = np.sort([scores[:, 20:23], scores[:, 23:26]], axis=0)
    tree = RTree.pack(ids, labels, vectors, leaf_points=8, fan_out=4)
    result = tree.search(
        SearchBatch(ids[:20], labels[:20], vectors[:20], lows, highs), same_label, 7
    )
    for idx in np.ndindex(lows.shape):
        query_scores = scores[idx[0]]
        is_candidate = ((labels == labels[idx[0]]) == same_label) & (ids != ids[idx[0]])
        is_candidate &= (lows[idx] <= query_scores) & (query_scores <= highs[idx])
        has_score = result.scores[idx] != NO_SCORE
        top_k = list(zip(-result.scores[idx][has_score], result.ids[idx][has_score]))
        assert top_k == sorted(zip(-query_scores[is_candidate], ids[is_candidate]))[:7]


def test_rtree_prunes_nodes_above_window_or_below_kth_score():
    vectors = np.random.default_rng(0).integers(-1_000, 1_000, (50_000, 2))
    tree = RTree.pack(np.arange(50_000), np.zeros(50_000, int), vectors, leaf_points=16)
    batch = SearchBatch(*map(np.array, ([-1], [1], [[3, -4]], [[-4_000]], [[500]])))
    result = tree.search(batch, same_label=False, k=10)
    assert result.scores.min() > 495
    assert result.n_scored < 2_500


def test_triples_match_brute_force_with_many_duplicate_vectors(
    spark, monkeypatch, losses
):
    monkeypatch.setattr(cells, "VISITORS_AT_ONCE", 7)
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.2, (900, 6))
    labels = rng.choice(5, 900, p=[0.6, *[0.1] * 4])
    vectors[::3] = vectors[0]
    rows = list(zip(range(900), labels.tolist(), vectors.tolist()))
    triples_df = mine_hard_negatives(
        table(spark, LABELLED_EMBEDDING_SCHEMA, rows),
        F.col("vec_id") % 20 == 0,
        slab_rows=130,
    )
    assert collect_sorted(triples_df) == brute_force.hard_negatives(
        rows, set(range(0, 900, 20))
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, 0, [1.0, 0.0]),
        (1, 0, [10 / 256]),
        (2, 0, []),
        (3, 0, [-1.0]),
        (4, 2, [5.0] * 2),
    ]
    valid_rows += [(10 + n, 1, [n / 256, -1e-9]) for n in (0, 2, 3, 9, 9, 10)] + [
        valid_rows[0],
        valid_rows[1],
    ]
    invalid_vectors = [None, [None, 0.0], [0.02, float("nan")], [0.02, float("-inf")]]
    invalid_rows = [
        (None, 1, [0.02]),
        (30, None, [0.02]),
        *((31, 1, vector) for vector in invalid_vectors),
    ]
    df = table(
        spark, LABELLED_EMBEDDING_SCHEMA, valid_rows + invalid_rows
    ).withColumnRenamed("label", "class")
    df = with_clashing_columns(df).withColumn("label", F.col("class"))
    triples = collect_sorted(mine_hard_negatives(df, F.lit(True)))
    assert triples == brute_force.hard_negatives(valid_rows, set(range(40)))
    assert {row[1:4] for row in triples if row[0] == 0} == {
        (1, 1, 19),
        (1, 2, 19),
        (1, 3, 13),
        (2, 1, 10),
    }


def test_returns_no_triples_without_rows_or_anchors(spark):
    assert (
        mine_hard_negatives(
            table(spark, LABELLED_EMBEDDING_SCHEMA, []), F.lit(True)
        ).collect()
        == []
    )
    assert (
        mine_hard_negatives(
            table(spark, LABELLED_EMBEDDING_SCHEMA, [(1, 1, [1.0])]), F.lit(False)
        ).collect()
        == []
    )


def test_rejects_out_of_range_embeddings_and_invalid_thresholds(spark):
    with pytest.raises(ValueError, match="do not fit"):
        mine_hard_negatives(
            table(spark, LABELLED_EMBEDDING_SCHEMA, [(1, 1, [1e30])]), F.lit(True)
        )
    with pytest.raises(ValueError, match="ascend"):
        Mining(low_percent=95)
