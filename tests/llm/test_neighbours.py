"""Tests for nearest neighbour search against brute-force inner products."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from geopanel.llm import cells
from geopanel.llm.neighbours import scan, search
from geopanel.llm.neighbours.index import IndexLayout, build_index
from geopanel.llm.neighbours.search import nearest_neighbours, probes_for_recall
from tests.llm import brute_force
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted, table

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def embeddings(spark, vectors: dict):
    return table(
        spark,
        EMBEDDING_SCHEMA,
        [(vec_id, list(vector)) for vec_id, vector in vectors.items()],
    )


def test_clustered_vectors_with_varying_norms_need_few_probes(spark, monkeypatch):
    monkeypatch.setattr(cells, "VISITORS_AT_ONCE", 10)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 48)).repeat(60, axis=0) + rng.normal(
        0, 0.6, (1_800, 48)
    )
    vectors = dict(enumerate(points * rng.uniform(0.7, 1.4, (1_800, 1))))
    df = embeddings(spark, vectors)
    index = build_index(df, fit_rows=900, cell_rows=300)
    queries = df.where("vec_id % 20 = 0")
    n_probes = probes_for_recall(index, queries, 10, max_queries=40)
    assert n_probes < len(index.space.centroids) / 4

    neighbours = collect_sorted(nearest_neighbours(index, queries, 10, n_probes))
    exact = brute_force.nearest(vectors, list(range(0, 1_800, 20)), 10)
    assert [row[:2] for row in neighbours] == [row[:2] for row in exact]
    assert len(
        {row[::2] for row in neighbours} & {row[::2] for row in exact}
    ) >= 0.9 * len(exact)
    for query_id, _, neighbour_id, score in neighbours:
        assert score == pytest.approx(
            vectors[query_id] @ vectors[neighbour_id], rel=1e-12
        )


@pytest.fixture
def received(spark, monkeypatch):
    """Return an accumulator that counts the index rows passed to scans."""
    row_count = spark.sparkContext.accumulator(0)

    def cell_spy(rows, *args):
        row_count.add(len(rows))
        return scan.Cell(rows, *args)

    monkeypatch.setattr(search, "Cell", cell_spy)
    return row_count


@pytest.mark.parametrize("n_rows", [20_000, 320_000])
def test_scanned_rows_scale_linearly_with_index_size_and_recall_stays_high(
    spark, received, tmp_path, record_property, n_rows
):
    points = np.random.default_rng(5).normal(size=(n_rows, 8)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = pa.FixedSizeListArray.from_arrays(points.ravel(), points.shape[1])
    pq.write_table(
        pa.table({"vec_id": range(n_rows), "embedding": vectors}), tmp_path / "rows"
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    neighbours = nearest_neighbours(
        build_index(df), df.where("vec_id % 20 = 0"), 20
    ).toPandas()
    assert len(neighbours) == n_rows

    sampled_queries = range(0, n_rows, n_rows // 100)
    ids_by_query = neighbours.groupby("query_id").vec_id
    ground_truth = (
        np.argpartition(-(points @ points[query]), 21)[:21] for query in sampled_queries
    )
    hits = [
        ids_by_query.get_group(query).isin(true_ids)
        for query, true_ids in zip(sampled_queries, ground_truth)
    ]
    record_property("index rows and recall", (received.value, np.mean(hits)))
    assert received.value <= 2 * n_rows
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("n_rows", [1_000, 8_000])
def test_each_scan_reads_index_once_regardless_of_query_count(spark, received, n_rows):
    points = np.random.default_rng(4).normal(size=(n_rows, 8)).astype(np.float32)
    df = table(spark, "vec_id long, embedding array<float>", enumerate(points.tolist()))
    neighbours = nearest_neighbours(build_index(df, cell_rows=500), df, 1).toPandas()
    assert received.value <= 2 * n_rows
    left, right = (
        points[neighbours[column]].astype(float) for column in ("query_id", "vec_id")
    )
    np.testing.assert_allclose(neighbours.score, (left * right).sum(axis=1), rtol=1e-12)
    assert len(neighbours) == n_rows


def test_prunes_most_pairs_early_with_few_false_negatives():
    points = np.random.default_rng(2).normal(size=(600, 64)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    pruning_tests = scan.Tests.at(0.005, 64, 16)
    thresholds = np.full((300, 300), 0.35)
    left = pruning_tests.blocks(points[:300])
    right = pruning_tests.blocks(points[300:])
    halfway_candidates, _ = scan.prune_pairs(
        left[:2], right[:2], thresholds, pruning_tests
    )
    assert len(halfway_candidates) < 0.4 * thresholds.size
    meets_threshold = points[:300] @ points[300:].T >= thresholds
    assert (
        meets_threshold[scan.prune_pairs(left, right, thresholds, pruning_tests)].sum()
        > 0.97 * meets_threshold.sum()
    )


def test_splits_duplicate_vectors_across_cells_and_breaks_ties_by_id(spark, losses):
    points = np.random.default_rng(3).normal(size=(600, 8))
    points[::3] = 9 * points[0]
    df = embeddings(spark, dict(enumerate(points)))
    index = build_index(df, cell_rows=50)
    assert (
        max(row["count"] for row in index.rows.groupBy("cell").count().collect()) < 75
    )
    neighbours = nearest_neighbours(index, df.where("vec_id = 3"), 4, n_probes=1)
    assert [row[2] for row in collect_sorted(neighbours)] == [0, 6, 9, 12]


def test_large_inverted_lists_get_dedicated_cells():
    layout = IndexLayout.of(np.array([4, 5, 25, 0, 3, 8]), cell_rows=10)
    assert layout.first_cells.tolist() == [0, 0, 1, 4, 4, 5]
    assert layout.n_cells.tolist() == [1, 1, 3, 1, 1, 1]


def test_excludes_invalid_vectors_and_returns_all_others(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (2, [3.0]),
        (3, [0.0, 1e-30]),
        (2, [3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    df = table(
        spark,
        EMBEDDING_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [5.0, 5.0])],
    )
    df = with_clashing_columns(df)
    neighbours = nearest_neighbours(
        build_index(df), df.where("vec_id NOT IN (1, 3)"), 20
    )
    assert collect_sorted(neighbours) == [
        (0, 1, 2, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 3, 0.0),
        (0, 4, 1, -2.0),
        (2, 1, 0, 3.0),
        (2, 2, 3, 0.0),
        (2, 3, 1, -6.0),
    ]


def test_empty_index_or_empty_queries_return_no_rows(spark):
    empty_df = embeddings(spark, {})
    single_row_df = embeddings(spark, {1: [1.0, 2.0]})
    assert nearest_neighbours(build_index(empty_df), single_row_df, 3).collect() == []
    assert nearest_neighbours(build_index(single_row_df), empty_df, 3).collect() == []
