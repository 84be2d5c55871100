"""Search an IVF index for any number of queries, and calibrate how many lists to probe."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.llm.cells import CellQueryFn, query_cells
from geopanel.llm.neighbours.index import IndexLayout, VectorIndex, filter_valid_vectors
from geopanel.llm.neighbours.scan import Cell, TopKCandidates, Tests
from geopanel.llm.neighbours.space import ROW_BATCH_SIZE, CoarseQuantiser, as_doubles
from geopanel.llm.sampling import bounded_sample
from geopanel.operators.ranking import top_k_per_key
from geopanel.storage import checkpoint

TARGET_RECALL = 0.97
CALIBRATION_QUERIES = 200

_RESULT_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"
_PROBES_SCHEMA = "array<struct<cell: bigint, lists: array<bigint>>>"


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    n_probes: int | None = None,
    significance: float = 0.005,
    block_columns: int = 16,
) -> DataFrame:
    """Find the approximate top ``k`` rows by inner product for each ``vec_id`` and ``embedding``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties are broken by
    the smaller id, and rows with the query's own id are excluded. Each query probes its
    ``n_probes`` nearest lists (calibrated by ``probes_for_recall`` by default), or more if these
    contain fewer than ``k`` candidates. Its nearest cell is scanned first to set a score threshold
    for the rest. Each of the two scans shuffles an index row once, regardless of the query count.

    Queries that fail ``filter_valid_vectors`` return no rows, as does an empty index. Queries are
    deduplicated by id, keeping the greatest vector. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("A search must ask for at least one neighbour")
    n_probes = n_probes or probes_for_recall(index, queries, k)
    tests = Tests.at(significance, index.space.n_dimensions, block_columns)
    routed = checkpoint(
        _with_probes(
            _deduplicate_queries(queries), index.space, index.layout, n_probes, k
        )
    )

    no_threshold = "double('-inf')"
    nearest_probes = routed.selectExpr(
        "query_id", "vector", f"{no_threshold} AS floor", "inline(slice(visits, 1, 1))"
    )
    initial_results = checkpoint(_scan_cells(nearest_probes, index, tests, k))
    remaining_probes = routed.join(initial_results, "query_id").selectExpr(
        "query_id",
        "vector",
        f"coalesce(get(scores, {k - 1}), {no_threshold}) AS floor",
        "inline(slice(visits, 2, size(visits)))",
    )
    return _rank_top_k(
        initial_results.union(_scan_cells(remaining_probes, index, tests, k)), k
    )


def probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    max_queries: int = CALIBRATION_QUERIES,
) -> int:
    """Estimate how many lists to probe to cover a fraction ``recall`` of the true top ``k``.

    The ground truth is computed by brute force for up to ``max_queries`` queries, in one pass over
    the index.
    """
    sample = bounded_sample(
        _deduplicate_queries(queries), "query_id", max_queries
    ).toArrow()
    ids = sample["query_id"].to_numpy()
    vectors = as_doubles(sample["vector"], index.space.n_dimensions)
    ground_truth = F.broadcast(
        _rank_top_k(_brute_force_search(index, ids, vectors, k), k)
    )
    neighbour_lists = (
        index.rows.join(ground_truth, "vec_id")
        .select("query_id", "vec_id", "list")
        .distinct()
    )
    list_ranks = dict(
        zip(ids.tolist(), index.space.probe_order(vectors).argsort(axis=1))
    )
    required_probes = [
        list_ranks[row.query_id][row.list] + 1 for row in neighbour_lists.collect()
    ]
    return int(np.quantile(required_probes or [1], recall, method="higher"))


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    by_id = filter_valid_vectors(queries).groupBy(F.col("vec_id").alias("query_id"))
    return by_id.agg(F.max("vector").alias("vector"))


def _brute_force_search(
    index: VectorIndex, ids: np.ndarray, vectors: np.ndarray, k: int
) -> DataFrame:
    """Return each partition's exact top ``k`` for a bounded set of queries."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKCandidates(len(ids), k)
        for batch in _split_batches(batches):
            candidate_ids = batch["vec_id"].to_numpy()
            scores = vectors @ as_doubles(batch["vector"], vectors.shape[1]).T
            scores[ids[:, None] == candidate_ids] = -np.inf
            batch_kth_scores = np.sort(scores, axis=1)[:, -min(k, len(candidate_ids))]
            i, j = np.nonzero(
                scores >= np.maximum(batch_kth_scores, top_k.scores[:, -1])[:, None]
            )
            top_k.offer(i, candidate_ids[j], scores[i, j])
        yield from top_k.as_table(ids).to_batches()

    return index.rows.select("vec_id", "vector").mapInArrow(
        search_partition, _RESULT_SCHEMA
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(offset, ROW_BATCH_SIZE)
            for offset in range(0, len(batch), ROW_BATCH_SIZE)
        )


def _with_probes(
    queries: DataFrame,
    quantiser: CoarseQuantiser,
    layout: IndexLayout,
    n_probes: int,
    k: int,
) -> DataFrame:
    """Add a ``visits`` column of the cells and lists that each query probes, nearest first."""
    probes_type = pa.list_(
        pa.struct({"cell": pa.int64(), "lists": pa.list_(pa.int64())})
    )
    cells_by_list = [
        range(first, first + n) for first, n in zip(layout.first_cells, layout.n_cells)
    ]

    def plan_probes(order: np.ndarray) -> list[tuple[int, list[int]]]:
        min_probes = np.searchsorted(layout.sizes[order].cumsum(), k + 1) + 1
        lists_by_cell = {}
        for list_id in order[: max(n_probes, min_probes)].tolist():
            for cell in cells_by_list[list_id]:
                lists_by_cell.setdefault(cell, []).append(list_id)
        return list(lists_by_cell.items())

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            orders = quantiser.probe_order(
                as_doubles(batch["vector"], quantiser.n_dimensions)
            )
            yield batch.append_column(
                "visits", pa.array(list(map(plan_probes, orders)), probes_type)
            )

    return queries.mapInArrow(
        route_queries, f"{queries.schema.toDDL()}, visits {_PROBES_SCHEMA}"
    )


def _scan_cells(
    probes: DataFrame, index: VectorIndex, tests: Tests, k: int
) -> DataFrame:
    quantiser = index.space

    def make_query_fn(rows: pa.Table) -> CellQueryFn:
        return partial(Cell(rows, quantiser, tests).scan, k=k)

    return query_cells(index.rows, probes, make_query_fn, _RESULT_SCHEMA)


def _rank_top_k(results: DataFrame, k: int) -> DataFrame:
    pairs = results.selectExpr(
        "query_id", "inline(arrays_zip(vec_ids, scores)) AS (vec_id, score)"
    )
    top_k = top_k_per_key(pairs, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.selectExpr("query_id", "pos AS rank", "vec_id", "score")
