"""Scan one cell's probed lists with adaptive dimension sampling (based on Gao and Long 2023).

A candidate can exceed a query's k-th best inner product only if their unit vectors are within a
threshold distance. After a random rotation, the fraction of a squared distance contributed by the
first ``d`` of ``D`` coordinates follows Beta(d / 2, (D - d) / 2). After each block of columns, a
hypothesis test therefore prunes pairs whose partial distance is too large. Only pairs that pass
every test are scored, exactly and on the original vectors.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geopanel.llm.matrices import as_lists
from geopanel.llm.neighbours.space import CoarseQuantiser, as_doubles, norms

# Queries and candidates are compared in tiles of at most this many rows per side.
_TILE_ROWS = 256
# Limits how many vector components are gathered at once when scoring pairs.
_MAX_GATHER_VALUES = 1 << 20
# Allows for float32 rounding error in squared distances, so that ties are never pruned.
_ROUNDING_TOLERANCE = 1e-4
_QUANTILE_SAMPLES = 100_000


@dataclass(frozen=True)
class Tests:
    """Pruning tests: each column block's end offset and maximum cumulative distance fraction."""

    ends: tuple[int, ...]
    shares: tuple[float, ...]

    @classmethod
    def at(cls, significance: float, n_dimensions: int, block_columns: int) -> Self:
        """Build tests that each prune a true neighbour with probability <= ``significance``."""
        rng = np.random.default_rng(0)
        ends = range(block_columns, n_dimensions, block_columns)
        samples = (
            rng.beta(end / 2, (n_dimensions - end) / 2, _QUANTILE_SAMPLES)
            for end in ends
        )
        fractions = [float(np.quantile(sample, 1 - significance)) for sample in samples]
        return cls((*ends, n_dimensions), (*fractions, 1.0))

    def blocks(self, directions: np.ndarray) -> list[np.ndarray]:
        """Split unit vectors into column blocks, each contiguous in memory."""
        return [
            np.ascontiguousarray(block)
            for block in np.hsplit(directions, self.ends[:-1])
        ]


class _ScanSide(NamedTuple):
    """The query side or the candidate side of a scan."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    blocks: list[np.ndarray]

    @classmethod
    def of(
        cls,
        ids: pa.ChunkedArray,
        vectors: pa.ChunkedArray,
        quantiser: CoarseQuantiser,
        tests: Tests,
    ) -> Self:
        matrix = as_doubles(vectors, quantiser.n_dimensions)
        return cls(
            ids.to_numpy(),
            matrix,
            norms(matrix),
            tests.blocks(quantiser.directions(matrix)),
        )

    def take(self, indices: np.ndarray) -> Self:
        blocks = [block[indices] for block in self.blocks]
        return type(self)(
            self.ids[indices], self.vectors[indices], self.norms[indices], blocks
        )


class TopKCandidates:
    """The running top ``k`` candidates per query, by descending score and then ascending id."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.scores = np.full((n_queries, k), -np.inf)
        self.ids = np.zeros((n_queries, k), np.int64)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top ``k``. ``queries`` holds each candidate's query index."""
        k = self.ids.shape[1]
        updated_rows = np.unique(queries)
        queries = np.r_[updated_rows.repeat(k), queries]
        ids = np.r_[self.ids[updated_rows].ravel(), ids]
        scores = np.r_[self.scores[updated_rows].ravel(), scores]
        order = np.lexsort((ids, -scores, queries))
        top_indices = order[
            np.searchsorted(queries[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.ids[updated_rows], self.scores[updated_rows] = (
            ids[top_indices],
            scores[top_indices],
        )

    def as_table(self, query_ids: np.ndarray) -> pa.Table:
        """Return one row per ``query_id`` with its matching ``vec_ids`` and ``scores``."""
        is_hit = self.scores > -np.inf
        columns = [query_ids, as_lists(self.ids, is_hit), as_lists(self.scores, is_hit)]
        return pa.table(columns, ["query_id", "vec_ids", "scores"])


class Cell:
    """One cell's inverted lists, rotated and tiled once for reuse across query batches."""

    def __init__(
        self, rows: pa.Table, quantiser: CoarseQuantiser, tests: Tests
    ) -> None:
        self._space, self._tests = quantiser, tests
        self._tiles = defaultdict(list)
        rows = rows.sort_by([("list", "ascending"), ("vec_id", "ascending")])
        list_ids, starts = np.unique(rows["list"].to_numpy(), return_index=True)
        for list_id, start, stop in zip(list_ids, starts, [*starts[1:], len(rows)]):
            for offset in range(start, stop, _TILE_ROWS):
                tile = rows.slice(offset, min(_TILE_ROWS, stop - offset))
                self._tiles[list_id].append(
                    _ScanSide.of(tile["vec_id"], tile["vector"], quantiser, tests)
                )

    def scan(self, probes: pa.Table, k: int) -> pa.Table:
        """Return each probe's top ``k`` rows in its ``lists`` that score at least its ``floor``."""
        queries = _ScanSide.of(
            probes["query_id"], probes["vector"], self._space, self._tests
        )
        min_scores = probes["floor"].to_numpy()
        top_k = TopKCandidates(len(probes), k)
        for rows, right in self._meetings(probes["lists"].combine_chunks()):
            left = queries.take(rows)
            thresholds = np.maximum(min_scores[rows], top_k.scores[rows, -1])
            with np.errstate(over="ignore"):
                min_cosines = thresholds[:, None] / left.norms[:, None] / right.norms
            i, j = prune_pairs(left.blocks, right.blocks, min_cosines, self._tests)
            scores = _paired_inner_products(left.vectors, i, right.vectors, j)
            is_match = (scores >= thresholds[i]) & (left.ids[i] != right.ids[j])
            top_k.offer(rows[i[is_match]], right.ids[j[is_match]], scores[is_match])
        return top_k.as_table(queries.ids)

    def _meetings(
        self, probed_lists: pa.ListArray
    ) -> Iterator[tuple[np.ndarray, _ScanSide]]:
        """Yield batches of query row indices, paired with each tile of a list they all probe."""
        query_rows = pc.list_parent_indices(probed_lists).to_numpy()
        list_ids = probed_lists.flatten().to_numpy()
        for list_id, tiles in self._tiles.items():
            rows = query_rows[list_ids == list_id]
            for offset in range(0, len(rows), _TILE_ROWS):
                yield from (
                    (rows[offset : offset + _TILE_ROWS], tile) for tile in tiles
                )


def prune_pairs(
    left: list[np.ndarray],
    right: list[np.ndarray],
    min_cosines: np.ndarray,
    tests: Tests,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune pairs unlikely to reach ``min_cosines`` and return the remaining pairs' row indices."""
    max_distances = (
        2 - 2 * np.clip(min_cosines, -1e9, 2) + _ROUNDING_TOLERANCE
    ).astype(np.float32)
    distances = (
        _squared_norms(left[0])[:, None]
        + _squared_norms(right[0])
        - 2 * left[0] @ right[0].T
    )
    i, j = np.nonzero(distances <= tests.shares[0] * max_distances)
    distances = distances[i, j]
    max_distances = max_distances[i, j]
    for a, b, fraction in zip(left[1:], right[1:], tests.shares[1:]):
        distances += (
            _squared_norms(a)[i]
            + _squared_norms(b)[j]
            - 2 * _paired_inner_products(a, i, b, j)
        )
        passed = np.flatnonzero(distances <= fraction * max_distances)
        i = i[passed]
        j = j[passed]
        distances = distances[passed]
        max_distances = max_distances[passed]
    return i, j


def _squared_norms(block: np.ndarray) -> np.ndarray:
    return np.einsum("nd,nd->n", block, block)


def _paired_inner_products(
    a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute the inner product of ``a[i]`` and ``b[j]`` for each pair of row indices."""
    products = np.empty(len(i), a.dtype)
    chunk_size = _MAX_GATHER_VALUES // a.shape[1] + 1
    for start in range(0, len(i), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "nd,nd->n", a.take(i[chunk], axis=0), b.take(j[chunk], axis=0)
        )
    return products
