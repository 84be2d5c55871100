"""An R-tree for inner product search, built with Sort-Tile-Recursive (Leutenegger et al. 1997).

Within a bounding box, each term of an inner product is bounded, and so is their sum. The search is
best-first, expanding boxes in descending order of upper bound. It prunes boxes whose score range
lies outside the score window or strictly below the k-th best score. A box that could tie must
still be expanded, since it may contain a smaller id.

The label is stored as the first coordinate of every point, so boxes also bound the labels.
"""

import heapq
import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

LEAF_POINTS = 256
FAN_OUT = 16
NO_SCORE = np.iinfo(np.int64).min

# Integers below this are exact in float64, where matrix multiplication is much faster.
_MAX_EXACT_DOUBLE_INT = 2.0**53


class SearchBatch(NamedTuple):
    """A batch of anchors, each with a row of score windows from ``lows`` to ``highs`` inclusive."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class TopKResults:
    """The running top ``k`` ``ids`` and ``scores`` per anchor and window. Smaller ids win ties."""

    def __init__(self, n_anchors: int, n_windows: int, k: int) -> None:
        self.scores = np.full((n_anchors, n_windows, k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.n_scored = 0

    def offer(
        self,
        anchors: np.ndarray,
        windows: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Merge each candidate point into the top ``k`` for its anchor and window."""
        kth_index = anchors, windows, -1
        may_qualify = (scores > self.scores[kth_index]) | (ids < self.ids[kth_index])
        _, n_windows, k = self.scores.shape
        all_ids = self.ids.reshape(-1, k)
        all_scores = self.scores.reshape(-1, k)
        groups = (anchors * n_windows + windows)[may_qualify]
        updated_groups = np.unique(groups)
        groups = np.concatenate([updated_groups.repeat(k), groups])
        ids = np.concatenate([all_ids[updated_groups].ravel(), ids[may_qualify]])
        scores = np.concatenate(
            [all_scores[updated_groups].ravel(), scores[may_qualify]]
        )
        order = np.lexsort((ids, ~scores, groups))
        top_indices = order[
            np.searchsorted(groups[order], updated_groups)[:, None] + np.arange(k)
        ]
        all_ids[updated_groups], all_scores[updated_groups] = (
            ids[top_indices],
            scores[top_indices],
        )


class _Level(NamedTuple):
    """One tree level: each bounding box's corners and the indices of its children."""

    lows: np.ndarray
    highs: np.ndarray
    entries: list[np.ndarray]


@dataclass(frozen=True)
class RTree:
    """Indexed ``points`` and their ``ids``, with ``levels`` of bounding boxes from leaf to root."""

    ids: np.ndarray
    points: np.ndarray
    levels: list[_Level]

    @classmethod
    def pack(
        cls,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
        leaf_points: int = LEAF_POINTS,
        fan_out: int = FAN_OUT,
    ) -> Self:
        """Bulk-load a tree from one or more points, building each level from the one below."""
        points = np.column_stack([labels, vectors]).astype(np.int64)
        axes = [0, *(1 + np.argsort(-vectors.var(axis=0), stable=True))]
        levels, lows, highs = [], points, points
        while not levels or len(lows) > 1:
            capacity = fan_out if levels else leaf_points
            tiles = _tiles(lows / 2 + highs / 2, np.arange(len(lows)), axes, capacity)
            lows = np.array([lows[tile].min(axis=0) for tile in tiles])
            highs = np.array([highs[tile].max(axis=0) for tile in tiles])
            levels.append(_Level(lows, highs, tiles))
        return cls(ids, points, levels)

    def search(self, queries: SearchBatch, same_label: bool, k: int) -> TopKResults:
        """Return the top ``k`` points per anchor and score window, excluding the anchor's own id.

        ``same_label`` selects between points with the anchor's label and those with other labels.
        All anchors share one priority queue, and a box is expanded only for the anchors whose
        results it can still improve.
        """
        top_k = TopKResults(*queries.lows.shape, k)
        vectors = queries.vectors.astype(self._exact_type(queries.vectors))
        all_anchors = np.arange(len(vectors))
        queue = [(0, len(self.levels) - 1, 0, all_anchors, queries.highs)]
        while queue:
            _, height, box, anchors, upper_bounds = heapq.heappop(queue)
            thresholds = np.maximum(queries.lows[anchors], top_k.scores[anchors, :, -1])
            can_improve = (upper_bounds >= thresholds).any(axis=1)
            anchors = anchors[can_improve]
            thresholds = thresholds[can_improve, :, None]
            entries = self.levels[height].entries[box]
            labels = queries.labels[anchors, None]
            highs = queries.highs[anchors, :, None]
            if height == 0:
                scores = _inner_products(vectors[anchors], self.points[entries])
                is_eligible = (labels == self.points[entries, 0]) == same_label
                is_eligible &= queries.ids[anchors, None] != self.ids[entries]
                is_match = (
                    is_eligible[:, None]
                    & (scores[:, None] >= thresholds)
                    & (scores[:, None] <= highs)
                )
                i, window, j = np.unravel_index(
                    np.flatnonzero(is_match), is_match.shape
                )
                top_k.offer(anchors[i], window, self.ids[entries[j]], scores[i, j])
                top_k.n_scored += scores.size
                continue

            child_level = self.levels[height - 1]
            corners = child_level.lows[entries], child_level.highs[entries]
            min_scores, max_scores = score_bounds(vectors[anchors], *corners)
            may_match = _may_match_label(labels, *corners, same_label)[:, None] & (
                min_scores[:, None] <= highs
            )
            upper_bounds = np.where(
                may_match, np.minimum(max_scores[:, None], highs), NO_SCORE
            )
            for child, can_improve in enumerate(
                (upper_bounds >= thresholds).any(axis=1).T
            ):
                if can_improve.any():
                    child_bounds = upper_bounds[can_improve, :, child]
                    entry = (
                        -int(child_bounds.max()),
                        height - 1,
                        entries[child],
                        anchors[can_improve],
                        child_bounds,
                    )
                    heapq.heappush(queue, entry)
        return top_k

    def _exact_type(self, vectors: np.ndarray) -> type:
        root = self.levels[-1]
        extent = np.maximum(np.abs(root.lows[0, 1:]), np.abs(root.highs[0, 1:])).astype(
            float
        )
        return (
            np.float64
            if (np.abs(vectors) @ extent < _MAX_EXACT_DOUBLE_INT).all()
            else np.int64
        )


def score_bounds(
    vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum possible inner product for each vector and bounding box."""
    positive_part = np.maximum(vectors, 0)
    negative_part = np.minimum(vectors, 0)
    min_scores = _inner_products(positive_part, lows) + _inner_products(
        negative_part, highs
    )
    return min_scores, _inner_products(positive_part, highs) + _inner_products(
        negative_part, lows
    )


def _inner_products(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    return (vectors @ points[:, 1:].astype(vectors.dtype).T).astype(np.int64)


def _may_match_label(
    labels: np.ndarray, lows: np.ndarray, highs: np.ndarray, same_label: bool
) -> np.ndarray:
    if same_label:
        return (lows[:, 0] <= labels) & (labels <= highs[:, 0])
    return (lows[:, 0] != labels) | (labels != highs[:, 0])


def _tiles(
    centres: np.ndarray, entries: np.ndarray, axes: list[int], capacity: int
) -> list[np.ndarray]:
    """Sort by the first axis, split into slabs of whole tiles, and recurse on the other axes."""
    n_tiles = math.ceil(len(entries) / capacity)
    if n_tiles == 1:
        return [entries]
    values = centres[entries, axes[0]]
    n_slabs = math.ceil(n_tiles ** (1 / len(axes)))
    if len(axes) > 1:
        # Slabs beyond the number of distinct values would only overlap.
        n_slabs = min(n_slabs, len(np.unique(values)))
    slab_size = capacity * math.ceil(n_tiles / n_slabs)
    ordered = entries[values.argsort(stable=True)]
    slabs = np.split(ordered, range(slab_size, len(ordered), slab_size))
    return [
        tile for slab in slabs for tile in _tiles(centres, slab, axes[1:], capacity)
    ]
