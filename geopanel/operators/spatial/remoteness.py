"""Per-point summary statistics of all pairwise distances."""

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.functions.geo import EARTH_RADIUS_KM
from geopanel.operators.ranking import top_k_per_key
from geopanel.operators.skew import salted_join, spread
from geopanel.operators.spatial.patches import filter_valid_points
from geopanel.storage import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_BLOCK = 2_000
_POSITION_COLUMNS = ["lat", "lon"]
_TILE_KEYS = ("low_block", "high_block")
# Sentinel for entries of a tile's distance matrix that are not computed.
_SKIPPED = -1


def distance_summary(
    points: DataFrame, points_per_block: int = POINTS_PER_BLOCK
) -> DataFrame:
    """Return ``nearest_id``, ``nearest_km``, ``farthest_km`` and ``mean_km`` per valid ``id``.

    The mean of truncated distances needs every distance, so the computation is quadratic in the
    number of distinct positions. Each unordered pair is computed once and never materialized as a
    row: positions are hashed into blocks, and each task reduces a pair of blocks (a tile) to one
    partial result per position. Intended for country-level data. For address-level data, use
    ``distance_extremes`` and ``mean_distances``, which scale almost linearly.
    """
    points = checkpoint(filter_valid_points(points).select("id", *_POSITION_COLUMNS))
    positions = checkpoint(
        points.groupBy(*_POSITION_COLUMNS).agg(
            F.min("id").alias("id"), F.count("*").alias("weight")
        )
    )
    position_stats = (
        _partial_summaries(positions, points_per_block)
        .groupBy("id")
        .agg(
            F.expr("min(struct(low, nearest_id)) AS nearest"),
            F.expr("max(high) AS high"),
            F.expr("sum(total) AS total"),
        )
    )
    second_ids = top_k_per_key(points, _POSITION_COLUMNS, ["id"], 2).filter("pos = 2")
    summaries = (
        positions.join(position_stats, "id", "left")
        .withColumnRenamed("id", "first_id")
        .join(
            second_ids.selectExpr(*_POSITION_COLUMNS, "id AS second_id"),
            _POSITION_COLUMNS,
            "left",
        )
    )
    colocated = F.expr(
        "struct(0 AS low, if(id = first_id, second_id, first_id) AS nearest_id)"
    )
    return (
        salted_join(points, summaries, _POSITION_COLUMNS, by=["id"])
        .withColumn(
            "nearest", F.least("nearest", F.when(F.col("weight") > 1, colocated))
        )
        .selectExpr(
            "id",
            "nearest.nearest_id",
            "nearest.low AS nearest_km",
            "coalesce(high, nearest.low) AS farthest_km",
            f"try_divide(coalesce(total, 0), {points.count() - 1}) AS mean_km",
        )
    )


def _partial_summaries(positions: DataFrame, points_per_block: int) -> DataFrame:
    n_blocks = max(2, math.ceil(positions.count() / points_per_block))
    tiled = (
        positions.selectExpr("*", f"int(pmod(xxhash64(id), {n_blocks})) AS block")
        .selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS other")
        .withColumns(
            dict(
                zip(
                    _TILE_KEYS,
                    (F.least("block", "other"), F.greatest("block", "other")),
                )
            )
        )
    )
    id_type = positions.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, nearest_id {id_type}, low int, high int, total bigint"
    return (
        spread(tiled, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(_reduce_tile, schema)
    )


def _reduce_tile(tile: tuple[pa.Scalar, pa.Scalar], positions: pa.Table) -> pa.Table:
    """Summarise the distances between two blocks, or within one, for both points of each pair."""
    left, right = (
        positions.filter(pc.field("block") == block).sort_by("id") for block in tile
    )
    if tile[0] == tile[1]:
        pairs = np.triu_indices(len(left), 1)
    else:
        pairs = np.ix_(range(len(left)), range(len(right)))
    distances = np.full((len(left), len(right)), _SKIPPED, np.int32)
    coords = (
        side[name].to_numpy()[idx]
        for side, idx in zip((left, right), pairs)
        for name in _POSITION_COLUMNS
    )
    distances[pairs] = _truncated_haversine_km(*coords)
    return pa.concat_tables(
        [
            _summarise_distances(left, right, distances),
            _summarise_distances(right, left, distances.T),
        ]
    )


def _summarise_distances(
    sources: pa.Table, targets: pa.Table, distances: np.ndarray
) -> pa.Table:
    """Return one summary row per source with at least one computed distance to ``targets``."""
    row_indices = np.flatnonzero((distances != _SKIPPED).any(axis=1))
    distances = distances[row_indices]
    # Viewed as unsigned, the sentinel is the largest value, so argmin ignores skipped pairs.
    nearest_indices = (
        distances.view(np.uint32).argmin(axis=1) if distances.size else row_indices
    )
    return pa.table(
        {
            "id": sources["id"].take(row_indices),
            "nearest_id": targets["id"].take(nearest_indices),
            "low": distances[np.arange(len(row_indices)), nearest_indices],
            "high": distances.max(axis=1, initial=0),
            "total": np.maximum(distances, 0) @ targets["weight"].to_numpy(),
        }
    )


def _truncated_haversine_km(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    """Compute ``haversine_km`` over NumPy arrays."""
    cos_product = np.cos(np.radians(lat1)) * np.cos(np.radians(lat2))
    haversine = np.sin(np.radians(lat2 - lat1) / 2) ** 2
    haversine += cos_product * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    central_angle = 2 * np.arctan2(
        np.sqrt(haversine), np.sqrt(np.maximum(1 - haversine, 0))
    )
    return (central_angle * EARTH_RADIUS_KM).astype(np.int32)
