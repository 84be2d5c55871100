"""Approximate each point's mean distance to all others on a grid, with a guaranteed error bound.

The points in a cell are approximated by their centroid. Their offsets cancel to first order, so the
remaining error is the cell's variance times the curvature of the distance function, which is small
except near the query point and its antipode. All points are included, with no sampling.
"""

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.functions.geo import EARTH_RADIUS_KM, cartesian_km
from geopanel.operators.skew import spread
from geopanel.operators.spatial.patches import filter_valid_points
from geopanel.storage import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The Earth's surface intersects about 19,000 cubes of this size, regardless of the point count.
CELL_KM = 200
MAX_CELLS = 250_000

_AXES = ("x", "y", "z")
# The error bound assumes that a cell spans less than a quarter of a great circle.
_MAX_CELL_KM = 5_000
_ANGLES_PER_BATCH = 1 << 18
# Allows for floating-point error when computing an angle from its cosine.
_TOLERANCE_KM = 1e-3


def mean_distances(points: DataFrame, cell_km: float = CELL_KM) -> DataFrame:
    """Return each valid ``id`` with its mean distance ``mean_km``, accurate to within ``error_km``.

    Distances are not truncated. Both columns are null if there is no other point. The cost is
    O(points * occupied cells), and halving ``cell_km`` roughly quarters the error.
    """
    if not 0 < cell_km <= _MAX_CELL_KM:
        raise ValueError(f"A cell must be above 0 and at most {_MAX_CELL_KM} km wide")
    coords = cartesian_km(F.col("lat"), F.col("lon"))
    unit_coords = [(coords[axis] / EARTH_RADIUS_KM).alias(axis) for axis in _AXES]
    coords_df = checkpoint(
        spread(filter_valid_points(points).select("id", *unit_coords), "id")
    )
    cells = _occupied_cells(coords_df, cell_km / EARTH_RADIUS_KM)

    @F.arrow_udf("struct<total: double, error: double>")
    def sum_angles_udf(x: pa.Array, y: pa.Array, z: pa.Array) -> pa.Array:
        n_batches = len(x) * len(cells.counts) // _ANGLES_PER_BATCH + 1
        batch_sums = map(
            cells.sum_angles, np.array_split(np.column_stack([x, y, z]), n_batches)
        )
        return pa.StructArray.from_arrays(
            np.hstack(list(batch_sums)), ["total", "error"]
        )

    scale_factor = F.try_divide(
        F.lit(EARTH_RADIUS_KM), F.lit(cells.counts.sum().item() - 1)
    )
    return coords_df.withColumn("sums", sum_angles_udf(*_AXES)).select(
        "id",
        (F.col("sums.total") * scale_factor).alias("mean_km"),
        (F.col("sums.error") * scale_factor + _TOLERANCE_KM).alias("error_km"),
    )


@dataclass(frozen=True)
class _Cells:
    """Cell statistics on the unit sphere. ``reach`` bounds a point's angle to its cell centre.

    ``spreads`` holds an upper bound on the mean square of that angle for each cell.
    """

    counts: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    reach: float

    def sum_angles(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return two rows: each point's sum of angles to all others, and its error bound."""
        angles = np.arccos(np.clip(unit_vectors @ self.centres.T, -1, 1))
        min_separation = np.maximum(
            np.minimum(angles, np.pi - angles) - self.reach, 1e-12
        )
        second_order = self.spreads * (1 / np.tan(min_separation) / 2 + self.reach / 6)
        errors = np.minimum(second_order, np.sqrt(self.spreads))
        return np.stack([angles @ self.counts, errors @ self.counts])


def _occupied_cells(coords_df: DataFrame, side: float) -> _Cells:
    cubes = coords_df.groupBy(*(F.floor(F.col(axis) / side) for axis in _AXES))
    variance = sum(map(F.var_pop, _AXES))
    stats_df = cubes.agg(
        F.array(F.count("*"), variance, *map(F.avg, _AXES)).alias("summary")
    )
    stats = np.array(stats_df.select("summary").take(MAX_CELLS + 1)).reshape(-1, 5)
    if len(stats) > MAX_CELLS:
        raise ValueError(
            f"The points occupy more than {MAX_CELLS} cells; choose wider ones"
        )
    counts = stats[:, 0]
    variances = stats[:, 1]
    means = stats[:, 2:]
    norms = np.linalg.norm(means, axis=1)
    diagonal = side * math.sqrt(3)
    radius = 2 * math.asin(diagonal / 2)
    squared_chords = variances + (1 - norms) ** 2
    return _Cells(
        counts,
        means / norms[:, None],
        squared_chords * (radius / diagonal) ** 2,
        radius,
    )
