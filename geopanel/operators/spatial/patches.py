"""Two-level spatial index for distance joins: points grouped into patches, and a grid of patches.

A patch holds the points of one half-kilometre cube. These are under 1 km apart and never form a
pair, so many points at one address can be shuffled as a few rows. Patches are then equi-joined on
coarser grid cells, and the candidate pairs are pruned by their bounding spheres. Cubes use 3D
coordinates, so the poles and the date line need no special handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopanel.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_km,
    haversine_km,
    is_valid_position,
)
from geopanel.operators.skew import HotKeys, tiled_join
from geopanel.storage import checkpoint

PATCH_SIDE_KM = 0.5
# A cube with more points is split into several patches to bound the row size.
POINTS_PER_PATCH = 500
_POINTS_PER_TIGHT_PATCH = 32
# Smallest cube size whose Morton code fits in 63 bits.
_FINE_SIDE_KM = PATCH_SIDE_KM / 64
# A grid cell with more patches is split across several tasks.
PATCHES_PER_TILE = 2_000
# Pads every bounding sphere so that floating-point error never prunes a valid pair.
_TOLERANCE_KM = 1e-6
_AXES = ("x", "y", "z")
# Exceeds the number of grid cells per axis, so that cell coordinates pack into one join key.
_AXIS_SPAN = 1 << 16


def filter_valid_points(points: DataFrame) -> DataFrame:
    """Keep only points with a valid latitude and longitude."""
    return points.filter(is_valid_position(F.col("lat"), F.col("lon")))


def with_cubes(points: DataFrame) -> DataFrame:
    """Add Cartesian ``x``, ``y`` and ``z`` and the ``cube`` Morton code to valid points."""
    coords_df = points.withColumns(cartesian_km(F.col("lat"), F.col("lon")))
    return coords_df.withColumn("cube", _cube_morton_code())


def build_patches(
    points: DataFrame, *aggregates: Column, tight: bool = False
) -> DataFrame:
    """Group valid points into patches of at most ``POINTS_PER_PATCH``.

    Each patch has its ``cube``, a ``part`` within it, its points as ``members``, a bounding sphere
    (``x``, ``y``, ``z``, ``radius``), and any extra ``aggregates``. Dense cubes are split into
    parts in id order, and very dense ones are salted across tasks first. With ``tight``, patches
    are instead small groups of nearby points.
    """
    indexed_df = with_cubes(points)
    salted_df = HotKeys.of(indexed_df, ["cube"]).split(indexed_df, ["id"])
    sort_keys = [_cube_morton_code(_FINE_SIDE_KM), "id"] if tight else ["id"]
    size = min(POINTS_PER_PATCH, _POINTS_PER_TIGHT_PATCH) if tight else POINTS_PER_PATCH
    row_idx = (
        F.row_number().over(Window.partitionBy("cube", "salt").orderBy(*sort_keys)) - 1
    )
    parts_df = salted_df.withColumn(
        "part", F.expr("bigint(salt) << 32") + F.floor(row_idx / size)
    )
    patches = parts_df.groupBy("cube", "salt", "part").agg(
        F.collect_list(F.struct(*points.columns)).alias("members"),
        *_bounding_sphere(margin=str(_TOLERANCE_KM)),
        *aggregates,
    )
    return checkpoint(patches.drop("salt"))


def aggregate_by_cube(patches: DataFrame) -> DataFrame:
    """Return each ``cube`` with a bounding sphere of its patches and its point count ``n``."""
    n_points = F.expr("sum(size(members)) AS n")
    return patches.groupBy("cube").agg(
        *_bounding_sphere(margin="max(radius)"), n_points
    )


def _bounding_sphere(margin: str) -> list[Column]:
    squared_diagonal = " + ".join(
        f"pow(max({axis}) - min({axis}), 2)" for axis in _AXES
    )
    centre = (F.expr(f"(min({axis}) + max({axis})) / 2 AS {axis}") for axis in _AXES)
    return [*centre, F.expr(f"sqrt({squared_diagonal}) / 2 + {margin} AS radius")]


def _cube_morton_code(side_km: float = PATCH_SIDE_KM) -> Column:
    """Compute the cube's Morton (Z-order) code. Cubes with close codes tend to be close in space.

    Parsing binary digits as octal spaces them three bits apart for interleaving.
    """
    axis_bits = [
        f"bigint(conv(bin(floor(({axis} + {EARTH_RADIUS_KM}) / {side_km}D)), 8, 10))"
        for axis in _AXES
    ]
    return F.expr(
        " + ".join(
            f"shiftleft({bits}, {shift})" for shift, bits in enumerate(axis_bits)
        )
    )


def chord_sql(km: str | int) -> str:
    """Return SQL that converts a great-circle distance ``km`` to a chord length."""
    diameter = 2 * EARTH_RADIUS_KM
    return f"{diameter} * sin(least({km} / {diameter}, pi() / 2))"


def arc_sql(chord: str) -> str:
    """Return SQL that converts a chord length to a great-circle distance."""
    diameter = 2 * EARTH_RADIUS_KM
    return f"{diameter} * asin(least({chord} / {diameter}, 1))"


def centre_distance_sql(one: str, other: str) -> str:
    """Return SQL for the Euclidean distance between two centres, given their column prefixes."""
    return (
        "sqrt("
        + " + ".join(f"pow({one}{axis} - {other}{axis}, 2)" for axis in _AXES)
        + ")"
    )


def patch_pairs(
    probes: DataFrame,
    patches: DataFrame,
    cell_sides: Sequence[float],
    max_probes: int = 0,
) -> DataFrame:
    """Pair each probe patch ``a`` with every patch ``b`` that may contain neighbours of its points.

    Neighbours are at least 1 km and less than the probe's ``limit_km`` away. ``all_pair`` means
    this holds for every point pair across the two patches. A probe searches the grid with cell size
    ``cell_sides[level]``; any level is correct, and a size near twice the limit is the fastest.
    Pass ``max_probes`` if the probes can outnumber the patches.
    """
    side = f"array({', '.join(f'{float(km)}D' for km in cell_sides)})[level]"
    limit_chord = chord_sql("limit_km")
    cell_key = f"((level * {_AXIS_SPAN}L + cx) * {_AXIS_SPAN} + cy) * {_AXIS_SPAN} + cz AS cell"

    probe_cells = probes.selectExpr("*", f"{limit_chord} AS reach").selectExpr(
        "struct(*) AS a",
        "level",
        *(
            f"explode(sequence(floor(({axis} - radius - reach - {PATCH_SIDE_KM}D) / {side}), "
            f"floor(({axis} + radius + reach + {PATCH_SIDE_KM}D) / {side}))) AS c{axis}"
            for axis in _AXES
        ),
    )
    patch_cells = patches.selectExpr(
        "struct(*) AS b", f"explode(sequence(0, {len(cell_sides) - 1})) AS level"
    ).selectExpr(
        "b", "level", *(f"floor(b.{axis} / {side}) AS c{axis}" for axis in _AXES)
    )
    pairs = tiled_join(
        probe_cells.selectExpr("a", cell_key),
        patch_cells.selectExpr("b", cell_key),
        "cell",
        left_by=["a.cube", "a.part"],
        right_by=["b.cube", "b.part"],
        tile_rows=PATCHES_PER_TILE,
        max_key_rows=max_probes or patches.count(),
    )

    min_dist = f"{centre_distance_sql('a.', 'b.')} - a.radius - b.radius"
    max_dist = f"{centre_distance_sql('a.', 'b.')} + a.radius + b.radius"
    return pairs.filter(
        f"{min_dist} < a.reach AND {max_dist} >= 1 AND a.cube <> b.cube"
    ).selectExpr("a", "b", f"{min_dist} >= 1 AND {max_dist} < a.reach AS all_pair")


def member_distance() -> Column:
    """Return the haversine distance in whole km between the ``one`` and ``other`` point columns."""
    return haversine_km(
        *(F.col(name) for name in ("one.lat", "one.lon", "other.lat", "other.lon"))
    )
