"""Exact k-nearest-neighbour search whose cost scales with ``k`` rather than the search radius."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel.functions.geo import cartesian_km
from geopanel.operators.ranking import top_k_per_key
from geopanel.operators.skew import salted_join
from geopanel.operators.spatial.patches import (
    arc_sql,
    build_patches,
    centre_distance_sql,
    member_distance,
    patch_pairs,
    filter_valid_points,
    aggregate_by_cube,
)
from geopanel.session import get_parallelism
from geopanel.storage import checkpoint

_POSITION_COLUMNS = ["lat", "lon"]
_PATCH_KEYS = ["cube", "part"]
# For smaller patches, computing the k-th neighbour bound costs about as much as it saves.
_MIN_DENSE_POINTS = 3
# Cell size shrinks by this factor at each grid level, down to a few kilometres.
_GRID_RATIO = 4
_FINEST_SIDE_KM = 4
# Approximate number of cubes that can be too close to a patch to contain its neighbours.
_TOO_CLOSE_CUBES = 24


def nearest_neighbours(points: DataFrame, k: int, max_km: int) -> DataFrame:
    """Return ``id``, ``pos``, ``neighbour_id`` and ``distance_km`` for each point's ``k`` nearest.

    Neighbours are above 0 and below ``max_km`` whole kilometres away, and ties go to the lower id.
    Points with identical coordinates have the same neighbours, so the search runs once per
    position, and only the ``k`` lowest ids at a position are neighbour candidates.
    """
    points = filter_valid_points(points).select("id", *_POSITION_COLUMNS)
    candidates = (
        candidate_pairs(top_k_per_key(points, _POSITION_COLUMNS, ["id"], k), k, max_km)
        .withColumn("distance_km", member_distance())
        .filter("distance_km > 0 AND distance_km < limit_km")
        .selectExpr("one.lat", "one.lon", "other.id AS neighbour_id", "distance_km")
    )
    nearest = top_k_per_key(
        candidates, _POSITION_COLUMNS, ["distance_km", "neighbour_id"], k
    )
    return salted_join(
        points, nearest.hint("merge"), _POSITION_COLUMNS, by=["id"]
    ).select("id", "pos", "neighbour_id", "distance_km")


def candidate_pairs(points: DataFrame, k: int, max_km: int) -> DataFrame:
    """Pair each point with ``pos`` 1 (``one``) with its nearest-neighbour candidates (``other``).

    Candidates are pruned per patch by distance, with id as the tie-breaker. In dense areas, where
    thousands tie at one kilometre, this leaves a small multiple of ``k`` candidates per point.
    """
    coords_df = points.withColumns(cartesian_km(F.col("lat"), F.col("lon")))
    patches = build_patches(coords_df, F.min("id").alias("lowest_id"))
    sides = _cell_sides(max_km)
    radii = _compute_search_radii(patches, k, max_km, len(sides))
    probes = checkpoint(
        salted_join(build_patches(points, tight=True), radii, ["cube"], ["part"])
    )
    probes = checkpoint(
        probes.join(
            _compute_kth_neighbour_bounds(probes, patches, k, sides),
            _PATCH_KEYS,
            "left",
        )
    )

    def build_top_k_filter(min_chord: str, min_id: str) -> str:
        min_km = f"greatest(1, floor({arc_sql(f'greatest({min_chord}, 0)')}))"
        exceeds_bound = (
            f"{min_km} > a.last_km OR {min_km} = a.last_km AND {min_id} > a.last_id"
        )
        return f"a.last_km IS NULL OR NOT ({exceeds_bound})"

    member_chord = centre_distance_sql("a.", "other.")
    return (
        patch_pairs(probes, patches, sides, probes.count())
        .filter(
            build_top_k_filter(
                f"{centre_distance_sql('a.', 'b.')} - a.radius - b.radius",
                "b.lowest_id",
            )
        )
        .selectExpr("a", "explode(b.members) AS other")
        .filter(f"{member_chord} + a.radius >= 1")
        .filter(build_top_k_filter(f"{member_chord} - a.radius", "other.id"))
        .selectExpr("a.limit_km", "explode(a.members) AS one", "other")
        .filter("one.pos = 1")
    )


def _compute_kth_neighbour_bounds(
    probes: DataFrame, patches: DataFrame, k: int, sides: list[float]
) -> DataFrame:
    """Compute a per-patch upper bound (``last_km``, ``last_id``) on the ``k``-th neighbour.

    The bound is the ``k``-th point at least 1 km from the whole patch, ranked by maximum possible
    distance. Any ``k`` such points give a valid bound, so only each patch's lowest ids are checked.
    """
    # A cube's first part holds its lowest ids. Other parts matter when ids correlate with position.
    slice_length = f"if(part % {1 << 32} = 0, {4 * k}, {k // 4 + 1})"
    top_members = F.expr(f"slice(sort_array(members), 1, {slice_length})")
    dense_probes = probes.filter(F.size("members") >= _MIN_DENSE_POINTS).drop("members")
    member_chord = centre_distance_sql("a.", "other.")
    candidates = (
        patch_pairs(
            dense_probes,
            patches.withColumn("members", top_members),
            sides,
            probes.count(),
        )
        .selectExpr("a", "explode(b.members) AS other")
        .filter(f"{member_chord} - a.radius >= 1")
        .selectExpr(
            "a.cube",
            "a.part",
            f"floor({arc_sql(f'({member_chord} + a.radius)')}) AS last_km",
            "other.id AS last_id",
        )
    )
    ranked_df = top_k_per_key(candidates, _PATCH_KEYS, ["last_km", "last_id"], k)
    return ranked_df.filter(F.col("pos") == k).drop("pos")


def _cell_sides(max_km: int) -> list[float]:
    sides = [2.0 * max_km + 2]
    while sides[-1] / _GRID_RATIO >= _FINEST_SIDE_KM:
        sides.append(sides[-1] / _GRID_RATIO)
    return sides


def _compute_search_radii(
    patches: DataFrame, k: int, max_km: int, n_levels: int
) -> DataFrame:
    """Compute a grid ``level`` and a radius ``limit_km`` covering the ``k`` nearest, per ``cube``.

    Any ``k`` neighbours give a valid radius, and adjacent cubes on the Z-order curve are cheap to
    fetch and usually nearby. The radius extends to the next whole kilometre to include all ties
    with the ``k``-th neighbour.
    """
    span = k + _TOO_CLOSE_CUBES // 2
    z_order_window = (
        Window.partitionBy("stretch").orderBy("cube").rowsBetween(-span, span)
    )
    nearby_cubes = F.collect_list(F.struct("x", "y", "z", "radius", "n")).over(
        z_order_window
    )
    n_partitions = get_parallelism(patches.sparkSession)
    cubes_df = (
        aggregate_by_cube(patches)
        .repartitionByRange(n_partitions, "cube")
        .withColumn("stretch", F.spark_partition_id())
        .repartitionById(n_partitions, "stretch")
        .withColumn("around", nearby_cubes)
    )

    distances = f"struct({centre_distance_sql('', 'other.')} AS gap, radius + other.radius AS slack, other.n)"
    n_guaranteed = f"if(it.gap - it.slack >= 1, int(least(it.n, {k})), 0)"
    cube_bounds = f"array_repeat(it.gap + it.slack, {n_guaranteed})"
    upper_bounds = f"flatten(transform(transform(around, other -> {distances}), it -> {cube_bounds}))"
    # Null with fewer than k guaranteed neighbours, in which case the radius falls back to max_km.
    kth_bound = f"get(sort_array({upper_bounds}), {k - 1})"
    limit_sql = f"int(least(floor({arc_sql(kth_bound)}) + 1, {max_km})) AS limit_km"
    level_sql = f"int(least(log({_GRID_RATIO}, {2 * max_km} / limit_km), {n_levels - 1})) AS level"
    return cubes_df.selectExpr("cube", limit_sql).selectExpr("*", level_sql)
