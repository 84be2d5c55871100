"""Find each point's nearest and farthest neighbour on the globe using branch and bound.

Candidate points are sorted along a Z-order curve. Consecutive ranges form the nodes of a tree, each
with a 3D bounding box and its lowest-id point as a representative (``witness``). The search
descends one level at a time. A representative gives an actual distance, a box bounds the best
possible one, and nodes whose bound is worse than the best representative are pruned. The farthest
point is the one nearest to the antipode, so both searches use the same algorithm.

Bounds and representatives are compared by whole kilometres and then by id, so many equidistant
points, such as a third of all points at one address, cost no more than a single point.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopanel.functions.geo import EARTH_RADIUS_KM, cartesian_km, haversine_km
from geopanel.operators import skew
from geopanel.operators.ranking import number_rows
from geopanel.operators.spatial.patches import filter_valid_points
from geopanel.storage import checkpoint

FAN_OUT = 8

_AXES = ("x", "y", "z")
# Bits per axis. Three coordinates fill the 63-bit Morton code.
_CURVE_BITS = 21
# Near the antipodes, floating-point error changes an arc length by a few decimetres.
_TOLERANCE_KM = 1e-3
# Each search minimises sign * distance.
_NEAREST, _FARTHEST = 1, -1


def distance_extremes(points: DataFrame, fan_out: int = FAN_OUT) -> DataFrame:
    """Return ``nearest_id``, ``nearest_km``, ``farthest_id`` and ``farthest_km`` per valid ``id``.

    Ids must be unique. Distances are truncated to whole kilometres and may be 0. Ties go to the
    lowest id. All four columns are null if there is no other point. Results are exact, and each
    point is compared with a few dozen nodes per tree level.
    """
    sorted_df = _sort_by_z_order(points)
    return _search_tree(
        sorted_df, sorted_df, {"nearest": _NEAREST, "farthest": _FARTHEST}, fan_out
    )


def nearest_sites(
    points: DataFrame, sites: DataFrame, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return each valid point's ``id`` with its ``nearest_id`` in ``sites`` and ``nearest_km``.

    This nearest-neighbour join handles tables of any size and needs no search radius. Ids must be
    unique in each table, and a site with the point's own id is excluded. Distances and ties follow
    ``distance_extremes``, and both columns are null if there is no valid candidate.
    """
    return _search_tree(
        _with_cartesian_coords(points),
        _sort_by_z_order(sites),
        {"nearest": _NEAREST},
        fan_out,
    )


def _with_cartesian_coords(points: DataFrame) -> DataFrame:
    valid_df = filter_valid_points(points).select("id", "lat", "lon")
    return valid_df.withColumns(cartesian_km(F.col("lat"), F.col("lon")))


def _sort_by_z_order(points: DataFrame) -> DataFrame:
    return number_rows(
        checkpoint(_with_morton_code(_with_cartesian_coords(points))), ["code", "id"]
    )


def _search_tree(
    query_points: DataFrame,
    sorted_df: DataFrame,
    signs: Mapping[str, int],
    fan_out: int,
) -> DataFrame:
    """Return each query ``id`` with ``<name>_id`` and ``<name>_km`` of its best match per sign."""
    if fan_out < 2:
        raise ValueError("A node needs room for at least two children")
    n_points = sorted_df.count()
    spans = [1]
    while spans[-1] * fan_out < n_points:
        spans.append(spans[-1] * fan_out)
    nodes = checkpoint(_build_tree_nodes(sorted_df, spans, fan_out))

    id_type = sorted_df.schema["id"].dataType.simpleString()
    frontier = skew.spread(
        _init_searches(query_points, list(signs.values()), id_type), "id"
    )
    for span in reversed(spans if n_points else []):
        level_nodes = nodes.filter(F.col("span") == span)
        if n_points / span <= skew.BROADCAST_ROWS:
            expanded = frontier.join(F.broadcast(level_nodes), "parent")
        else:
            expanded = skew.salted_join(
                checkpoint(frontier), level_nodes, ["parent"], by=["id"]
            )
        frontier = (
            _promising(expanded)
            .withColumn("parent", F.col("node"))
            .select(frontier.columns)
        )

    def build_results(sign: int, name: str) -> list[Column]:
        best_sql = f"min(if(sign = {sign}, best, NULL))"
        return [
            F.expr(f"{best_sql}.id AS {name}_id"),
            F.expr(f"abs({best_sql}.km) AS {name}_km"),
        ]

    result_cols = (
        column for name, sign in signs.items() for column in build_results(sign, name)
    )
    return frontier.groupBy("id").agg(*result_cols)


def _with_morton_code(coords_df: DataFrame) -> DataFrame:
    """Add the Morton ``code`` by interleaving the bits of the three coordinates."""
    cells_per_km = ((1 << _CURVE_BITS) - 1) / (2 * EARTH_RADIUS_KM)
    # Parsing binary digits as octal spaces them three bits apart.
    axis_bits = (
        f"bigint(conv(bin(floor(({axis} + {EARTH_RADIUS_KM}) * {cells_per_km!r}D)), 8, 10))"
        f" * {1 << shift}"
        for shift, axis in enumerate(_AXES)
    )
    return coords_df.withColumn("code", F.expr(" + ".join(axis_bits)))


def _build_tree_nodes(
    sorted_df: DataFrame, spans: list[int], fan_out: int
) -> DataFrame:
    """Build all levels at once: a node per ``span`` points, with a bounding box and ``witness``."""
    grouped = sorted_df.withColumn("span", F.explode(F.lit(spans))).groupBy(
        "span", F.expr("(pos - 1) div span AS node")
    )
    return grouped.agg(
        F.min(F.struct("id", "lat", "lon")).alias("witness"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    ).withColumn("parent", F.expr(f"node div {fan_out}"))


def _init_searches(
    query_points: DataFrame, signs: list[int], id_type: str
) -> DataFrame:
    """Start a search at the root for each query point and sign, targeting ``x``, ``y``, ``z``."""
    searches = query_points.withColumn("sign", F.explode(F.lit(signs))).selectExpr(
        "id",
        "lat",
        "lon",
        "sign",
        *(f"sign * {axis} AS {axis}" for axis in _AXES),
        f"CAST(NULL AS struct<km: int, id: {id_type}>) AS best",
        "0L AS parent",
    )
    # Spark would otherwise constant-fold the join key and plan the first join as a nested loop.
    return checkpoint(searches)


def _promising(opened: DataFrame) -> DataFrame:
    """Update each search's ``best`` from the representatives and prune nodes with a worse bound."""
    candidate_km = haversine_km(
        *map(F.col, ("lat", "lon", "witness.lat", "witness.lon"))
    )
    candidate_key = F.when(
        F.col("witness.id") != F.col("id"), _candidate_sort_key(candidate_km)
    )
    best = F.least("best", F.min(candidate_key).over(Window.partitionBy("id", "sign")))
    bound_filter = "best IS NULL OR hope <= best"
    candidate_nodes = opened.withColumn(
        "hope", _candidate_sort_key(_bound_km())
    ).filter(bound_filter)
    return candidate_nodes.withColumn("best", best).filter(bound_filter)


def _candidate_sort_key(km: Column) -> Column:
    return F.struct((F.col("sign") * km).alias("km"), F.col("witness.id").alias("id"))


def _bound_km() -> Column:
    """Return a lower bound on the distance to a box, or an upper bound for a farthest search."""
    gaps = [
        F.expr(f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0)")
        for axis in _AXES
    ]
    half_chord = F.sqrt(sum(gap * gap for gap in gaps)) / (2 * EARTH_RADIUS_KM)
    arc = 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0))) - _TOLERANCE_KM
    is_nearest = F.col("sign") == _NEAREST
    return (
        F.when(is_nearest, arc).otherwise(math.pi * EARTH_RADIUS_KM - arc).cast("int")
    )
