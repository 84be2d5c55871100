"""Test distance joins against brute-force pairwise distances."""

import random
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from geopanel.operators import skew
from geopanel.operators.spatial import extremes, mean_distance, patches
from geopanel.operators.spatial.extremes import distance_extremes, nearest_sites
from geopanel.operators.spatial.mean_distance import mean_distances
from geopanel.operators.spatial.nearest import candidate_pairs, nearest_neighbours
from geopanel.operators.spatial.radius import (
    radius_clusters,
    radius_pairs,
    radius_totals,
)
from geopanel.operators.spatial.remoteness import distance_summary
from tests import brute_force
from tests.support import collect_sorted, table

POINT_SCHEMA = "id long, lat double, lon double"


def make_edge_case_positions() -> list[tuple]:
    rng = random.Random(3)

    def sample_near(lat, lon, degrees, n):
        offsets = [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(n)]
        return [
            (lat + a * degrees, (lon + b * degrees + 180) % 360 - 180)
            for a, b in offsets
        ]

    positions = sample_near(10, 180, 0.5, 50)
    positions += [(90 - rng.random() * 0.4, rng.uniform(-180, 180)) for _ in range(40)]
    positions += (
        sample_near(45, 7, 0.003, 60)
        + sample_near(45, 7, 0.02, 60)
        + sample_near(45, 7, 0.4, 40)
    )
    positions += (
        sample_near(45.27, 7, 0.003, 20)
        + sample_near(0, 0, 12, 60)
        + sample_near(-60, 100, 0.002, 30)
    )
    positions += (
        [(0.0, 0.0)] * 30
        + [(0.0, 0.011)] * 30
        + [(90.0, 0.0), (90.0, 77.0), (-90.0, 0.0)]
    )
    rng.shuffle(positions)
    return positions


VALID_POINTS = [
    (i - 5, *position) for i, position in enumerate(make_edge_case_positions())
]
INVALID_POINTS = [
    (901, None, 0.0),
    (902, 91.0, 0.0),
    (903, 10.0, 180.1),
    (904, float("nan"), 0.0),
]


@pytest.fixture(scope="module")
def points(spark):
    return table(spark, POINT_SCHEMA, VALID_POINTS + INVALID_POINTS)


@pytest.fixture(scope="module")
def distances():
    return [
        (a, b, brute_force.distance_km(*p, *q))
        for a, *p in VALID_POINTS
        for b, *q in VALID_POINTS
        if a != b
    ]


@pytest.fixture
def crowded(monkeypatch):
    """Lower the size limits so that the test data forces patches and grid cells to split."""
    monkeypatch.setattr(patches, "POINTS_PER_PATCH", 7)
    monkeypatch.setattr(patches, "PATCHES_PER_TILE", 20)


def filter_nearby_pairs(distances, max_km):
    return [pair for pair in distances if 0 < pair[2] < max_km]


def group_by_point(pairs):
    grouped = defaultdict(list)
    for a, b, km in pairs:
        grouped[a].append((km, b))
    return {a: sorted(neighbours) for a, neighbours in grouped.items()}


@pytest.mark.parametrize("max_km", [2, 700, 25_000])
def test_radius_pairs(points, distances, max_km):
    assert collect_sorted(radius_pairs(points, max_km)) == filter_nearby_pairs(
        distances, max_km
    )


def test_radius_pairs_in_dense_clusters(points, distances, crowded):
    assert collect_sorted(radius_pairs(points, 30)) == filter_nearby_pairs(
        distances, 30
    )


def test_radius_totals(points, distances, crowded):
    weighted_df = points.selectExpr("*", "id AS weight", "id AS peak")
    expected = [
        (a, sum(b for _, b in neighbours), max(b for _, b in neighbours))
        for a, neighbours in group_by_point(filter_nearby_pairs(distances, 30)).items()
    ]
    assert (
        collect_sorted(radius_totals(weighted_df, 30, {"weight": F.sum, "peak": F.max}))
        == expected
    )


def test_radius_clusters(points, distances, crowded):
    expected = brute_force.components(
        [point[0] for point in VALID_POINTS], filter_nearby_pairs(distances, 12)
    )
    assert collect_sorted(radius_clusters(points, 12)) == expected


@pytest.mark.parametrize(("k", "max_km"), [(1, 40), (20, 700)])
def test_nearest_neighbours(points, distances, crowded, k, max_km):
    expected = [
        (a, rank, b, km)
        for a, neighbours in group_by_point(
            filter_nearby_pairs(distances, max_km)
        ).items()
        for rank, (km, b) in enumerate(neighbours[:k], 1)
    ]
    assert collect_sorted(nearest_neighbours(points, k, max_km)) == expected


def test_radius_totals_avoid_pairwise_comparison_of_dense_clusters(spark):
    n = 100_000
    clusters_df = spark.range(n).selectExpr(
        "id", "0D AS lat", "id % 2 / 10 AS lon", "1L AS people"
    )
    totals = radius_totals(clusters_df, 30, {"people": F.sum})
    assert collect_sorted(totals.groupBy("people").count()) == [(n // 2, n)]


def test_nearest_neighbours_of_colocated_points_avoid_full_radius_search(spark):
    n = 30_000
    cluster_df = spark.range(n).selectExpr(
        "id", "id / 1e9 + 1e-3 AS lat", "1e-3 AS lon"
    )
    line_df = spark.range(n).selectExpr(f"id + {n}", "1e-3", "0.021D + id / 5e3")
    nearest = nearest_neighbours(cluster_df.union(line_df), 2, 700).filter(f"id < {n}")
    assert collect_sorted(nearest.groupBy("neighbour_id", "distance_km").count()) == [
        (n, 2, n),
        (n + 1, 2, n),
    ]


def make_dense_cluster(n: int) -> list[tuple]:
    """Generate n random points in a 3 km by 3 km square."""
    rng = random.Random(n)
    return [(i, 48 + rng.random() * 0.027, 11 + rng.random() * 0.04) for i in range(n)]


def test_nearest_neighbours_in_dense_cluster(spark):
    cluster = make_dense_cluster(3_000)
    pairs = [
        (a, b, brute_force.distance_km(*p, *q))
        for a, *p in cluster[::25]
        for b, *q in cluster
    ]
    expected = [
        (a, rank, b, km)
        for a, neighbours in group_by_point(filter_nearby_pairs(pairs, 700)).items()
        for rank, (km, b) in enumerate(neighbours[:20], 1)
    ]
    nearest = nearest_neighbours(table(spark, POINT_SCHEMA, cluster), 20, 700)
    assert collect_sorted(nearest.filter("id % 25 = 0")) == expected


def test_candidate_pairs_scale_linearly_in_dense_cluster(spark):
    def count_candidates(n: int) -> int:
        cluster_df = table(spark, POINT_SCHEMA, make_dense_cluster(n)).selectExpr(
            "*", "1 AS pos"
        )
        return candidate_pairs(cluster_df, 20, 700).count()

    small_count = count_candidates(5_000)
    large_count = count_candidates(20_000)
    assert large_count < 6 * small_count
    assert large_count < 300 * 20_000


def test_patch_size_is_bounded_when_dense_cells_exceed_hot_key_limit(
    spark, crowded, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    n = 5 * (skew.ROWS_PER_SALT + 1)
    clusters_df = spark.range(n).selectExpr("id", "double(id % 5) AS lat", "0D AS lon")
    sizes = patches.build_patches(clusters_df).selectExpr(
        "max(size(members))", "sum(size(members))"
    )
    assert collect_sorted(sizes) == [(patches.POINTS_PER_PATCH, n)]


def test_distance_summary(points, distances):
    expected = [
        (
            a,
            neighbours[0][1],
            neighbours[0][0],
            neighbours[-1][0],
            pytest.approx(fmean(km for km, _ in neighbours)),
        )
        for a, neighbours in group_by_point(distances).items()
    ]
    assert collect_sorted(distance_summary(points, points_per_block=100)) == expected


def test_distance_summary_is_null_for_single_point(spark):
    single_point_df = table(spark, POINT_SCHEMA, [(1, 0.0, 0.0)])
    assert collect_sorted(distance_summary(single_point_df)) == [
        (1, None, None, None, None)
    ]


def test_distance_summary_treats_colocated_points_as_nearest_neighbours(spark):
    colocated_df = table(
        spark, POINT_SCHEMA, [(3, 5.0, 5.0), (1, 5.0, 5.0), (2, 5.0, 5.0)]
    )
    assert collect_sorted(distance_summary(colocated_df)) == [
        (1, 2, 0, 0, 0),
        (2, 1, 0, 0, 0),
        (3, 1, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("fan_out", "broadcast_rows"), [(8, skew.BROADCAST_ROWS), (5, 20)]
)
def test_distance_extremes(
    points, distances, monkeypatch, losses, fan_out, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    expected = [
        (
            a,
            *neighbours[0][::-1],
            *min(neighbours, key=lambda pair: (-pair[0], pair[1]))[::-1],
        )
        for a, neighbours in group_by_point(distances).items()
    ]
    assert collect_sorted(distance_extremes(points, fan_out)) == expected


@pytest.mark.parametrize(
    ("positions", "expected"),
    [
        ([], []),
        ([(0.0, 0.0)], [(0, None, None, None, None)]),
        ([(5.0, 5.0)] * 3, [(0, 1, 0, 1, 0), (1, 0, 0, 0, 0), (2, 0, 0, 0, 0)]),
        (
            [(0.0, 180.0), (0.0, 0.0)],
            [(0, 1, 20_015, 1, 20_015), (1, 0, 20_015, 0, 20_015)],
        ),
    ],
)
def test_distance_extremes_handle_small_inputs(spark, positions, expected):
    points_df = table(
        spark, POINT_SCHEMA, [(i, *position) for i, position in enumerate(positions)]
    )
    assert collect_sorted(distance_extremes(points_df, fan_out=2)) == expected


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, 0])
def test_nearest_sites_from_separate_table(
    points, distances, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    expected = [
        (a, *min(pair for pair in neighbours if pair[1] % 7 == 0)[::-1])
        for a, neighbours in group_by_point(distances).items()
    ]
    assert (
        collect_sorted(nearest_sites(points, points.filter("id % 7 = 0"))) == expected
    )


@pytest.mark.parametrize(
    ("sites", "nearest"),
    [(INVALID_POINTS, (None, None)), ([(1, 0.0, 0.0)], (1, 20_015))],
)
def test_nearest_sites_exclude_self_matches_and_keep_unmatched_points(
    spark, sites, nearest
):
    points_df = table(spark, POINT_SCHEMA, [(1, 0.0, 0.0), (2, 0.0, 180.0)])
    actual = nearest_sites(points_df, table(spark, POINT_SCHEMA, sites))
    assert collect_sorted(actual) == [(1, None, None), (2, *nearest)]


def test_distance_extremes_expand_few_nodes_on_skewed_data(spark, monkeypatch):
    candidate_counts = []
    original_prune = extremes._promising

    def spy_prune(candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_prune(candidates_df).checkpoint()

    monkeypatch.setattr(extremes, "_promising", spy_prune)
    n = 12_000
    extent = "array(0, 0.01, 80)[int(id % 3)]"
    coords = [
        f"{extent} * (pmod(xxhash64(id, {axis}), 20000) / 10000 - 1)" for axis in (1, 2)
    ]
    distance_extremes(
        spark.range(n).selectExpr("id", f"{coords[0]} lat", f"2 * {coords[1]} lon")
    )
    assert sum(candidate_counts) < 400 * n


@pytest.mark.parametrize(
    ("cell_km", "widest_bound"), [(5_000, 700), (200, 10), (1, 0.2)]
)
def test_mean_distances_are_within_error_bounds(spark, cell_km, widest_bound):
    antipodes = [
        (999 + i, -lat, lon - 180 * (-1) ** (lon < 0))
        for i, lat, lon in VALID_POINTS[:40]
    ]
    valid_points = VALID_POINTS + antipodes
    actual = collect_sorted(
        mean_distances(
            table(spark, POINT_SCHEMA, valid_points + INVALID_POINTS), cell_km
        )
    )
    expected = brute_force.mean_distances_km(
        [position for _, *position in valid_points]
    )
    assert [row[0] for row in actual] == [row[0] for row in valid_points]
    for (_, mean_km, error_km), expected_km in zip(actual, expected):
        assert abs(mean_km - expected_km) <= error_km < widest_bound


def test_mean_distances_with_too_few_points_or_too_many_cells(
    spark, points, monkeypatch
):
    assert collect_sorted(mean_distances(table(spark, POINT_SCHEMA, []))) == []
    assert collect_sorted(
        mean_distances(table(spark, POINT_SCHEMA, [(1, 0.0, 0.0)]))
    ) == [(1, None, None)]
    monkeypatch.setattr(mean_distance, "MAX_CELLS", 10)
    with pytest.raises(ValueError, match="wider"):
        mean_distances(points)
