"""Compare nearest-neighbour search and radius clustering with brute-force pairwise distances."""

import math
from collections import defaultdict
from itertools import product
from random import Random

import pytest

from gradatlas.functions.geo import unit_vector
from gradatlas.operators.spatial import nearest_neighbour, cluster_by_radius
from tests.by_hand import find_connected_components
from tests.support import assert_rows_equal, frame, collect_tuples


def haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def generate_points(seed: int) -> dict[str, tuple[float, float]]:
    """Generate globally scattered, densely clustered, antimeridian, polar and duplicate points."""
    uniform = Random(seed).uniform
    points = [(uniform(-90, 90), uniform(-180, 180)) for _ in range(60)]
    points += [(uniform(40, 40.1), uniform(-100.15, -100)) for _ in range(150)]
    points += [
        (uniform(51, 51.04), (uniform(359.96, 360.04)) % 360 - 180) for _ in range(30)
    ]
    points += [(uniform(89.98, 90), uniform(-180, 180)) for _ in range(12)]
    points += [(10.0, 10.0)] * 20 + [
        (0.0, 0.0),
        (0.0, 180.0),
        (0.0, -180.0),
        (-90.0, seed),
    ]
    return {f"{index:03d}": point for index, point in enumerate(points)}


def make_points_df(spark, points):
    df = frame(
        spark, "id string, lat double, lon double", [(i, *p) for i, p in points.items()]
    )
    return df.select("id", unit_vector("lat", "lon").alias("point"))


def assert_nearest_matches(spark, queries, targets, **options):
    def find_nearest(query):
        distances = {
            target_id: haversine_km(query, target)
            for target_id, target in targets.items()
        }
        min_km = min(distances.values(), default=None)
        return (
            min(
                (
                    target_id
                    for target_id, km in distances.items()
                    if km <= min_km + 1e-6
                ),
                default=None,
            ),
            min_km,
        )

    nearest_df = nearest_neighbour(
        make_points_df(spark, queries), make_points_df(spark, targets), **options
    )
    assert_rows_equal(
        nearest_df.drop("point"),
        [(query_id, *find_nearest(point)) for query_id, point in queries.items()],
    )


def test_nearest_neighbour(spark):
    assert_nearest_matches(spark, generate_points(1), generate_points(2))


def test_nearest_neighbour_with_small_cells_and_no_broadcast(spark, as_if_large):
    assert_nearest_matches(
        spark,
        generate_points(3),
        generate_points(4),
        points_per_cell=8,
        cells_per_broadcast=0,
    )


def test_nearest_neighbour_finds_antipodal_target(spark):
    assert_nearest_matches(spark, generate_points(1), {"only": (-40.0, 80.0)})


def test_nearest_neighbour_breaks_ties_within_one_mm_by_smallest_id(spark):
    half_mm_degrees = 4.5e-9
    targets = {
        "a": (0.0, 1 + 4 * half_mm_degrees),
        "b": (1 + half_mm_degrees, 0.0),
        "c": (0.0, -1.0),
    }
    assert_nearest_matches(spark, {"query": (0.0, 0.0)}, targets, points_per_cell=1)


def test_nearest_neighbour_returns_null_without_targets(spark):
    assert_nearest_matches(spark, {"query": (1.0, 2.0)}, {})


def assert_clusters_match(spark, points, **options):
    clusters = defaultdict(set)
    clustered_df = cluster_by_radius(make_points_df(spark, points), 1.0, **options)
    for point_id, cluster_id in collect_tuples(clustered_df.select("id", "cluster")):
        clusters[cluster_id].add(point_id)
    edges = [
        (a, b)
        for a, b in product(points, points)
        if haversine_km(points[a], points[b]) <= 1
    ]
    assert set(map(frozenset, clusters.values())) == find_connected_components(edges)


def test_radius_clusters(spark):
    assert_clusters_match(spark, generate_points(5))


def test_radius_clusters_with_cell_splitting(spark, as_if_large):
    assert_clusters_match(spark, generate_points(6), pairs_per_cell_pair=2)


@pytest.mark.parametrize("gap_degrees", [0.00895, 0.00905])
def test_dense_clusters_merge_only_if_closest_pair_is_within_radius(spark, gap_degrees):
    uniform = Random(7).uniform
    west = [(uniform(0, 0.002), -uniform(0, 0.002)) for _ in range(200)] + [
        (0.001, 0.0)
    ]
    east = [(lat, gap_degrees - lon) for lat, lon in west]
    assert_clusters_match(
        spark, {str(index): point for index, point in enumerate(west + east)}
    )
