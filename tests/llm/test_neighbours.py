import math
import os

import numpy as np
import pytest

from gradatlas.llm import neighbours
from gradatlas.llm.neighbours import LshConfig, ProjectionIndex, nearest_neighbours
from gradatlas.llm.queries import run_nearest_neighbours
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows_equal, read_records, collect_tuples

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_knn(vectors, query_id, k):
    distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
    distances[query_id] = math.inf
    return np.argsort(distances, kind="stable")[:k].tolist()


@pytest.mark.parametrize(("dimensions", "scale"), [(3, 1e-20), (64, 1.0), (200, 1e20)])
def test_index_has_high_recall_with_fewer_distance_computations(dimensions, scale):
    vectors = np.random.default_rng(1).standard_normal((8000, dimensions)) * scale
    index = ProjectionIndex(np.arange(8000), vectors, LshConfig())
    hit_counts = [
        len(
            set(index.search(query, vectors[query], 10)[0])
            & {*brute_force_knn(vectors, query, 10)}
        )
        for query in range(60)
    ]
    assert np.mean(hit_counts) >= 9.3 and index.measured < 0.45 * 60 * 8000


@pytest.mark.parametrize("size", [1, 255, 256, 3000])
def test_entry_scan_and_rank_comparison_count_same_collisions(monkeypatch, size):
    vectors = np.random.default_rng(3).standard_normal((size + 20, 16))

    def run_search(ranks_per_visit):
        monkeypatch.setattr(neighbours, "_RANKS_PER_VISIT", ranks_per_visit)
        index = ProjectionIndex(
            np.arange(size), vectors[:size], LshConfig(projections=300)
        )
        return [
            index.search(-1, query, 5)[0].tolist() for query in vectors[size:]
        ], index.measured

    assert run_search(0) == run_search(10**9)


def test_distance_bound_from_other_shards_prunes_computations_and_results():
    vectors = np.random.default_rng(4).standard_normal((64_000, 16))
    unbounded, bounded = (
        ProjectionIndex(np.arange(2000), vectors[:2000], LshConfig()) for _ in range(2)
    )
    num_results = 0
    for query in vectors[-50:]:
        max_distance = np.sort(np.linalg.norm(vectors[2000:-50] - query, axis=1))[9]
        unbounded.search(-1, query, 10)
        distances = bounded.search(-1, query, 10, max_distance)[1]
        assert (distances <= max_distance).all()
        num_results += len(distances)
    assert 0 < num_results < 50 and bounded.measured < unbounded.measured / 5


def test_recall_across_three_rounds_of_shards(spark):
    vectors = (
        np.random.default_rng(5)
        .standard_normal((4000, 24))
        .astype(np.float32)
        .astype(float)
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    actual = collect_tuples(
        nearest_neighbours(df, df.filter("vec_id % 100 = 0"), 10, shard_rows=200)
    )
    exact = {
        (n, neighbour)
        for n in range(0, 4000, 100)
        for neighbour in brute_force_knn(vectors, n, 10)
    }
    assert len(actual) == len(exact)
    assert len(
        exact & {(query, neighbour) for query, _, neighbour, _ in actual}
    ) >= 0.95 * len(exact)


def test_recall_on_sample_data(spark, sample_folder):
    data_dir = os.path.join(sample_folder, "sf0.1")
    records = sorted(
        read_records(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in records])
    actual = sorted(collect_tuples(run_nearest_neighbours(spark, data_dir)))
    queries = range(0, len(vectors), 100)
    assert [row[:2] for row in actual] == [
        (n, rank) for n in queries for rank in range(1, 11)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query, _, neighbour, distance in actual:
        assert distance == pytest.approx(
            math.dist(vectors[query], vectors[neighbour]), rel=1e-12
        )
    exact = {
        (query, neighbour)
        for query in queries
        for neighbour in brute_force_knn(vectors, query, 10)
    }
    assert len(
        exact & {(query, neighbour) for query, _, neighbour, _ in actual}
    ) >= 0.9 * len(exact)


def test_duplicate_vectors_across_shards_break_ties_by_smallest_id(spark):
    vectors = np.random.default_rng(2).standard_normal((900, 8))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result_df = nearest_neighbours(
        df, df.filter("vec_id in (3, 600)"), 2, shard_rows=200
    )
    assert_rows_equal(
        result_df, [(3, 1, 0, 0.0), (3, 2, 6, 0.0), (600, 1, 0, 0.0), (600, 2, 3, 0.0)]
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (1, [4.0, 4.0]), (1, [4.0, 4.0]), (2, [1.0, 2.0**100])]
    rows += [
        (3, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        rows[0],
        *enumerate(invalid_vectors, 10),
    ]
    df = add_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    result_df = nearest_neighbours(df, df.filter("vec_id not in (1, 2)"), 10)
    assert_rows_equal(result_df, [(0, 1, 1, 5.0), (0, 2, 2, 2.0**100)])


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert_rows_equal(nearest_neighbours(empty_df, empty_df, 3), [])
