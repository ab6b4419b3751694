"""Approximate nearest neighbour search by LSH collision counting.

Implements query-aware LSH (Huang et al., "Query-aware locality-sensitive hashing for approximate
nearest neighbor search", 2015). The index holds one sorted array of all vectors per random
projection. A search widens a window around the query in every array instead of rehashing with
wider buckets, and computes exact distances only for vectors that fall into enough windows.

Vectors are hash-partitioned into shards of bounded size, and queries into blocks. Each task handles
one tile: it indexes one shard and searches it for one block. Shards are processed in batches
(waves) of increasing size, and the neighbours found so far bound each query's radius in the next
wave. As a result, windows narrow as the corpus grows, and the shuffled results per query scale with
the number of waves rather than the number of shards.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gradatlas.runtime.scratch import materialize, materialize_result

_FOUND = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
)

# Minimum and maximum window growth factor per step.
_GROWTH = (1.05, 8.0)

_WAVE_GROWTH = 16

# Approximate cost of visiting one sorted array entry, in rank comparisons.
_RANKS_PER_VISIT = 4


@dataclass(frozen=True)
class LshConfig:
    """Parameters for query-aware LSH.

    Windows extend ``spread`` standard deviations each way for a vector at the search radius. The
    collision threshold is ``margin`` standard deviations below that vector's expected count.
    A larger margin improves recall, and more ``projections`` reduce false positives.
    """

    projections: int = 128
    spread: float = 1.5
    margin: float = 1.5
    seed: int = 0

    def threshold(self) -> float:
        collision_prob = math.erf(self.spread / math.sqrt(2))
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return max(self.projections * collision_prob - self.margin * stddev, 1.0)

    def directions(self, dimensions: int) -> np.ndarray:
        """Generate random directions in orthogonal sets to reduce collision count variance."""
        rng = np.random.default_rng(self.seed)
        shape = (dimensions, min(dimensions, self.projections))
        num_bases = math.ceil(self.projections / shape[1])
        bases = [np.linalg.qr(rng.standard_normal(shape)).Q.T for _ in range(num_bases)]
        return np.vstack(bases)[: self.projections] * math.sqrt(dimensions)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    hashing: LshConfig = LshConfig(),
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``distance``. Both inputs require
    ``vec_id`` and ``embedding``; other columns are ignored. Distances are Euclidean and exact in
    double precision, ties go to the smaller ID, and a query never matches its own ID. Only vectors
    with the query's dimension are candidates, and all are returned if there are at most ``k``.

    Rows with a null ID are skipped, as are vectors that are null, empty, all zero or contain a null
    or non-finite value. Duplicate IDs count once, at their smallest distance. Empty input returns
    no rows.
    """
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    shards = max(math.ceil(vectors.count() / shard_rows), 1)
    sharded = vectors.withColumn("shard", _hash_partition_id(shards))

    def compute() -> DataFrame:
        valid_queries = materialize(_filter_valid_vectors(queries))
        min_blocks = valid_queries.count() / block_rows
        top_k = None
        for wave in _iter_shard_batches(shards):
            # Split the queries into more blocks when there are too few shards to use every core.
            blocks = math.ceil(
                max(min_blocks, spark.sparkContext.defaultParallelism / len(wave))
            )
            search = partial(
                _search_shard_batch,
                sharded,
                wave,
                blocks,
                partial(_search_tile, k, hashing),
            )
            if top_k is None:
                candidates = search(valid_queries.withColumn("limit", lit(math.inf)))
            else:
                top_k = materialize(top_k)
                candidates = search(
                    _with_distance_limits(valid_queries, top_k, k)
                ).union(top_k.drop("rank"))
            top_k = _select_top_k(candidates, k)
        return top_k

    return materialize_result(spark, compute)


def _iter_shard_batches(shards: int) -> Iterator[range]:
    start, end = 0, 1
    while start < shards:
        yield range(start, min(end, shards))
        start, end = end, end * _WAVE_GROWTH


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions))


def _search_shard_batch(
    sharded: DataFrame,
    wave: range,
    blocks: int,
    search_tile: Callable,
    queries: DataFrame,
) -> DataFrame:
    """Cogroup each shard in ``wave`` with each query block and search each pair in its own task."""
    num_tiles = len(wave) * blocks

    def group_by_tile(
        rows: DataFrame, first_tile: Column, num_replicas: int, step: int
    ):
        tile = explode(
            sequence(first_tile, first_tile + (num_replicas - 1) * step, lit(step))
        )
        keyed_df = rows.withColumns({"dimensions": size("embedding"), "tile": tile})
        keyed_df = keyed_df.withColumn("tile", col("tile").cast("int"))
        return keyed_df.repartitionById(num_tiles, "tile").groupBy("tile", "dimensions")

    wave_vectors = sharded.where(col("shard").between(wave[0], wave[-1]))
    return (
        group_by_tile(wave_vectors, (col("shard") - wave[0]) * blocks, blocks, 1)
        .cogroup(group_by_tile(queries, _hash_partition_id(blocks), len(wave), blocks))
        .applyInArrow(search_tile, from_arrow_schema(_FOUND))
    )


def _with_distance_limits(queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Add ``limit``, a pruning bound: the query's current k-th distance, or infinity if it has none."""
    kth_distances = (
        top_k.where(col("rank") == k)
        .select("query_id", "distance")
        .toDF("vec_id", "limit")
    )
    return queries.join(kth_distances, "vec_id", "left").fillna({"limit": math.inf})


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    ranked_df = candidates.select("query_id", rank.alias("rank"), "vec_id", "distance")
    return ranked_df.where(col("rank") <= k)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < math.inf

    return rows.select(col("vec_id").cast("bigint"), "embedding").where(
        col("vec_id").isNotNull()
        & forall("embedding", is_finite)
        & exists("embedding", lambda value: value != 0)
    )


def _search_tile(
    k: int, hashing: LshConfig, shard: pa.Table, block: pa.Table
) -> pa.Table:
    if not shard.num_rows or not block.num_rows:
        return _FOUND.empty_table()
    index = ProjectionIndex(
        shard["vec_id"].to_numpy(), _to_embedding_matrix(shard), hashing
    )
    query_ids = block["vec_id"].to_numpy()
    queries = zip(query_ids, _to_embedding_matrix(block), block["limit"].to_numpy())
    ids, distances = zip(*(index.search(*query, k, limit) for *query, limit in queries))
    columns = [
        np.repeat(query_ids, list(map(len, ids))),
        *map(np.concatenate, (ids, distances)),
    ]
    grouped_pairs = pa.table(columns, schema=_FOUND).group_by(
        ["query_id", "vec_id"], use_threads=False
    )
    return grouped_pairs.aggregate([("distance", "min")]).rename_columns(_FOUND.names)


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(rows.num_rows, -1)
    )


class ProjectionIndex:
    """Sorted projection index for one shard. ``measured`` counts exact distance computations."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, hashing: LshConfig):
        self._ids = ids
        self._vectors = vectors
        self._hashing = hashing
        self._directions = hashing.directions(vectors.shape[1])
        projected = self._directions @ vectors.T
        order = np.argsort(projected, axis=1)
        self._members = order.ravel()
        self._ranks = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._ranks, order, np.arange(len(ids)), axis=1)
        self._keys = _to_complex_sort_keys(
            np.take_along_axis(projected, order, axis=1)
        ).ravel()
        self.measured = 0

    def search(
        self, query_id: int, query: np.ndarray, k: int, limit: float = math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the radius until it contains ``k`` scored vectors; return their IDs and distances.

        A finite ``limit`` is a radius known to contain ``k`` vectors from other shards, so the
        search starts at that radius and returns nothing beyond it.
        """
        centres = (self._directions @ query)[:, None]
        # Windows must include duplicates of the query despite rounding error, even at radius 0.
        epsilon = 1e-12 * np.abs(centres).max()
        low = high = np.searchsorted(self._keys, _to_complex_sort_keys(centres))[:, 0]
        gaps = np.abs(
            self._keys[np.minimum(high + 1, len(self._keys) - 1)].imag - centres[:, 0]
        )
        radius = limit if math.isfinite(limit) else max(np.median(gaps), epsilon)
        threshold = self._hashing.threshold()

        collisions = np.zeros(len(self._ids), np.int64)
        is_pending = self._ids != query_id
        ids, distances = self._ids[:0], np.empty(0)
        while is_pending.any():
            half_width = self._hashing.spread * radius + epsilon
            new_low, new_high = np.searchsorted(
                self._keys, _to_complex_sort_keys(centres + [-half_width, half_width])
            ).T
            starts = np.append(new_low, high)
            ends = np.append(low, new_high)
            if (ends - starts).sum() * _RANKS_PER_VISIT < self._ranks.size:
                collisions += self._visits(starts, ends)
            else:
                collisions = self._inside(new_low, new_high)
            low, high = new_low, new_high

            candidates = np.flatnonzero(
                is_pending & ((collisions >= threshold) | ~np.isfinite(half_width))
            )
            if len(candidates):
                is_pending[candidates] = False
                ids, distances = self._keep_nearest(
                    ids, distances, candidates, query, k
                )
            max_radius = min(distances[-1], limit) if len(ids) == k else limit
            if max_radius <= radius:
                break
            # Collision counts grow no faster than the windows, so this step does not overshoot.
            kth_index = max(len(collisions) - k - 1, 0)
            kth_count = max(np.partition(collisions, kth_index)[kth_index], 1)
            radius = min(
                radius * min(max(threshold / kth_count, _GROWTH[0]), _GROWTH[1]),
                max_radius,
            )
        return ids[distances <= limit], distances[distances <= limit]

    def _visits(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count each vector's occurrences in the given slices of the sorted arrays."""
        member_slices = [
            self._members[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.bincount(np.concatenate(member_slices), minlength=len(self._ids))

    def _inside(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count each vector's occurrences in one wide slice per array by comparing ranks.

        Ranks before a slice wrap around in the unsigned subtraction and are excluded.
        """
        num_projections, num_vectors = self._ranks.shape
        bounds = np.stack(
            [starts - np.arange(num_projections) * num_vectors, ends - starts]
        )
        start_ranks, widths = bounds.astype(self._ranks.dtype)[:, :, None]
        in_window = (self._ranks - start_ranks < widths).view(np.uint8)
        return in_window.sum(axis=0, dtype=np.min_scalar_type(num_projections)).astype(
            np.int64
        )

    def _keep_nearest(
        self,
        ids: np.ndarray,
        distances: np.ndarray,
        rows: np.ndarray,
        query: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        self.measured += len(rows)
        ids = np.append(ids, self._ids[rows])
        distances = np.append(
            distances, np.sqrt(((self._vectors[rows] - query) ** 2).sum(axis=1))
        )
        order = np.lexsort((ids, distances))
        top_k_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
        return ids[top_k_indices], distances[top_k_indices]


def _to_complex_sort_keys(values: np.ndarray) -> np.ndarray:
    """Encode (row, value) as complex keys that sort lexicographically, to search all rows at once."""
    keys = np.empty(values.shape, complex)
    keys.real, keys.imag = np.arange(len(values))[:, None], values
    return keys
