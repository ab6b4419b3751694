"""A skew-aware equi-join that salts hot keys to keep tasks balanced."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from gradatlas.functions.values import array_literal
from gradatlas.runtime.scratch import materialize
from gradatlas.runtime.sizing import is_broadcastable, get_shuffle_partitions

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Split hot keys into salt buckets this many times smaller than an average task, so that buckets
# hashed to the same partition do not reintroduce skew.
_PIECES_PER_TASK = 4


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    costly_rows: bool = False,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a ``table`` with few rows per key, like ``rows.join(table, on, how)``.

    ``table`` is broadcast if it fits within the broadcast threshold. Otherwise, each hot key in
    ``rows`` is salted in proportion to its row count, and only the matching rows of ``table`` are
    replicated.

    Detecting hot keys takes an extra pass over ``rows``. Set ``costly_rows`` to materialize them
    instead of computing them twice. To skip that pass, supply precomputed counts as ``counted``:
    some or all of the join key columns, with the row count as the last column.

    The join key columns must have the same types on both sides.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    if is_broadcastable(table):
        return _equi_join(rows, broadcast(table), on, how, null_safe)
    if is_broadcastable(rows):
        # The size estimate ignores exploded arrays, so ``rows`` may still be too large to broadcast.
        table = table.hint("merge")

    rows = materialize(rows) if costly_rows else rows
    counted = rows.select(*on, lit(1).alias("_rows")) if counted is None else counted
    *key_cols, count_col = counted.columns
    hot_keys = _hot_keys(counted, key_cols, col(count_col))
    if not hot_keys:
        return _equi_join(rows, table, on, how, null_safe)

    # Salt by input partition ID: it spreads even identical rows and is stable across task retries.
    salted = _with_pieces(rows, key_cols, hot_keys).withColumn(
        "_salt", pmod(spark_partition_id(), col("_pieces"))
    )
    replicated = _with_pieces(table, key_cols, hot_keys).withColumn(
        "_salt", explode(sequence(lit(0), col("_pieces") - 1))
    )
    joined = _equi_join(
        salted.drop("_pieces"),
        replicated.drop("_pieces"),
        [*on, "_salt"],
        how,
        null_safe,
    )
    return joined.drop("_salt")


def _equi_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    if not null_safe:
        return rows.join(table, list(on), how)
    key_aliases = {name: f"_other_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _hot_keys(rows: DataFrame, on: Sequence[str], weight: Column) -> dict[int, int]:
    """Map the hash of each key that needs multiple salt buckets to its bucket count.

    There are fewer hot keys than buckets, so the result scales with cluster size, not data volume.
    """
    num_buckets = _PIECES_PER_TASK * get_shuffle_partitions(rows)
    hashed = rows.select(xxhash64(*on).alias("key"), weight.alias("weight"))
    key_counts = hashed.rollup("key").agg(F.sum("weight").alias("count"))
    top_counts = dict(key_counts.orderBy(desc("count")).take(num_buckets + 1))
    total_rows = top_counts.pop(None, 0)
    return {
        key: math.ceil(row_count * num_buckets / total_rows)
        for key, row_count in top_counts.items()
        if row_count * num_buckets > total_rows
    }


def _with_pieces(
    df: DataFrame, on: Sequence[str], hot_keys: dict[int, int]
) -> DataFrame:
    entries = [
        {"_key": key, "_pieces": num_buckets} for key, num_buckets in hot_keys.items()
    ]
    bucket_counts = df.sparkSession.range(0, 1, 1, 1).select(
        inline(array_literal(entries, "struct<_key: bigint, _pieces: bigint>"))
    )
    return (
        df.withColumn("_key", xxhash64(*on))
        .join(broadcast(bucket_counts), "_key", "left")
        .withColumn("_pieces", coalesce("_pieces", lit(1)))
        .drop("_key")
    )
