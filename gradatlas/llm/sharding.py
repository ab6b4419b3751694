"""Deterministic shuffling into shards of equal row counts.

Rows are numbered in id order, and a keyed Feistel permutation maps each row number to a position in
the shuffled corpus. Shard and slot are the remainder and quotient of that position divided by the
shard count. The position depends only on the row number, row count and seed, not on the file layout
or cluster configuration.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gradatlas.functions.values import bind
from gradatlas.llm.ordering import with_position
from gradatlas.llm.rows import row_hash, unpack_row, pack_row

_FEISTEL_ROUNDS = 6


def assign_shards(
    documents: DataFrame,
    shards: int,
    seed: int = 0,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard row counts differ by at most one. Every row gets its own slot, including duplicates and
    rows with nulls in any column. Ties on ``order_by`` are broken by a hash of the row, and large
    groups of ties are split across tasks. Text is passed through unchanged, and empty input
    produces no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    packed_df = pack_row(documents, key=struct(*order_by))
    numbered_df, row_count = with_position(
        packed_df, col("key"), tie_breaks=[row_hash()]
    )
    shuffled_position = col("place")
    return unpack_row(
        numbered_df.withColumn("place", permute(col("position"), row_count, seed)),
        shard=(shuffled_position % shards).cast("int"),
        slot=_integer_divide(shuffled_position, shards),
    )


def permute(index: Column, size: int, seed: int) -> Column:
    """Map ``index`` through a pseudorandom permutation of the integers from 0 to ``size - 1``.

    The Feistel network's domain size is the smallest perfect square that covers this range. Cycle
    walking re-encrypts an out-of-range result until it is in range (Black and Rogaway, "Ciphers
    with arbitrary finite domains", 2002). The number of attempts is bounded by the number of
    out-of-range values, which is at most about ``2 * sqrt(size)``.
    """
    radix = math.isqrt(max(size - 1, 0)) + 1
    max_attempts = radix * radix - size

    def feistel_round(value: Column, round_number: Column) -> Column:
        left = _integer_divide(value, radix)
        right = value % radix
        round_hash = pmod(xxhash64(lit(seed), round_number, right), lit(radix))
        return right * radix + (left + round_hash) % radix

    def encrypt(value: Column) -> Column:
        return aggregate(sequence(lit(1), lit(_FEISTEL_ROUNDS)), value, feistel_round)

    def cycle_walk(start: Column) -> Column:
        attempts = array_repeat(lit(0), when(start < size, 0).otherwise(max_attempts))
        return aggregate(
            attempts,
            start,
            lambda acc, _: when(acc < size, acc).otherwise(encrypt(acc)),
        )

    return bind(encrypt(index.cast("bigint")), cycle_walk)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_part: int = 100_000
) -> None:
    """Write Parquet partitioned as ``shard=<n>/part=<m>``, with consecutive slots in each part.

    Splitting a shard into parts lets multiple tasks write it in parallel.
    """
    parts_df = unpack_row(
        pack_row(sharded_df), part=_integer_divide(col("row.slot"), rows_per_part)
    )
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
