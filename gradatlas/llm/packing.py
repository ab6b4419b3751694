"""Packing tokenized documents into training sequences with the minimum bin slack heuristic.

The packing plan depends only on the number of pieces of each length. Spark computes a corpus-wide
length histogram with at most ``capacity`` rows, sequences are planned from that histogram, and each
piece looks up its slot in the plan by its rank in length order. No capacity is wasted at partition
boundaries, and the result does not depend on the cluster configuration.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from gradatlas.functions.values import array_literal
from gradatlas.llm.ordering import Splitters, with_position
from gradatlas.llm.rows import row_hash, unpack_row, pack_row
from gradatlas.llm.texts import sizes_to_offsets, iter_batch_slices
from gradatlas.llm.tokens import CachingEncoder
from gradatlas.runtime.scratch import materialize

_SLICE_BYTES = 2 << 20


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize and split documents into rows of ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    ``ids`` holds little-endian uint32 token IDs, with ``end_id`` appended to each document. Only
    documents longer than ``capacity`` are split: the first piece holds the remainder and the rest
    are full. Null or empty text yields only ``end_id``. Rows with null or duplicate IDs are
    processed normally, other columns are ignored, and empty input returns no rows.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    return documents.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        partial(
            _tokenize_and_split_batches,
            tokenizer=tokenizer,
            capacity=capacity,
            end_id=end_id,
        ),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add contiguous, 0-based ``sequence_id`` and ``offset`` to the output of ``tokenize_and_split``.

    Only ``doc_id``, ``piece`` and ``length`` are required. Pieces of equal length are assigned in
    ID order, and duplicate rows each get their own slot.
    """
    keyed_df = materialize(pack_row(pieces, key=struct("length", "doc_id", "piece")))
    length = col("key.length")
    histogram = dict(
        keyed_df.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(f"every length must be between 1 and {capacity}")

    rank_ranges = _plan_rank_ranges(histogram, capacity)
    splitters = Splitters.at([rank_range["rank"] for rank_range in rank_ranges[1:]])
    plan = array_literal(
        rank_ranges, "struct<rank: long, sequence: long, offset: long, each: long>"
    )
    ranked_df, _ = with_position(keyed_df, col("key"), tie_breaks=[row_hash()])
    index_in_range = col("position") - col("stretch.rank")
    return unpack_row(
        ranked_df.withColumn("stretch", get(plan, splitters.range_of(col("position")))),
        sequence_id=col("stretch.sequence")
        + call_function("div", index_in_range, "stretch.each"),
        offset=col("stretch.offset") + index_in_range % col("stretch.each") * length,
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids`` and collect the ``doc_ids`` and ``lengths`` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of bins that use it.

    Each bin takes the longest remaining piece plus the combination of others that minimises slack
    (Fleszar and Hindi, "New heuristics for one-dimensional bin-packing", 2002). A pattern stays
    optimal until one of its lengths runs short, so it is applied as many times as possible in one
    step. The number of patterns therefore depends on the capacity, not on the number of pieces.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        max_length = next(iter(remaining))
        pattern = _solve_subset_sum(
            remaining | {max_length: remaining[max_length] - 1}, capacity - max_length
        )
        pattern[max_length] += 1
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * num_bins
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_bins


def _solve_subset_sum(length_counts: Mapping[int, int], max_total: int) -> Counter:
    """Solve subset sum with a bitset of reachable totals, using shorter pieces only when needed."""
    reachable = 1
    mask = (2 << max_total) - 1
    steps = []
    for length, count in _binary_split_counts(length_counts, max_total):
        steps.append((length, count, reachable))
        reachable |= (reachable << length * count) & mask
        if reachable >> max_total:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, count, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += count
            total -= length * count
    return selected


def _binary_split_counts(
    length_counts: Mapping[int, int], max_total: int
) -> Iterator[tuple[int, int]]:
    """Split each length's usable count into groups of 1, 2, 4, ... that can form any count up to it."""
    for length, count in length_counts.items():
        remaining = min(count, max_total // length)
        group_size = 1
        while remaining > 0:
            yield length, min(group_size, remaining)
            remaining -= group_size
            group_size *= 2


def _plan_rank_ranges(
    histogram: Mapping[int, int], capacity: int
) -> list[dict[str, int]]:
    """Return the packing plan as rank ranges.

    A range starts at ``rank`` and assigns its pieces to consecutive sequences, ``each`` at a time.
    """
    ranges_by_length = defaultdict(list)
    sequence_id = 0
    for pattern, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rank_range = {"sequence": sequence_id, "offset": offset, "each": count}
            ranges_by_length[length].append((rank_range, count * num_bins))
            offset += length * count
        sequence_id += num_bins
    sorted_ranges = [
        entry
        for length in sorted(ranges_by_length)
        for entry in ranges_by_length[length]
    ]
    start_ranks = accumulate((num_pieces for _, num_pieces in sorted_ranges), initial=0)
    return [
        rank_range | {"rank": rank}
        for (rank_range, _), rank in zip(sorted_ranges, start_ranks)
    ]


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there keeps its word cache.
    worker_cache = tokenizer.value
    if "encoder" not in worker_cache:
        worker_cache["encoder"] = CachingEncoder(worker_cache["definition"])
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], _SLICE_BYTES):
            ids, offsets = worker_cache["encoder"].encode(batch["text"][batch_slice])
            terminated_ids = np.insert(ids, offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            yield _split_into_pieces(
                batch["doc_id"][batch_slice],
                terminated_ids,
                np.diff(offsets) + 1,
                capacity,
            )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
    )
    piece_ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    piece_lengths = np.minimum(piece_ends, capacity)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(piece_lengths) * token_ids.itemsize),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_ends - piece_lengths,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )
