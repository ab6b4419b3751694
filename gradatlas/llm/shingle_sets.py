"""Per-document shingle sets and their prefix signatures, ordered by corpus-wide frequency.

Documents are hash-partitioned into chunks of bounded size. Each chunk pre-aggregates its shingle
counts and shuffles them as packed arrays to buckets for summing, so even a shingle that occurs in
every document costs only one entry per chunk. Buckets return totals only for shingles that occur
more than once.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from gradatlas.llm.prefixes import PrefixScheme
from gradatlas.llm.texts import Words, sizes_to_offsets, release_memory, run_start_mask
from gradatlas.runtime.sizing import get_shuffle_partitions

_CHUNK_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20

# ``counters`` holds a 32-bit key for each shingle in a (chunk, bucket) pair. A hash collision only
# overestimates the frequency of the colliding shingles, and does so equally for every document.
_COUNTS_SCHEMA = "chunk int, bucket int, counters binary, counts binary"
_COUNT_DTYPE = np.uint16

_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "anchor": pa.int64(),
        "shared": pa.binary(),
        "signatures": pa.list_(pa.int64()),
        "reaches": pa.list_(pa.int64()),
    }
)


def build_shingle_sets(
    documents: DataFrame, width: int, scheme: PrefixScheme
) -> DataFrame:
    """Return one row per non-null ``doc_id`` with the ``size`` of its shingle set.

    The remaining columns are null for sets with too few shared shingles to match another set. All
    other sets get a ``fingerprint``, which is equal for identical sets. For each fingerprint, at
    least the row with the smallest id also has the ``shared`` shingles as sorted 64-bit hashes,
    their minimum as ``anchor``, and ``signatures`` with their maximum candidate set sizes in
    ``reaches``.
    """
    texts_df = documents.select(col("doc_id").cast("bigint"), "text").dropna(
        subset="doc_id"
    )
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(texts_df)
    num_chunks = max(num_partitions, math.ceil(total_bytes / _CHUNK_BYTES))
    num_buckets = max(num_partitions, math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET))

    def repartition_and_group(df: DataFrame, key_col: str):
        return df.repartitionById(num_partitions, key_col).groupBy(key_col)

    def count_chunk_shingles(chunk: pa.Table) -> pa.Table:
        return _count_shingles(width, num_buckets, chunk)

    chunk_id = pmod(xxhash64("doc_id"), lit(num_chunks)).cast("int")
    texts_by_chunk = repartition_and_group(
        texts_df.withColumn("chunk", chunk_id), "chunk"
    )
    partial_counts_df = texts_by_chunk.applyInArrow(
        count_chunk_shingles, _COUNTS_SCHEMA
    )
    shared_counts_df = repartition_and_group(partial_counts_df, "bucket").applyInArrow(
        _sum_bucket_counts, _COUNTS_SCHEMA
    )
    return texts_by_chunk.cogroup(
        repartition_and_group(shared_counts_df, "chunk")
    ).applyInArrow(
        partial(_build_set_records, width, num_buckets, scheme),
        from_arrow_schema(_SETS_SCHEMA),
    )


def _extract_shingles(
    chunk: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract the deduplicated shingles of each document in a chunk.

    Returns the sorted distinct ids, their sorted shingle sets concatenated, and the document index
    of each shingle.
    """
    release_memory()
    chunk = chunk.sort_by("doc_id")
    doc_ids = chunk["doc_id"].to_numpy()
    is_new_doc = run_start_mask(doc_ids)
    shingles, row_indices = Words.of(
        pc.ascii_lower(chunk["text"].combine_chunks())
    ).shingles(width)
    doc_indices = (np.cumsum(is_new_doc) - 1)[row_indices]
    is_set_start = run_start_mask(doc_indices)
    for start, end in pairwise(
        [*np.flatnonzero(is_set_start).tolist(), len(doc_indices)]
    ):
        shingles[start:end].sort()
    is_distinct = is_set_start | run_start_mask(shingles)
    return doc_ids[is_new_doc], shingles[is_distinct], doc_indices[is_distinct]


def _counter_keys(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Build 64-bit keys with the bucket id in the high 32 bits and the counter key in the low 32."""
    return ((shingles >> 32) & 0xFFFFFFFF) * buckets >> 32 << 32 | shingles & 0xFFFFFFFF


def _count_shingles(width: int, buckets: int, chunk: pa.Table) -> pa.Table:
    keys = np.sort(_counter_keys(_extract_shingles(chunk, width)[1], buckets))
    run_starts = np.flatnonzero(run_start_mask(keys))
    keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
    return _pack_counts(
        np.full(len(run_starts), chunk["chunk"][0].as_py()), keys, counts
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    release_memory()
    chunk_ids, keys, counts = _unpack_counts(bucket)
    codes = pa.array(keys.astype(np.uint32)).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, counts)[codes]
    is_shared = totals > 1
    return _pack_counts(chunk_ids[is_shared], keys[is_shared], totals[is_shared])


def _pack_counts(
    chunk_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack each run of equal (chunk, bucket) into one row. Counts saturate at the dtype maximum."""
    run_starts = np.flatnonzero(run_start_mask(chunk_ids) | run_start_mask(keys >> 32))
    offsets = np.append(run_starts, len(keys)).astype(np.int32)

    def to_binary_array(values: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(run_starts), buffers)

    return pa.table(
        {
            "chunk": chunk_ids[run_starts].astype(np.int32),
            "bucket": (keys[run_starts] >> 32).astype(np.int32),
            "counters": to_binary_array(keys.astype(np.uint32)),
            "counts": to_binary_array(
                np.minimum(counts, np.iinfo(_COUNT_DTYPE).max).astype(_COUNT_DTYPE)
            ),
        }
    )


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = np.frombuffer(b"".join(rows["counters"].to_pylist()), np.uint32)
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), _COUNT_DTYPE)
    keys_per_row = pc.binary_length(rows["counters"]).to_numpy() // keys.itemsize
    bucket_ids = np.repeat(rows["bucket"].to_numpy().astype(np.int64), keys_per_row)
    return (
        np.repeat(rows["chunk"].to_numpy(), keys_per_row),
        bucket_ids << 32 | keys,
        counts,
    )


def _build_set_records(
    width: int, buckets: int, scheme: PrefixScheme, chunk: pa.Table, repeated: pa.Table
) -> pa.Table:
    doc_ids, shingles, doc_indices = _extract_shingles(chunk, width)
    _, keys, counts = _unpack_counts(repeated)
    key_matches = pc.index_in(_counter_keys(shingles, buckets), pa.array(keys))
    count_indices = key_matches.fill_null(-1).to_numpy()
    is_shared = count_indices >= 0
    shared_shingles = shingles[is_shared]
    frequencies = counts[count_indices[is_shared]]
    set_sizes = np.bincount(doc_indices, minlength=len(doc_ids))
    set_ranges = pairwise(sizes_to_offsets(set_sizes).tolist())
    shared_ranges = pairwise(
        sizes_to_offsets(
            np.bincount(doc_indices[is_shared], minlength=len(doc_ids))
        ).tolist()
    )

    rows, seen_fingerprints = [], set()
    for doc_id, size, set_range, (start, end) in zip(
        doc_ids.tolist(), set_sizes.tolist(), set_ranges, shared_ranges
    ):
        row = {"doc_id": doc_id, "size": size}
        rows.append(row)
        if not size or end - start < scheme.least_overlap(size):
            continue
        row["fingerprint"] = xxhash.xxh3_128_digest(shingles[slice(*set_range)])
        if row["fingerprint"] not in seen_fingerprints:
            seen_fingerprints.add(row["fingerprint"])
            tokens = shared_shingles[start:end]
            max_candidate_sizes = scheme.signatures(
                size, tokens, frequencies[start:end]
            )
            row |= {"anchor": int(tokens[0]), "shared": tokens.tobytes()}
            row |= {
                "signatures": list(max_candidate_sizes),
                "reaches": list(max_candidate_sizes.values()),
            }
    return pa.Table.from_pylist(rows, _SETS_SCHEMA)
