"""Executor-side helpers that represent the words and shingles of a text batch as flat arrays."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20

# Fibonacci hashing constant (2 ** 64 divided by the golden ratio): odd, with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``target_bytes`` each, to bound memory usage."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_starts = np.flatnonzero(
        run_start_mask((np.cumsum(lengths) - lengths) // target_bytes)
    ).tolist()
    yield from (
        slice(start, end) for start, end in pairwise([*slice_starts, len(texts)])
    )
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS so the worker does not hold it through later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def apply_score_udf(score_fn: Callable[[pa.Array], np.ndarray], text: Column) -> Column:
    """Apply ``score_fn`` as an Arrow UDF. It takes a batch slice and returns one score per text."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = [
            score_fn(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return score_texts(text)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def distinct_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two parallel arrays of 31-bit integers, in ascending order."""
    pairs = np.sort(text_indices.astype(np.int64) << 32 | codes)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of ``size`` texts.

    ``vocabulary[codes]`` gives the words in order, and ``owners`` holds each word's text index.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        return cls._from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def _from_lists(cls, word_lists: pa.Array) -> "Words":
        words = word_lists.flatten()
        text_indices = pc.list_parent_indices(word_lists)
        is_non_empty = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(is_non_empty).dictionary_encode()
        codes = encoded.indices.to_numpy()
        text_indices = text_indices.filter(is_non_empty).to_numpy()
        return cls(encoded.dictionary, codes, text_indices, len(word_lists))

    def plain(self) -> "Words":
        """Split words into lowercase alphanumeric tokens, processing each distinct word once."""
        tokens = self._from_lists(
            pc.split_pattern_regex(pc.utf8_lower(self.vocabulary), r"[^\pL\pM\pN]+")
        )
        codes_by_word = pa.LargeListArray.from_arrays(
            sizes_to_offsets(tokens.counts()), tokens.codes
        )
        codes = codes_by_word.take(self.codes).flatten().to_numpy()
        text_indices = np.repeat(self.owners, tokens.counts()[self.codes])
        return Words(tokens.vocabulary, codes, text_indices, self.size)

    def counts(self, vocabulary_mask: np.ndarray | None = None) -> np.ndarray:
        """Count the words in each text, optionally only those selected by ``vocabulary_mask``."""
        text_indices = (
            self.owners
            if vocabulary_mask is None
            else self.owners[vocabulary_mask[self.codes]]
        )
        return np.bincount(text_indices, minlength=self.size)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash and text index of every shingle of ``width`` consecutive words.

        A text with fewer than ``width`` words yields one shingle, or none if it has no words.
        """
        word_indices = np.arange(len(self.codes))
        padded_indices = word_indices + self.owners * (width - 1)
        padded_hashes = np.zeros(len(word_indices) + (self.size + 1) * width, np.uint64)
        padded_hashes[padded_indices] = self.hashes()[self.codes]
        rolling_hashes = np.zeros(len(padded_hashes) - width, np.uint64)
        for shift in range(width):
            rolling_hashes += padded_hashes[shift : shift - width]
            rolling_hashes *= _HASH_MULTIPLIER

        word_counts = self.counts()
        start_limits = sizes_to_offsets(word_counts)[:-1] + np.maximum(
            word_counts - width + 1, 1
        )
        is_shingle_start = word_indices < start_limits[self.owners]
        return (
            rolling_hashes[padded_indices[is_shingle_start]].view(np.int64),
            self.owners[is_shingle_start],
        )
