"""Executor-side tokenization of text batches."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gradatlas.llm.texts import sizes_to_offsets, to_utf8_buffers

_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 256
_PUNCTUATION = ".,;:!?"


class CachingEncoder:
    """Wrapper around a ``tokenizers`` tokenizer that caches token ids for each distinct word.

    Byte-level BPE never merges a character with the whitespace after it, or a letter with
    punctuation, so a text can be split at those boundaries and encoded by concatenating the token
    ids of its words. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level_bpe(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # Chunked arrays let the cache grow without copying.
        self._words = pa.chunked_array([], pa.large_string())
        self._ids = pa.chunked_array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, without adding special tokens."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            token_ids = pa.array(
                [encoding.ids for encoding in encodings], self._ids.type
            )
            return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()

        data, text_offsets = to_utf8_buffers(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        token_ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses.

        The cache keeps the first words seen, which tend to be the common ones, until it is full.
        """
        hit_indices = pc.index_in(self._words, words)
        cached_ids = self._ids.filter(hit_indices.is_valid())
        take_indices = np.full(len(words), -1)
        take_indices[hit_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        miss_indices = np.flatnonzero(take_indices < 0)
        take_indices[miss_indices] = len(cached_ids) + np.arange(len(miss_indices))

        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words)
        if len(new_words) and self._words.get_total_buffer_size() < _REMEMBERED_BYTES:
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(take_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, recovering word boundaries from the tokens' byte lengths."""
        id_batches = [np.empty(0, np.uint32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = (
                words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            [encoding] = self._tokenizer.encode_batch_fast(
                [word_batch], is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, np.uint32))
        token_ids = np.concatenate(id_batches)
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[token_ids]), to_utf8_buffers(words)[1]
        )
        return pa.LargeListArray.from_arrays(token_offsets, token_ids)


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check for plain byte-level BPE, in which every input byte belongs to exactly one token."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not definition["normalizer"]
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and set(token["content"]).isdisjoint(_PUNCTUATION)
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    A boundary is where a text starts, whitespace follows non-whitespace, or punctuation follows a
    letter. Only cases that can be confirmed from one or two bytes are detected. A missed boundary
    just produces a longer word.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = (data > 0x20) & (data < 0x7F)
    # UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
    is_boundary[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary[:-1] &= (data == 0x20) | (data == 0x0A)
    is_punctuation = np.logical_or.reduce(
        [data == byte for byte in _PUNCTUATION.encode()]
    )
    is_boundary[1:-1] |= (
        is_punctuation[1:] & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
