"""Language-independent shape features for lines of text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradatlas.llm.chain_crf import ChainBatch
from gradatlas.llm.texts import Words, distinct_pairs, to_utf8_buffers

# Character classes by leading UTF-8 byte. Later entries override earlier ones where they overlap.
_CHARACTER_CLASSES = {
    "symbol": bytes(range(0x80)),
    "letter": string.ascii_lowercase.encode() + bytes(range(0xC3, 0xEF)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "pause": b",;:'\"()-",
    "stop": b".",
    "emphasis": b"!?",
    "sign": bytes([0xC2, 0xE2, *range(0xEF, 0x100)]),
}

_SHORT_WORD_LENGTH = 3


def extract_line_features(texts: pa.Array) -> tuple[pa.Array, np.ndarray, ChainBatch]:
    """Return the trimmed non-blank lines, their per-text line numbers and their feature chains."""
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = pc.ascii_trim_whitespace(lines_by_text.flatten())
    non_blank_indices = np.flatnonzero(pc.binary_length(lines).to_numpy())
    lines = lines.take(non_blank_indices)
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[non_blank_indices]

    lengths = pc.utf8_length(lines).to_numpy().astype(float)
    features = [
        np.log(lengths) / 2 - 2,
        *_character_features(lines, lengths),
        *_word_features(lines, lengths),
        _is_repeated(lines, text_indices),
    ]
    chains = ChainBatch(np.column_stack(features), lengths, text_indices, len(texts))
    return (
        lines,
        non_blank_indices - lines_by_text.offsets.to_numpy()[text_indices],
        chains,
    )


def _character_features(lines: pa.Array, lengths: np.ndarray) -> list[np.ndarray]:
    """Return sqrt-scaled character class ratios, plus leading-capital and trailing-period flags."""
    class_ids = {name: class_id for class_id, name in enumerate(_CHARACTER_CLASSES)}
    num_classes = len(_CHARACTER_CLASSES) + 1
    byte_to_class = np.full(256, len(_CHARACTER_CLASSES), np.uint8)
    for name, leading_bytes in _CHARACTER_CLASSES.items():
        byte_to_class[list(leading_bytes)] = class_ids[name]

    data, offsets = to_utf8_buffers(lines)
    byte_classes = np.frombuffer(
        data.tobytes().translate(byte_to_class.tobytes()), np.uint8
    )
    bin_indices = np.repeat(np.arange(len(lines)) * num_classes, np.diff(offsets))
    bin_indices += byte_classes
    counts = np.bincount(bin_indices, minlength=len(lines) * num_classes).reshape(
        -1, num_classes
    )
    return [
        *(4 * np.sqrt(counts[:, :-1].T / lengths)),
        byte_classes[offsets[:-1]] == class_ids["capital"],
        byte_classes[offsets[1:] - 1] == class_ids["stop"],
    ]


def _word_features(lines: pa.Array, lengths: np.ndarray) -> list[np.ndarray]:
    """Return scaled mean word length and ratios of short words, repeated words and repeated bigrams."""
    words = Words.of(lines)
    word_counts = words.counts()
    is_short = pc.utf8_length(words.vocabulary).to_numpy() <= _SHORT_WORD_LENGTH
    bigram_starts = np.flatnonzero(words.owners[1:] == words.owners[:-1])
    first_codes = words.codes[bigram_starts].astype(np.int64)
    second_codes = words.codes[bigram_starts + 1]
    bigram_hashes = (first_codes * 1_000_003 + second_codes) & 0x7FFFFFFF

    def count_distinct(line_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return np.bincount(distinct_pairs(line_indices, codes)[0], minlength=words.size)

    return [
        np.log(lengths / word_counts) * 2 - 3,
        4 * words.counts(is_short) / word_counts,
        4 * (word_counts - count_distinct(words.owners, words.codes)) / word_counts,
        4
        * (word_counts - 1 - count_distinct(words.owners[bigram_starts], bigram_hashes))
        / word_counts,
    ]


def _is_repeated(lines: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the lines that occur more than once within their text."""
    keys = text_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
