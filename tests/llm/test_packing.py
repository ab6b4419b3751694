import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gradatlas.llm import tokens
from gradatlas.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack,
    plan_bins,
)
from gradatlas.llm.queries import TOKENIZER_FILE, run_packed_pieces
from gradatlas.llm.tokens import CachingEncoder
from tests.llm.corpus import documents, generate_prose, add_conflicting_columns
from tests.support import assert_rows_equal, frame, read_records

TEXT_FRAGMENTS = [
    *"ab1.' \n\t\r\0éß\xa0\x85 　日😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@pytest.mark.parametrize("remembered_bytes", [0, 1, 1 << 20])
def test_caching_encoder_matches_full_text_tokenization(
    monkeypatch, name, remembered_bytes
):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", remembered_bytes)
    definition = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = CachingEncoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    random = Random(3)
    for size in (1500, 1, 1500):
        texts = [
            None,
            *("".join(random.choices(TEXT_FRAGMENTS, k=n % 14)) for n in range(size)),
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_bin_contains_longest_remaining_piece_and_maximizes_fill(lengths):
    remaining = Counter(lengths)
    for pattern, num_bins in plan_bins(Counter(lengths), 20):
        for _ in range(num_bins):
            longest, *others = sorted(remaining.elements(), reverse=True)
            subsets = (
                s for size in range(len(others) + 1) for s in combinations(others, size)
            )
            max_fill = max(longest + sum(s) for s in subsets if longest + sum(s) <= 20)
            assert (
                pattern <= remaining
                and longest in pattern
                and sum(pattern.elements()) == max_fill
            )
            remaining -= pattern
    assert not remaining


def test_plan_size_does_not_grow_with_piece_count():
    random = Random(5)
    histogram = {
        length: random.randrange(10**12) // length + 1 for length in range(1, 513)
    }
    plan = list(plan_bins(histogram, 512))
    min_bins = sum(length * count for length, count in histogram.items()) / 512
    assert (
        len(plan) < 3 * 512 and sum(num_bins for _, num_bins in plan) < 1.001 * min_bins
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    random = Random(8)
    rows = [(n, generate_prose(random, random.randrange(60))) for n in range(80)]
    rows += [
        (80, None),
        (81, " a" * 31),
        (82, " a" * 32),
        (83, generate_prose(random, 20_000)),
    ]
    rows += [(84, "twice"), (84, "twice"), (None, "no id")]
    pieces = tokenize_and_split(
        add_conflicting_columns(documents(spark, rows)), tokenizer_path(), 32, 0
    )
    sequences = assemble_sequences(pack(pieces, 32)).collect()

    actual, expected = Counter(), Counter()
    for sequence in sequences:
        parts = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        actual.update(zip(sequence.doc_ids, map(tuple, parts)))
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected.update(
            (doc_id, ids[max(end - 32, 0) : end]) for end in range(len(ids), 0, -32)
        )
    assert (
        actual == expected
        and max(sum(sequence.lengths) for sequence in sequences) == 32
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )


def test_sample_is_packed_contiguously_with_minimal_padding(spark, tables):
    pieces = run_packed_pieces(spark, tables).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for row in read_records(tables, "documents"):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (row["doc_id"], piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)

    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2048
    assert len(sequences) <= 1.005 * math.ceil(
        sum(piece.length for piece in pieces) / 2048
    )


def test_rejects_piece_longer_than_sequence_length(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack(frame(spark, "doc_id bigint, piece int, length bigint", [(1, 0, 9)]), 8)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        pack(tokenize_and_split(documents(spark, []), tokenizer_path(), 8, 0), 8), []
    )
