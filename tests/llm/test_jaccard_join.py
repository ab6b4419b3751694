from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random
from unittest import mock

import numpy as np
import pytest

from gradatlas.llm import jaccard_join
from gradatlas.llm.jaccard_join import (
    drop_near_duplicates,
    join_similar_sets,
    near_duplicate_groups,
)
from gradatlas.llm.prefixes import PrefixScheme
from gradatlas.llm.queries import run_near_duplicate_groups
from gradatlas.llm.queries_sql import NEAR_DUPLICATE_GROUPS_SQL
from tests.by_hand import find_connected_components
from tests.llm.corpus import documents, run_corpus_sql, add_conflicting_columns, words
from tests.support import assert_rows_equal, collect_tuples


def build_shingle_sets(rows, shingle_size):
    sets = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        offsets = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        sets.setdefault(doc_id, set()).update(
            tuple(tokens[n : n + shingle_size]) for n in offsets
        )
    sets.pop(None, None)
    return dict(sorted(sets.items()))


def compute_jaccard_similarities(sets, threshold):
    return {
        (a, b): overlap / (len(x) + len(y) - overlap)
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if (overlap := len(x & y))
        and overlap >= threshold * (len(x) + len(y) - overlap)
    }


def brute_force_jaccard_dedup(rows, shingle_size, threshold):
    sets = build_shingle_sets(rows, shingle_size)
    edges = list(compute_jaccard_similarities(sets, threshold))
    group_ids = {
        doc_id: min(group)
        for group in find_connected_components(edges)
        for doc_id in group
    }
    return [
        (doc_id, len(shingles), group_ids.get(doc_id, doc_id))
        for doc_id, shingles in sets.items()
    ]


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randrange(2)] = rng.choices("xyz", k=rng.randrange(2))
    return tokens


@pytest.mark.parametrize("threshold", ["1/4", "3/5", "17/20", "1"])
@pytest.mark.parametrize("class_limits", [(), (1,), (1, 1), (8, 40)])
def test_similar_sets_share_signature_within_both_size_bounds(threshold, class_limits):
    rng = Random(4)
    scheme = PrefixScheme(Fraction(threshold), class_limits)
    vocab = [rng.getrandbits(64) - 2**63 for _ in range(300)]
    base_sets = [
        rng.sample(vocab[: 2 * size], size) for size in (1, 2, 3, 5, 9, 14, 27, 54, 107)
    ]
    sets = [
        set(base[rng.randrange(len(base) // 5 + 1) :])
        | {rng.getrandbits(63) for _ in range(rng.randrange(2))}
        | set(rng.sample(vocab, rng.randrange(3)))
        for base in base_sets * 25
    ]
    frequencies = Counter(token for tokens in sets for token in tokens)

    def compute_signatures(tokens):
        shared = np.array(
            [token for token in tokens if frequencies[token] > 1], np.int64
        )
        return scheme.signatures(
            len(tokens), shared, np.array([frequencies[t] for t in shared])
        )

    sets_with_signatures = zip(sets, map(compute_signatures, sets))
    matches = [
        any(
            sigs_a[s] >= len(b) and sigs_b[s] >= len(a)
            for s in sigs_a.keys() & sigs_b.keys()
        )
        for (a, sigs_a), (b, sigs_b) in combinations(sets_with_signatures, 2)
        if len(a & b) >= scheme.threshold * len(a | b)
    ]
    assert len(matches) > 20 and all(matches)


def test_frequent_token_combinations_are_bounded_and_selective():
    rng = np.random.default_rng(1)
    vocab = rng.integers(-(2**63), 2**63, 4000)
    sets = [rng.choice(vocab, 100, replace=False) for _ in range(300)]

    def count_candidates(class_limits):
        scheme = PrefixScheme(Fraction(4, 5), class_limits)
        signatures = [
            scheme.signatures(100, tokens, np.full(100, 50)).keys() for tokens in sets
        ]
        assert max(map(len, signatures)) < 400
        return sum(not a.isdisjoint(b) for a, b in combinations(signatures, 2))

    assert (
        count_candidates(())
        > 10 * count_candidates((10,))
        > 30 * count_candidates((10, 20))
    )


def test_matches_reference_sql_on_sample_data(spark, tables):
    expected = run_corpus_sql(NEAR_DUPLICATE_GROUPS_SQL, tables)
    assert_rows_equal(
        run_near_duplicate_groups(spark, tables), collect_tuples(expected)
    )


@pytest.fixture(scope="module")
def families():
    rng, texts = Random(7), []
    for size in (2, 6, 15, 30, 30, 60):
        base = mutated = words(rng, size)
        texts += [apply_random_edits(rng, base, rng.randrange(5)) for _ in range(60)]
        texts += [mutated := apply_random_edits(rng, mutated, 1) for _ in range(25)]
    long_doc = words(rng, 150_000)
    texts = [
        " ".join(text)
        for text in (*texts, long_doc, long_doc[:140_000], long_doc[:100_000])
    ]
    texts += texts[200:240] * 2
    texts += [None, "", " \n", "", "É b", "é b", "é\tB ", "a\xa0b", "a b"]
    rng.shuffle(texts)
    return [*enumerate(texts), (3, texts[3]), (4, "a second text"), (None, texts[5])]


def test_groups_match_brute_force_on_near_threshold_and_edge_case_rows(
    spark, families, as_if_large
):
    input_df = add_conflicting_columns(documents(spark, families))
    groups_df = near_duplicate_groups(
        input_df, 3, 0.8, class_limits=(4, 30), sets_per_block=4
    )
    assert_rows_equal(groups_df, brute_force_jaccard_dedup(families, 3, Fraction(4, 5)))


def test_join_emits_distinct_set_pairs_once_and_counts_all_edges(spark, families):
    input_df = add_conflicting_columns(documents(spark, families))
    joined = join_similar_sets(input_df, 3, 0.8, class_limits=(4, 30), sets_per_block=4)

    sets = build_shingle_sets(families, 3)
    edges = compute_jaccard_similarities(sets, Fraction(4, 5))
    set_ids = {
        b: a for (a, b), similarity in reversed(edges.items()) if similarity == 1
    }
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    members = [
        (n, len(shingles), set_ids.get(n, n), degrees[n])
        for n, shingles in sets.items()
    ]
    pairs = [
        (*edge, score)
        for edge, score in edges.items()
        if set_ids.keys().isdisjoint(edge)
    ]
    assert 100 < len(pairs) < len(edges)
    assert_rows_equal(joined.members, members)
    assert_rows_equal(joined.pairs, pairs)


def test_empty_input_returns_no_members_or_pairs(spark):
    joined = join_similar_sets(documents(spark, []))
    assert joined.members.isEmpty() and joined.pairs.isEmpty()


def test_verifies_large_near_duplicate_cluster_in_linear_time(spark):
    rng = Random(9)
    base = words(rng, 200)
    rows = [
        (n, " ".join([*apply_random_edits(rng, base, 1), f"page{n}"]))
        for n in range(3000)
    ]
    rows += [(n, "a text that is copied word for word") for n in range(3000, 6000)]
    rows += [
        (6000, None),
        (6001, None),
        (None, "no id"),
        (6002, "alone"),
        (6002, "alone"),
    ]
    verified_counts = []
    original_verify = jaccard_join._verify

    def verify_spy(members, scheme):
        verified_counts.append(members.count())
        return original_verify(members, scheme)

    input_df = add_conflicting_columns(documents(spark, rows))
    with mock.patch.object(jaccard_join, "_verify", verify_spy):
        deduped_df = drop_near_duplicates(input_df)
    # Each distinct set is verified in its own block; its one edit may add one cross-block candidate.
    assert (
        deduped_df.dtypes == input_df.dtypes and 3000 <= sum(verified_counts) < 2 * 3000
    )
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [(n,) for n in (0, 3000, 6000, 6001, None, 6002, 6002)],
    )
