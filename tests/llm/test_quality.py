"""Tests for quality scoring. The low-quality text is synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from gradatlas.llm.chain_crf import compute_marginals
from gradatlas.llm.quality import fit_quality
from tests.llm.corpus import documents, generate_prose, add_conflicting_columns, words
from tests.support import assert_rows_equal, frame, collect_tuples

LABEL_SCHEMA = "doc_id bigint, label int"


def generate_low_quality_text(random, num_lines):
    formatters = [
        " | ".join,
        "$$$ ".join,
        lambda tokens: " ".join(tokens[:1] * len(tokens)),
    ]
    format_line = random.choice(formatters)
    return "\n".join(
        format_line(words(random, random.randint(8, 25))) for _ in range(num_lines)
    )


@pytest.mark.parametrize("lines", [1, 2, 3, 6, 9])
def test_marginals_match_brute_force_enumeration(lines):
    random = np.random.default_rng(lines)
    unary = random.normal(0, 2, lines)
    couplings = random.normal(0, 2, lines)
    couplings[::4] = 0
    labellings = np.array(list(product([0, 1], repeat=lines)))
    weights = np.exp(
        labellings @ unary + (labellings[:, 1:] == labellings[:, :-1]) @ couplings[1:]
    )
    assert compute_marginals(unary, couplings) == pytest.approx(
        weights @ labellings / weights.sum()
    )


def test_marginals_are_numerically_stable_on_long_chain_with_extreme_potentials():
    unary = np.tile([900.0, -900.0], 50_000)
    couplings = np.append(0, np.full(len(unary) - 1, 5.0))
    assert compute_marginals(unary, couplings) == pytest.approx(
        (unary > 0).astype(float), abs=1e-6
    )


@pytest.fixture(scope="module")
def model(spark):
    random = Random(3)
    rows = [
        (
            n,
            (
                generate_low_quality_text(random, 6)
                if n % 4 == 0
                else generate_prose(random, 90)
            ),
        )
        for n in range(300)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(300)]
    rows += [(300, None), (301, ""), (None, "No id."), rows[1]]
    labels += [(300, 0), (301, None), (None, 1), (1, 1), (9999, 0)]
    return fit_quality(
        add_conflicting_columns(documents(spark, rows)),
        frame(spark, LABEL_SCHEMA, labels),
    )


def test_score_is_length_weighted_mean_of_line_marginals(spark, model):
    random = Random(4)
    docs = documents(
        spark,
        [
            (
                1,
                f"{generate_prose(random, 300)}\n\n{generate_low_quality_text(random, 12)}",
            )
        ],
    )
    lines = model.label_lines(docs).toPandas().sort_values("number")
    assert lines.good.tolist() == [True] * (len(lines) - 12) + [False] * 12
    assert lines.number.max() == len(lines)
    expected = np.average(lines.marginal, weights=lines.line.str.len())
    assert_rows_equal(docs.select(model.score(col("text"))), [(expected,)])


def test_scores_edge_case_texts_without_truncation(spark, model):
    random = Random(5)
    prose = generate_prose(random, 5_000)
    texts = [
        None,
        "",
        " \r\n\n",
        prose,
        prose,
        f"{prose}\n{generate_low_quality_text(random, 20_000)}",
    ]
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score(col("text"))
    )
    scores = [score for _, score in sorted(collect_tuples(scored_df))]
    assert scores[:3] == [0, 0, 0] and scores[3] == pytest.approx(scores[4])
    assert scores[3] > 0.9 and scores[5] < 0.1


def test_untrained_model_returns_neutral_score(spark):
    untrained = fit_quality(documents(spark, []), frame(spark, LABEL_SCHEMA, []))
    assert_rows_equal(untrained.label_lines(documents(spark, [])), [])
    assert_rows_equal(
        documents(spark, [(1, "Any text.")]).select(untrained.score("text")), [(0.5,)]
    )
