from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from gradatlas.llm import exact_dedup
from gradatlas.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from gradatlas.llm.queries import run_exact_duplicates
from gradatlas.llm.queries_sql import EXACT_DUPLICATES_SQL
from tests.llm.corpus import documents, run_corpus_sql, add_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan, collect_tuples

LONG_TEXT = "Word " * 300_000
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "É",
    "é",
    "éA",
    "éa",
    "a\0",
    LONG_TEXT,
    LONG_TEXT.upper(),
    LONG_TEXT + "x",
]


def make_shared_prefix_rows():
    """Build skewed rows: a third are duplicates, the rest share a prefix longer than a splitter."""
    rng = Random(1)
    texts = [rng.choice(["Copy", "cOPY"]) for _ in range(1000)]
    texts += [f"{'same start ' * 4}{rng.randrange(1500)}" for _ in range(2000)]
    rng.shuffle(texts)
    return [
        *enumerate(texts + TEXTS),
        (5, texts[5]),
        (None, "copy"),
        *[(None, "no id")] * 300,
    ]


def reference_exact_dedup(rows, select_id):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    for content, ids in groups.items():
        canonical_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for i, doc_id in enumerate(ids):
            yield doc_id, canonical_id, len(ids), i == ids.index(canonical_id), sha256(
                content
            ).hexdigest()


def test_matches_reference_sql_on_sample_data(spark, tables):
    expected = run_corpus_sql(EXACT_DUPLICATES_SQL, tables)
    assert_rows_equal(run_exact_duplicates(spark, tables), collect_tuples(expected))


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_merges_duplicate_groups_across_range_boundaries(spark, keep, choose):
    rows = make_shared_prefix_rows()
    result_df = exact_duplicates(
        add_conflicting_columns(documents(spark, rows)), keep=keep
    )
    assert_rows_equal(result_df, reference_exact_dedup(rows, choose))


def test_spreads_skewed_duplicates_across_ranges_in_one_shuffle(spark):
    input_df = documents(spark, make_shared_prefix_rows())
    marked_df = exact_dedup._mark_first_in_run(
        input_df, exact_dedup.lower_ascii, "smallest"
    )
    assert get_physical_plan(marked_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(marked_df)
    assert max(Counter(collect_tuples(marked_df.select("range"))).values()) < 700


def test_drop_duplicates_keeps_one_complete_row_per_group(spark):
    input_df = add_conflicting_columns(documents(spark, make_shared_prefix_rows()))
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    expected = [
        (row[0], "extra")
        for row in reference_exact_dedup(make_shared_prefix_rows(), min)
        if row[3]
    ]
    assert_rows_equal(deduped_df.select("doc_id", "row"), expected)
    assert deduped_df.filter(col("text") == LONG_TEXT).count() == 1


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(exact_duplicates(documents(spark, [])), [])
    assert_rows_equal(drop_exact_duplicates(documents(spark, [])), [])
