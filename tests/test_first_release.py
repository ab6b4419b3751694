from random import Random

import pytest

from gradatlas.operators.first_release import FirstReleaseOperators
from gradatlas.operators.subtotals import with_subtotals
from tests.support import assert_rows_equal, frame, collect_tuples

FIRST_RELEASE = FirstReleaseOperators(["key"], "release", "n")
SCHEMA = "key string, release int, n bigint"

HISTORY = {
    "revised": [(1, 5), (2, 1)],
    "tied": [(1, 4), (1, 4), (1, 0), (1, None), (2, 9)],
    "late": [(1, 0), (2, 0), (2, None), (3, 8), (3, -2), (4, -9)],
    "never": [(1, 0), (2, 0)],
    "unknown": [(1, None), (2, 7)],
    "half": [(1, None), (1, 0)],
    None: [(2, 3), (2, 3), (3, 0)],
}


@pytest.fixture
def history(spark):
    return frame(
        spark, SCHEMA, [(key, *row) for key, rows in HISTORY.items() for row in rows]
    )


def test_published_rows_keep_ties_and_return_one_row_for_null_key(history):
    expected = [
        (key, 1, n)
        for key, rows in HISTORY.items()
        for release, n in rows
        if release == 1
    ]
    assert_rows_equal(
        FIRST_RELEASE.published_rows(history), [*expected, (None, 2, None)]
    )


def test_repair_backfills_zeros_with_earliest_nonzero_value_and_preserves_release(
    history,
):
    expected = [("revised", 1, 5), ("late", 1, -2), *[("tied", 1, 4)] * 3]
    preserved_nulls = [
        ("tied", 1, None),
        ("unknown", 1, None),
        ("half", 1, None),
        (None, 2, None),
    ]
    assert_rows_equal(FIRST_RELEASE.repaired_rows(history), expected + preserved_nulls)


def test_summary_matches_repaired_rows(history):
    summary_columns = ["key", "first_rows", "zero_rows", "kept_rows", "kept_total"]
    expected = [
        ("revised", 1, 0, 1, 5),
        ("tied", 4, 1, 4, 12),
        ("late", 1, 1, 1, -2),
        ("never", 1, 1, 0, None),
        ("unknown", 1, 0, 1, None),
        ("half", 2, 1, 1, None),
        (None, 1, 0, 1, None),
    ]
    assert_rows_equal(FIRST_RELEASE.summary(history).select(summary_columns), expected)


def test_incremental_repair_from_deciding_rows_matches_full_recompute(spark):
    rng = Random(3)
    keys = [*map(str, range(60)), None]
    values = [0, 0, None, -1, 2]
    rows = [
        (rng.choice(keys), rng.randrange(5), rng.choice(values)) for _ in range(400)
    ]
    existing_df = frame(spark, SCHEMA, rows[:300])
    new_df = frame(spark, SCHEMA, rows[300:])
    state_df = FIRST_RELEASE.deciding_rows(existing_df)
    assert state_df.count() < 150
    full_recompute = collect_tuples(
        FIRST_RELEASE.repaired_rows(existing_df.union(new_df))
    )
    assert_rows_equal(
        FIRST_RELEASE.repaired_rows(state_df.union(new_df)), full_recompute
    )


def test_subtotals_preserve_duplicates_and_include_rows_with_subtotal_code(spark):
    details = [("a", "05", 4)] * 2 + [
        ("a", "00", -1),
        ("a", "07", None),
        (None, "05", None),
    ]
    df = frame(spark, "key string, level string, n bigint", details)
    result = with_subtotals(df, "level", ["n"], "00")
    subtotals = [("a", "00", 7, True), (None, "00", None, True)]
    assert_rows_equal(result, [(*row, False) for row in details] + subtotals)
