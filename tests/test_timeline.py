from itertools import count

import pytest

from gradatlas.operators.timeline import (
    MAX_PERIODS,
    PeriodIndex,
    collapse_consecutive_periods,
    rank_editions,
    compute_running_totals,
)
from tests.support import assert_rows_equal, frame

SCHEMA = "key string, period int, n bigint"
SERIES = [
    ("a", 1, 7),
    ("a", 2, 7),
    ("a", 4, 7),
    ("a", 5, None),
    ("a", 6, None),
    ("a", 7, 7),
]


def test_collapse_starts_new_run_on_value_change(spark):
    runs_df = collapse_consecutive_periods(
        frame(spark, SCHEMA, SERIES), ["key"], "period", ["n"]
    )
    assert_rows_equal(
        runs_df, [("a", 1, 7, 1, 4, 3), ("a", 2, None, 5, 6, 2), ("a", 3, 7, 7, 7, 1)]
    )


def test_collapse_starts_new_run_after_gap_when_enabled(spark):
    runs_df = collapse_consecutive_periods(
        frame(spark, SCHEMA, SERIES), ["key"], "period", gaps_break=True
    )
    assert_rows_equal(runs_df, [("a", 1, 1, 2, 2), ("a", 2, 4, 7, 4)])


@pytest.mark.parametrize("from_start", [False, True])
def test_running_totals_forward_fill_missing_periods(spark, from_start):
    periods = PeriodIndex(
        frame(spark, "period int", [(n,) for n in (5, 1, 2, 3, 4, 4)]), "period"
    )
    df = frame(spark, SCHEMA, [("a", 2, 10), ("a", 4, 1)])
    totals_df = compute_running_totals(
        df, ["key"], "period", periods, {"n": "total"}, from_start=from_start
    )
    expected = [
        ("a", 2, 10, 10),
        ("a", 3, None, 10),
        ("a", 4, 1, 11),
        ("a", 5, None, 11),
    ]
    assert_rows_equal(totals_df, expected + [("a", 1, None, None)] * from_start)


def test_period_index_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="cannot be a period"):
        PeriodIndex(spark.range(MAX_PERIODS + 1), "id")


def test_rank_editions_is_not_limited_by_max_periods(spark):
    editions = range(-(2**31), 2**31, 80_021)
    df = frame(
        spark, "edition int", [(edition,) for edition in [*editions, *editions[:9]]]
    )
    assert len(editions) > MAX_PERIODS
    assert_rows_equal(rank_editions(df, "edition"), zip(editions, count(1)))
