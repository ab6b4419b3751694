"""Test physical plan properties that affect performance at scale but not query results."""

import re
from unittest import mock

import pytest

from gradatlas.jobs import discover_jobs
from gradatlas.operators import joins
from gradatlas.plans.expansion import read_mapped_series
from gradatlas.runtime import scratch, sizing
from gradatlas.sources.tables import read_table
from tests.support import assert_rows_equal, collect_tuples

LAZY_JOBS = [
    "count_outliers",
    "expansion_attrition",
    "expansion_cube",
    "expansion_synced_editions",
    "first_appearance",
    "join_cohort_retention",
    "map_tile_pyramid",
    "nearest_partner",
    "program_earnings_benchmark",
    "release_diff",
    "state_coverage_growth",
    "unmatched_name_candidates",
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_mapped_series_scans_history_once_with_predicate_pushdown(
    spark, small_tables, plan_of
):
    plan = plan_of(read_mapped_series(spark, small_tables), "formatted")
    (scan,) = re.findall(r"release_rows\.parquet.*?ReadSchema: [^\n]*", plan, re.DOTALL)
    for predicate in (
        "EqualTo(inst_level,I)",
        "EqualTo(grad_cohort,0000)",
        "EqualTo(cipcode,00)",
    ):
        assert predicate in scan
    assert "note" not in scan and "earnings" not in scan
    assert "Window" not in plan


@pytest.mark.parametrize("name", ["earliest_release", "zero_count_repairs"])
def test_history_is_hash_aggregated_before_any_sort(spark, small_tables, plan_of, name):
    plan = plan_of(discover_jobs()[name](spark, small_tables))
    assert re.findall("HashAggregate|Sort", plan)[-2:] == ["HashAggregate"] * 2


@pytest.mark.parametrize("name", ["expansion_table", "first_release_counts"])
def test_hot_keys_are_detected_from_series_summary(
    spark, small_tables, as_if_large, name
):
    with mock.patch.object(joins, "_hot_keys", wraps=joins._hot_keys) as hot_keys_spy:
        discover_jobs()[name](spark, small_tables)
    (input_df,) = (
        call.args[0]
        for call in hot_keys_spy.call_args_list
        if "institution" in call.args[1]
    )
    assert (
        input_df.count()
        == discover_jobs()["earliest_release"](spark, small_tables).count()
    )


def test_small_lookup_is_broadcast_without_shuffling_history(
    spark, small_tables, plan_of
):
    plan = plan_of(discover_jobs()["history_with_locations"](spark, small_tables))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_is_joined_on_salted_key(
    spark, small_tables, plan_of, as_if_large
):
    plan = plan_of(discover_jobs()["history_with_locations"](spark, small_tables))
    assert re.search(r"hashpartitioning\(institution#\d+, _salt", plan)


def test_top_joiners_applies_window_group_limit_before_shuffle(
    spark, small_tables, plan_of
):
    plan = plan_of(discover_jobs()["top_joiners"](spark, small_tables))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_release_diff_repartitions_to_limit_rows_per_task(
    spark, small_tables, plan_of, monkeypatch
):
    expected = collect_tuples(discover_jobs()["release_diff"](spark, small_tables))
    row_count = read_table(spark, small_tables, "release_rows").count()
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", row_count // 40, raising=False)
    changes = discover_jobs()["release_diff"](spark, small_tables)
    first_stage = plan_of(changes).rpartition("Exchange")[2]
    assert "HashAggregate" not in first_stage
    assert int(re.search(r"hashpartitioning\(.*?, (\d+)\)", first_stage)[1]) >= 40
    assert_rows_equal(changes, expected)


def test_pages_and_files_are_read_once_each(spark, small_tables, plan_of):
    plan = plan_of(discover_jobs()["release_schema_drift"](spark, small_tables))
    assert plan.count("ArrowEvalPython") == 2


@pytest.fixture
def written_plans(plan_of, monkeypatch):
    """Capture the physical plan of every DataFrame materialized during a test."""
    plans, original_write = [], scratch._write

    def write_spy(df, scope):
        plans.append(plan_of(df))
        return original_write(df, scope)

    monkeypatch.setattr(scratch, "_write", write_spy)
    return plans


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, small_tables, plan_of, written_plans, name
):
    final_plan = plan_of(discover_jobs()[name](spark, small_tables))
    for plan in (*written_plans, final_plan):
        assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)
