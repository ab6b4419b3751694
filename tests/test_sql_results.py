"""Compare every job that has a reference SQL query with that query's result in DuckDB."""

import importlib
import importlib.util
from random import Random

import pytest

from gradatlas.jobs import discover_jobs
from gradatlas.plans import expansion_sql
from gradatlas.streaming import loads_sql
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_total_row,
    write_tables,
)

JOBS = discover_jobs()


def _get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job_name.upper(), None)
    return None


REFERENCE_QUERIES = {
    name: sql for name in JOBS if (sql := _get_reference_sql(name))
} | {
    "stream_expansion_table": expansion_sql.EXPANSION_TABLE,
    "stream_first_appearance": loads_sql.FIRST_APPEARANCES,
    "stream_load_monitor": loads_sql.DAILY_LOADS,
    "stream_row_dedup": loads_sql.DISTINCT_ROWS,
}


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_sql_on_sample_tables(spark, tables, name):
    assert_matches_sql(JOBS[name](spark, tables), REFERENCE_QUERIES[name], tables)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_sql_on_edge_cases_without_broadcast(
    spark, odd_tables, as_if_large, name
):
    assert_matches_sql(
        JOBS[name](spark, odd_tables), REFERENCE_QUERIES[name], odd_tables
    )


def test_release_diff_when_release_count_exceeds_bitmask_width(spark, tmp_path):
    rng = Random(6)
    vintages = [
        f"R{year}Q{quarter}" for year in range(1990, 2025) for quarter in range(1, 5)
    ]
    rows = [
        make_total_row(vintage, rng.choice("abc"), "05", rng.randrange(2))
        for vintage in vintages * 5
    ]
    data_dir = write_tables(tmp_path, release_rows=rows)
    assert_matches_sql(
        JOBS["release_diff"](spark, data_dir),
        REFERENCE_QUERIES["release_diff"],
        data_dir,
    )


def test_drift_includes_every_series_with_a_first_count(spark, tmp_path):
    series = {"once": [4], "grown": [0, 5, 9], "withheld": [4, 6, 0], "never": [0, 0]}
    rows = [
        make_total_row(f"R202{year}Q1", institution, "05", count)
        for institution, counts in series.items()
        for year, count in enumerate(counts)
    ]
    drift_df = JOBS["first_count_drift"](
        spark, write_tables(tmp_path, release_rows=rows)
    )
    expected = [("once", 4, 4, 0), ("grown", 5, 9, 4), ("withheld", 4, 0, None)]
    assert_rows_equal(
        drift_df.select("institution", "first_count", "latest_count", "drift"), expected
    )
