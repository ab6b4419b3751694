"""Test that jobs return empty results instead of failing when a first run has no input data."""

import pytest

from gradatlas.jobs import discover_jobs
from gradatlas.plans.export import STAGE_ID_COLUMNS
from tests.support import assert_rows_equal, write_tables


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", discover_jobs())
def test_job_handles_empty_tables(spark, empty_tables, name):
    empty_stages = [(stage, 0, 0, None) for stage in STAGE_ID_COLUMNS]
    expected = empty_stages if name == "expansion_staged_build" else []
    assert_rows_equal(discover_jobs()[name](spark, empty_tables), expected)
