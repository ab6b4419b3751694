"""Helpers for building small inputs and comparing results."""

import gzip
import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from gradatlas.sinks.versioned import Commit
from gradatlas.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at_commit(table: str, after: bool = False):
    """Raise ``SimulatedCrash`` just before or after the next change to a table is committed."""
    original_publish = Commit.publish

    def publish_or_crash(commit, spark, path):
        should_crash = commit.version > 0 and path.endswith(f"/{table}")
        if after or not should_crash:
            original_publish(commit, spark, path)
        if should_crash:
            raise SimulatedCrash("stopped by the test")

    with mock.patch.object(Commit, "publish", publish_or_crash):
        yield


def day(offset_days: float) -> datetime:
    return datetime(2021, 1, 1, tzinfo=UTC) + timedelta(days=offset_days)


def packed(text: str) -> bytes:
    return gzip.compress(text.encode(), mtime=0)


def make_listing_html(*hrefs: str) -> str:
    rows = "".join(f'<tr><td><a href="{href}">{href}</a></td></tr>' for href in hrefs)
    return f"<html><body><table>{rows}</table></body></html>"


def make_total_row(vintage, institution, degree_level, count, loaded=0) -> dict:
    """Build a release row for all programs and cohorts whose counts sum to ``count``."""
    return {
        "vintage": vintage,
        "inst_level": "I",
        "institution": institution,
        "degree_level": degree_level,
        "cipcode": "00",
        "grad_cohort": "0000",
        "y1_ipeds_count": None if count is None else str(count),
        "y5_ipeds_count": "",
        "y10_ipeds_count": "",
        "loaded_at": day(loaded),
    }


def make_arrow_table(table_or_ddl: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts, given an input table name or a DDL schema."""
    fields = (
        column.split() for column in SCHEMAS.get(table_or_ddl, table_or_ddl).split(",")
    )
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark, table_or_ddl: str, rows):
    return spark.createDataFrame(make_arrow_table(table_or_ddl, rows))


def write_tables(data_dir, **tables) -> str:
    """Write a full set of input tables; unspecified tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def get_physical_plan(df) -> str:
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_tuples(result) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as hashable tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return [tuple(map(_to_hashable, row)) for row in rows]


def assert_rows_equal(result, expected) -> None:
    """Assert that the result has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(collect_tuples(result))
    expected_counts = Counter(map(tuple, expected))
    extra = sorted(
        (actual_counts - expected_counts).elements(), key=_non_float_sort_key
    )
    missing = sorted(
        (expected_counts - actual_counts).elements(), key=_non_float_sort_key
    )
    matches = len(extra) == len(missing) and all(
        map(_rows_approx_equal, extra, missing)
    )
    assert (
        matches
    ), f"{len(extra)} unexpected: {extra[:5]}\n{len(missing)} missing: {missing[:5]}"


def assert_matches_sql(result, sql: str, data_dir: str) -> None:
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(actual, collect_tuples(expected))


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(value.values())
    return tuple(value) if isinstance(value, list) else value


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
