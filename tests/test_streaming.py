"""Test that streams restarted after a crash produce the same tables as uninterrupted runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gradatlas.cli import STREAMS, main
from gradatlas.plans.expansion_sql import EXPANSION_TABLE
from gradatlas.runtime.session import settings
from gradatlas.sinks.versioned import VersionedTable
from gradatlas.sources.tables import table_path
from gradatlas.streaming import runner
from gradatlas.streaming.loads import run_stream_load_monitor, start_row_dedup
from gradatlas.streaming.loads_sql import DAILY_LOADS, DISTINCT_ROWS
from tests.by_hand import FILE_NAME
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    day,
    make_listing_html,
    packed,
    read_records,
    stop_at_commit,
    make_total_row,
    collect_tuples,
    write_tables,
)


class StreamingJobHarness:
    """Test harness that writes input files for a streaming job and restarts it for each run."""

    def __init__(self, spark, base_dir: Path, job: str):
        self.spark = spark
        self.folder = base_dir
        self.job = job

    def deliver(self, table_name: str, rows) -> None:
        table_dir = Path(table_path(self.folder / "tables", table_name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )

    def run(self, store: str = "store", *extra_args: str) -> None:
        options = [f"--tables={self.folder}/tables", f"--store={self.folder}/{store}"]
        with settings(self.spark, {"spark.sql.shuffle.partitions": "2"}):
            assert main(["stream", self.job, *options, *extra_args]) == 0

    def read(self, table_name: str, store: str = "store"):
        return VersionedTable(self.spark, f"{self.folder}/{store}/{table_name}").read()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("release_discovery", "known_releases"),
        ("release_ingest", "history"),
        ("download_lag", "download_lags"),
        ("load_monitor", "daily_loads"),
        ("row_dedup", "distinct_rows"),
        ("first_appearance", "series_states"),
        ("expansion_table", "expansion_table"),
    ],
)
def test_output_is_exactly_once_with_crashes_before_and_after_commit(
    spark, odd_tables, tmp_path, job, table
):
    harness = StreamingJobHarness(spark, tmp_path, job)
    _, streaming_tables, static_tables = STREAMS[job]
    for name in static_tables:
        harness.deliver(name, read_records(odd_tables, name))

    def deliver_batch(batch_index):
        for name in streaming_tables:
            harness.deliver(name, read_records(odd_tables, name)[::-1][batch_index::3])

    deliver_batch(0)
    harness.run()
    deliver_batch(1)
    for after_commit in (False, True):
        expect_crash = pytest.raises(StreamingQueryException, match="stopped by")
        with stop_at_commit(table, after_commit), expect_crash:
            harness.run()
    deliver_batch(2)
    harness.run()

    harness.run("undisturbed")
    expected = harness.read(table, "undisturbed").toArrow()
    assert expected.num_rows
    assert_rows_equal(
        harness.read(table).toArrow().select(expected.column_names),
        collect_tuples(expected),
    )


def test_expansion_table_matches_sql_after_every_batch(spark, tmp_path):
    lookups = {
        "crosswalk": [("1", "101", "1")],
        "school_locations": [("101", "Alder College")],
    }
    batches = [
        [
            make_total_row("R2021Q1", "1", "05", 4),
            make_total_row("R2021Q1", "1", "07", 0),
        ],
        [
            make_total_row("R2021Q1", "1", "05", 4),
            make_total_row("R2022Q1", "1", "07", 9),
        ],
        [
            make_total_row("R2020Q1", "1", "05", 0),
            make_total_row("R2019Q1", "1", "07", None),
        ],
    ]
    harness = StreamingJobHarness(spark, tmp_path, "expansion_table")
    received_rows = []
    for name, rows in lookups.items():
        harness.deliver(name, rows)
    for batch in batches:
        harness.deliver("release_rows", batch)
        harness.run()
        received_rows += batch
        snapshot_dir = write_tables(
            tmp_path / "so-far", release_rows=received_rows, **lookups
        )
        assert_matches_sql(
            harness.read("expansion_table"), EXPANSION_TABLE, snapshot_dir
        )


def test_only_changed_series_are_published(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "first_appearance")
    initial_rows = [
        make_total_row(v, school, "05", 3)
        for v in ("R2021Q1", "R2023Q1")
        for school in "12"
    ]
    late_rows = [
        make_total_row("R2020Q1", "1", "05", 0, loaded=9),
        make_total_row("R2022Q1", "2", "05", 1, loaded=9),
    ]
    for batch in (initial_rows, late_rows):
        harness.deliver("release_rows", batch)
        harness.run()
    changes_df = spark.read.parquet(f"{tmp_path}/store/changes/batch=1")
    assert_rows_equal(
        changes_df, [("1", "05", "R2020Q1", "R2023Q1", 1, "R2021Q1", 3, True)]
    )


def test_release_is_overwritten_only_by_newer_valid_file(spark, tmp_path):
    site = "https://site.example/"
    url = f"{site}R2020Q1{FILE_NAME}"
    harness = StreamingJobHarness(spark, tmp_path, "release_ingest")
    for batch in (
        [(1, url, day(1), packed("institution\na\nb\n"))],
        [(2, url, day(3), packed("Note,institution\nfixed,a\n"))],
        [
            (3, url, day(2), packed("institution\nold\n")),
            (4, url, day(4), b""),
            (5, site, day(5), b""),
        ],
    ):
        harness.deliver("release_files", batch)
        harness.run()
    assert_rows_equal(harness.read("history"), [(site, "R2020Q1", "a", "fixed")])
    rejected_df = spark.read.parquet(f"{tmp_path}/store/rejected/release_files")
    assert_rows_equal(
        rejected_df.select("file_id", "reason"), [(4, "no_content"), (5, "bad_url")]
    )


def test_replay_runs_multiple_batches_in_non_utc_time_zone(spark, odd_tables, tmp_path):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        original_conf = spark.conf.getAll
        loads_df = run_stream_load_monitor(spark, odd_tables, str(tmp_path))
        assert spark.conf.getAll == original_conf
    assert_matches_sql(loads_df, DAILY_LOADS, odd_tables)
    assert VersionedTable(spark, f"{tmp_path}/daily_loads").head.version >= 3


def test_state_partitions_and_salt_are_configured_independently_of_core_count(
    spark, tmp_path
):
    site = "https://site.example/"
    harness = StreamingJobHarness(spark, tmp_path, "download_lag")
    harness.deliver(
        "listing_pages",
        [(n, site, day(0), make_listing_html("R2020Q1/")) for n in range(9)],
    )
    harness.deliver("release_files", [(1, f"{site}R2020Q1{FILE_NAME}", day(1), None)])
    num_partitions = spark.sparkContext.defaultParallelism + 1
    harness.run("store", f"--state-partitions={num_partitions}", "--visit-groups=3")
    assert len(list(tmp_path.glob("store/checkpoint/state/0/[0-9]*"))) == num_partitions
    assert_rows_equal(
        harness.read("download_lags"), [(1, n, "R2020Q1", 86_400) for n in range(9)]
    )
    with pytest.raises(ValueError, match="3 visit groups"):
        harness.run()


def test_removes_duplicates_without_buffering_batch_in_memory(spark, tmp_path, capsys):
    rows = [
        make_total_row("R2021Q1", "1", "05", count, loaded=n)
        for n in range(50)
        for count in "7 "
    ]
    rows += [
        make_total_row("R2021Q1", None, "05", count) for count in (None, "", None, "")
    ]
    harness = StreamingJobHarness(spark, tmp_path, "row_dedup")
    for _ in range(2):
        harness.deliver("release_rows", rows)
    source_dir = table_path(tmp_path / "tables", "release_rows")
    stream_df = runner.read_stream(spark, source_dir, "release_rows")
    query = start_row_dedup(
        stream_df, f"{tmp_path}/store", runner.StreamOptions(None, 2)
    )
    query.awaitTermination()
    data_dir = write_tables(tmp_path / "received", release_rows=rows)
    assert_matches_sql(harness.read("distinct_rows"), DISTINCT_ROWS, data_dir)

    query.explain()
    plan = capsys.readouterr().out
    assert "StreamingDeduplicate" in plan and "HashAggregate" not in plan
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] <= 4


def test_replay_state_partitions_scale_with_table_size(spark, odd_tables, monkeypatch):
    def get_state_partitions(size_mb):
        monkeypatch.setattr(runner, "estimated_bytes", lambda _: size_mb << 20)
        return runner.StreamOptions.for_replay(
            spark, odd_tables, "release_rows"
        ).state_partitions

    assert get_state_partitions(2048) == 8 * get_state_partitions(256)
