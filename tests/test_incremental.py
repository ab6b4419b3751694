"""Test that incremental merges and resumed loads match a single uninterrupted run."""

import pytest
from gradatlas.plans.incremental import (
    StoredExpansion,
    split_by_load_time,
    upsert_latest_cells,
)
from gradatlas.plans.incremental_sql import LATEST_CELL_UPSERT
from gradatlas.plans.resumable_load import run_release_load_resume
from gradatlas.sources.tables import read_table
from tests.by_hand import FILE_NAME
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    day,
    frame,
    make_listing_html,
    packed,
    stop_at_commit,
    make_total_row,
    collect_tuples,
    write_tables,
)

PLACE_SCHEMA = (
    "opeid string, unitid string, name string, st string, lat string, lon string"
)
PLACE = ("Alder College", "01", "40.0", "-100.0")


@pytest.mark.parametrize("stopped_table", ["expansion_table", "deciding_rows"])
def test_release_merge_recovers_from_crash_and_is_idempotent(
    spark, tmp_path, stopped_table
):
    locations = frame(spark, PLACE_SCHEMA, [("1", "101", *PLACE)])

    def merge(vintage, **counts):
        rows = [
            make_total_row(vintage, "1", level, count)
            for level, count in counts.items()
        ]
        expansion = StoredExpansion(spark, str(tmp_path), locations)
        return expansion.merge_releases(frame(spark, "release_rows", rows), [vintage])

    merge("R2020Q1", a=5, b=0)
    with stop_at_commit(stopped_table), pytest.raises(SimulatedCrash):
        merge("R2020Q3", a=6, b=2)
    counts = (
        {"a": 5, "00": 5}
        if stopped_table == "expansion_table"
        else {"a": 5, "b": 2, "00": 7}
    )
    expected_after_crash = [
        ("1", count, "2020-01", level, *PLACE) for level, count in counts.items()
    ]
    assert_rows_equal(
        StoredExpansion(spark, str(tmp_path), locations).table.read(),
        expected_after_crash,
    )

    expected_changes = [
        ("1", 2, "2020-01", "b", *PLACE, 0, 1),
        ("1", 5, "2020-01", "00", *PLACE, 1, 0),
        ("1", 7, "2020-01", "00", *PLACE, 0, 1),
    ]
    assert_rows_equal(merge("R2020Q3", a=6, b=2), expected_changes)
    assert_rows_equal(merge("R2020Q3", a=6, b=2), [])


def test_release_merge_does_not_rewrite_rows_with_unchanged_first_counts(
    spark, tmp_path, as_if_large
):
    locations = frame(
        spark, PLACE_SCHEMA, [(school, "101", *PLACE) for school in "123"]
    )
    expansion = StoredExpansion(spark, str(tmp_path), locations)
    for vintage, schools in (("R2020Q1", "12"), ("R2020Q3", "123")):
        previous_commits = expansion.table.head, expansion.deciding.head
        release_df = frame(
            spark,
            "release_rows",
            [make_total_row(vintage, s, "05", 4) for s in schools],
        )
        expansion.merge_releases(release_df, [vintage])
    for table, commit, added_count in zip(
        (expansion.table, expansion.deciding), previous_commits, (2, 1)
    ):
        assert [df.count() for df in table.rewritten_since(commit)] == [0, added_count]


def test_upsert_handles_late_arriving_and_replayed_batches(spark, odd_tables, tmp_path):
    first, second, third = split_by_load_time(
        read_table(spark, odd_tables, "release_rows"), 3
    )
    for batch in (third, first, second, first):
        table = upsert_latest_cells(batch, str(tmp_path))
    assert_matches_sql(table.read(), LATEST_CELL_UPSERT, odd_tables)


def test_resumed_load_does_not_decompress_completed_releases(spark, tmp_path):
    site = "https://site.example/"
    vintages = ["R2020Q1", "R2020Q3"]

    def run_load(*contents):
        pages = [
            (
                1,
                site,
                day(0),
                make_listing_html(*(f"{vintage}/" for vintage in vintages)),
            )
        ]
        files = [
            (n, site + vintages[n] + FILE_NAME, day(n), c)
            for n, c in enumerate(contents)
        ]
        tables = write_tables(
            tmp_path / "tables", listing_pages=pages, release_files=files
        )
        store_dir = str(tmp_path / "store")
        return run_release_load_resume(
            spark, tables, store_dir, strict=True, uninterrupted=True
        )

    run_load(packed("a\n1\n2\n"))
    # Intentionally corrupt the first file so that re-reading it would fail in strict mode.
    report = run_load(b"no longer gzip", packed("a\n3\n"))
    assert_rows_equal(
        report, [(site, "R2020Q1", 0, "loaded", 2), (site, "R2020Q3", 1, "loaded", 1)]
    )
