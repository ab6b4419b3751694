"""Compare the jobs that ingest raw pages and files with a plain Python reference implementation."""

import gzip
import re
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest

from gradatlas.columns import CELL_KEY_COLUMNS
from gradatlas.plans import discovery, download_audit, export, lookup_load, release_load
from gradatlas.plans.expansion_sql import DETAILS_CTE, EXPANSION_TABLE
from gradatlas.plans.history_sql import GRAD_COUNT, GRADUATE_COUNT_HISTORY, IS_TOTAL_ROW
from gradatlas.plans.incremental import run_location_edition_upsert
from gradatlas.plans.lookups_sql import SCHOOL_DIRECTORY
from gradatlas.plans.resumable_load import run_release_load_resume
from gradatlas.plans.retraction import run_release_retraction
from gradatlas.sinks.versioned import VersionedTable
from gradatlas.streaming import downloads
from tests.by_hand import FILE_NAME, REQUIRED_COLUMNS, RawInput
from tests.support import (
    assert_rows_equal,
    day,
    frame,
    make_listing_html,
    packed,
    run_sql,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module", params=["tables", "odd_tables"])
def raw(request):
    return RawInput(request.getfixturevalue(request.param))


@pytest.fixture(scope="module")
def loaded(raw, tmp_path_factory):
    """Write the parsed raw input as tables for the reference SQL to query."""
    return write_tables(
        tmp_path_factory.mktemp("loaded"),
        release_rows=raw.history,
        crosswalk=raw.lookup("crosswalk"),
        school_locations=raw.lookup("locations"),
    )


def _select_columns(records, columns):
    return [[record.get(name) for name in columns] for record in records]


def test_listing_links(spark, raw):
    expected = [
        (page["page_id"], 0, None, page["error"]) for page in raw.pages if page["error"]
    ]
    for page in raw.pages:
        expected += [
            (page["page_id"], n, href, None) for n, href in enumerate(page["hrefs"], 1)
        ]
    assert_rows_equal(discovery.run_listing_links(spark, raw.data_dir), expected)


def test_release_manifest(spark, raw, tmp_path):
    manifest_df = discovery.run_release_manifest(spark, raw.data_dir, str(tmp_path))
    assert_rows_equal(
        manifest_df, [(*release, url) for url, release in raw.manifest.items()]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rejected/listing_pages").select(
            "page_id", "reason"
        ),
        [(page["page_id"], page["error"]) for page in raw.pages if page["error"]],
    )


def test_release_file_validation(spark, raw):
    def get_expected_result(file):
        if file.status not in ("ok", "ragged"):
            return file.status, None, None, None
        ragged_count = sum(len(row) != len(file.header) for row in file.rows)
        return file.status, len(file.header), len(file.rows), ragged_count

    assert_rows_equal(
        release_load.run_release_file_validation(spark, raw.data_dir),
        [
            (download["file_id"], *get_expected_result(download["file"]))
            for download in raw.downloads
        ],
    )


def test_release_history_load(spark, raw, tmp_path):
    history_df = release_load.run_release_history_load(
        spark, raw.data_dir, str(tmp_path)
    )
    assert_rows_equal(history_df, _select_columns(raw.history, history_df.columns))

    source_columns = {
        name for download in raw.chosen.values() for name in download["file"].header
    }
    renamed_columns = {
        f"file_{name}" if name in ("", "site") else name for name in source_columns
    }
    assert set(spark.read.parquet(f"{tmp_path}/history").columns) == {
        "site",
        "vintage",
        *renamed_columns,
    }
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected/release_files")
    assert_rows_equal(
        rejected_df.select("file_id", "reason", "content"),
        [
            (download["file_id"], download["file"].status, download["content"])
            for download in raw.downloads
            if download["file"].status != "ok"
        ],
    )


def test_release_load_resume(spark, raw):
    expected = [
        (
            (*release, download["file_id"], "loaded", len(download["file"].rows))
            if (download := raw.chosen.get(release))
            else (*release, None, "unavailable", 0)
        )
        for release in raw.manifest.values()
    ]
    assert_rows_equal(run_release_load_resume(spark, raw.data_dir), expected)


def test_release_columns(spark, raw):
    fields = [
        (site, vintage, position, name)
        for (site, vintage), download in raw.chosen.items()
        for position, name in enumerate(download["file"].header, 1)
    ]
    file_counts = Counter(name for *_, name in fields)
    first_vintages = {
        name: min(f[1] for f in fields if f[3] == name) for name in file_counts
    }
    assert_rows_equal(
        download_audit.run_release_columns(spark, raw.data_dir),
        [(*field, first_vintages[field[3]], file_counts[field[3]]) for field in fields],
    )


def test_release_schema_drift(spark, raw):
    expected = []
    for previous, current in pairwise(sorted(raw.chosen)):
        old, new = (
            {name: n for n, name in enumerate(raw.chosen[release]["file"].header, 1)}
            for release in (previous, current)
        )
        for name in old | new:
            if previous[0] == current[0] and old.get(name) != new.get(name):
                change = (
                    "added"
                    if name not in old
                    else "moved" if name in new else "dropped"
                )
                expected.append(
                    (*current, name, previous[1], change, old.get(name), new.get(name))
                )
    assert_rows_equal(
        download_audit.run_release_schema_drift(spark, raw.data_dir), expected
    )


def test_manifest_reconciliation(spark, raw):
    expected = []
    for url in raw.manifest.keys() | {download["url"] for download in raw.downloads}:
        fetches = [download for download in raw.downloads if download["url"] == url]
        valid_contents = [
            gzip.decompress(d["content"]) for d in fetches if d["file"].status == "ok"
        ]
        conditions = {
            "unlisted": url not in raw.manifest,
            "missing": not fetches,
            "unusable": not valid_contents,
            "stale": fetches and fetches[-1]["file"].status != "ok",
        }
        status = next(
            (label for label, applies in conditions.items() if applies), "current"
        )
        expected.append(
            (url, status, len(fetches), len(valid_contents), len(set(valid_contents)))
        )
    assert_rows_equal(
        download_audit.run_manifest_reconciliation(spark, raw.data_dir), expected
    )


def test_withdrawn_releases(spark, raw):
    expected = []
    for url, release in raw.manifest.items():
        fetch_times = [
            page["fetched_at"] for page in raw.pages if url in page["releases"]
        ]
        current_page = raw.current_pages[release[0]]
        if url not in current_page["releases"] and release in raw.chosen:
            file_id = raw.chosen[release]["file_id"]
            expected.append(
                (
                    *release,
                    min(fetch_times),
                    max(fetch_times),
                    current_page["fetched_at"],
                    file_id,
                )
            )
    assert_rows_equal(
        download_audit.run_withdrawn_releases(spark, raw.data_dir), expected
    )


def test_empty_listing_marks_only_loaded_releases_as_withdrawn(spark):
    site = "https://site.example/"
    pages = [
        make_listing_html("R2020Q1/", "R2020Q2/", "R2020Q3/"),
        make_listing_html("../"),
        "Down for maintenance",
    ]
    contents = {"R2020Q1": packed("a\n1\n"), "R2020Q2": b""}
    files = [
        (n, site + v + FILE_NAME, day(0), c)
        for n, (v, c) in enumerate(contents.items())
    ]
    withdrawn_df = download_audit.find_withdrawn_releases(
        frame(
            spark,
            "listing_pages",
            [(n, site, day(n), html) for n, html in enumerate(pages)],
        ),
        frame(spark, "release_files", files),
    )
    assert_rows_equal(withdrawn_df, [(site, "R2020Q1", day(0), day(0), day(1), 0)])


def test_release_retraction(spark, raw, loaded, tmp_path):
    listed_releases = {
        raw.manifest[url]
        for page in raw.current_pages.values()
        for url in page["releases"]
    }
    history = [
        record
        for record in raw.history
        if (record["site"], record["vintage"]) in listed_releases
    ]
    lookups = {
        "crosswalk": raw.lookup("crosswalk"),
        "school_locations": raw.lookup("locations"),
    }
    remaining_dir = write_tables(
        tmp_path / "remaining", release_rows=history, **lookups
    )
    series_sql = f"""WITH {DETAILS_CTE}
        SELECT opeid, degree_level, min(date_release), try_cast(sum(grad_count) AS BIGINT)
        FROM details GROUP BY ALL"""
    old, new = (
        {r[:2]: r[2:] for r in collect_tuples(run_sql(series_sql, path))}
        for path in (loaded, remaining_dir)
    )

    def build_diff_row(key):
        dates, totals = zip(old.get(key, (None, None)), new.get(key, (None, None)))
        conditions = [
            key not in new,
            key not in old,
            len({*dates}) > 1,
            len({*totals}) > 1,
            True,
        ]
        change_types = ["removed", "added", "redated", "recounted", "kept"]
        return *key, *dates, *totals, change_types[conditions.index(True)]

    store = tmp_path / "store"
    assert_rows_equal(
        run_release_retraction(spark, raw.data_dir, str(store)),
        map(build_diff_row, old | new),
    )
    stored_df = (
        VersionedTable(spark, f"{store}/history")
        .read()
        .select("site", "vintage", *CELL_KEY_COLUMNS)
    )
    assert_rows_equal(stored_df, _select_columns(history, stored_df.columns))
    expansion_df = (
        VersionedTable(spark, f"{store}/expansion_table").read().drop("is_subtotal")
    )
    assert_rows_equal(
        expansion_df, collect_tuples(run_sql(EXPANSION_TABLE, remaining_dir))
    )
    assert_rows_equal(
        export.read_export(spark, f"{store}/expansion.csv"),
        collect_tuples(expansion_df.fillna("")),
    )


def test_lookup_file_validation_reports_missing_columns(spark, tmp_path):
    cases = [
        ("crosswalk", "Source,OPEID,ipedsmatch\n1,2,3\n4,5,6\n", "ok", "", 2, 0),
        ("crosswalk", "ipedsmatch,city\n1,2\n", "missing_column", "opeid,source", 1, 0),
        ("locations", "unitid,name,stfip,lat\n1,a,b,c\n2\n", "ragged", "lon", 2, 1),
        ("locations", "name,NAME\n", "repeated_column", None, None, None),
        ("locations", None, "no_content", None, None, None),
        ("menus", "dish\nsoup\n", "unknown_kind", None, 1, 0),
    ]
    data_dir = write_tables(
        tmp_path, lookup_files=[(n, *case[:2]) for n, case in enumerate(cases)]
    )
    expected = [(n, kind, *result) for n, (kind, _, *result) in enumerate(cases)]
    assert_rows_equal(lookup_load.run_lookup_file_validation(spark, data_dir), expected)


def test_lookup_file_validation(spark, raw):
    def get_expected_status(kind, file):
        if kind not in REQUIRED_COLUMNS:
            return "unknown_kind"
        has_missing_columns = file.status == "ok" and REQUIRED_COLUMNS[kind] - set(
            file.header
        )
        return "missing_column" if has_missing_columns else file.status

    assert_rows_equal(
        lookup_load.run_lookup_file_validation(spark, raw.data_dir).select(
            "file_id", "status"
        ),
        [
            (lookup["file_id"], get_expected_status(lookup["kind"], lookup["file"]))
            for lookup in raw.lookups
        ],
    )


def test_crosswalk_file_load(spark, raw):
    accepted = [record for record in raw.lookup("crosswalk") if record["source"] != "5"]
    assert_rows_equal(
        lookup_load.run_crosswalk_file_load(spark, raw.data_dir),
        _select_columns(accepted, ["file_id", "opeid", "ipedsmatch"]),
    )


def test_location_file_load(spark, raw, tmp_path):
    locations_df = lookup_load.run_location_file_load(
        spark, raw.data_dir, str(tmp_path)
    )
    assert_rows_equal(
        locations_df, _select_columns(raw.lookup("locations"), locations_df.columns)
    )
    stored_df = spark.read.parquet(f"{tmp_path}/locations")
    assert {"street", "city", "zip"} < set(stored_df.columns)
    assert_rows_equal(
        stored_df, _select_columns(raw.lookup("locations"), stored_df.columns)
    )


def test_location_edition_upsert(spark, raw, loaded, tmp_path):
    old, new = (
        {
            row[0]: row[1:5]
            for row in collect_tuples(run_sql(SCHOOL_DIRECTORY, data_dir))
        }
        for data_dir in (raw.data_dir, loaded)
    )

    def get_expected_action(unitid):
        if unitid in old and unitid in new:
            return "unchanged" if old[unitid] == new[unitid] else "updated"
        return "kept" if unitid in old else "inserted"

    merged = (old | new).items()
    first_run_df = run_location_edition_upsert(spark, raw.data_dir, str(tmp_path))
    assert_rows_equal(
        first_run_df,
        [
            (unitid, *location, get_expected_action(unitid))
            for unitid, location in merged
        ],
    )
    rerun_df = run_location_edition_upsert(spark, raw.data_dir, str(tmp_path))
    assert_rows_equal(
        rerun_df,
        [(u, *location, "unchanged" if u in new else "kept") for u, location in merged],
    )


def test_expansion_export(spark, raw, loaded):
    expected = [
        (opeid, count, *(text or "" for text in text_fields))
        for opeid, count, *text_fields in collect_tuples(
            run_sql(EXPANSION_TABLE, loaded)
        )
    ]
    assert expected
    assert_rows_equal(export.run_expansion_export(spark, raw.data_dir), expected)


def test_expansion_staged_build(spark, raw, loaded):
    def compute_metrics(records, school_column, include_total=False):
        counts = [
            r["grad_count"]
            for r in records
            if include_total and r["grad_count"] is not None
        ]
        schools = {record.get(school_column) for record in records} - {None}
        total = sum(counts) if counts and -(2**63) <= sum(counts) < 2**63 else None
        return len(records), len(schools), total

    def query_records(sql):
        return run_sql(sql, loaded).to_pylist()

    accepted = [record for record in raw.lookup("crosswalk") if record["source"] != "5"]
    expected = {
        "history": compute_metrics(raw.history, "institution"),
        "count_long": compute_metrics(
            query_records(GRADUATE_COUNT_HISTORY), "institution", True
        ),
        "first_count": compute_metrics(
            query_records(f"WITH {DETAILS_CTE} FROM details"), "opeid", True
        ),
        "geocode": compute_metrics(raw.lookup("locations"), "unitid"),
        "xwalk_raw": compute_metrics(accepted, "opeid"),
        "xwalk": compute_metrics(accepted, "opeid"),
        "viz_data": compute_metrics(query_records(EXPANSION_TABLE), "opeid", True),
    }
    report_df = export.run_expansion_staged_build(spark, raw.data_dir)
    assert_rows_equal(
        report_df, [(stage, *metrics) for stage, metrics in expected.items()]
    )


def test_stream_release_discovery(spark, raw):
    expected = []
    for url, release in raw.manifest.items():
        fetch_times = [
            page["fetched_at"] for page in raw.pages if url in page["releases"]
        ]
        expected.append(
            (*release, min(fetch_times), max(fetch_times), len(fetch_times))
        )
    assert_rows_equal(
        downloads.run_stream_release_discovery(spark, raw.data_dir), expected
    )


def test_stream_download_lag(spark, raw):
    expected = [
        (download["file_id"], page["page_id"], vintage, lag // timedelta(seconds=1))
        for download in raw.downloads
        for page in raw.pages
        if (vintage := page["releases"].get(download["url"]))
        and (lag := download["fetched_at"] - page["fetched_at"]) >= timedelta(0)
        and lag <= timedelta(days=7)
    ]
    assert expected
    assert_rows_equal(downloads.run_stream_download_lag(spark, raw.data_dir), expected)


def test_stream_release_ingest(spark, raw, tmp_path):
    accepted = {
        url_match.groups(): download
        for url, download in raw.newest_good.items()
        if (
            url_match := re.fullmatch(
                f"(.*/)(R[0-9]{{4}}Q[1-4]){re.escape(FILE_NAME)}", url
            )
        )
    }
    # Store the file ID in the note column so the SQL can group by file.
    rows = [
        {**r, "note": str(d["file_id"])}
        for d in accepted.values()
        for r in d["file"].records
    ]
    sql = f"""SELECT note::BIGINT, count(*), try_cast(sum({GRAD_COUNT}) AS BIGINT)
              FROM release_rows WHERE {IS_TOTAL_ROW} GROUP BY note"""
    aggregates = run_sql(sql, write_tables(tmp_path, release_rows=rows))
    totals_by_file = {row[0]: row[1:] for row in collect_tuples(aggregates)}
    expected = [
        (
            *release,
            d["file_id"],
            len(d["file"].rows),
            *totals_by_file.get(d["file_id"], (0, None)),
        )
        for release, d in accepted.items()
    ]
    assert_rows_equal(
        downloads.run_stream_release_ingest(spark, raw.data_dir), expected
    )
