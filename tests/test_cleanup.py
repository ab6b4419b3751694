"""Tests for the two cleanup jobs, using synthetic schools with one data quality issue each."""

import pytest

from gradatlas.plans.history import first_release_counts
from gradatlas.plans.legacy import run_legacy_release_harmonize
from gradatlas.plans.location_cleanup import (
    clean_location_records,
    resolve_school_ids,
    run_location_record_cleanup,
)
from gradatlas.plans.lookups import run_school_directory
from tests.by_hand import FILE_NAME
from tests.support import (
    assert_rows_equal,
    day,
    frame,
    make_listing_html,
    packed,
    write_tables,
)

LEGACY_FILE = """DEGLEVL,institution,cipcode,grad_cohort
05,00000100,00,0000
05,00000100,52,0000
07,00000200,00,0000
05,48,00,0000
"""

LATER_FILE = """\
inst_level,institution,degree_level,cipcode,grad_cohort,y1_ipeds_count,y5_ipeds_count,\
y10_ipeds_count
I,00000100,05,00,0000,1,2,3
I,00000300,05,00,0000,4,0,0
"""


def test_legacy_institutions_get_initial_release_date(spark, tmp_path):
    base_url = "https://site.example/"
    files = {"R2018Q1": LEGACY_FILE, "R2019Q3": LATER_FILE}
    tables = write_tables(
        tmp_path / "tables",
        listing_pages=[
            (
                1,
                base_url,
                day(0),
                make_listing_html(*(f"{vintage}/" for vintage in files)),
            )
        ],
        release_files=[
            (file_id, base_url + vintage + FILE_NAME, day(0), packed(text))
            for file_id, (vintage, text) in enumerate(files.items())
        ],
    )
    expected = [
        ("00000100", "05", "R2018Q1", "2018-01", True, "2019-07", 18, 6, "R2019Q3"),
        ("00000200", "07", "R2018Q1", "2018-01", True, None, None, None, None),
        ("00000300", "05", "R2019Q3", "2019-07", False, "2019-07", 0, 4, "R2019Q3"),
    ]
    assert_rows_equal(
        run_legacy_release_harmonize(spark, tables, str(tmp_path)), expected
    )

    counts_df = first_release_counts(
        spark.read.parquet(f"{tmp_path}/harmonized_history")
    )
    expected_counts = [("00000100", "2018-01", 6), ("00000300", "2019-07", 4)]
    assert_rows_equal(
        counts_df.select("institution", "date_release", "grad_count"), expected_counts
    )


def listed(unitid, name, lat="40.0", lon="-80.0", street=None):
    return (
        unitid,
        name,
        street or f"{unitid} Main Street",
        "Oakby",
        "01000",
        "01",
        lat,
        lon,
    )


LOCATIONS = [
    listed("10", "Alder College", street="1 Elm Road"),
    listed("11", "Alder-College", street="1 ELM ROAD"),
    listed("11", "Alder Annex", street="2 Elm Road"),
    listed("12", "Alder Annex", street="2 Elm Road"),
    listed("13", "Another Tenant", street="1 Elm Road"),
    listed("14", "Alder College"),
    listed("20", "BIRCH ACADEMY", lat="40.5"),
    listed("20", " Birch  Academy "),
    listed("30", None, lat="N/A"),
    listed("40", "Comma", lat=" 40,5", lon="-80,25"),
    listed("41", "Swapped out of range", lat="-110.0", lon="45.0"),
    listed("42", "Swapped in range", lat="-80.0", lon="40.0"),
    listed("43", "Southern", lat="-14.0", lon="-70.0"),
    listed("44", "Lost", lat="999", lon="999"),
    listed(None, "No id"),
]

EDITIONS = [
    ("10", 2024, "Alder College", "01", "40.0", "-80.0"),
    ("20", 2024, "Birch Academy", "01", "40.001", "-80.0"),
    ("30", 2023, "Cedar School", "01", "1.0", "1.0"),
    ("30", 2024, "Cedar College", "01", "41.0", "-81.0"),
    ("30", 2025, "", "01", "", ""),
    ("42", 2024, "Earlier name", "01", "40.01", "-80.0"),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    result = clean_location_records(
        frame(spark, "school_locations", LOCATIONS * 2),
        frame(spark, "location_editions", EDITIONS),
    ).collect()
    assert len(result) == len({row[0] for row in LOCATIONS} - {None})
    return {row.unitid: row for row in result}


def test_merges_ids_when_both_name_and_address_match(cleaned):
    school_ids = [cleaned[str(unitid)].school_id for unitid in range(10, 15)]
    assert school_ids == ["10", "10", "10", "13", "14"]


def test_links_schools_through_historical_ids_and_normalized_addresses(spark):
    schema = "unitid string, name string, street string, zip string"
    current = [
        ("50", "Fir College", "1 Oak Avenue", "00501"),
        ("51", "Fir College", "9 Ash Street", "00501"),
        ("52", "Fir College", "5 Yew Road", "00501"),
        ("53", "Fir College", "-", "00501"),
        ("60", "東 College", "2 Elm Road", "10000"),
        ("61", "西 College", "2 Elm Road", "10000"),
    ]
    historical = [
        ("01", "FIR COLLEGE", " 1, Oak Ave. ", "501"),
        ("01", "Fir College", "4 Bay Drive", "00501"),
        ("02", "Fir College", "4 BAY DR", "00501-1234"),
        ("02", "Fir College", "9 Ash St", "005011234"),
        ("02", "Fir College", "-", "00501"),
        ("02", "Fir College", "5 Yew Road", None),
        (None, "Fir College", "5 Yew Road", "00501"),
        (None, "Fir College", "1 Oak Avenue", "00501"),
    ]
    resolved_df = resolve_school_ids(
        frame(spark, schema, current), frame(spark, schema, historical)
    )
    unmerged = [(unitid, unitid) for unitid in ("52", "53", "60", "61")]
    assert_rows_equal(resolved_df, [("50", "50"), ("51", "50"), *unmerged])


def test_editions_resolve_conflicting_and_missing_names_only(cleaned):
    names = {unitid: (row.name, row.name_source) for unitid, row in cleaned.items()}
    assert names["12"] == ("Alder College", "settled")
    assert names["20"] == ("Birch Academy", "settled")
    assert names["30"] == ("Cedar College", "edition")
    assert names["42"] == ("Swapped in range", "as_written")


def test_coordinates_are_repaired(cleaned):
    points = {
        u: (row.latitude, row.longitude, row.point_source) for u, row in cleaned.items()
    }
    assert points["20"] == (40.0, -80.0, "as_written")
    assert points["30"] == (41.0, -81.0, "edition")
    assert points["40"] == (40.5, -80.25, "reformatted")
    assert points["41"] == (45.0, -110.0, "swapped")
    assert points["42"] == (40.0, -80.0, "swapped")
    assert points["43"] == (-14.0, -70.0, "as_written")
    assert points["44"] == (None, None, None)


def test_cleanup_recovers_coordinates_for_most_unlocated_schools(spark, tables):
    unlocated_df = (
        run_school_directory(spark, tables)
        .filter("point_status <> 'ok'")
        .select("unitid")
    )
    repaired = (
        run_location_record_cleanup(spark, tables)
        .join(unlocated_df, "unitid")
        .collect()
    )
    assert (
        sum(row.latitude is not None for row in repaired)
        >= 0.8 * unlocated_df.count()
        > 0
    )
