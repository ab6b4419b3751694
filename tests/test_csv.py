import csv
import gzip
import json
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from gradatlas.plans.geography import run_partner_points
from gradatlas.sinks.exports import write_csv
from gradatlas.sources.csv_payloads import RECORDS_PER_BATCH, check_file, read_records
from tests.by_hand import parse_file
from tests.support import assert_rows_equal, frame, packed

PIECES = [
    "a",
    "A",
    "é",
    ",",
    ",",
    '"',
    '"',
    "\n",
    "\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "\x00",
    "NULL",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*PIECES, "\N{BYTE ORDER MARK}"]), max_size=25).map(
        "".join
    )
)
def test_check_file_matches_reference_parser(text):
    actual = check_file(packed(text), gzipped=True)
    expected = parse_file(packed(text))
    assert actual["status"] == expected.status
    assert actual.get("header", []) == expected.header
    assert actual.get("row_count", 0) == len(expected.rows)


# The corruption in these files is synthetic.
@pytest.mark.parametrize(
    ("content", "status"),
    [
        (None, "no_content"),
        (b"", "no_content"),
        (b"a,b\n", "bad_gzip"),
        (packed("a,b\n1,2\n")[:-1], "bad_gzip"),
        (packed("a,b\n1,2\n")[:-8] + bytes(8), "bad_gzip"),
        (gzip.compress(b"\xff" * 99_999, mtime=0)[:-1], "bad_gzip"),
        (gzip.compress(b"a,A\n" + b"1,2\n" * 9_999 + b"\xe9", mtime=0), "bad_encoding"),
        (packed(""), "no_header"),
        (packed("é,É"), "ok"),
        (packed("a,b\n1,") + packed("2\n"), "ok"),
        (packed("a\n" + "x" * 500_000), "ok"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_status_reports_first_failed_check(content, status):
    assert check_file(content, gzipped=True)["status"] == status


def test_read_records_matches_reference_parser_on_random_files(spark):
    random = Random(4)
    headers = ["a,b\n", "B,c,A\r\n", '\N{BYTE ORDER MARK}\n"b"\n', "c\n"]
    texts = (
        random.choice(headers) + "".join(random.choices(PIECES, k=9))
        for _ in range(8000)
    )
    valid_texts = [text for text in texts if parse_file(text).status == "ok"]
    files_df = frame(
        spark, "id int, content binary", enumerate(map(packed, valid_texts))
    )
    expected = [
        (file_id, record.get("a"), record.get("b"))
        for file_id, text in enumerate(valid_texts)
        for record in parse_file(text).records
    ]
    assert len(expected) > 2000
    assert_rows_equal(read_records(files_df, {"a": "a", "b": "b"}), expected)


def test_reads_large_file_and_long_field_without_truncation(spark):
    values = [str(n) for n in range(2 * RECORDS_PER_BATCH + 1)] + [
        "x" * 3_000_000,
        "end",
    ]
    files_df = frame(spark, "content binary", [(packed("\n".join(["n", *values])),)])
    assert_rows_equal(
        read_records(files_df, {"n": "n"}), [(value,) for value in values]
    )


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "out.csv" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(unrelated_file.parent))
    assert unrelated_file.read_text() == "keep"


def test_failed_single_file_export_preserves_existing_file(spark, tmp_path):
    output = tmp_path / "out.csv"
    output.write_text("earlier")
    with pytest.raises(Exception, match="halfway"):
        failing_df = spark.range(1).selectExpr(
            "cast(raise_error('halfway') AS string) AS a"
        )
        write_csv(failing_df, str(output), single_file=True)
    assert output.read_text() == "earlier" and list(tmp_path.iterdir()) == [output]


def test_geojson_has_one_feature_per_partner_with_longitude_first(
    spark, odd_tables, tmp_path
):
    partners = (
        run_partner_points(spark, odd_tables, str(tmp_path)).orderBy("opeid").collect()
    )
    parts = Path(tmp_path, "partner_points.geojsonl").glob("part-*")
    features = [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]
    assert len(features) == len(partners) > 0
    for feature, partner in zip(
        sorted(features, key=lambda f: f["properties"]["opeid"]), partners
    ):
        properties = partner.asDict()
        position = [properties.pop("longitude"), properties.pop("latitude")]
        geometry = {"type": "Point", "coordinates": position}
        assert feature == {
            "type": "Feature",
            "geometry": geometry,
            "properties": properties,
        }
