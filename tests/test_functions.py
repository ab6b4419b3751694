import re
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import arrays_overlap, col, lit, size

from gradatlas.functions.conditions import is_not_true
from gradatlas.functions.counts import (
    LONG_MAX,
    LONG_MIN,
    overflow_safe_sum,
    leading_integer,
    plain_count,
    row_total,
)
from gradatlas.functions.geo import (
    great_circle_km,
    mercator_tile,
    point_status,
    unit_vector,
)
from gradatlas.functions.labels import (
    extract_release_labels,
    quarter_start,
    release_period,
    build_release_url,
    parse_release_url,
)
from gradatlas.functions.text import fold, named, typo_variants
from gradatlas.runtime.session import settings
from tests.support import assert_rows_equal, frame


def assert_function_results(spark, function, cases: dict):
    df = frame(spark, "text string", [(text,) for text in cases])
    assert_rows_equal(df.withColumn("result", function("text")), cases.items())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_leading_integer_parses_integer_prefix(spark, ansi):
    cases = {
        **{
            None: None,
            "": 0,
            "abc": 0,
            "-": 0,
            "<10": 0,
            "１２": 0,
            "\xa07": 0,
            "\x017": 0,
        },
        **{
            "007": 7,
            " 7": 7,
            "\t\n\v\f\r7": 7,
            "7 ": 7,
            "+007": 7,
            "-5": -5,
            "- 5": 0,
            "+-5": 0,
        },
        **{"3.9": 3, "12abc": 12, "1e3": 1, "1,234": 1, "0" * 50 + "9": 9},
        **{str(LONG_MAX): LONG_MAX, str(LONG_MAX + 1): LONG_MAX, "9" * 60: LONG_MAX},
        **{str(LONG_MIN): LONG_MIN, str(LONG_MIN - 1): LONG_MIN},
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_function_results(spark, leading_integer, cases)


def test_leading_integer_cast_fast_path_matches_regex_reference(spark):
    rng = Random(1)
    texts = {"".join(rng.choices("0019+- .\t\x00\x7feLd٣", k=4)) for _ in range(4000)}
    matches = {text: re.match(r"\s*([+-]?[0-9]+)", text, re.ASCII) for text in texts}
    assert_function_results(
        spark,
        leading_integer,
        {text: int(m[1]) if m else 0 for text, m in matches.items()},
    )


def test_plain_count_accepts_only_up_to_nine_ascii_digits(spark):
    invalid_cases = dict.fromkeys(
        ["", " 7", "7\n", "-1", "3.0", "１", "1234567890", None]
    )
    assert_function_results(
        spark, plain_count, {"007": 7, "999999999": 999_999_999, **invalid_cases}
    )


def test_row_total_is_exact_or_null(spark):
    overflow = "9" * 20
    cases = [
        ("1", "", "2x", 3),
        ("1", None, "2", None),
        (overflow, "1", "0", None),
        (overflow, "5", "-7", LONG_MAX - 2),
        (overflow, overflow, f"-{overflow}", LONG_MAX - 1),
    ]
    df = frame(spark, "a string, b string, c string", cases)
    assert_rows_equal(df.withColumn("total", row_total(["a", "b", "c"])), cases)


def test_overflow_safe_sum_handles_intermediate_overflow(spark):
    rows = [("fits", LONG_MAX), ("fits", LONG_MAX), ("fits", LONG_MIN), ("none", None)]
    counts = frame(spark, "key string, n bigint", rows + [("beyond", LONG_MAX)] * 2)
    sums = counts.coalesce(1).groupBy("key").agg(overflow_safe_sum("n"))
    assert_rows_equal(sums, [("fits", LONG_MAX - 1), ("none", None), ("beyond", None)])


def test_release_date_uses_first_month_of_quarter(spark):
    expected = [
        ("R2020Q1", "2020", "1", "01", "2020-01"),
        ("R2020Q2", "2020", "2", "04", "2020-04"),
        ("R2020Q3", "2020", "3", "07", "2020-07"),
        ("R2020Q4", "2020", "4", "10", "2020-10"),
        ("R2020Q5", "2020", "5", None, None),
        ("R2020Q1x", "2020", "1x", None, None),
    ]
    labels = frame(spark, "label string", expected)
    assert_rows_equal(labels.withColumns(release_period("label")), expected)
    assert_function_results(
        spark, quarter_start, {"R2020Q3": date(2020, 7, 1), "latest": None}
    )


def test_release_labels_require_full_match_with_one_trailing_slash(spark):
    invalid_hrefs = [
        "R2021Q5/",
        "R2022Q2",
        "r2022q2/",
        "./R2017Q1/",
        "R2020Q1//",
        "R2020Q1/\n",
    ]
    hrefs = lit(["R2020Q2/", *invalid_hrefs, "R2020Q2/", "R2021Q3/"])
    assert spark.range(1).select(extract_release_labels(hrefs)).first()[0] == [
        "R2020Q2",
        "R2021Q3",
    ]


@pytest.mark.parametrize(
    "template", ["VINTAGE/all/a.csv.gz", "files/VINTAGE/a_VINTAGE.gz"]
)
def test_release_url_round_trips(spark, template):
    releases = [("https://a.example/R2019Q1/", "R2020Q2")]
    releases += [("no-slash", "R2020Q2"), ("a/", "latest")]
    urls = frame(spark, "site string, vintage string", releases).select(
        build_release_url("site", "vintage", template).alias("url")
    )
    parsed = urls.select(*parse_release_url("url", template).values())
    assert_rows_equal(parsed, [releases[0], (None, None), (None, None)])


def test_is_not_true_returns_true_for_null_condition(spark):
    assert_function_results(
        spark,
        lambda column: is_not_true(col(column) == "5"),
        {"5": False, "05": True, None: True},
    )


def test_fold_normalizes_to_lowercase_ascii_alphanumerics(spark):
    kelvin = "\N{KELVIN SIGN}"
    assert_function_results(
        spark,
        fold,
        {" St. Mary's  #2 ": "st mary s 2", "École": "cole", kelvin: "", None: None},
    )


def test_words_within_one_edit_share_typo_variant_at_any_length(spark):
    typo_pairs = []
    for length in (2, 3, 8, 41, 200):
        word = "".join(chr(ord("a") + n * n % 23) for n in range(length))
        for n in range(length):
            prefix, letter, suffix = word[:n], word[n], word[n + 1 :]
            edits = [
                suffix,
                "z" + suffix,
                "z" + letter + suffix,
                suffix[:1] + letter + suffix[1:],
            ]
            typo_pairs += [(word, prefix + edit) for edit in edits]
    variants_a = typo_variants("a")
    variants_b = typo_variants("b")
    pairs = frame(spark, "a string, b string", typo_pairs)
    assert_rows_equal(
        pairs.filter(~arrays_overlap(variants_a, variants_b) | (size(variants_a) > 4)),
        [],
    )
    assert_function_results(
        spark, typo_variants, {"college": ("col*", "*ege", "coll*")}
    )


def test_named_escapes_special_characters_in_column_names(spark):
    assert spark.range(1).toDF("a.`b").select(named("a.`b")).columns == ["a.`b"]


def test_point_status(spark):
    cases = [
        ("90", "-180.000", "ok"),
        ("", "x", "missing"),
        ("1", None, "missing"),
        *(
            (lat, "1", "malformed")
            for lat in ("NaN", " 1", "1\n", "1,5", "+1", "1.", ".5", "1e1")
        ),
        ("90.01", "0", "out_of_range"),
        ("0", "9" * 400, "out_of_range"),
    ]
    points = frame(spark, "lat string, lon string", cases)
    assert_rows_equal(
        points.withColumn("status", point_status(col("lat"), col("lon"))), cases
    )


def test_great_circle_km_handles_identical_antimeridian_and_antipodal_points(spark):
    km_per_degree = 111.19492664455873
    cases = [(12.5, 7.0, 12.5, 7.0, 0.0), (0.0, 179.5, 0.0, -179.5, km_per_degree)]
    cases.append((10.0, 20.0, -10.0, -160.0, 180 * km_per_degree))
    pairs = frame(spark, "a double, b double, c double, d double", cases)
    distance = great_circle_km(unit_vector("a", "b"), unit_vector("c", "d"))
    assert_rows_equal(pairs.withColumn("km", distance), cases)


def test_mercator_tile_clamps_boundary_coordinates(spark):
    cases = [(90.0, 180.0, 7, 0), (-90.0, -180.0, 0, 7), (0.0, 0.0, 4, 4)]
    points = frame(spark, "lat double, lon double", cases)
    assert_rows_equal(
        points.withColumns(mercator_tile(col("lat"), col("lon"), 3)), cases
    )
