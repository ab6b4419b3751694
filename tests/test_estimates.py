"""Test sketch accuracy against exact results and model quality on held-out data."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, expr, lit, upper, when

from gradatlas.models import matching
from gradatlas.models.matching import (
    generate_candidate_pairs,
    build_entry_profiles,
    predict_matches,
    run_crosswalk_match_model,
    build_school_profiles,
)
from gradatlas.models.missing_counts import predict_y10_counts, run_missing_count_model
from gradatlas.models.propensity import run_join_propensity_model
from gradatlas.models.regions import cluster_partner_regions
from gradatlas.plans import sketches
from gradatlas.plans.expansion_sql import DETAILS_CTE
from gradatlas.plans.geography_sql import PARTNER_POINTS
from gradatlas.plans.history_sql import (
    GRADUATE_COUNT_HISTORY,
    IS_TOTAL_ROW,
    PLAIN_COUNT,
)
from gradatlas.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    frame,
    run_sql,
    collect_tuples,
)

INSTITUTION_ROWS = (
    "FROM release_rows WHERE inst_level = 'I' AND institution IS NOT NULL"
)

COUNT_EXAMPLES = f"""
WITH examples AS (
    SELECT DISTINCT vintage, institution, degree_level,
           {PLAIN_COUNT.format("y1_ipeds_count")} AS y1,
           {PLAIN_COUNT.format("y5_ipeds_count")} AS y5,
           {PLAIN_COUNT.format("y10_ipeds_count")} AS y10
    FROM release_rows
    WHERE {IS_TOTAL_ROW} AND institution || degree_level IS NOT NULL AND y1 + y5 IS NOT NULL
      AND (y10 IS NULL) = (y10_ipeds_count IS NULL)
)
SELECT *, CASE WHEN y10 IS NULL THEN 'fill'
               WHEN min(vintage) OVER (PARTITION BY institution) IN (
                   SELECT DISTINCT vintage FROM examples ORDER BY 1 DESC LIMIT 4) THEN 'test'
               ELSE 'train' END AS role
FROM examples"""

KNOWN_MATCHES = f"""
WITH {DETAILS_CTE}
SELECT opeid,
       CASE WHEN p.unitid IS NULL THEN 'apply'
            WHEN bool_or(source = '1' AND ipedsmatch = p.unitid) THEN 'train'
            ELSE 'test' END AS role,
       p.unitid AS known_unitid
FROM crosswalk LEFT JOIN translations t USING (opeid) LEFT JOIN places p ON p.unitid = t.unitid
WHERE opeid IS NOT NULL GROUP BY opeid, p.unitid"""

PARTNER_SCHOOLS = f"""
WITH {DETAILS_CTE} SELECT unitid, unitid IN (SELECT unitid FROM details) AS is_partner FROM places"""


@pytest.fixture(params=["tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = run_sql(INSTITUTION_ROWS, data_dir).to_pandas()
    cell_key = ["institution", "degree_level", "cipcode", "grad_cohort"]
    estimates = sketches.run_approx_release_coverage(spark, data_dir).collect()
    assert sorted(row.vintage for row in estimates) == sorted(set(rows.vintage))
    for vintage, row_count, *approx_counts in estimates:
        current, cumulative = (
            rows[rows.vintage == vintage],
            rows[rows.vintage <= vintage],
        )
        exact = [
            len(df.drop_duplicates(key))
            for df in (current, cumulative)
            for key in (cell_key[:1], cell_key)
        ]
        assert row_count == len(current)
        assert approx_counts == pytest.approx(exact, rel=0.05, abs=2)


def test_symbol_breaks_are_within_one_percent_rank_error(spark, data_dir):
    counts = run_sql(
        GRADUATE_COUNT_HISTORY + " WHERE grad_count > 0", data_dir
    ).to_pandas()
    groups = counts.groupby(["vintage", "degree_level"]).grad_count
    estimates = sketches.run_approx_symbol_breaks(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups
    for vintage, level, size, *breaks in estimates:
        values = groups.get_group((vintage, level))
        assert (
            size == len(values)
            and breaks == sorted(breaks)
            and set(breaks) <= set(values)
        )
        for percentile, value in zip(sketches.SYMBOL_PERCENTILES, breaks):
            assert (values < value).sum() <= (percentile + 1) / 100 * size + 1
            assert (values <= value).sum() >= (percentile - 1) / 100 * size - 1


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    school = (
        when(bucket < 333, "third")
        .when(bucket < 353, "heavy")
        .when(bucket < 362, "light")
    )
    df = spark.range(200_000, numPartitions=8).select(
        lit("R2020Q1").alias("vintage"),
        lit("I").alias("inst_level"),
        school.otherwise(col("id").cast("string")).alias("institution"),
    )
    heavy_hitters = sketches.approx_heavy_institutions(df).collect()
    assert {row.vintage_rows for row in heavy_hitters} == {200_000}
    estimates = {row.institution: row.estimated_rows for row in heavy_hitters}
    assert estimates == pytest.approx({"third": 66_600, "heavy": 4_000}, abs=1_000)


def test_y10_predictions_outperform_median_baseline(spark, data_dir, tables):
    result = run_missing_count_model(spark, data_dir)
    assert_matches_sql(result.drop("predicted_y10"), COUNT_EXAMPLES, data_dir)
    rows = result.toPandas()
    assert (np.isfinite(rows.predicted_y10) & (rows.predicted_y10 >= 0)).all()
    if data_dir == tables:
        train = rows[rows.role == "train"]
        test = rows[rows.role == "test"]
        mae = (test.predicted_y10 - test.y10).abs().mean()
        assert mae < 0.2 * (train.y10.median() - test.y10).abs().mean()


@pytest.mark.parametrize(("train", "expected"), [([], 0.0), ([0, 0], 0.0), ([6], 6.0)])
def test_y10_model_is_fit_on_training_rows_only(spark, train, expected):
    rows = [("05", 9, 8, y10, "train") for y10 in train] + [("05", 9, 8, 500, "test")]
    schema = "degree_level string, y1 bigint, y5 bigint, y10 bigint, role string"
    examples = frame(spark, schema, rows)
    assert_rows_equal(predict_y10_counts(examples), [(*row, expected) for row in rows])


def test_match_model_predicts_held_out_matches(spark, data_dir, tables):
    result = run_crosswalk_match_model(spark, data_dir)
    assert_matches_sql(
        result.drop("predicted_unitid", "score"), KNOWN_MATCHES, data_dir
    )
    rows = result.toPandas()
    assert (rows.score.isna() == rows.predicted_unitid.isna()).all()
    assert rows.score.dropna().between(0, 1).all()
    if data_dir == tables:
        test = rows[rows.role == "test"]
        assert (test.predicted_unitid == test.known_unitid).mean() > 0.8


def test_matching_ignores_case_and_leading_whitespace(spark, small_tables, as_if_large):
    crosswalk, locations = read_tables(
        spark, small_tables, "crosswalk", "school_locations"
    )
    padded_upper = crosswalk.withColumn(
        "instname", concat(lit("  "), upper("instname"))
    )
    assert_rows_equal(
        predict_matches(padded_upper, locations),
        collect_tuples(predict_matches(crosswalk, locations)),
    )


def make_dense_city_candidates(spark, size):
    """Return the candidate pair count for one city, asserting that all true matches are included.

    The city has ``size`` campuses sharing a name and ``size`` schools sharing a ZIP code.
    """
    city = {"city": "Alder", "stfip": "01"}
    long_word = "llanfair" * 8
    cases = [("Acme Colege", "Acme College", f"z{n}") for n in range(size)]
    cases += [
        (f"S{n:05d}x Comm College", f"S{n:05d}x College", "main") for n in range(size)
    ]
    cases += [("Old Name", "Wholly New", "z7"), (f"x{long_word}", long_word, "main")]
    entries = [
        city | {"opeid": "1", "instname": name, "zip": zip_code}
        for name, _, zip_code in cases
    ]
    schools = [
        city | {"unitid": f"{name} at {zip_code}", "name": name, "zip": zip_code}
        for _, name, zip_code in cases
    ]
    pairs = generate_candidate_pairs(
        build_entry_profiles(frame(spark, "crosswalk", entries)),
        build_school_profiles(frame(spark, "school_locations", schools)),
    )
    candidates = collect_tuples(pairs.select("entry.name", "entry.zip", "unitid"))
    assert {
        (old.lower(), zip_code, f"{new} at {zip_code}") for old, new, zip_code in cases
    } <= set(candidates)
    return len(candidates)


def test_dense_city_candidates_include_true_matches_and_scale_linearly(spark):
    small_count = make_dense_city_candidates(spark, 250)
    large_count = make_dense_city_candidates(spark, 1000)
    assert large_count < 5 * small_count and large_count < 50 * 2000


def test_dense_city_candidates_include_names_with_only_common_tokens(
    spark, monkeypatch
):
    # Synthetic city with one ZIP code, where every token and token pair forms an oversized block.
    monkeypatch.setattr(matching, "_SCHOOLS_PER_PACK", 100, raising=False)
    city = {"city": "Alder", "stfip": "01", "zip": "main"}
    common_tokens = "north valley state technical community college".split()
    names = [" ".join(tokens) for tokens in permutations(common_tokens)]
    cases = {
        "north valley state technical community colege": names[0],
        "north valley state tech college comm": names[1],
        "college community technical state valley n": names[-1],
    }
    entries = [city | {"opeid": name, "instname": name} for name in cases]
    schools = [city | {"unitid": name, "name": name} for name in names]
    pairs = generate_candidate_pairs(
        build_entry_profiles(frame(spark, "crosswalk", entries)),
        build_school_profiles(frame(spark, "school_locations", schools)),
    )
    candidates = collect_tuples(pairs.select("entry.name", "unitid"))
    assert set(cases.items()) <= set(candidates) and len(candidates) < 50


def test_splits_only_oversized_blocks_and_materializes_pairs_without_profiles(
    spark, monkeypatch
):
    # Synthetic cities with three schools each, plus one city that forms an oversized block.
    city_ids = [i // 3 for i in range(900)] + [999] * 40
    locations = [
        {"city": f"Town {city_id}", "stfip": "01", "zip": str(city_id)}
        for city_id in city_ids
    ]
    names = [f"S{i:05d}x Valley Community College" for i in range(len(city_ids))]
    entries = [
        location | {"opeid": name, "instname": name}
        for location, name in zip(locations, names)
    ]
    schools = [
        location | {"unitid": name, "name": name}
        for location, name in zip(locations, names)
    ]
    materialized_dfs = []
    materialize = matching.materialize

    def materialize_spy(df):
        materialized_dfs.append(table := materialize(df))
        return table

    monkeypatch.setattr(matching, "materialize", materialize_spy)
    pairs = generate_candidate_pairs(
        build_entry_profiles(frame(spark, "crosswalk", entries)),
        build_school_profiles(frame(spark, "school_locations", schools)),
    )
    assert pairs.count() == 3 * 900 + 40
    for table in materialized_dfs:
        profile_columns = {"entry", "school"} & set(table.columns)
        assert table.count() <= len(names) * (1 if profile_columns else 4)


def test_predicted_match_has_highest_score_within_its_blocks(
    spark, tables, monkeypatch
):
    models, fit = [], matching.LogisticRegression.fit
    monkeypatch.setattr(
        matching.LogisticRegression,
        "fit",
        lambda *args: models.append(fit(*args)) or models[0],
    )
    monkeypatch.setattr(matching, "CROWD", 2)
    monkeypatch.setattr(matching, "_SCHOOLS_PER_PACK", 8, raising=False)
    crosswalk, locations = read_tables(spark, tables, "crosswalk", "school_locations")
    predictions = predict_matches(crosswalk, locations).where("score is not null")

    blocking_condition = expr(
        "entry.zip = school.zip or entry.stfip <=> school.stfip"
        " and (entry.city = school.city or entry.name = school.name)"
    )
    features = matching._similarity_features(col("entry"), col("school"))
    pairs = build_entry_profiles(crosswalk).join(
        build_school_profiles(locations), blocking_condition
    )
    assembler = matching.VectorAssembler(inputCols=list(features), outputCol="features")
    scored = (
        models[0].transform(assembler.transform(pairs.withColumns(features))).collect()
    )
    best_matches = {}
    for row in sorted(scored, key=lambda row: (-row.probability[1], row.unitid)):
        best_matches.setdefault(
            row.opeid, (row.opeid, row.unitid, float(row.probability[1]))
        )
    assert_rows_equal(
        predictions.select("opeid", "predicted_unitid", "score"), best_matches.values()
    )


def test_propensity_model_ranks_partners_above_non_partners(spark, data_dir, tables):
    result = run_join_propensity_model(spark, data_dir)
    assert_matches_sql(result.select("unitid", "is_partner"), PARTNER_SCHOOLS, data_dir)
    rows = result.toPandas()
    assert rows.score.between(0, 1).all()
    if data_dir == tables:
        assert (
            rows.fold.value_counts(normalize=True)
            .reindex(range(5))
            .between(0.1, 0.3)
            .all()
        )
        partner_scores = rows.score[rows.is_partner]
        non_partner_scores = rows.score[~rows.is_partner]
        score_diffs = np.subtract.outer(
            partner_scores.values, non_partner_scores.values
        )
        assert (np.sign(score_diffs).mean() + 1) / 2 > 0.66


def to_unit_vectors(latitudes, longitudes):
    phi = np.radians(latitudes)
    lam = np.radians(longitudes)
    return np.column_stack(
        [np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)]
    )


def assert_valid_regions(partners):
    rows = cluster_partner_regions(partners).join(partners, "opeid").toPandas()
    assert len(rows) == partners.count() and rows.region.between(0, 11).all()
    assert rows.groupby("region").center_latitude.nunique().eq(1).all()

    points = to_unit_vectors(rows.latitude, rows.longitude)
    centroids = to_unit_vectors(rows.center_latitude, rows.center_longitude)
    distances = np.linalg.norm(points - centroids, axis=1)
    assert (
        distances
        <= np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1) + 1e-6
    ).all()
    single_cluster_inertia = 2 * len(points) - 2 * np.linalg.norm(points.sum(axis=0))
    assert (distances**2).sum() <= single_cluster_inertia / 4 + 1e-6


def test_regions_are_compact_and_assign_partners_to_nearest_centroid(spark, data_dir):
    assert_valid_regions(spark.createDataFrame(run_sql(PARTNER_POINTS, data_dir)))


def test_single_partner_forms_its_own_region(spark):
    schema = "opeid string, latitude double, longitude double"
    assert_valid_regions(frame(spark, schema, [("1", 5.0, 180.0)]))
