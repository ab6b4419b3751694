import pytest
from pyspark.sql.functions import assert_true, col, spark_partition_id, when

from gradatlas.operators.joins import skew_join
from gradatlas.operators.lookup import lookup_as_of, deduplicate_by_key
from gradatlas.runtime.session import settings
from tests.support import assert_rows_equal, frame, collect_tuples


@pytest.fixture
def rows(spark):
    skewed = [("hot", 0)] * 60 + [(None, 1)] * 30 + [(f"k{n}", n) for n in range(90)]
    return frame(spark, "key string, value int", skewed)


@pytest.fixture
def table(spark):
    entries = [("hot", "a"), ("hot", "b"), (None, "c"), ("k7", "d"), ("unused", "e")]
    return frame(spark, "key string, label string", entries)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(rows, table, as_if_large, how):
    assert_rows_equal(
        skew_join(rows, table, ["key"], how),
        collect_tuples(rows.join(table, "key", how)),
    )


def test_null_safe_join_matches_null_keys(rows, table, as_if_large):
    matched = skew_join(rows, table, ["key"], "left_semi", null_safe=True)
    assert_rows_equal(matched, [("hot", 0)] * 60 + [(None, 1)] * 30 + [("k7", 7)])


def test_salting_distributes_identical_rows_across_partitions(spark, as_if_large):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(32_000, numPartitions=32).select(key)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = skew_join(skewed_df, spark.range(32_000).toDF("key"), ["key"])
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 32_000
    assert max(partition_sizes) < 32_000 / 4


def test_precomputed_partial_key_counts_reduce_skew_without_scanning_input(
    spark, as_if_large
):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(32_000, numPartitions=32).select(
        key, (key % 3).alias("part")
    )
    lookup_df = spark.range(32_000).select(
        col("id").alias("key"), (col("id") % 3).alias("part")
    )
    key_counts = skewed_df.groupBy("key").count()

    fail_on_scan_df = skewed_df.filter(assert_true(col("key") < 0).isNull())
    skew_join(fail_on_scan_df, lookup_df, ["key", "part"], counted=key_counts)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = skew_join(skewed_df, lookup_df, ["key", "part"], counted=key_counts)
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 32_000 and max(partition_sizes) < 32_000 / 3


def test_skew_join_rejects_unsupported_join_type(rows, table):
    with pytest.raises(ValueError, match="how must be"):
        skew_join(rows, table, ["key"], "full")


def test_deduplicate_by_key_takes_all_values_from_same_row(spark):
    entries = [("a", "x", "9"), ("a", "y", "1"), ("b", "x", "1"), ("b", "x", None)]
    entries += [(None, "x", "1")]
    lookup_df = frame(spark, "key string, name string, lat string", entries)
    assert_rows_equal(
        deduplicate_by_key(lookup_df, ["key"], ["name", "lat"]),
        [("a", "x", "9"), ("b", "x", None)],
    )


def test_lookup_as_of_uses_effective_edition_or_falls_back_to_earliest(spark):
    years = [("a", year) for year in range(2019, 2025)]
    df = frame(spark, "key string, year int", [*years, ("b", 2020)])
    editions = frame(spark, "key string, edition int", [("a", 2020), ("a", 2023)])
    expected = [
        ("a", year, 2023 if year >= 2023 else 2020) for year in range(2019, 2025)
    ]
    assert_rows_equal(lookup_as_of(df, editions, "key", "year", "edition"), expected)
