import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gradatlas.runtime.session import settings
from gradatlas.sinks import versioned
from gradatlas.sinks.versioned import Batch, VersionedTable
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    frame,
    get_physical_plan,
    stop_at_commit,
)

SCHEMA = "key string, n bigint"
STORED_ROWS = [("a", 1), ("a", 1), (None, 2), ("b", 3)]


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable.create(spark, str(tmp_path / "table"), SCHEMA)
    versioned_table.append(frame(spark, SCHEMA, STORED_ROWS[:3]).coalesce(1))
    versioned_table.append(frame(spark, SCHEMA, STORED_ROWS[3:]).coalesce(1))
    return versioned_table


def test_upsert_on_large_table_rewrites_only_files_with_matching_keys(
    spark, table, as_if_large
):
    previous_head = table.head
    table.upsert(frame(spark, SCHEMA, [(None, 9), ("c", 4)]), ["key"])
    assert_rows_equal(table.read(), [("a", 1), ("a", 1), (None, 9), ("b", 3), ("c", 4)])
    assert_rows_equal(table.rewritten_since(previous_head)[0], STORED_ROWS[:3])
    assert len(table.unused_files()) == 1


def test_upsert_on_small_table_compacts_files(spark, table):
    table.upsert(frame(spark, SCHEMA, [(None, 9), ("c", 4)]), ["key"])
    assert_rows_equal(table.read(), [("a", 1), ("a", 1), (None, 9), ("b", 3), ("c", 4)])
    assert len(table.head.files) == 1


def test_replace_deletes_keys_without_new_rows(spark, table):
    table.replace(frame(spark, "key string", [("a",)]), frame(spark, SCHEMA, []))
    assert_rows_equal(table.read(), STORED_ROWS[2:])


def test_batch_merge_is_idempotent_after_reopening_table(spark, table):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    for _ in range(2):
        reopened = VersionedTable(spark, table.path)
        reopened.merge(
            frame(spark, SCHEMA, [("b", 10)]), ["key"], sum_by_key, Batch("loads", 0)
        )
    assert_rows_equal(reopened.read(), [*STORED_ROWS[:3], ("b", 13)])


def test_append_raises_when_batch_id_resets(spark, table):
    table.append(frame(spark, SCHEMA, []), Batch("loads", 4))
    with pytest.raises(ValueError, match="checkpoint"):
        table.append(frame(spark, SCHEMA, [("c", 1)]), Batch("loads", 0))


def test_schema_evolution_leaves_new_column_null_in_existing_rows(spark, table):
    table.append(frame(spark, "note string, key string", [("new", "c")]))
    assert_rows_equal(
        table.read(), [(*row, None) for row in STORED_ROWS] + [("c", None, "new")]
    )


def test_crash_before_commit_leaves_table_unchanged(spark, table):
    with stop_at_commit("table"), pytest.raises(SimulatedCrash):
        table.upsert(frame(spark, SCHEMA, [("a", 5)]), ["key"])
    assert_rows_equal(VersionedTable(spark, table.path).read(), STORED_ROWS)


def test_concurrent_writer_is_rejected(spark, table):
    stale_writer = VersionedTable(spark, table.path)
    table.append(frame(spark, SCHEMA, [("c", 1)]))
    with pytest.raises(FileExistsError, match="another writer"):
        stale_writer.append(frame(spark, SCHEMA, [("d", 1)]))


def test_opening_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path))


def test_narrow_key_range_upsert_rewrites_few_files_after_full_range_upserts(
    spark, tmp_path, as_if_large
):
    df = spark.range(60_000, numPartitions=4).selectExpr("id AS key", "0 AS n")
    table = VersionedTable.create(spark, str(tmp_path), df.schema)
    many_files_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, many_files_conf):
        table.upsert(df, ["key"])
        table.upsert(df.filter("key % 7 = 0").withColumn("n", lit(1)), ["key"])
        previous_head = table.head
        is_changed = col("key").between(30_000, 30_199)
        table.upsert(
            table.read().withColumn("n", col("n") + is_changed.cast("int")), ["key"]
        )
    assert (
        len(previous_head.files) == 20
        and len(set(previous_head.files) - set(table.head.files)) <= 2
    )
    assert_rows_equal(table.read().agg(count("*"), F.sum("n")), [(60_000, 8572 + 200)])

    matching_df = table.read_matching(df.filter("key between 5 and 900").select("key"))
    assert "GreaterThanOrEqual(key,5), LessThanOrEqual(key,900)" in get_physical_plan(
        matching_df
    )


def test_writer_compacts_appends_and_vacuums_only_its_own_unused_files(
    spark, table, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_EVERY", 4)
    monkeypatch.setattr(versioned, "RETAINED_VERSIONS", 1)
    existing_files = [f"{table.path}/{name}" for name in table.head.files]
    writer = VersionedTable(spark, table.path)
    for batch_id in range(7):
        writer.append(
            frame(spark, SCHEMA, [("c", batch_id)]).coalesce(1),
            Batch("loads", batch_id),
        )
    assert_rows_equal(
        writer.read(), STORED_ROWS + [("c", batch_id) for batch_id in range(7)]
    )
    assert len(writer.head.files) == 3 and writer.unused_files() == sorted(
        existing_files
    )
