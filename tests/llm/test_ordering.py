from itertools import accumulate

from pyspark.sql.functions import col, greatest, lit, spark_partition_id, struct, when

from gradatlas.llm.ordering import Splitters, with_position
from tests.support import assert_rows_equal, collect_tuples


def test_range_index_counts_splitters_at_or_below_key(spark):
    ranges_df = spark.range(12).select(
        "id", Splitters.at([2, 5, 5, 9]).range_of(col("id"))
    )
    assert_rows_equal(
        ranges_df,
        [(n, sum(n >= splitter for splitter in (2, 5, 5, 9))) for n in range(12)],
    )


def test_positions_are_exclusive_prefix_sums_with_balanced_partitions(spark):
    input_df = spark.range(4000, numPartitions=5)
    result_df, total = with_position(input_df, -col("id"), col("id") % 7)
    ids, positions, partition_ids = zip(
        *collect_tuples(result_df.withColumn("task", spark_partition_id()))
    )
    *prefix_sums, expected_total = accumulate(
        (n % 7 for n in reversed(range(4000))), initial=0
    )
    assert dict(zip(ids, positions)) == dict(zip(reversed(range(4000)), prefix_sums))
    assert (
        total == expected_total
        and max(map(partition_ids.count, set(partition_ids))) < 4000 / 4
    )


def test_skewed_key_is_numbered_in_order_with_balanced_partitions(spark):
    id_col = col("id")
    input_df = spark.range(6000, numPartitions=24).select(
        when(id_col % 2 == 0, id_col).alias("key"),
        greatest(id_col % 10, lit(7)).alias("tie"),
    )
    result_df, total = with_position(input_df, struct("key"), tie_breaks=[col("tie")])
    actual = collect_tuples(
        result_df.select("position", spark_partition_id(), "key", "tie")
    )
    positions, partition_ids, keys, tie_breaks = zip(*sorted(actual))
    sort_keys = [
        (-1 if key is None else key, tie) for key, tie in zip(keys, tie_breaks)
    ]
    assert positions == tuple(range(total)) and sort_keys == sorted(sort_keys)
    assert (
        total == 6000 and max(map(partition_ids.count, set(partition_ids))) < 6000 / 4
    )
