import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when
from gradatlas.runtime.session import settings
from gradatlas.sinks.tables import write_table


def test_sorted_write_puts_nulls_first_and_splits_skewed_key(spark, tmp_path):
    id_col = col("id")
    key = when(id_col % 2 == 0, 5000).when(id_col % 101 > 0, id_col).alias("key")
    skewed_df = spark.range(16_000, numPartitions=16).select(key)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        stored_df = write_table(skewed_df, str(tmp_path / "table"), order_by=["key"])

    partitions = [
        pq.read_table(path)["key"].to_pylist()
        for path in sorted(tmp_path.glob("*/part-*"))
    ]
    keys = [-1 if key is None else key for partition in partitions for key in partition]
    assert stored_df.columns == ["key"] and len(keys) == 16_000 and keys == sorted(keys)
    assert max(map(len, partitions)) < 16_000 / 4


def test_write_refuses_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"
