"""Broadcast and partitioning decisions based on DataFrame size estimates."""

import math

from pyspark.sql import Column, DataFrame

ROWS_PER_TASK = 1_000_000


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate: close for stored tables, far too high after a join."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(frame: DataFrame) -> bool:
    """Whether the frame is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(frame) <= _get_sql_conf(frame).autoBroadcastJoinThreshold()


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return _get_sql_conf(frame).numShufflePartitions()


def repartition_for_parallelism(
    frame: DataFrame, *keys: Column | str, sized_as: DataFrame | None = None
) -> DataFrame:
    """Repartition a small or streaming input across all cores before expensive per-row work.

    Spark sizes partitions by bytes, which leaves most cores idle on small, compute-heavy inputs.
    Join sizes are overestimated, so after a join pass the scanned table as ``sized_as``.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    threshold_bytes = parallelism * _get_sql_conf(frame).filesMaxPartitionBytes()
    if (
        frame.isStreaming
        or estimated_bytes(frame if sized_as is None else sized_as) < threshold_bytes
    ):
        return frame.repartition(parallelism, *keys)
    return frame


def deal_out(frame: DataFrame, *keys: str, rows: int) -> DataFrame:
    """Repartition about ``rows`` rows by ``keys`` to bound partition size before an aggregation.

    By default, Spark partially aggregates each task's entire input before the shuffle. With
    high-cardinality keys that saves little, and a highly compressed file can exhaust task memory.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(max(parallelism, math.ceil(rows / ROWS_PER_TASK)), *keys)


def _get_sql_conf(frame: DataFrame):
    return frame.sparkSession._jsparkSession.sessionState().conf()
