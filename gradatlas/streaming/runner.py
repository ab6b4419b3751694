"""Helpers for starting streaming queries and replaying stored tables as streams."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gradatlas.runtime.files import exists
from gradatlas.runtime.scratch import materialize, scratch_scope
from gradatlas.runtime.session import settings
from gradatlas.runtime.sizing import estimated_bytes
from gradatlas.sinks.tables import write_table
from gradatlas.sinks.versioned import Batch, VersionedTable
from gradatlas.sources.tables import SCHEMAS, read_with_schema, read_table, table_path

REPLAY_BATCHES = 3

# Repartition keys for replay. Rows that share a key arrived together and stay in the same batch.
_DELIVERED_BY = {
    "release_rows": ["loaded_at", "institution"],
    "release_files": ["file_id"],
    "listing_pages": ["page_id"],
}

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_MIN_STATE_PARTITIONS = 8
# A row is many times larger in the state store than in Parquet.
_INPUT_BYTES_PER_STATE_PARTITION = 16 << 20


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state partitioning options for a streaming query.

    By default the query processes the available input and stops. Set ``every`` to a trigger
    interval, such as ``"5 minutes"``, to keep it running. The first run fixes ``state_partitions``
    for the lifetime of the checkpoint, and state only grows, so size it for all future input. It
    defaults to ``spark.sql.shuffle.partitions`` and never depends on the available cores.
    """

    every: str | None = None
    state_partitions: int | None = None

    @classmethod
    def for_replay(
        cls, spark: SparkSession, data_dir: str, name: str
    ) -> "StreamOptions":
        """Return options with the state partition count based on the replayed table's size."""
        size_bytes = estimated_bytes(read_table(spark, data_dir, name))
        return cls(
            None,
            max(_MIN_STATE_PARTITIONS, size_bytes // _INPUT_BYTES_PER_STATE_PARTITION),
        )


def read_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    store: str,
    without: Sequence[str] = (),
) -> DataFrame:
    """Replay a stored table in micro-batches for a backfill, dropping the ``without`` columns.

    The table is read in place. If it has too few files, it is first repartitioned and staged under
    ``store``.
    """
    source_df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    if len(source_df.inputFiles()) < REPLAY_BATCHES:
        path = f"{store}/landing/{name}"
        num_partitions = REPLAY_BATCHES * math.ceil(
            spark.sparkContext.defaultParallelism / REPLAY_BATCHES
        )
        staged_df = source_df.drop(*without).repartition(
            num_partitions, *_DELIVERED_BY[name]
        )
        # Don't overwrite staged files: a resumed replay needs those listed in its checkpoint.
        if not exists(spark, f"{path}/_SUCCESS"):
            write_table(staged_df, path)
    num_files = len(read_with_schema(spark, path, name).inputFiles())
    return read_stream(spark, path, name, math.ceil(num_files / REPLAY_BATCHES)).drop(
        *without
    )


def start(
    stream: DataFrame,
    store: str,
    apply_batch: Callable[[DataFrame, Batch], None],
    *,
    output_mode: str = "append",
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Run ``apply_batch`` on each micro-batch, resuming from the checkpoint in ``store``.

    After a restart Spark may redeliver the last batch with the same batch ID. For a stateful
    stream, ``apply_batch`` must evaluate even the batches it skips, because evaluation is what
    commits the state.
    """
    spark = stream.sparkSession

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            apply_batch(rows, Batch("stream", batch_id))

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with settings(spark, _build_state_store_conf(spark, options.state_partitions)):
        return writer.option("checkpointLocation", f"{store}/checkpoint").start()


def start_upserts(
    updates_df: DataFrame,
    store: str,
    table: str,
    key: Sequence[str],
    options: StreamOptions,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into ``<store>/<table>``."""
    target = VersionedTable.create(
        updates_df.sparkSession, f"{store}/{table}", updates_df.schema
    )

    def apply_batch(batch_df: DataFrame, batch: Batch) -> None:
        target.upsert(materialize(batch_df), key, batch)

    return start(updates_df, store, apply_batch, output_mode="update", options=options)


def start_appends(
    rows: DataFrame, store: str, table: str, options: StreamOptions
) -> StreamingQuery:
    """Append a stream's rows to ``<store>/<table>`` with exactly-once semantics."""
    target = VersionedTable.create(rows.sparkSession, f"{store}/{table}", rows.schema)

    def apply_batch(batch_df: DataFrame, batch: Batch) -> None:
        if target.has_applied(batch):
            batch_df.write.format("noop").mode("append").save()
        else:
            target.append(batch_df, batch)

    return start(rows, store, apply_batch, options=options)


def _build_state_store_conf(
    spark: SparkSession, state_partitions: int | None
) -> dict[str, str]:
    """Build the state store config that a query captures at startup.

    State is never evicted, so it is stored on disk in RocksDB by default.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Every partition keeps its write buffer in memory between batches.
        "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
    }
    conf = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    if state_partitions:
        conf["spark.sql.shuffle.partitions"] = str(state_partitions)
    return conf
