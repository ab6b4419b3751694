"""Streaming jobs that process release rows as they are loaded."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    unix_date,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from gradatlas.columns import (
    COUNT_COLUMNS,
    EARNINGS_COLUMNS,
    PUBLISHED_COLUMNS,
    SERIES_KEY_COLUMNS,
)
from gradatlas.functions.conditions import all_not_null, matches_codes
from gradatlas.functions.labels import quarter_start
from gradatlas.plans.history import graduate_count_history, is_total_row
from gradatlas.plans.incremental import StoredExpansion
from gradatlas.plans.lookups import resolve_institution_locations
from gradatlas.runtime.scratch import (
    materialize,
    make_scratch_path,
    materialize_if_large,
)
from gradatlas.sinks.tables import write_table
from gradatlas.sinks.versioned import Batch, VersionedTable
from gradatlas.sources.tables import read_tables
from gradatlas.streaming.runner import (
    StreamOptions,
    replay_as_stream,
    start,
    start_appends,
    start_upserts,
)

LATE_THRESHOLD_DAYS = 120

_SECONDS_PER_DAY = 86_400


def daily_loads(history_df: DataFrame) -> DataFrame:
    """Aggregate load volume and completeness per UTC day and release, in batch or streaming."""
    epoch_day = unix_seconds("window_start") / _SECONDS_PER_DAY
    return (
        history_df.groupBy(window("loaded_at", "1 day"), "vintage")
        .agg(
            count("*").alias("row_count"),
            count_if(is_total_row()).alias("total_rows"),
            count_if(~all_not_null(COUNT_COLUMNS)).alias("incomplete_rows"),
            count_if(matches_codes(dict.fromkeys(COUNT_COLUMNS, ""))).alias(
                "withheld_rows"
            ),
        )
        .select(col("window.start").alias("window_start"), "*")
        .drop("window")
        .withColumn(
            "is_late",
            epoch_day - unix_date(quarter_start("vintage")) > LATE_THRESHOLD_DAYS,
        )
    )


def start_load_monitor(
    rows: DataFrame, store: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Upsert daily load metrics into the ``daily_loads`` table."""
    key = ["window_start", "vintage"]
    return start_upserts(daily_loads(rows), store, "daily_loads", key, options)


def start_row_dedup(
    rows: DataFrame, store: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Append deduplicated rows to ``distinct_rows``, no matter how late a duplicate arrives.

    Rows are looked up in the state store individually, so task memory does not depend on batch
    size. All duplicates of a row go to one task, so Arrow batches are deduplicated before the
    shuffle.
    """
    rows = rows.select("vintage", *PUBLISHED_COLUMNS)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    deduplicated_df = rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates()
    return start_appends(deduplicated_df, store, "distinct_rows", options)


def build_initial_states(history_df: DataFrame) -> DataFrame:
    """Convert each total row into a single-row aggregation state for its series."""
    counts_df = graduate_count_history(history_df, "loaded_at").filter(
        all_not_null(SERIES_KEY_COLUMNS)
    )
    return counts_df.select(
        *SERIES_KEY_COLUMNS,
        col("vintage").alias("first_vintage"),
        lit(1).cast("bigint").alias("first_rows"),
        col("loaded_at").alias("first_loaded_at"),
        col("loaded_at").alias("known_since"),
        col("vintage").alias("last_vintage"),
        when(col("grad_count") != 0, struct("vintage", "grad_count")).alias("usable"),
    )


def merge_states(states_df: DataFrame) -> DataFrame:
    """Merge partial states into one per series. The merge is commutative and associative."""
    first_release = struct("first_vintage", "first_rows", "first_loaded_at")
    min_max_aggs = [
        F.min("known_since").alias("known_since"),
        F.max("last_vintage").alias("last_vintage"),
        F.min("usable").alias("usable"),
    ]
    return (
        states_df.groupBy(*SERIES_KEY_COLUMNS, "first_vintage")
        .agg(
            F.sum("first_rows").alias("first_rows"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            *min_max_aggs,
        )
        .groupBy(*SERIES_KEY_COLUMNS)
        .agg(F.min(first_release).alias("first"), *min_max_aggs)
        .select(*SERIES_KEY_COLUMNS, "first.*", "known_since", "last_vintage", "usable")
    )


def report_first_appearances(states_df: DataFrame) -> DataFrame:
    """Format states for reporting. A series is backdated if a later release was loaded first."""
    return states_df.select(
        *SERIES_KEY_COLUMNS,
        "first_vintage",
        "last_vintage",
        "first_rows",
        col("usable.vintage").alias("usable_vintage"),
        col("usable.grad_count").alias("usable_count"),
        (col("known_since") < col("first_loaded_at")).alias("was_backdated"),
    )


def start_first_appearance(
    rows: DataFrame, store: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain ``series_states`` and write each batch's changes to ``changes/batch=<n>``."""
    schema = build_initial_states(rows).schema
    states_table = VersionedTable.create(
        rows.sparkSession, f"{store}/series_states", schema
    )

    def apply_batch(batch_df: DataFrame, batch: Batch) -> None:
        if states_table.has_applied(batch):
            return
        new_df = materialize_if_large(merge_states(build_initial_states(batch_df)))
        stored_df = materialize_if_large(
            states_table.read_matching(new_df.select(*SERIES_KEY_COLUMNS))
        )
        changed_df = materialize(
            merge_states(stored_df.unionByName(new_df)).subtract(stored_df)
        )
        write_table(
            report_first_appearances(changed_df),
            f"{store}/changes/batch={batch.number}",
        )
        states_table.upsert(changed_df, SERIES_KEY_COLUMNS, batch)

    return start(rows, store, apply_batch, options=options)


def start_expansion_table(
    rows: DataFrame,
    crosswalk: DataFrame,
    locations: DataFrame,
    store: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Keep ``expansion_table`` equal to the expansion table of all rows received so far."""
    institution_locations_df = materialize(
        resolve_institution_locations(crosswalk, locations)
    )
    expansion = StoredExpansion(rows.sparkSession, store, institution_locations_df)
    return start(rows, store, expansion.merge, options=options)


def _replay_counts(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    return replay_as_stream(
        spark, data_dir, "release_rows", store, without=[*EARNINGS_COLUMNS, "note"]
    )


def run_stream_load_monitor(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream the release rows into daily metrics on volume, missing counts and late arrivals."""
    store = store or make_scratch_path(spark, "load-monitor")
    options = StreamOptions.for_replay(spark, data_dir, "release_rows")
    start_load_monitor(
        _replay_counts(spark, data_dir, store), store, options
    ).awaitTermination()
    return VersionedTable(spark, f"{store}/daily_loads").read()


def run_stream_row_dedup(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream the release rows into a table, deduplicating within and across loads."""
    store = store or make_scratch_path(spark, "row-dedup")
    rows = replay_as_stream(spark, data_dir, "release_rows", store)
    options = StreamOptions.for_replay(spark, data_dir, "release_rows")
    start_row_dedup(rows, store, options).awaitTermination()
    return VersionedTable(spark, f"{store}/distinct_rows").read()


def run_stream_first_appearance(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream the release rows to track each series' first release and first usable count."""
    store = store or make_scratch_path(spark, "first-appearance")
    start_first_appearance(
        _replay_counts(spark, data_dir, store), store
    ).awaitTermination()
    return report_first_appearances(
        VersionedTable(spark, f"{store}/series_states").read()
    )


def run_stream_expansion_table(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream the release rows into an expansion table that is updated with every batch."""
    store = store or make_scratch_path(spark, "expansion-stream")
    rows = _replay_counts(spark, data_dir, store)
    lookups = read_tables(spark, data_dir, "crosswalk", "school_locations")
    start_expansion_table(rows, *lookups, store).awaitTermination()
    return VersionedTable(spark, f"{store}/expansion_table").read()
