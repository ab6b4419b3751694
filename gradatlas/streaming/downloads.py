"""Streaming jobs that process listing pages and release files as they are fetched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    lit,
    nullif,
    pmod,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gradatlas.columns import CELL_KEY_COLUMNS, COUNT_COLUMNS
from gradatlas.functions.counts import overflow_safe_sum
from gradatlas.functions.labels import build_release_url, parse_release_url
from gradatlas.plans.discovery import RELEASE_KEY, parse_page_visits, sightings
from gradatlas.plans.file_records import accept_files, select_or_null, stack_files
from gradatlas.plans.history import grad_count, is_total_row
from gradatlas.plans.release_load import RECENCY_ORDER, get_latest_downloads
from gradatlas.runtime.files import exists, write_text_atomically, read_text
from gradatlas.runtime.scratch import materialize, make_scratch_path
from gradatlas.sinks.quarantine import Quarantine
from gradatlas.sinks.versioned import Batch, VersionedTable
from gradatlas.sources.csv_payloads import with_validation_results
from gradatlas.streaming.runner import (
    StreamOptions,
    replay_as_stream,
    start,
    start_appends,
    start_upserts,
)

ANNOUNCEMENT_HOURS = 168
VISIT_GROUPS = 2

_MICROS_PER_SECOND = 1_000_000


def start_release_discovery(
    pages: DataFrame, store: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain ``known_releases``: when and how often each release was seen on a listing page."""
    releases_df = (
        sightings(parse_page_visits(pages))
        .groupBy(*RELEASE_KEY)
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("sightings"),
        )
    )
    return start_upserts(releases_df, store, "known_releases", RELEASE_KEY, options)


def download_lags(
    pages: DataFrame, files: DataFrame, visit_groups: int = VISIT_GROUPS
) -> DataFrame:
    """Join each download to the page visits that listed its release in the preceding week.

    Supports batch and streaming input. The join key includes the week, so a download is compared
    with only two weeks of visits. Each week's visits are salted into ``visit_groups`` buckets.
    Increase it if visits are heavily skewed toward one site; a stream stores each download in its
    state twice per bucket.
    """
    window_micros = ANNOUNCEMENT_HOURS * 3600 * _MICROS_PER_SECOND
    fetched_micros = unix_micros("fetched_at")
    week_start = fetched_micros - pmod(fetched_micros, lit(window_micros))
    visits_df = sightings(parse_page_visits(pages)).select(
        "page_id",
        "vintage",
        build_release_url("site", "vintage").alias("url"),
        fetched_micros.alias("seen"),
        week_start.alias("week"),
        pmod(F.hash("page_id"), lit(visit_groups)).alias("group"),
    )
    downloads_df = files.select(
        "file_id",
        "url",
        fetched_micros.alias("downloaded"),
        explode(array(week_start, week_start - window_micros)).alias("week"),
    ).withColumn("group", explode(lit(list(range(visit_groups)))))

    lag_micros = col("downloaded") - col("seen")
    lag_seconds = call_function("div", lag_micros, lit(_MICROS_PER_SECOND))
    return (
        downloads_df.join(visits_df, ["url", "week", "group"])
        .filter(lag_micros.between(0, window_micros))
        .select("file_id", "page_id", "vintage", lag_seconds.alias("lag_seconds"))
    )


def start_download_lag(
    pages: DataFrame,
    files: DataFrame,
    store: str,
    options: StreamOptions = StreamOptions(),
    visit_groups: int = VISIT_GROUPS,
) -> StreamingQuery:
    """Append to ``download_lags`` as soon as both a visit and its download have arrived."""
    spark = pages.sparkSession
    salt_config_path = f"{store}/visit_groups"
    if not exists(spark, salt_config_path):
        write_text_atomically(spark, salt_config_path, str(visit_groups))
    # With a different number of salt buckets, new rows would miss matches in the existing state.
    if (initial_groups := int(read_text(spark, salt_config_path))) != visit_groups:
        raise ValueError(
            f"the stream in {store} was started with {initial_groups} visit groups"
        )
    return start_appends(
        download_lags(pages, files, visit_groups), store, "download_lags", options
    )


def start_release_ingest(
    files: DataFrame, store: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Load each release's latest valid file into ``history`` and track it in ``loaded_files``."""
    spark = files.sparkSession
    history_table = VersionedTable.create(
        spark, f"{store}/history", "site string, vintage string"
    )
    loaded_files_table = VersionedTable.create(
        spark,
        f"{store}/loaded_files",
        "site string, vintage string, fetched_at timestamp, file_id bigint",
    )
    quarantine = Quarantine(f"{store}/rejected")

    def apply_batch(batch_df: DataFrame, batch: Batch) -> None:
        if loaded_files_table.has_applied(batch):
            return
        validation_error = nullif("status", lit("ok"))
        reason = when(col("site").isNull(), "bad_url").otherwise(validation_error)
        validated_df = with_validation_results(batch_df).withColumns(
            parse_release_url("url")
        )
        accepted_df = accept_files(
            validated_df.withColumn("reason", reason),
            quarantine,
            f"release_files/batch={batch.number}",
        )
        loaded_df = loaded_files_table.read().select(
            *RELEASE_KEY, struct(*RECENCY_ORDER).alias("held")
        )
        newer_df = materialize(
            get_latest_downloads(accepted_df, *RELEASE_KEY)
            .join(loaded_df, RELEASE_KEY, "left")
            .filter(col("held").isNull() | (struct(*RECENCY_ORDER) > col("held")))
        )
        records_df = materialize(stack_files(batch_df, newer_df, RELEASE_KEY))
        # Commit loaded_files last so that a retried batch selects the same newer files.
        history_table.replace(newer_df.select(*RELEASE_KEY), records_df, batch)
        loaded_files_table.upsert(
            newer_df.select(*RELEASE_KEY, *RECENCY_ORDER), RELEASE_KEY, batch
        )

    return start(files, store, apply_batch, options=options)


def build_ingest_report(spark: SparkSession, store: str) -> DataFrame:
    """Report the number of records, total rows and graduates in ``history`` per loaded file."""
    history_df = VersionedTable(spark, f"{store}/history").read()
    stats_df = (
        select_or_null(history_df, [*RELEASE_KEY, *CELL_KEY_COLUMNS, *COUNT_COLUMNS])
        .withColumn("grad_count", when(is_total_row(), grad_count()))
        .groupBy(*RELEASE_KEY)
        .agg(
            count("*").alias("row_count"),
            count_if(is_total_row()).alias("total_rows"),
            overflow_safe_sum("grad_count").alias("grad_total"),
        )
    )
    files_df = (
        VersionedTable(spark, f"{store}/loaded_files")
        .read()
        .select(*RELEASE_KEY, "file_id")
    )
    return files_df.join(stats_df, RELEASE_KEY, "left").fillna(
        0, ["row_count", "total_rows"]
    )


def run_stream_release_discovery(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream the listing pages into a table of discovered releases."""
    store = store or make_scratch_path(spark, "release-discovery")
    pages = replay_as_stream(spark, data_dir, "listing_pages", store)
    options = StreamOptions.for_replay(spark, data_dir, "listing_pages")
    start_release_discovery(pages, store, options).awaitTermination()
    return VersionedTable(spark, f"{store}/known_releases").read()


def run_stream_download_lag(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream pages and downloads to measure the lag from seeing a release to downloading it."""
    store = store or make_scratch_path(spark, "download-lag")
    pages = replay_as_stream(spark, data_dir, "listing_pages", store)
    files = replay_as_stream(
        spark, data_dir, "release_files", store, without=["content"]
    )
    options = StreamOptions.for_replay(spark, data_dir, "listing_pages")
    start_download_lag(pages, files, store, options).awaitTermination()
    return VersionedTable(spark, f"{store}/download_lags").read()


def run_stream_release_ingest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream the release files into a history table where corrections replace earlier versions."""
    store = store or make_scratch_path(spark, "release-ingest")
    start_release_ingest(
        replay_as_stream(spark, data_dir, "release_files", store), store
    ).awaitTermination()
    return build_ingest_report(spark, store)
