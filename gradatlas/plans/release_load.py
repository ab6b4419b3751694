"""Validate the downloaded release files and load the listed releases into one history table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, lit, nullif, struct

from gradatlas.columns import CELL_KEY_COLUMNS, COUNT_COLUMNS
from gradatlas.functions.labels import FILE_TEMPLATE
from gradatlas.plans.discovery import RELEASE_KEY, discover_releases
from gradatlas.plans.file_records import accept_files, select_or_null, stack_files
from gradatlas.runtime.scratch import materialize, make_scratch_path
from gradatlas.runtime.session import run_concurrently
from gradatlas.sinks.quarantine import Quarantine
from gradatlas.sinks.tables import fail_if_exists, write_table
from gradatlas.sources.csv_payloads import with_validation_results
from gradatlas.sources.tables import read_table, read_tables

RELEASE_INPUTS = ("listing_pages", "release_files")

# Break ties on fetched_at with file_id: the download stored last counts as the latest.
RECENCY_ORDER = ["fetched_at", "file_id"]


def validate_release_files(files: DataFrame) -> DataFrame:
    """Return each download's validation status, with row and column counts if it is readable."""
    return with_validation_results(files.select("file_id", "content")).select(
        "file_id",
        "status",
        array_size("header").alias("column_count"),
        "row_count",
        "ragged_count",
    )


def usable_downloads(files: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Validate each download once, quarantine invalid files and return metadata for the rest."""
    validated = with_validation_results(files).withColumn(
        "reason", nullif("status", lit("ok"))
    )
    return accept_files(validated, quarantine, "release_files")


def get_latest_downloads(valid_files: DataFrame, *group_keys: str) -> DataFrame:
    """Return the metadata of the latest valid download in each group."""
    latest = F.max(struct(*RECENCY_ORDER, "header", "row_count")).alias("newest")
    return valid_files.groupBy(*group_keys).agg(latest).select(*group_keys, "newest.*")


def select_release_files(manifest: DataFrame, valid_files: DataFrame) -> DataFrame:
    """Join each listed release to its latest valid download; ``file_id`` is null if it has none."""
    latest = get_latest_downloads(valid_files, "url").withColumnRenamed(
        "url", "file_url"
    )
    return manifest.join(latest, "file_url", "left")


def plan_load(
    pages: DataFrame,
    files: DataFrame,
    quarantine: Quarantine,
    template: str = FILE_TEMPLATE,
) -> DataFrame:
    """Discover releases and validate files concurrently, then materialize the file selection."""
    manifest, valid_files = run_concurrently(
        pages.sparkSession,
        [
            partial(discover_releases, pages, quarantine, template),
            partial(usable_downloads, files, quarantine),
        ],
    )
    return materialize(select_release_files(manifest, valid_files))


def load_history(
    pages: DataFrame,
    files: DataFrame,
    path: str,
    quarantine: Quarantine,
    *,
    force: bool = False,
    template: str = FILE_TEMPLATE,
) -> DataFrame:
    """Write all listed releases to ``path``, partitioned by vintage, with their schemas merged."""
    if not force:
        fail_if_exists(pages.sparkSession, [path])
    selected_files = plan_load(pages, files, quarantine, template)
    records = stack_files(files, selected_files, RELEASE_KEY)
    return write_table(records, path, replace=force, partition_by=["vintage"])


def run_release_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each downloaded file and report the reason for any rejection."""
    return validate_release_files(read_table(spark, data_dir, "release_files"))


def run_release_history_load(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    strict: bool = False,
    force: bool = False,
) -> DataFrame:
    """Load the latest valid file of every listed release into one history table."""
    pages, files = read_tables(spark, data_dir, *RELEASE_INPUTS)
    store = store or make_scratch_path(spark, "history")
    quarantine = Quarantine(f"{store}/rejected", strict)
    history = load_history(pages, files, f"{store}/history", quarantine, force=force)
    return select_or_null(
        history, [*RELEASE_KEY, *CELL_KEY_COLUMNS, *COUNT_COLUMNS, "note"]
    )
