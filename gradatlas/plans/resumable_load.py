"""Resumable history load that can be interrupted and restarted at any point."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from gradatlas.plans.discovery import RELEASE_KEY, discover_releases
from gradatlas.plans.file_records import (
    contents_of,
    id_ranges,
    judge_files,
    stack_files,
)
from gradatlas.plans.release_load import RELEASE_INPUTS, select_release_files
from gradatlas.runtime.files import exists, list_names, write_text_atomically
from gradatlas.runtime.scratch import materialize, make_scratch_path
from gradatlas.sinks.quarantine import Quarantine
from gradatlas.sinks.tables import write_table
from gradatlas.sinks.versioned import VersionedTable
from gradatlas.sources.csv_payloads import with_validation_results
from gradatlas.sources.tables import read_tables

# Target batch size, and so roughly the most work that an interruption can lose.
RECORDS_PER_LOAD_BATCH = 200_000_000

_VALIDATION_SCHEMA = (
    "file_id bigint, url string, fetched_at timestamp, status string, header array<string>,"
    " row_count bigint"
)


class ResumableLoad:
    """Loads releases in numbered batches under ``folder``.

    Each batch writes its release list to ``ledger/`` and its records to ``history/``, and is
    committed only once its marker exists in ``confirmed/``. Uncommitted output is never read and
    is overwritten by the next batch, which reuses the batch ID. Validation results for every
    download are stored in ``checked/``, so later runs only unpack new or pending files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def plan(
        self, pages: DataFrame, files: DataFrame, quarantine: Quarantine
    ) -> DataFrame:
        """Validate any unvalidated downloads and select a file for each listed release."""
        validated = VersionedTable.create(
            self.spark, f"{self.folder}/checked", _VALIDATION_SCHEMA
        )
        new_files = materialize(
            files.drop("content").join(validated.read(), "file_id", "left_anti")
        )
        if not new_files.isEmpty():
            results = with_validation_results(
                contents_of(files, new_files) if validated.head.files else files
            )
            results = results.withColumn("reason", nullif("status", lit("ok")))
            kind = f"release_files/run={validated.head.version}"
            validated.append(
                judge_files(results, quarantine, kind).select(validated.read().columns)
            )
        valid_files = validated.read().filter(col("status") == "ok")
        return materialize(
            select_release_files(discover_releases(pages, quarantine), valid_files)
        )

    def run(
        self,
        files: DataFrame,
        manifest: DataFrame,
        records_per_batch: int = RECORDS_PER_LOAD_BATCH,
    ) -> None:
        """Load the releases in ``manifest`` that have not been committed yet."""
        pending = self.pending(manifest)
        record_count = pending.agg(F.sum("row_count")).first()[0]
        if record_count is None:
            return
        for batch in split_into_batches(
            pending, max(1, math.ceil(record_count / records_per_batch))
        ):
            self.confirm(self.write(files, batch))

    def pending(self, manifest: DataFrame) -> DataFrame:
        available = manifest.filter(col("file_id").isNotNull())
        return available.join(self.completed(), RELEASE_KEY, "left_anti")

    def write(self, files: DataFrame, releases: DataFrame) -> str:
        """Write the next batch without committing it, and return its ID."""
        batch_id = f"{len(self._confirmed()):06d}"
        ledger = write_table(releases, f"{self.folder}/ledger/{batch_id}")
        write_table(
            stack_files(files, ledger, RELEASE_KEY), f"{self.folder}/history/{batch_id}"
        )
        return batch_id

    def confirm(self, batch_id: str) -> None:
        if not exists(self.spark, f"{self.folder}/history/{batch_id}"):
            raise FileNotFoundError(f"wave {batch_id} has not been written")
        write_text_atomically(self.spark, f"{self.folder}/confirmed/{batch_id}", "")

    def completed(self) -> DataFrame:
        """Return the committed releases, each with its source ``file_id``."""
        reader = self.spark.read.schema("site string, vintage string, file_id bigint")
        return reader.parquet(*self._paths("ledger"))

    def history(self) -> DataFrame:
        """Return the records of all committed releases."""
        paths = self._paths("history")
        if not paths:
            return self.completed().select(*RELEASE_KEY)
        return self.spark.read.option("mergeSchema", True).parquet(*paths)

    def _confirmed(self) -> list[str]:
        return list_names(self.spark, f"{self.folder}/confirmed")

    def _paths(self, table: str) -> list[str]:
        return [f"{self.folder}/{table}/{batch_id}" for batch_id in self._confirmed()]


def split_into_batches(releases: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split releases by file ID range, so that each batch scans only its own files."""
    return [releases.filter(in_range) for in_range in id_ranges(releases, num_batches)]


def build_load_report(load: ResumableLoad, manifest: DataFrame) -> DataFrame:
    """Report the source file, load status and stored row count of every listed release."""
    row_counts = load.history().groupBy(*RELEASE_KEY).count()
    return (
        manifest.select(*RELEASE_KEY)
        .join(load.completed(), RELEASE_KEY, "left")
        .join(row_counts, RELEASE_KEY, "left")
        .select(
            *RELEASE_KEY,
            "file_id",
            when(col("file_id").isNull(), "unavailable")
            .otherwise("loaded")
            .alias("status"),
            coalesce("count", lit(0)).alias("row_count"),
        )
    )


def run_release_load_resume(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    strict: bool = False,
    uninterrupted: bool = False,
) -> DataFrame:
    """Load the history in batches, or resume the interrupted load in ``store``.

    Unless ``uninterrupted`` is set, a new load simulates a mid-run failure and recovers from it.
    """
    pages, files = read_tables(spark, data_dir, *RELEASE_INPUTS)
    folder = store or make_scratch_path(spark, "resumable-load")
    is_new = not list_names(spark, folder)
    load = ResumableLoad(spark, folder)
    manifest = load.plan(pages, files, Quarantine(f"{folder}/rejected", strict))
    if is_new and not uninterrupted:
        _simulate_interrupted_load(ResumableLoad(spark, folder), files, manifest)
    load.run(files, manifest)
    return build_load_report(load, manifest)


def _simulate_interrupted_load(
    load: ResumableLoad, files: DataFrame, manifest: DataFrame
) -> None:
    """Simulate a three-batch load that fails just before committing the second batch."""
    first_batch, second_batch, _ = split_into_batches(load.pending(manifest), 3)
    load.confirm(load.write(files, first_batch))
    load.write(files, second_batch)
