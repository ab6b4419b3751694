"""Retract delisted releases from the history and all downstream outputs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gradatlas.columns import CELL_KEY_COLUMNS, COUNT_COLUMNS, EXPANSION_COLUMNS
from gradatlas.functions.counts import overflow_safe_sum
from gradatlas.operators.joins import skew_join
from gradatlas.plans.discovery import (
    RELEASE_KEY,
    find_delisted_releases,
    parse_page_visits,
)
from gradatlas.plans.expansion import build_expansion_parts
from gradatlas.plans.export import RawInputs
from gradatlas.plans.file_records import stack_files, with_text_columns
from gradatlas.plans.history import graduate_count_history
from gradatlas.plans.lookup_load import load_lookup
from gradatlas.plans.lookups import resolve_institution_locations
from gradatlas.plans.release_load import plan_load
from gradatlas.runtime.files import exists, is_directory, write_text_atomically
from gradatlas.runtime.scratch import (
    materialize,
    make_scratch_path,
    materialize_if_large,
    scratch_scope,
)
from gradatlas.runtime.session import run_concurrently
from gradatlas.sinks.exports import write_csv_parts_atomically, write_csv
from gradatlas.sinks.quarantine import Quarantine
from gradatlas.sinks.tables import write_table
from gradatlas.sinks.versioned import Batch, VersionedTable

_BUILD_BATCH = Batch("build")


class Publication:
    """Manages the history, locations, expansion table and CSV export under ``folder``.

    The expansion table flags subtotal rows, because a source row may have the same degree level.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.export = f"{folder}/expansion.csv"

    def build(self, inputs: RawInputs, quarantine: Quarantine) -> None:
        """Build all outputs from every release ever listed. No-op if they are already built."""
        if exists(self.spark, f"{self.folder}/built"):
            return

        def load_counts() -> DataFrame:
            files = inputs.release_files
            manifest = plan_load(
                inputs.listing_pages, files, quarantine, inputs.template
            )
            records = with_text_columns(
                stack_files(files, manifest, RELEASE_KEY),
                [*CELL_KEY_COLUMNS, *COUNT_COLUMNS],
            )
            history = VersionedTable.create(
                self.spark, f"{self.folder}/history", records.schema
            )
            history.append(records, _BUILD_BATCH)
            return materialize_if_large(graduate_count_history(history.read()))

        def materialize_lookup(kind: str) -> DataFrame:
            return materialize(load_lookup(inputs.lookup_files, kind, quarantine))

        with scratch_scope(self.spark):
            counts, *lookups = run_concurrently(
                self.spark,
                [
                    load_counts,
                    partial(materialize_lookup, "crosswalk"),
                    partial(materialize_lookup, "locations"),
                ],
            )
            locations = write_table(
                resolve_institution_locations(*lookups), f"{self.folder}/places"
            )
            expansion = _build_expansion_with_subtotal_flag(counts, locations)
            table = VersionedTable.create(
                self.spark, f"{self.folder}/expansion_table", expansion.schema
            )
            table.append(expansion, _BUILD_BATCH, ["opeid"])
            write_csv(table.read().select(*EXPANSION_COLUMNS), self.export)
        write_text_atomically(self.spark, f"{self.folder}/built", "")

    def retract(self, releases: DataFrame, *, single_file: bool = False) -> DataFrame:
        """Remove ``releases`` from all outputs and return a before/after diff of each series.

        Only the affected institutions are recomputed from the stored history. The history is
        updated last, so a retry completes an interrupted retraction and returns the same report.
        The export is written in parallel as part files, and the previous one is kept at a hidden
        sibling path. With ``single_file``, one task writes the export as a single file.
        """
        history = VersionedTable(self.spark, f"{self.folder}/history")
        table = VersionedTable(self.spark, f"{self.folder}/expansion_table")
        retraction_id = f"retraction from history {history.head.version}"
        base_commit = next(
            commit for commit in table.commits() if retraction_id not in commit.applied
        )

        with scratch_scope(self.spark):
            releases = materialize(releases.select(*RELEASE_KEY))
            affected_ids = materialize(
                history.read_matching(releases).select("institution").distinct()
            )
            if has_matches := not affected_ids.isEmpty():
                counts = graduate_count_history(history.read(), "site")
                counts = materialize(
                    skew_join(counts, affected_ids, ["institution"], "left_semi")
                )
                counts = materialize_if_large(
                    skew_join(counts, releases, RELEASE_KEY, "left_anti")
                )
                locations = self.spark.read.parquet(f"{self.folder}/places")
                expansion = _build_expansion_with_subtotal_flag(
                    counts.drop("site"), locations
                )
                table.replace(
                    affected_ids.toDF("opeid"),
                    expansion,
                    Batch(retraction_id, table.head.version),
                )
            if single_file and (has_matches or is_directory(self.spark, self.export)):
                write_csv(
                    table.read().select(*EXPANSION_COLUMNS),
                    self.export,
                    single_file=True,
                )
            elif has_matches:
                write_csv_parts_atomically(
                    table.read().select(*EXPANSION_COLUMNS), self.export
                )
            if has_matches:
                history.replace(releases, history.read().limit(0))
        return diff_series(table.read(base_commit), table.read())


def diff_series(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each series' date and count across two table versions and classify the ``change``."""
    snapshots = {"before": before, "after": after}
    details = [
        snapshot.filter(~col("is_subtotal")).select(
            "opeid",
            "degree_level",
            col("date_release").alias(f"date_{suffix}"),
            col("grad_count").alias(f"graduates_{suffix}"),
        )
        for suffix, snapshot in snapshots.items()
    ]
    change_type = (
        when(col("date_after").isNull(), "removed")
        .when(col("date_before").isNull(), "added")
        .when(col("date_before") != col("date_after"), "redated")
        .when(~col("graduates_before").eqNullSafe(col("graduates_after")), "recounted")
        .otherwise("kept")
    )
    return (
        DataFrame.unionByName(*details, allowMissingColumns=True)
        .groupBy("opeid", "degree_level")
        .agg(
            *(F.min(f"date_{suffix}").alias(f"date_{suffix}") for suffix in snapshots),
            *(
                overflow_safe_sum(f"graduates_{suffix}").alias(f"graduates_{suffix}")
                for suffix in snapshots
            ),
        )
        .withColumn("change", change_type)
    )


def _build_expansion_with_subtotal_flag(
    counts: DataFrame, locations: DataFrame
) -> DataFrame:
    details, subtotals = build_expansion_parts(counts, locations)
    details = details.select(*EXPANSION_COLUMNS, lit(False).alias("is_subtotal"))
    return details.unionByName(subtotals.withColumn("is_subtotal", lit(True)))


def run_release_retraction(
    spark: SparkSession, data_dir: str, store: str | None = None, strict: bool = False
) -> DataFrame:
    """Retract delisted releases from the history, table and export, and report the changes."""
    store = store or make_scratch_path(spark, "retraction")
    inputs = RawInputs.from_tables(spark, data_dir)
    publication = Publication(spark, store)
    publication.build(inputs, Quarantine(f"{store}/rejected", strict))
    delisted = find_delisted_releases(
        materialize(parse_page_visits(inputs.listing_pages))
    )
    return publication.retract(delisted, single_file=True)
