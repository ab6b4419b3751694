"""Incremental merges and upserts that update stored tables without a full rebuild."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from gradatlas.columns import (
    CELL_KEY_COLUMNS,
    COUNT_COLUMNS,
    EXPANSION_COLUMNS,
    LOCATION_COLUMNS,
)
from gradatlas.operators.joins import skew_join
from gradatlas.operators.timeline import PeriodIndex
from gradatlas.plans.expansion import build_expansion_from_counts
from gradatlas.plans.history import SERIES_FIRST_RELEASE_SPEC, graduate_count_history
from gradatlas.plans.lookup_load import load_lookup
from gradatlas.plans.lookups import (
    MAP_INPUTS,
    resolve_institution_locations,
    deduplicate_school_locations,
)
from gradatlas.runtime.scratch import (
    materialize,
    make_scratch_path,
    materialize_if_large,
    scratch_scope,
)
from gradatlas.sinks.quarantine import Quarantine
from gradatlas.sinks.versioned import Batch, VersionedTable, get_changed_rows
from gradatlas.sources.tables import read_table, read_tables

LOAD_BATCHES = 2

# Sorting and pruning are much faster when the leading key column has high cardinality.
_CELL_KEY = list(dict.fromkeys(["institution", *CELL_KEY_COLUMNS]))


class StoredExpansion:
    """The expansion table in ``folder``, updated incrementally as release rows arrive in any order.

    The ``deciding_rows`` state table holds the small subset of the history needed to evaluate later
    rows. A merge reads this state for the institutions in its batch and never scans the history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, institution_locations: DataFrame
    ):
        self.spark = spark
        self.places = institution_locations
        self.deciding = VersionedTable.create(
            spark,
            f"{folder}/deciding_rows",
            "vintage string, institution string, degree_level string, grad_count bigint",
        )
        self.table = VersionedTable.create(
            spark,
            f"{folder}/expansion_table",
            ", ".join(
                f"{n} {'bigint' if n == 'grad_count' else 'string'}"
                for n in EXPANSION_COLUMNS
            ),
        )

    def merge(self, history: DataFrame, batch: Batch) -> None:
        """Merge a batch of release rows, skipping it if it has already been applied.

        Only institutions whose state changes are recomputed and written. The state table is
        committed last, so retrying after a failure between the two commits completes the batch.
        """
        if self.deciding.has_applied(batch):
            return
        with scratch_scope(self.spark):
            counts = materialize(
                graduate_count_history(history).dropna(subset="institution")
            )
            institutions = materialize_if_large(counts.select("institution").distinct())
            old_state = self.deciding.read_matching(institutions)
            if self.deciding.head.files:
                counts = materialize_if_large(counts.unionByName(old_state))
            new_state = materialize(SERIES_FIRST_RELEASE_SPEC.deciding_rows(counts))
            if self.deciding.head.files:
                changed = (
                    get_changed_rows(old_state, new_state)
                    .select("institution")
                    .distinct()
                )
                institutions = materialize(changed)
                new_state = skew_join(
                    new_state, institutions, ["institution"], "left_semi"
                )
            rows = materialize(build_expansion_from_counts(new_state, self.places))
            self.table.replace(institutions.toDF("opeid"), rows, batch)
            self.deciding.replace(institutions, new_state, batch)

    def merge_releases(self, history: DataFrame, vintages: Sequence[str]) -> DataFrame:
        """Merge any ``vintages`` not yet applied and return the net changes to the table."""
        # Batch names list their release labels, so the commits record which releases are merged.
        merged_vintages = {
            label for source in self.deciding.head.applied for label in source.split()
        }
        new_vintages = [label for label in vintages if label not in merged_vintages]
        # After a failure the table may be one commit ahead of the state, with that change unreported.
        applied_batches = self.deciding.head.applied.items()
        base_commit = next(
            c for c in self.table.commits() if c.applied.items() <= applied_batches
        )
        if new_vintages:
            self.merge(
                history.filter(col("vintage").isin(new_vintages)),
                Batch(" ".join(new_vintages)),
            )
        return get_changed_rows(*self.table.rewritten_since(base_commit))


def latest_cells(rows: DataFrame) -> DataFrame:
    """Return each cell's counts from its latest release and load, plus its ``first_vintage``.

    The output can be re-aggregated with more rows, so batch boundaries and replays do not affect it.
    """
    return (
        rows.groupBy(*_CELL_KEY)
        .agg(
            F.max(struct("vintage", "loaded_at", *COUNT_COLUMNS)).alias("newest"),
            F.min("first_vintage").alias("first_vintage"),
        )
        .select(*CELL_KEY_COLUMNS, "first_vintage", "newest.*")
        .select(
            *CELL_KEY_COLUMNS, "vintage", "first_vintage", *COUNT_COLUMNS, "loaded_at"
        )
    )


def upsert_latest_cells(batch_rows: DataFrame, path: str) -> VersionedTable:
    """Upsert one batch of release rows into the latest-cells table at ``path``."""
    spark = batch_rows.sparkSession
    with scratch_scope(spark):
        cells = materialize(
            latest_cells(batch_rows.withColumn("first_vintage", col("vintage")))
        )
        table = VersionedTable.create(spark, path, cells.schema)
        table.merge(cells, _CELL_KEY, latest_cells)
    return table


def split_by_load_time(history: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the history into ``num_batches`` equal ``loaded_at`` intervals, oldest first."""
    load_micros = unix_micros("loaded_at")
    first, last = history.agg(
        zeroifnull(F.min(load_micros)), zeroifnull(F.max(load_micros))
    ).first()
    step = (last - first) // num_batches + 1
    boundaries = [
        timestamp_micros(lit(first + step * i)) for i in range(num_batches + 1)
    ]
    return [
        history.filter((col("loaded_at") >= start) & (col("loaded_at") < end))
        for start, end in zip(boundaries, boundaries[1:])
    ]


def upsert_locations(directory: VersionedTable, locations: DataFrame) -> DataFrame:
    """Upsert a newer locations edition into the directory and return each school's ``action``."""
    incoming = deduplicate_school_locations(locations).select(
        "unitid", struct(*LOCATION_COLUMNS).alias("new")
    )
    stored = directory.read().select("unitid", struct(*LOCATION_COLUMNS).alias("old"))
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    changes = materialize(
        incoming.join(stored, "unitid", "left").select(
            "unitid", "new.*", action.alias("action")
        )
    )
    directory.upsert(
        changes.filter(col("action") != "unchanged").drop("action"), ["unitid"]
    )
    return changes.select("unitid", "action")


def run_expansion_release_merge(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge the latest release into the stored expansion table and return the changed rows."""
    history, crosswalk, locations = read_tables(spark, data_dir, *MAP_INPUTS)
    institution_locations = materialize(
        resolve_institution_locations(crosswalk, locations)
    )
    expansion = StoredExpansion(
        spark, store or make_scratch_path(spark, "release-merge"), institution_locations
    )
    vintages = PeriodIndex(history, "vintage").values
    expansion.merge_releases(history, vintages[:-1])
    return expansion.merge_releases(history, vintages[-1:])


def run_latest_cell_upsert(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert the release rows in batches to maintain a table of each cell's latest counts."""
    path = f"{store or make_scratch_path(spark, 'latest-cells')}/latest_cells"
    for batch_rows in split_by_load_time(
        read_table(spark, data_dir, "release_rows"), LOAD_BATCHES
    ):
        table = upsert_latest_cells(batch_rows, path)
    return table.read()


def run_location_edition_upsert(
    spark: SparkSession, data_dir: str, store: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert the newer location files into the stored school directory."""
    locations, files = read_tables(spark, data_dir, "school_locations", "lookup_files")
    store = store or make_scratch_path(spark, "directory")
    initial_locations = deduplicate_school_locations(locations)
    directory = VersionedTable.create(
        spark, f"{store}/school_directory", initial_locations.schema
    )
    directory.append(initial_locations, Batch("initial"), ["unitid"])
    updates = load_lookup(files, "locations", Quarantine(f"{store}/rejected", strict))
    actions = upsert_locations(directory, updates)
    merged = directory.read().join(actions, "unitid", "left")
    return merged.fillna({"action": "kept"}).withColumnRenamed("st", "stfip")
