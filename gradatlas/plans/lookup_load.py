"""Load the crosswalk and the school locations from their CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    create_map,
    lit,
    try_element_at,
    when,
)

from gradatlas.plans.file_records import accept_files, stack_files, with_text_columns
from gradatlas.plans.lookups import id_pairs
from gradatlas.runtime.scratch import make_scratch_path
from gradatlas.sinks.quarantine import Quarantine
from gradatlas.sinks.tables import write_table
from gradatlas.sources.csv_payloads import with_validation_results
from gradatlas.sources.tables import read_table

REQUIRED_COLUMNS = {
    "crosswalk": ["opeid", "ipedsmatch", "source"],
    "locations": ["unitid", "name", "stfip", "lat", "lon"],
}


def check_lookup_files(lookup_files: DataFrame) -> DataFrame:
    """Add validation results, ``missing_columns`` and a rejection ``reason`` for invalid files."""
    map_args = (lit(part) for entry in REQUIRED_COLUMNS.items() for part in entry)
    required = try_element_at(create_map(*map_args), col("kind"))
    reason = (
        when(required.isNull(), "unknown_kind")
        .when(col("status") != "ok", col("status"))
        .when(array_size("missing_columns") > 0, "missing_column")
    )
    return (
        with_validation_results(lookup_files)
        .withColumn("missing_columns", array_except(required, "header"))
        .withColumn("reason", reason)
    )


def load_lookup(
    lookup_files: DataFrame, kind: str, quarantine: Quarantine
) -> DataFrame:
    """Load records from the valid files of one ``kind``, with ``file_id`` and all header columns."""
    files = lookup_files.filter(col("kind") == kind)
    valid_files = accept_files(check_lookup_files(files), quarantine, f"{kind}_files")
    # Ensure the required columns exist: with no valid files there is no header to derive them from.
    return with_text_columns(
        stack_files(files, valid_files, ["file_id"]), REQUIRED_COLUMNS[kind]
    )


def run_lookup_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each crosswalk and location file and report the reason for any rejection."""
    return check_lookup_files(read_table(spark, data_dir, "lookup_files")).select(
        "file_id",
        "kind",
        coalesce("reason", "status").alias("status"),
        array_join("missing_columns", ",").alias("missing_columns"),
        "row_count",
        "ragged_count",
    )


def run_crosswalk_file_load(
    spark: SparkSession, data_dir: str, store: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the crosswalk files and store their accepted id pairs."""
    store = store or make_scratch_path(spark, "crosswalk")
    files = read_table(spark, data_dir, "lookup_files")
    crosswalk = load_lookup(files, "crosswalk", Quarantine(f"{store}/rejected", strict))
    return write_table(id_pairs(crosswalk, "file_id"), f"{store}/id_pairs")


def run_location_file_load(
    spark: SparkSession, data_dir: str, store: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the location files and store their raw records."""
    store = store or make_scratch_path(spark, "locations")
    files = read_table(spark, data_dir, "lookup_files")
    locations = load_lookup(files, "locations", Quarantine(f"{store}/rejected", strict))
    stored = write_table(locations, f"{store}/locations")
    return stored.select("file_id", *REQUIRED_COLUMNS["locations"])
