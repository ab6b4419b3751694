"""Resolve institution locations using the crosswalk and school location lookup tables.

Releases identify a school by *opeid* and the locations table by *unitid*; the *crosswalk* maps
opeid to unitid. Both lookups contain duplicate and conflicting rows, so each is deduplicated to one
row per join key before it is joined.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from gradatlas.columns import (
    NO_MATCH,
    LOCATION_COLUMNS,
    SERIES_KEY_COLUMNS,
    SINGLE_INSTITUTION,
)
from gradatlas.functions.conditions import all_not_null, is_not_true
from gradatlas.functions.geo import point_status
from gradatlas.operators.joins import skew_join
from gradatlas.operators.lookup import deduplicate_by_key
from gradatlas.runtime.scratch import materialize
from gradatlas.sources.tables import read_table, read_tables

MAP_INPUTS = ("release_rows", "crosswalk", "school_locations")


def is_accepted() -> Column:
    """Return a predicate that accepts a crosswalk row unless its source is ``NO_MATCH``."""
    return is_not_true(col("source") == NO_MATCH)


def id_pairs(crosswalk: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the ``opeid`` and ``unitid`` of every accepted crosswalk row."""
    accepted = crosswalk.filter(is_accepted())
    return accepted.select(*extra_columns, "opeid", col("ipedsmatch").alias("unitid"))


def get_distinct_id_pairs(crosswalk: DataFrame) -> DataFrame:
    """Return the distinct id pairs in which both ids are non-empty."""
    return (
        id_pairs(crosswalk)
        .filter((col("opeid") != "") & (col("unitid") != ""))
        .distinct()
    )


def translations(crosswalk: DataFrame, *extra_keys: str) -> DataFrame:
    """Map each ``opeid`` to the smallest ``unitid`` among its accepted matches."""
    matches = id_pairs(crosswalk, *extra_keys).filter(col("unitid").isNotNull())
    return deduplicate_by_key(matches, ["opeid", *extra_keys], ["unitid"])


def filter_named_locations(locations: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``unitid`` and ``name``, and copy ``stfip`` to the map's ``st``."""
    return locations.filter(all_not_null(["unitid", "name"])).withColumn(
        "st", col("stfip")
    )


def deduplicate_school_locations(locations: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate to one name, state and point per ``unitid``, preserving the raw values."""
    return deduplicate_by_key(
        filter_named_locations(locations), ["unitid", *extra_keys], LOCATION_COLUMNS
    )


def resolve_institution_locations(
    crosswalk: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return one row per mapped ``opeid``, with a null location if its ``unitid`` has none."""
    return skew_join(
        translations(crosswalk),
        deduplicate_school_locations(locations),
        ["unitid"],
        "left",
    )


def school_directory(locations: DataFrame) -> DataFrame:
    """Deduplicate school locations, count their distinct ``versions`` and validate coordinates."""
    schools = (
        filter_named_locations(locations)
        .select("unitid", struct(*LOCATION_COLUMNS).alias("place"))
        .distinct()
        .groupBy("unitid")
        .agg(F.min("place").alias("place"), count("*").alias("versions"))
    )
    return with_coordinates(schools.select("unitid", "place.*", "versions"))


def with_coordinates(locations: DataFrame) -> DataFrame:
    """Add ``point_status``, plus numeric ``latitude`` and ``longitude`` where it is ``ok``."""
    is_valid = col("point_status") == "ok"
    return locations.withColumn(
        "point_status", point_status(col("lat"), col("lon"))
    ).withColumns(
        {
            "latitude": when(is_valid, col("lat").try_cast("double")),
            "longitude": when(is_valid, col("lon").try_cast("double")),
        }
    )


def history_with_locations(
    history: DataFrame, crosswalk: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich each institution row in the history with its location and a match ``status``."""
    history_columns = [
        "vintage",
        *SERIES_KEY_COLUMNS,
        "cipcode",
        "grad_cohort",
        "y1_ipeds_count",
    ]
    rows = history.filter(col("inst_level") == SINGLE_INSTITUTION).select(
        *history_columns
    )
    # Materialize so Spark knows the lookup's size and can broadcast it if small, avoiding a shuffle.
    institution_locations = materialize(
        resolve_institution_locations(crosswalk, locations)
    )
    enriched = skew_join(
        rows,
        institution_locations.withColumnRenamed("opeid", "institution"),
        ["institution"],
        "left",
    )
    status = (
        when(col("unitid").isNull(), "no_unitid")
        .when(col("name").isNull(), "no_location")
        .otherwise("located")
    )
    return enriched.select(
        *history_columns, "unitid", *LOCATION_COLUMNS, status.alias("status")
    )


def run_crosswalk_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the crosswalk to one unitid per opeid."""
    return translations(read_table(spark, data_dir, "crosswalk"))


def run_school_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the locations to one row per school and validate the coordinates."""
    return school_directory(read_table(spark, data_dir, "school_locations"))


def run_history_with_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ids, names and locations to the history's institution rows, preserving the row count."""
    return history_with_locations(*read_tables(spark, data_dir, *MAP_INPUTS))
