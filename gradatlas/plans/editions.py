"""Track changes between yearly editions of the lookup tables and their downstream impact."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from gradatlas.columns import EXPANSION_COLUMNS, LOCATION_COLUMNS
from gradatlas.operators.joins import skew_join
from gradatlas.operators.lookup import lookup_as_of
from gradatlas.operators.timeline import collapse_consecutive_periods, rank_editions
from gradatlas.plans.history import first_release_counts, summarize_institutions
from gradatlas.plans.lookups import deduplicate_school_locations, translations
from gradatlas.runtime.scratch import materialize
from gradatlas.sources.tables import read_table, read_tables


def build_location_change_history(location_editions: DataFrame) -> DataFrame:
    """Return one row per school version (SCD Type 2), with its edition range and change type."""
    editions = materialize(rank_editions(location_editions, "edition"))
    locations = deduplicate_school_locations(location_editions, "edition")
    versions = collapse_consecutive_periods(
        skew_join(locations, editions, ["edition"], costly_rows=True),
        ["unitid"],
        "position",
        LOCATION_COLUMNS,
        F.min("edition").alias("first_edition"),
        F.max("edition").alias("last_edition"),
        gaps_break=True,
    )
    school_window = Window.partitionBy("unitid").orderBy("run")
    change_type = (
        when(col("run") == 1, "new")
        .when(col("run_start") > lag("run_end").over(school_window) + 1, "returned")
        .when(col("name") != lag("name").over(school_window), "renamed")
        .otherwise("moved")
    )
    return versions.select(
        "unitid",
        "first_edition",
        "last_edition",
        *LOCATION_COLUMNS,
        change_type.alias("change"),
        (col("run_end") == editions.count()).alias("is_current"),
    ).withColumnRenamed("st", "stfip")


def expansion_synced_editions(
    history: DataFrame, crosswalk_editions: DataFrame, location_editions: DataFrame
) -> DataFrame:
    """Join first-release rows to the crosswalk and location editions as of their release year."""
    id_mappings = translations(crosswalk_editions, "edition").withColumnRenamed(
        "edition", "crosswalk_edition"
    )
    locations = deduplicate_school_locations(
        location_editions, "edition"
    ).withColumnRenamed("edition", "location_edition")
    first_releases = first_release_counts(history).select(
        col("institution").alias("opeid"),
        col("year").cast("int"),
        "degree_level",
        "grad_count",
        "date_release",
    )
    with_unitid = lookup_as_of(
        first_releases, id_mappings, "opeid", "year", "crosswalk_edition"
    )
    with_location = lookup_as_of(
        with_unitid, locations, "unitid", "year", "location_edition"
    )
    return with_location.select(
        *EXPANSION_COLUMNS, "unitid", "crosswalk_edition", "location_edition"
    )


def compute_crosswalk_refresh_impact(
    history: DataFrame, crosswalk: DataFrame, crosswalk_editions: DataFrame
) -> DataFrame:
    """Return the institutions whose unitid would change under the latest crosswalk edition."""
    latest_edition = crosswalk_editions.select(F.max("edition")).scalar()
    latest_crosswalk = crosswalk_editions.filter(col("edition") == latest_edition)
    old_unitid = col("old_unitid")
    new_unitid = col("new_unitid")
    change_type = (
        when(old_unitid.isNull(), "gained")
        .when(new_unitid.isNull(), "lost")
        .otherwise("repointed")
    )
    return (
        translations(crosswalk)
        .withColumnRenamed("unitid", "old_unitid")
        .join(
            translations(latest_crosswalk).withColumnRenamed("unitid", "new_unitid"),
            "opeid",
            "full",
        )
        .filter(~old_unitid.eqNullSafe(new_unitid))
        .join(summarize_institutions(history), "opeid")
        .select(
            "opeid", old_unitid, new_unitid, change_type.alias("change"), "graduates"
        )
    )


def run_location_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each school's renames, moves and closures."""
    return build_location_change_history(
        read_table(spark, data_dir, "location_editions")
    )


def run_expansion_synced_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the location of each first-release row using the lookups as of its release year."""
    return expansion_synced_editions(
        *read_tables(
            spark, data_dir, "release_rows", "crosswalk_editions", "location_editions"
        )
    )


def run_crosswalk_refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of switching to the latest crosswalk edition."""
    return compute_crosswalk_refresh_impact(
        *read_tables(spark, data_dir, "release_rows", "crosswalk", "crosswalk_editions")
    )
