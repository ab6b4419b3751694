"""Data coverage reports on records dropped between the release history and the map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when, zeroifnull

from gradatlas.columns import (
    ALL_COHORTS,
    ALL_PROGRAMS,
    SERIES_KEY_COLUMNS,
    SINGLE_INSTITUTION,
    STATE_AGGREGATE,
)
from gradatlas.functions.conditions import all_not_null, matches_codes
from gradatlas.functions.counts import plain_count
from gradatlas.plans.history import (
    summarize_institutions,
    is_total_row,
    summarize_series,
)
from gradatlas.plans.lookups import (
    MAP_INPUTS,
    resolve_institution_locations,
    is_accepted,
)
from gradatlas.sources.tables import read_tables


def find_unmatched_institutions(
    history: DataFrame, crosswalk: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return institutions that have counts but no location, with the lookup step that failed."""
    crosswalk_status = crosswalk.groupBy("opeid").agg(
        bool_or(is_accepted()).alias("has_accepted_row")
    )
    reason = (
        when(col("has_accepted_row").isNull(), "not_in_crosswalk")
        .when(~col("has_accepted_row"), "rejected")
        .when(col("unitid").isNull(), "null_unitid")
        .otherwise("no_location")
    )
    return (
        summarize_institutions(history)
        .join(resolve_institution_locations(crosswalk, locations), "opeid", "left")
        .filter(col("name").isNull())
        .join(crosswalk_status, "opeid", "left")
        .select(
            "opeid",
            reason.alias("reason"),
            "unitid",
            "first_vintage",
            col("row_count").alias("lost_rows"),
            col("graduates").alias("lost_graduates"),
        )
    )


def expansion_attrition(
    history: DataFrame, crosswalk: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count the rows kept, repaired and dropped at each expansion table step, per release."""
    loaded_counts = history.groupBy("vintage").agg(
        F.count("*").alias("loaded_rows"), count_if(is_total_row()).alias("total_rows")
    )
    institution_locations = resolve_institution_locations(
        crosswalk, locations
    ).withColumnRenamed("opeid", "institution")
    kept_rows = col("kept_rows")
    has_unitid = col("unitid").isNotNull()
    has_location = col("name").isNotNull()
    step_exprs = {
        "first_rows": col("first_rows"),
        "repaired_rows": when(col("donor_value").isNotNull(), col("zero_rows")),
        "dropped_zero": col("first_rows") - kept_rows,
        "dropped_crosswalk": when(~has_unitid, kept_rows),
        "dropped_location": when(has_unitid & ~has_location, kept_rows),
        "detail_rows": when(has_location, kept_rows),
    }
    step_counts = (
        summarize_series(history)
        .join(institution_locations, "institution", "left")
        .groupBy("vintage")
        .agg(*(F.sum(expr).alias(step) for step, expr in step_exprs.items()))
    )
    return loaded_counts.join(step_counts, "vintage", "left").fillna(0)


def reconcile_state_totals(
    history: DataFrame, crosswalk: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compare each state's published year-1 count with the sum over institutions located in it."""
    totals = (
        history.filter(
            matches_codes({"cipcode": ALL_PROGRAMS, "grad_cohort": ALL_COHORTS})
        )
        .filter(
            all_not_null(SERIES_KEY_COLUMNS)
            & col("inst_level").isin(SINGLE_INSTITUTION, STATE_AGGREGATE)
        )
        .groupBy("vintage", "inst_level", *SERIES_KEY_COLUMNS)
        .agg(F.sum(plain_count("y1_ipeds_count")).alias("count"))
    )
    institution_locations = resolve_institution_locations(
        crosswalk, locations
    ).withColumnRenamed("opeid", "institution")
    is_state = col("inst_level") == STATE_AGGREGATE
    count = col("count")
    return (
        totals.join(institution_locations, "institution", "left")
        .withColumn("st", when(is_state, col("institution")).otherwise(col("st")))
        .filter(all_not_null(["st", "count"]))
        .groupBy("vintage", "st", "degree_level")
        .agg(
            F.sum(when(is_state, count)).alias("published"),
            F.sum(when(~is_state, count)).alias("located"),
        )
        .withColumn("gap", zeroifnull("published") - zeroifnull("located"))
    )


def run_unmatched_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the institutions excluded from the map, with the reason for each."""
    return find_unmatched_institutions(*read_tables(spark, data_dir, *MAP_INPUTS))


def run_expansion_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each release's row counts at every step of the expansion table build."""
    return expansion_attrition(*read_tables(spark, data_dir, *MAP_INPUTS))


def run_state_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each state's graduates are missing from the map."""
    return reconcile_state_totals(*read_tables(spark, data_dir, *MAP_INPUTS))
