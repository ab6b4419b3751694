"""Derive each series' first release and graduate count from the loaded release rows.

A *series* is one degree level of one institution. Every release republishes it as a *total
row* that covers all programs and cohorts.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, when

from gradatlas.columns import (
    ALL_COHORTS,
    ALL_DEGREE_LEVELS,
    ALL_PROGRAMS,
    COUNT_COLUMNS,
    INSTITUTION_TOTAL_CODES,
    SERIES_KEY_COLUMNS,
    SINGLE_INSTITUTION,
)
from gradatlas.functions.conditions import all_not_null, matches_codes
from gradatlas.functions.counts import row_total
from gradatlas.functions.labels import quarter_index, release_month, release_period
from gradatlas.operators.first_release import FirstReleaseOperators
from gradatlas.operators.subtotals import with_subtotals
from gradatlas.runtime.scratch import make_scratch_path, materialize_if_large
from gradatlas.sinks.tables import write_table
from gradatlas.sources.tables import read_table

HISTORY_ORDER = ["vintage", *SERIES_KEY_COLUMNS]

SERIES_FIRST_RELEASE_SPEC = FirstReleaseOperators(
    SERIES_KEY_COLUMNS, "vintage", "grad_count"
)
PROGRAM_FIRST_RELEASE_SPEC = FirstReleaseOperators(
    [*SERIES_KEY_COLUMNS, "cipcode"], "vintage", "grad_count"
)


def is_total_row() -> Column:
    return matches_codes(INSTITUTION_TOTAL_CODES)


def grad_count() -> Column:
    """Return a row's graduate count: the sum of its year-1, year-5 and year-10 counts."""
    return row_total(COUNT_COLUMNS).alias("grad_count")


def graduate_count_history(history: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the graduate count of every total row, including duplicates."""
    return history.filter(is_total_row()).select(
        *HISTORY_ORDER, grad_count(), *extra_columns
    )


def first_release_counts(history: DataFrame) -> DataFrame:
    """Return each series' first-release rows with date columns; backfill or drop zero counts."""
    repaired = SERIES_FIRST_RELEASE_SPEC.repaired_rows(graduate_count_history(history))
    return repaired.withColumns(release_period("vintage"))


def summarize_series(history: DataFrame) -> DataFrame:
    """Return one first-release summary row per series, for jobs that only need aggregates."""
    return SERIES_FIRST_RELEASE_SPEC.summary(graduate_count_history(history))


def summarize_institutions(history: DataFrame) -> DataFrame:
    """Summarize ``first_release_counts`` by ``opeid``: first vintage, row count and graduates."""
    return (
        summarize_series(history)
        .filter(col("institution").isNotNull() & (col("kept_rows") > 0))
        .groupBy(col("institution").alias("opeid"))
        .agg(
            F.min("vintage").alias("first_vintage"),
            F.sum("kept_rows").alias("row_count"),
            F.sum("kept_total").try_cast("bigint").alias("graduates"),
        )
    )


def earliest_release(history: DataFrame) -> DataFrame:
    """Return each series' first release and its first release with a non-zero count."""
    return SERIES_FIRST_RELEASE_SPEC.earliest(graduate_count_history(history)).select(
        *SERIES_KEY_COLUMNS,
        col("vintage").alias("first_vintage"),
        col("donor_release").alias("first_counted_vintage"),
    )


def zero_count_repairs(history: DataFrame) -> DataFrame:
    """Return series with a zero first-release count and the release that backfills it, if any."""
    return (
        summarize_series(history)
        .filter(col("zero_rows") > 0)
        .select(
            *SERIES_KEY_COLUMNS,
            col("vintage").alias("first_vintage"),
            "zero_rows",
            col("donor_release").alias("donor_vintage"),
            col("donor_value").alias("donor_count"),
            when(col("donor_value").isNull(), "dropped")
            .otherwise("repaired")
            .alias("outcome"),
        )
    )


def get_program_first_release(history: DataFrame) -> DataFrame:
    """Return the program-level equivalent of ``first_release_counts``."""
    programs = history.filter(
        matches_codes({"inst_level": SINGLE_INSTITUTION, "grad_cohort": ALL_COHORTS})
        & all_not_null(SERIES_KEY_COLUMNS)
        & (col("cipcode") != ALL_PROGRAMS)
    ).select(*PROGRAM_FIRST_RELEASE_SPEC.keys, "vintage", grad_count())
    return PROGRAM_FIRST_RELEASE_SPEC.repaired_rows(programs).select(
        *PROGRAM_FIRST_RELEASE_SPEC.keys,
        "vintage",
        release_month("vintage").alias("date_release"),
        "grad_count",
    )


def add_degree_subtotals(history: DataFrame) -> DataFrame:
    """Return all total rows plus a subtotal across degree levels per release and institution."""
    counts = materialize_if_large(graduate_count_history(history))
    return with_subtotals(counts, "degree_level", ["grad_count"], ALL_DEGREE_LEVELS)


def build_release_calendar(history: DataFrame) -> DataFrame:
    """Return each release's date, months since the previous release, row count and load times."""
    releases = history.groupBy("vintage").agg(
        count("*").alias("row_count"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    # An unpartitioned window is safe here: there is at most one row per quarter.
    previous_vintage = lag("vintage").over(Window.orderBy("vintage"))
    elapsed_quarters = quarter_index("vintage") - quarter_index("previous_vintage")
    return releases.withColumn("previous_vintage", previous_vintage).select(
        "vintage",
        *(column.alias(name) for name, column in release_period("vintage").items()),
        "previous_vintage",
        (elapsed_quarters * 3).alias("months_since_previous"),
        "row_count",
        "first_loaded_at",
        "last_loaded_at",
    )


def run_graduate_count_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the graduate count of every series in every release, in chronological order."""
    counts = materialize_if_large(
        graduate_count_history(read_table(spark, data_dir, "release_rows"))
    )
    output_dir = output_dir or make_scratch_path(spark, "graduate-counts")
    return write_table(
        counts, f"{output_dir}/graduate_count_history", order_by=HISTORY_ORDER
    )


def run_earliest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each series first appeared and when it first had a non-zero count."""
    return earliest_release(read_table(spark, data_dir, "release_rows"))


def run_first_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' first-release rows as originally published."""
    counts = graduate_count_history(read_table(spark, data_dir, "release_rows"))
    return SERIES_FIRST_RELEASE_SPEC.published_rows(counts)


def run_first_release_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each series' first-release rows with backfilled counts and date columns."""
    counts = first_release_counts(read_table(spark, data_dir, "release_rows"))
    output_dir = output_dir or make_scratch_path(spark, "first-release")
    return write_table(counts, f"{output_dir}/first_release_counts")


def run_zero_count_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zero first-release counts and the values that replace them."""
    return zero_count_repairs(read_table(spark, data_dir, "release_rows"))


def run_program_first_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first release of each program at each institution."""
    return get_program_first_release(read_table(spark, data_dir, "release_rows"))


def run_history_degree_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each institution's subtotal across degree levels to every release."""
    return add_degree_subtotals(read_table(spark, data_dir, "release_rows"))


def run_release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report release dates, intervals, row counts and load time ranges."""
    return build_release_calendar(read_table(spark, data_dir, "release_rows"))
