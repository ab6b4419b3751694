"""Data quality reports for the loaded release history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_or,
    call_function,
    col,
    count_distinct,
    count_if,
    explode,
    getbit,
    inline,
    length,
    lit,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from gradatlas.columns import (
    ALL_COHORTS,
    ALL_PROGRAMS,
    CELL_KEY_COLUMNS,
    COUNT_COLUMNS,
    EARNINGS_COLUMNS,
    PUBLISHED_COLUMNS,
    SERIES_KEY_COLUMNS,
    SINGLE_INSTITUTION,
)
from gradatlas.functions.conditions import all_not_null
from gradatlas.functions.counts import leading_integer, plain_count
from gradatlas.operators.joins import skew_join
from gradatlas.operators.timeline import PeriodIndex
from gradatlas.runtime.scratch import materialize_if_large
from gradatlas.runtime.sizing import deal_out
from gradatlas.sources.tables import read_table

# Releases per 64-bit mask. The lowest bit is reserved for the release preceding the block.
_RELEASES_PER_MASK = 60


def _count_column_values(history: DataFrame, columns: list[str]) -> DataFrame:
    """Count the occurrences of each value per release and column."""
    return (
        history.unpivot("vintage", columns, "column_name", "value")
        .groupBy("vintage", "column_name", "value")
        .agg(F.count("*").alias("copies"))
    )


def audit_count_text(history: DataFrame) -> DataFrame:
    """Return the count strings that are not canonical integers, with their parsed values."""
    # Aggregate first so that parsing runs per distinct string rather than per row.
    parsed_values = (
        _count_column_values(history, COUNT_COLUMNS)
        .groupBy("column_name", col("value").alias("raw_text"))
        .agg(
            any_value(leading_integer("value")).alias("parsed"),
            F.sum("copies").alias("row_count"),
            F.min("vintage").alias("first_vintage"),
        )
    )
    return parsed_values.filter(col("raw_text") != col("parsed").cast("string"))


def profile_release_columns(history: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts and the maximum length per release and column."""
    value, frequency = col("value"), col("copies")
    return (
        _count_column_values(history, PUBLISHED_COLUMNS)
        .groupBy("vintage", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            F.sum(when(value == "", frequency).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def find_duplicate_cells(history: DataFrame) -> DataFrame:
    """Find cells duplicated within a release and report whether their counts conflict."""
    duplicate_type = (
        when(col("versions") > 1, "conflict")
        .when(col("loads") > 1, "reloaded")
        .otherwise("repeated")
    )
    # Two distinct counts triple the shuffled rows, so first filter out the many unique cells with
    # a cheap count by key hash. A hash collision only lets a unique cell past this prefilter.
    hashed = history.select(
        "vintage", *CELL_KEY_COLUMNS, *COUNT_COLUMNS, "loaded_at"
    ).withColumn("cell", xxhash64("vintage", *CELL_KEY_COLUMNS))
    duplicate_hashes = (
        hashed.groupBy("cell").count().filter(col("count") > 1).select("cell")
    )
    return (
        skew_join(hashed, materialize_if_large(duplicate_hashes), ["cell"], "left_semi")
        .groupBy("vintage", *CELL_KEY_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            count_distinct(struct(*COUNT_COLUMNS)).alias("versions"),
            count_distinct("loaded_at").alias("loads"),
        )
        .filter(col("row_count") > 1)
        .withColumn("verdict", duplicate_type)
    )


def reconcile_margins(history: DataFrame) -> DataFrame:
    """Find series whose year-1 total differs from the sum over their programs or cohorts."""
    group_keys = ["vintage", *SERIES_KEY_COLUMNS]
    all_programs = col("cipcode") == ALL_PROGRAMS
    all_cohorts = col("grad_cohort") == ALL_COHORTS
    axis_filters = {
        "program": all_cohorts & ~all_programs,
        "cohort": all_programs & ~all_cohorts,
    }
    count = col("count")
    breakdowns = [
        struct(
            lit(axis).alias("axis"),
            F.sum(when(condition, count)).alias("summed"),
            count_if(condition & count.isNull()).alias("unreadable_rows"),
        )
        for axis, condition in axis_filters.items()
    ]
    return (
        history.filter(col("inst_level") == SINGLE_INSTITUTION)
        .filter(all_not_null(CELL_KEY_COLUMNS) & (all_programs | all_cohorts))
        .withColumn("count", plain_count("y1_ipeds_count"))
        .groupBy(*group_keys)
        .agg(
            F.sum(when(all_programs & all_cohorts, count)).alias("published"),
            array(*breakdowns).alias("breakdowns"),
        )
        .select(*group_keys, "published", inline("breakdowns"))
        .withColumn("gap", col("published") - col("summed"))
        .filter(col("gap") != 0)
        .select(*group_keys, "axis", "published", "summed", "gap", "unreadable_rows")
    )


def release_diff(history: DataFrame) -> DataFrame:
    """Return the cells added, removed or changed in each release relative to the previous one.

    Each distinct version of a cell's values gets a bitmask of the releases that contain it. The
    cell differs wherever adjacent bits of any mask differ, which avoids joins and per-cell arrays.
    """
    releases = PeriodIndex(history, "vintage")
    index, block, bit, mask = (col(name) for name in ("index", "block", "bit", "mask"))
    blocks = sequence(
        *((idx / _RELEASES_PER_MASK).cast("int") for idx in (index - 1, index))
    )
    offset = index - block * _RELEASES_PER_MASK
    release_bit = call_function("shiftleft", lit(1).cast("bigint"), offset)
    version_keys = [*CELL_KEY_COLUMNS, "block", *EARNINGS_COLUMNS, *COUNT_COLUMNS]
    cell_masks = (
        history.withColumn("index", releases.position("vintage") - 1)
        .withColumn("block", explode(blocks))
        .transform(deal_out, *version_keys, rows=history.count())
        .groupBy(*version_keys)
        .agg(bit_or(release_bit).alias("mask"))
        .groupBy(*CELL_KEY_COLUMNS, "block")
        .agg(
            bit_or(mask).alias("present"),
            bit_or(mask.bitwiseXOR(shiftleft(mask, 1))).alias("flips"),
        )
    )
    position = block * _RELEASES_PER_MASK + bit + 1
    change_type = (
        when(getbit("present", bit - 1) == 0, "added")
        .when(getbit("present", bit) == 0, "removed")
        .otherwise("changed")
    )
    bit_positions = sequence(lit(1), lit(min(len(releases), _RELEASES_PER_MASK)))
    return (
        cell_masks.withColumn("bit", explode(bit_positions))
        .filter((getbit("flips", bit) == 1) & (position <= len(releases)))
        .select(
            releases.at(position).alias("vintage"),
            *CELL_KEY_COLUMNS,
            releases.at(position - 1).alias("previous_vintage"),
            change_type.alias("change"),
        )
    )


def run_count_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-canonical count strings and their parsed values."""
    return audit_count_text(read_table(spark, data_dir, "release_rows"))


def run_release_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every published column in every release."""
    return profile_release_columns(read_table(spark, data_dir, "release_rows"))


def run_repeated_cell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate cells as conflicting, reloaded or repeated within a load."""
    return find_duplicate_cells(read_table(spark, data_dir, "release_rows"))


def run_margin_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the totals against their program and cohort breakdowns."""
    return reconcile_margins(read_table(spark, data_dir, "release_rows"))


def run_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cell-level changes between consecutive releases."""
    return release_diff(read_table(spark, data_dir, "release_rows"))
