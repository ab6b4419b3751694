"""Trend analysis of each series' graduate count across releases."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    nullifzero,
    regr_slope,
    try_subtract,
    when,
)

from gradatlas.columns import SERIES_KEY_COLUMNS
from gradatlas.functions.conditions import all_not_null
from gradatlas.functions.counts import overflow_safe_sum
from gradatlas.functions.labels import quarter_index
from gradatlas.operators.timeline import collapse_consecutive_periods
from gradatlas.plans.history import SERIES_FIRST_RELEASE_SPEC, graduate_count_history
from gradatlas.runtime.scratch import materialize_if_large
from gradatlas.sources.tables import read_table

OUTLIER_FACTOR = 3
MIN_RELEASES_FOR_MEDIAN = 5
MIN_RELEASES_FOR_TREND = 4
FORECAST_QUARTERS = 4

# Fitted values below this magnitude are treated as floating-point noise.
_EPSILON = 1e-6


def get_series_counts(history: DataFrame) -> DataFrame:
    """Return the maximum graduate count per series and release.

    Each series then has at most one row per release, which keeps window partitions small.
    """
    return (
        graduate_count_history(history)
        .filter(all_not_null(SERIES_KEY_COLUMNS))
        .groupBy(*SERIES_KEY_COLUMNS, "vintage")
        .agg(F.max("grad_count").alias("grad_count"))
    )


def build_count_validity_intervals(counts: DataFrame) -> DataFrame:
    """Collapse unchanged counts into validity intervals, each with its delta from the previous."""
    series_window = Window.partitionBy(*SERIES_KEY_COLUMNS).orderBy("run")
    return collapse_consecutive_periods(
        counts, SERIES_KEY_COLUMNS, "vintage", ["grad_count"]
    ).select(
        *SERIES_KEY_COLUMNS,
        col("run_start").alias("valid_from"),
        lead("run_start").over(series_window).alias("valid_to"),
        col("run_length").alias("releases"),
        "grad_count",
        try_subtract("grad_count", lag("grad_count").over(series_window)).alias(
            "revision"
        ),
    )


def count_outliers(counts: DataFrame) -> DataFrame:
    """Return positive counts far from their series median, flagging any that is the series' first."""
    series_window = Window.partitionBy(*SERIES_KEY_COLUMNS)
    count = col("grad_count").cast("double")
    median = col("median_count")
    return (
        counts.filter(col("grad_count") > 0)
        .withColumns(
            {
                "median_count": F.median("grad_count").over(series_window),
                "is_first": col("vintage") == F.min("vintage").over(series_window),
                "releases": F.count("*").over(series_window),
            }
        )
        .filter(col("releases") >= MIN_RELEASES_FOR_MEDIAN)
        .filter((count >= median * OUTLIER_FACTOR) | (count * OUTLIER_FACTOR <= median))
        .drop("releases")
    )


def forecast_count_trend(counts: DataFrame) -> DataFrame:
    """Fit a least-squares line to each series' positive counts and extrapolate one year ahead."""
    x = quarter_index("vintage")
    y = col("grad_count")
    regressions = (
        counts.filter(y > 0)
        .groupBy(*SERIES_KEY_COLUMNS)
        .agg(
            F.count("*").cast("int").alias("points"),
            F.max("vintage").alias("last_vintage"),
            regr_slope(y, x).alias("slope"),
            avg(x).alias("mean_x"),
            avg(y).alias("mean_y"),
        )
        .filter(col("points") >= MIN_RELEASES_FOR_TREND)
    )
    x_offset = quarter_index("last_vintage") + FORECAST_QUARTERS - col("mean_x")
    forecast = greatest(col("mean_y") + col("slope") * x_offset, lit(0.0))
    return regressions.select(
        *SERIES_KEY_COLUMNS,
        "points",
        "last_vintage",
        _snap_to_zero(col("slope")).alias("slope"),
        _snap_to_zero(forecast).alias("forecast"),
    )


def first_count_drift(history: DataFrame) -> DataFrame:
    """Compare each series' first graduate count, which the map shows, with its latest count.

    Returns one row per series that has a first count. The latest count is taken as published from
    the series' last release, even if that is also its first. As on the map, zero means the value
    was suppressed. The drift is null in that case, or if either count is missing.
    """
    counts = materialize_if_large(
        graduate_count_history(history).filter(all_not_null(SERIES_KEY_COLUMNS))
    )
    first_counts = (
        SERIES_FIRST_RELEASE_SPEC.summary(counts)
        .filter(col("kept_rows") > 0)
        .select(
            *SERIES_KEY_COLUMNS,
            col("vintage").alias("first_vintage"),
            col("kept_total").try_cast("bigint").alias("first_count"),
        )
    )
    latest_counts = (
        counts.groupBy(*SERIES_KEY_COLUMNS, "vintage")
        .agg(overflow_safe_sum("grad_count").alias("graduates"))
        .groupBy(*SERIES_KEY_COLUMNS)
        .agg(
            F.max("vintage").alias("latest_vintage"),
            max_by("graduates", "vintage").alias("latest_count"),
        )
    )
    drift = try_subtract(nullifzero("latest_count"), "first_count")
    return first_counts.join(latest_counts, SERIES_KEY_COLUMNS, "left").withColumn(
        "drift", drift
    )


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < _EPSILON, 0.0).otherwise(value)


def run_count_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each series into intervals of consecutive releases with the same count."""
    return build_count_validity_intervals(
        get_series_counts(read_table(spark, data_dir, "release_rows"))
    )


def run_count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counts that are outliers relative to their series median."""
    return count_outliers(
        get_series_counts(read_table(spark, data_dir, "release_rows"))
    )


def run_count_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' count a year after its last release."""
    return forecast_count_trend(
        get_series_counts(read_table(spark, data_dir, "release_rows"))
    )


def run_first_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the drift between the counts on the map and the latest release."""
    return first_count_drift(read_table(spark, data_dir, "release_rows"))
