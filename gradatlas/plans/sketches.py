"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from gradatlas.columns import SERIES_KEY_COLUMNS, SINGLE_INSTITUTION
from gradatlas.plans.history import graduate_count_history
from gradatlas.sources.tables import read_table

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
SYMBOL_PERCENTILES = [20, 40, 60, 80, 95]

# This many counters keep the frequency error below 0.2% of the rows, so a 1.5% threshold reports
# every ID with at least 2% of the rows and none with less than 1%.
HEAVY_HITTER_COUNTERS = 2_000
HEAVY_HITTER_MIN_SHARE = 0.015
_HEAVY_HITTER_CANDIDATES = 100


def _filter_institution_rows(history: DataFrame) -> DataFrame:
    return history.filter(
        (col("inst_level") == SINGLE_INSTITUTION) & col("institution").isNotNull()
    )


def approx_release_coverage(history: DataFrame) -> DataFrame:
    """Estimate distinct institution and cell counts, both per release and cumulatively."""
    # xxhash64 skips nulls, so follow each key column with a separator to preserve its position.
    key_columns = [*SERIES_KEY_COLUMNS, "cipcode", "grad_cohort"]
    cell_hash = xxhash64(
        *(expr for name in key_columns for expr in (col(name), lit(0)))
    )
    hashes = {"institutions": xxhash64("institution"), "cells": cell_hash}
    release_sketches = (
        _filter_institution_rows(history)
        .groupBy("vintage")
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(expr, HLL_PRECISION).alias(name)
                for name, expr in hashes.items()
            ),
        )
    )
    # An unpartitioned window is safe here: there is at most one row per quarter.
    cumulative_window = Window.orderBy("vintage")
    return release_sketches.select(
        "vintage",
        "row_count",
        *(hll_sketch_estimate(name).alias(name) for name in hashes),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_so_far"
            )
            for name in hashes
        ),
    )


def approx_symbol_breaks(history: DataFrame) -> DataFrame:
    """Estimate quantiles of positive counts per release and degree level, to size map symbols."""
    positive_count = when(col("grad_count") > 0, col("grad_count"))
    probabilities = [percentile / 100 for percentile in SYMBOL_PERCENTILES]
    return (
        graduate_count_history(history)
        .filter(col("degree_level").isNotNull())
        .groupBy("vintage", "degree_level")
        .agg(
            count(positive_count).alias("row_count"),
            percentile_approx(positive_count, probabilities, QUANTILE_ACCURACY).alias(
                "breaks"
            ),
        )
        .filter(col("row_count") > 0)
        .withColumns(
            {f"p{p}": col("breaks")[i] for i, p in enumerate(SYMBOL_PERCENTILES)}
        )
        .drop("breaks")
    )


def approx_heavy_institutions(history: DataFrame) -> DataFrame:
    """Find institution IDs with an outsized share of a release's rows, such as campus chains."""
    top_k = call_function(
        "approx_top_k",
        col("institution"),
        lit(_HEAVY_HITTER_CANDIDATES),
        lit(HEAVY_HITTER_COUNTERS),
    )
    return (
        _filter_institution_rows(history)
        .groupBy("vintage")
        .agg(count("*").alias("vintage_rows"), top_k.alias("top"))
        .select(
            "vintage",
            "vintage_rows",
            inline("top").alias("institution", "estimated_rows"),
        )
        .filter(col("estimated_rows") >= col("vintage_rows") * HEAVY_HITTER_MIN_SHARE)
        .select("vintage", "institution", "vintage_rows", "estimated_rows")
    )


def run_approx_release_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct institutions and cells in each release."""
    return approx_release_coverage(read_table(spark, data_dir, "release_rows"))


def run_approx_symbol_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the class breaks for the map's symbol sizes."""
    return approx_symbol_breaks(read_table(spark, data_dir, "release_rows"))


def run_approx_heavy_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter institution IDs in each release."""
    return approx_heavy_institutions(read_table(spark, data_dir, "release_rows"))
