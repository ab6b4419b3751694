"""Benchmark each program's graduate earnings against the same program across institutions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, shiftright, struct

from gradatlas.columns import (
    ALL_COHORTS,
    ALL_PROGRAMS,
    COUNT_COLUMNS,
    EARNINGS_COLUMNS,
    SERIES_KEY_COLUMNS,
    SINGLE_INSTITUTION,
)
from gradatlas.functions.conditions import all_not_null, matches_codes
from gradatlas.functions.counts import plain_count
from gradatlas.operators.joins import skew_join
from gradatlas.runtime.scratch import materialize
from gradatlas.sources.tables import read_table

# Years after graduation, in the same order as EARNINGS_COLUMNS and COUNT_COLUMNS.
HORIZONS = (1, 5, 10)
PEER_GROUP = ["degree_level", "cipcode", "horizon"]

# Earnings are below 2 ** 30, giving at most 2 ** 15 buckets of at most 2 ** 15 distinct values.
_BUCKET_BITS = 15


def get_latest_earnings(history: DataFrame) -> DataFrame:
    """Return the latest record with positive ``earnings`` and ``graduates``.

    The result has one row per institution, degree level, program and horizon.
    """
    horizon_structs = (
        struct(
            lit(years).alias("horizon"),
            plain_count(earnings_col).alias("earnings"),
            plain_count(count_col).alias("graduates"),
        )
        for years, earnings_col, count_col in zip(
            HORIZONS, EARNINGS_COLUMNS, COUNT_COLUMNS
        )
    )
    return (
        history.filter(
            matches_codes(
                {"inst_level": SINGLE_INSTITUTION, "grad_cohort": ALL_COHORTS}
            )
        )
        .filter(all_not_null(SERIES_KEY_COLUMNS) & (col("cipcode") != ALL_PROGRAMS))
        .select(
            *SERIES_KEY_COLUMNS, "cipcode", "vintage", inline(array(*horizon_structs))
        )
        .filter((col("earnings") > 0) & (col("graduates") > 0))
        .groupBy("institution", *PEER_GROUP)
        .agg(F.max(struct("vintage", "graduates", "earnings")).alias("newest"))
        .select(
            "institution",
            *PEER_GROUP,
            "newest.vintage",
            "newest.earnings",
            "newest.graduates",
        )
    )


def rank_earnings(observations: DataFrame) -> DataFrame:
    """Compute the weighted percentile rank (``standing``) of each earnings value in its peer group.

    Each row also includes the group's size (``peers``) and weighted median (``benchmark``).
    The cumulative sum of graduates is computed within earnings buckets and then across buckets,
    so window partitions stay bounded regardless of group size.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("weight", "members")]
    earnings_weights = (
        observations.groupBy(*PEER_GROUP, "earnings")
        .agg(F.sum("graduates").alias("weight"), count("*").alias("members"))
        .withColumn("band", shiftright("earnings", _BUCKET_BITS))
    )
    peer_window = Window.partitionBy(*PEER_GROUP)
    bucket_totals = (
        earnings_weights.groupBy(*PEER_GROUP, "band")
        .agg(*sum_exprs)
        .select(
            *PEER_GROUP,
            "band",
            (F.sum("weight").over(peer_window.orderBy("band")) - col("weight")).alias(
                "below_band"
            ),
            F.sum("weight").over(peer_window).alias("total"),
            F.sum("members").over(peer_window).alias("peers"),
        )
    )
    bucket_window = Window.partitionBy(*PEER_GROUP, "band").orderBy("earnings")
    cumulative_weights = materialize(
        earnings_weights.withColumn("within_band", F.sum("weight").over(bucket_window))
        .join(bucket_totals, [*PEER_GROUP, "band"])
        .withColumn("up_to", col("below_band") + col("within_band"))
    )
    upper_half = cumulative_weights.filter(2 * col("up_to") >= col("total"))
    medians = upper_half.groupBy(*PEER_GROUP).agg(F.min("earnings").alias("benchmark"))
    percentile_rank = (col("up_to") - col("weight") / 2) / col("total")
    return skew_join(cumulative_weights, medians, PEER_GROUP).select(
        *PEER_GROUP, "earnings", "peers", "benchmark", percentile_rank.alias("standing")
    )


def program_earnings_benchmark(history: DataFrame) -> DataFrame:
    """Compare ``get_latest_earnings`` across institutions by program, degree level and horizon.

    ``benchmark`` is the peer group's median, weighted by graduates. ``standing`` is the share of
    the group's graduates in programs with lower earnings, with ties counted at half weight.
    """
    observations = materialize(get_latest_earnings(history))
    earnings_ranks = materialize(rank_earnings(observations))
    ranked_observations = skew_join(
        observations, earnings_ranks, [*PEER_GROUP, "earnings"]
    )
    return ranked_observations.select(
        *observations.columns, "peers", "benchmark", "standing"
    )


def run_program_earnings_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each program's latest earnings within its peer group, weighted by graduates."""
    return program_earnings_benchmark(read_table(spark, data_dir, "release_rows"))
