"""Institution participation across releases: spells, churn and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    lag,
    lead,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from gradatlas.operators.timeline import PeriodIndex, collapse_consecutive_periods
from gradatlas.plans.history import is_total_row
from gradatlas.runtime.scratch import materialize_if_large
from gradatlas.sources.tables import read_table


def get_release_participation(history: DataFrame) -> tuple[DataFrame, PeriodIndex]:
    """Return the (institution, release position) pairs with a total row, and the release index."""
    pairs = materialize_if_large(
        history.filter(is_total_row()).select("institution", "vintage").distinct()
    )
    releases = PeriodIndex(pairs, "vintage")
    return (
        pairs.select("institution", releases.position("vintage").alias("position")),
        releases,
    )


def compute_participation_spells(history: DataFrame) -> DataFrame:
    """Compute each institution's participation spells (runs of consecutive releases)."""
    participation, releases = get_release_participation(history)
    spells = collapse_consecutive_periods(
        participation.dropna(), ["institution"], "position", gaps_break=True
    )
    return spells.select(
        "institution",
        col("run").alias("spell"),
        releases.at(col("run_start")).alias("first_vintage"),
        releases.at(col("run_end")).alias("last_vintage"),
        col("run_length").alias("releases"),
        (col("run_end") == len(releases)).alias("is_open"),
    )


def compute_partner_churn(history: DataFrame) -> DataFrame:
    """Count the institutions that joined, stayed, returned and departed in each release."""
    participation, releases = get_release_participation(history)
    position = col("position")
    window = Window.partitionBy("institution").orderBy("position")
    prev_position = lag("position").over(window)
    next_position = lead("position").over(window)
    presence_event = (
        when(prev_position.isNull(), "joined")
        .when(prev_position == position - 1, "stayed")
        .otherwise("returned")
    )
    departure_event = when(~next_position.eqNullSafe(position + 1), "departed")
    # Departures count toward the next release. Null institutions only ensure their release appears.
    events = participation.withColumn(
        "events", array(presence_event, departure_event)
    ).select("institution", "position", posexplode("events").alias("delay", "event"))
    event = when(col("institution").isNotNull(), col("event"))
    event_types = ["joined", "stayed", "returned", "departed"]
    return (
        events.groupBy(releases.at(position + col("delay")).alias("vintage"))
        .agg(
            count_if(event != "departed").alias("present"),
            *(
                count_if(event == event_type).alias(event_type)
                for event_type in event_types
            ),
        )
        .filter(col("vintage").isNotNull())
    )


def join_cohort_retention(history: DataFrame) -> DataFrame:
    """Group institutions into cohorts by first release and compute their retention per release."""
    participation, releases = get_release_participation(history)
    first_position = col("joined")
    position = col("position")
    cohorts = (
        participation.dropna()
        .withColumn("joined", F.min(position).over(Window.partitionBy("institution")))
        .groupBy("joined", "position")
        .count()
        .groupBy("joined")
        .agg(
            map_from_entries(collect_list(struct("position", "count"))).alias(
                "by_release"
            )
        )
    )
    cohort_size = col("by_release")[first_position]
    retained_count = zeroifnull(try_element_at("by_release", position))
    release_positions = explode(sequence(first_position, lit(len(releases))))
    return cohorts.withColumn("position", release_positions).select(
        releases.at(first_position).alias("join_vintage"),
        releases.at(position).alias("vintage"),
        (position - first_position).alias("age"),
        cohort_size.alias("cohort_size"),
        retained_count.alias("present"),
        (retained_count / cohort_size).alias("retention"),
    )


def run_participation_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report participation spells, showing which institutions paused or left after joining."""
    return compute_participation_spells(read_table(spark, data_dir, "release_rows"))


def run_partner_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report institution churn for each release."""
    return compute_partner_churn(read_table(spark, data_dir, "release_rows"))


def run_join_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each cohort of institutions that joined in the same release."""
    return join_cohort_retention(read_table(spark, data_dir, "release_rows"))
