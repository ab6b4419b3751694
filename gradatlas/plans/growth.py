"""Partnership growth metrics and map animation frames, all derived from ``build_mapped_series``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    rank,
    when,
    zeroifnull,
)

from gradatlas.columns import DEGREE_LEVELS
from gradatlas.operators.timeline import PeriodIndex, compute_running_totals
from gradatlas.plans.expansion import read_mapped_series, build_subtotal_rows
from gradatlas.plans.lookups import deduplicate_school_locations
from gradatlas.runtime.scratch import materialize
from gradatlas.sources.tables import read_table

LABELS_PER_STATE = 3


def build_expansion_timeline(series: DataFrame) -> DataFrame:
    """Count new and cumulative institutions and graduates per release month and degree level."""
    additions = materialize(
        series.filter(col("degree_level").isNotNull())
        .groupBy("date_release", "degree_level")
        .agg(
            count("*").alias("new_institutions"),
            F.sum("kept_total").alias("new_graduates"),
        )
    )
    total_columns = {
        "new_institutions": "total_institutions",
        "new_graduates": "total_graduates",
    }
    month_index = PeriodIndex(additions, "date_release")
    timeline = compute_running_totals(
        additions,
        ["degree_level"],
        "date_release",
        month_index,
        total_columns,
        from_start=True,
    )
    metrics = [*total_columns, *total_columns.values()]
    return timeline.withColumns(
        {name: zeroifnull(name).try_cast("bigint") for name in metrics}
    )


def build_map_frames(series: DataFrame) -> DataFrame:
    """Return each institution's cumulative totals for every frame since its first appearance."""
    additions = materialize(
        series.groupBy("opeid", "date_release", "lat", "lon").agg(
            F.sum("kept_total").alias("new_graduates"),
            count("degree_level").alias("new_levels"),
            lit(1).alias("addition"),
        )
    )
    total_columns = {
        "new_graduates": "graduates",
        "new_levels": "degree_levels",
        "addition": "additions",
    }
    month_index = PeriodIndex(additions, "date_release")
    return compute_running_totals(
        additions, ["opeid"], "date_release", month_index, total_columns
    ).select(
        col("date_release").alias("frame"),
        "opeid",
        col("graduates").try_cast("bigint").alias("graduates"),
        col("degree_levels").cast("int"),
        col("additions").eqNullSafe(col("addition")).alias("is_new"),
        "lat",
        "lon",
    )


def state_coverage_growth(series: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the share of each state's schools that are partners as of each release month."""
    school_releases = materialize(series.select("unitid", "st", "date_release"))
    new_partner_counts = (
        school_releases.groupBy("unitid", "st")
        .agg(F.min("date_release").alias("date_release"))
        .groupBy("st", "date_release")
        .agg(count("*").alias("new_partners"))
    )
    schools_per_state = (
        deduplicate_school_locations(locations)
        .filter(col("st").isNotNull())
        .groupBy("st")
        .agg(count("*").alias("schools"))
    )
    running_totals = compute_running_totals(
        schools_per_state.join(new_partner_counts, "st", "left"),
        ["st"],
        "date_release",
        PeriodIndex(school_releases, "date_release"),
        {"new_partners": "partners"},
        from_start=True,
    )
    return (
        running_totals.select(
            "st", "date_release", "schools", "new_partners", "partners"
        )
        .fillna(0)
        .withColumn("coverage", col("partners") / col("schools"))
    )


def expansion_cube(series: DataFrame) -> DataFrame:
    """Aggregate a cube over the map's three filter dimensions; ``margin`` is the grouping ID."""
    dimensions = ["st", "degree_level", "date_release"]
    return (
        series.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("margin"),
            F.sum("kept_rows").alias("row_count"),
            count_distinct("opeid").alias("institutions"),
            F.sum("kept_total").try_cast("bigint").alias("graduates"),
        )
        .select("margin", *dimensions, "row_count", "institutions", "graduates")
    )


def top_joiners(series: DataFrame, max_rank: int = LABELS_PER_STATE) -> DataFrame:
    """Return the top institutions by new graduates per state and release month, including ties."""
    # Spark applies the rank limit per task before the shuffle, so no state is shuffled in full.
    rank_window = Window.partitionBy("date_release", "st").orderBy(desc("grad_count"))
    return (
        build_subtotal_rows(series)
        .filter(col("grad_count") > 0)
        .withColumn("place", rank().over(rank_window))
        .filter(col("place") <= max_rank)
        .select("date_release", "opeid", "st", "place", "name", "grad_count")
    )


def build_degree_level_matrix(series: DataFrame) -> DataFrame:
    """Pivot to one row per institution, with the first release month of each degree level."""
    level = col("degree_level")
    month = col("date_release")
    return series.groupBy("opeid").agg(
        F.min(month).alias("joined"),
        F.max(month).alias("last_addition"),
        *(
            F.min(when(level == code, month)).alias(f"level_{code}")
            for code in DEGREE_LEVELS
        ),
        count_if(~level.isin(DEGREE_LEVELS)).cast("int").alias("other_levels"),
    )


def run_expansion_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the partnership growth timeline per degree level."""
    return build_expansion_timeline(read_mapped_series(spark, data_dir))


def run_map_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the frames of the animated map."""
    return build_map_frames(read_mapped_series(spark, data_dir))


def run_state_coverage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partnership coverage per state over time."""
    locations = read_table(spark, data_dir, "school_locations")
    return state_coverage_growth(read_mapped_series(spark, data_dir), locations)


def run_expansion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the totals for every combination of map filters."""
    return expansion_cube(read_mapped_series(spark, data_dir))


def run_top_joiners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top-ranked institutions to label on the map."""
    return top_joiners(read_mapped_series(spark, data_dir))


def run_degree_level_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first release month for each institution and degree level."""
    return build_degree_level_matrix(read_mapped_series(spark, data_dir))
