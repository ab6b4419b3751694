"""Build the expansion table: each series' first release, graduate count and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradatlas.columns import ALL_DEGREE_LEVELS, EXPANSION_COLUMNS, LOCATION_COLUMNS
from gradatlas.functions.labels import release_month, release_period
from gradatlas.operators.subtotals import compute_subtotals
from gradatlas.plans.history import (
    HISTORY_ORDER,
    SERIES_FIRST_RELEASE_SPEC,
    graduate_count_history,
)
from gradatlas.plans.lookups import MAP_INPUTS, resolve_institution_locations
from gradatlas.runtime.scratch import (
    materialize,
    make_scratch_path,
    materialize_if_large,
)
from gradatlas.sinks.tables import write_table
from gradatlas.sources.tables import read_tables


def build_mapped_series(
    counts: DataFrame, institution_locations: DataFrame
) -> DataFrame:
    """Return one row per series included in the map, with its release date and location.

    ``kept_rows`` and ``kept_total`` are the series' row count and graduate total in the expansion
    table. Map layers build on this aggregate, so a school chain with many tied rows causes no skew.
    """
    return _filter_mapped_series(_summarize_all_series(counts, institution_locations))


def build_expansion_parts(
    counts: DataFrame, institution_locations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the detail rows and subtotal rows. ``counts`` should be cheap to scan twice."""
    series = materialize(_summarize_all_series(counts, institution_locations))
    return _build_detail_rows(counts, series), build_subtotal_rows(
        _filter_mapped_series(series)
    )


def _summarize_all_series(
    counts: DataFrame, institution_locations: DataFrame
) -> DataFrame:
    """Summarize each series and left join its location.

    Series without a location are retained because they can also be hot keys in the history.
    """
    return SERIES_FIRST_RELEASE_SPEC.summary(counts).join(
        institution_locations, col("institution") == col("opeid"), "left"
    )


def _filter_mapped_series(series: DataFrame) -> DataFrame:
    return series.filter((col("kept_rows") > 0) & col("name").isNotNull()).select(
        "opeid",
        "degree_level",
        "vintage",
        release_month("vintage").alias("date_release"),
        "donor_value",
        "kept_rows",
        "kept_total",
        "unitid",
        *LOCATION_COLUMNS,
    )


def _build_detail_rows(counts: DataFrame, series: DataFrame) -> DataFrame:
    """Return the repaired first-release rows of each mapped series, including ties."""
    mapped_series = _filter_mapped_series(series).withColumnRenamed(
        "opeid", "institution"
    )
    first_releases = mapped_series.select(
        *HISTORY_ORDER, "donor_value", "unitid", *LOCATION_COLUMNS
    )
    return (
        SERIES_FIRST_RELEASE_SPEC.repair(
            SERIES_FIRST_RELEASE_SPEC.rows_of(counts, first_releases, series)
        )
        .drop("donor_value")
        .withColumnRenamed("institution", "opeid")
        .withColumns(release_period("vintage"))
    )


def build_subtotal_rows(series: DataFrame) -> DataFrame:
    """Sum graduate counts across degree levels for each institution and release month."""
    series_totals = series.withColumn("grad_count", col("kept_total")).select(
        *EXPANSION_COLUMNS
    )
    return compute_subtotals(
        series_totals, "degree_level", ["grad_count"], ALL_DEGREE_LEVELS
    )


def build_expansion_from_counts(
    counts: DataFrame, institution_locations: DataFrame
) -> DataFrame:
    """Build the expansion table from graduate counts. ``counts`` should be cheap to scan twice."""
    details, subtotals = build_expansion_parts(counts, institution_locations)
    return details.select(*EXPANSION_COLUMNS).unionByName(subtotals)


def expansion_table(
    history: DataFrame, crosswalk: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return each series' geocoded first-release rows, plus subtotals by institution and month."""
    counts = materialize_if_large(graduate_count_history(history))
    return build_expansion_from_counts(
        counts, resolve_institution_locations(crosswalk, locations)
    )


def read_mapped_series(spark: SparkSession, data_dir: str) -> DataFrame:
    history, crosswalk, locations = read_tables(spark, data_dir, *MAP_INPUTS)
    return build_mapped_series(
        graduate_count_history(history),
        resolve_institution_locations(crosswalk, locations),
    )


def run_expansion_table(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the map's source table: first release, graduate count and location of every series."""
    expansion = expansion_table(*read_tables(spark, data_dir, *MAP_INPUTS))
    return write_table(
        expansion, f"{store or make_scratch_path(spark, 'expansion')}/expansion_table"
    )
