"""Harmonize the initial release's legacy schema with the rest of the history.

The legacy schema names the degree level ``deglevl``, does not distinguish institution rows from
state rows, and has no counts. Without harmonization none of its rows qualifies as a total row, so
the founding institutions appear to have joined in a later release.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from gradatlas.columns import (
    CELL_KEY_COLUMNS,
    COUNT_COLUMNS,
    SERIES_KEY_COLUMNS,
    SINGLE_INSTITUTION,
    STATE_AGGREGATE,
)
from gradatlas.functions.conditions import all_not_null
from gradatlas.functions.labels import quarter_index, release_month
from gradatlas.plans.discovery import RELEASE_KEY
from gradatlas.plans.file_records import stack_files, with_text_columns
from gradatlas.plans.history import SERIES_FIRST_RELEASE_SPEC, graduate_count_history
from gradatlas.plans.release_load import RELEASE_INPUTS, plan_load
from gradatlas.runtime.scratch import make_scratch_path
from gradatlas.sinks.quarantine import Quarantine
from gradatlas.sinks.tables import write_table
from gradatlas.sources.tables import read_tables

LEGACY_DEGREE_LEVEL = "deglevl"

_STATE_CODE = r"\A[0-9]{1,2}\z"


def harmonize_legacy_rows(history: DataFrame) -> DataFrame:
    """Convert the history's legacy rows to the current schema and flag them with ``is_legacy``.

    Their counts become empty strings, like suppressed counts, so the expansion table backfills them
    from the first release that has counts and preserves the founding date.
    """
    rows = with_text_columns(
        history, [*CELL_KEY_COLUMNS, *COUNT_COLUMNS, LEGACY_DEGREE_LEVEL]
    )
    is_legacy = col(LEGACY_DEGREE_LEVEL).isNotNull() & col("degree_level").isNull()
    is_state = col("institution").rlike(_STATE_CODE)
    defaults = {
        "degree_level": col(LEGACY_DEGREE_LEVEL),
        "inst_level": when(is_state, STATE_AGGREGATE).otherwise(SINGLE_INSTITUTION),
        **dict.fromkeys(COUNT_COLUMNS, lit("")),
    }
    filled = {
        name: coalesce(name, when(is_legacy, value)) for name, value in defaults.items()
    }
    return rows.withColumns({**filled, "is_legacy": is_legacy}).drop(
        LEGACY_DEGREE_LEVEL
    )


def compute_harmonized_first_dates(harmonized: DataFrame) -> DataFrame:
    """Compute each series' first date, first usable count and date shift due to legacy rows."""
    is_legacy = col("is_legacy")
    first_releases = SERIES_FIRST_RELEASE_SPEC.earliest(
        graduate_count_history(harmonized, "is_legacy").filter(
            all_not_null(SERIES_KEY_COLUMNS)
        ),
        bool_or(is_legacy).alias("is_founding"),
        F.min(when(~is_legacy, col("vintage"))).alias("vintage_without_legacy"),
    )
    quarters_earlier = quarter_index("vintage_without_legacy") - quarter_index(
        "vintage"
    )
    return first_releases.select(
        *SERIES_KEY_COLUMNS,
        col("vintage").alias("first_vintage"),
        release_month("vintage").alias("date_release"),
        "is_founding",
        release_month("vintage_without_legacy").alias("date_without_legacy"),
        (quarters_earlier * 3).alias("months_earlier"),
        col("donor_value").alias("grad_count"),
        col("donor_release").alias("count_vintage"),
    )


def run_legacy_release_harmonize(
    spark: SparkSession, data_dir: str, store: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the history including the initial release and return each series' first date."""
    pages, files = read_tables(spark, data_dir, *RELEASE_INPUTS)
    store = store or make_scratch_path(spark, "harmonized")
    selected_files = plan_load(pages, files, Quarantine(f"{store}/rejected", strict))
    history = harmonize_legacy_rows(stack_files(files, selected_files, RELEASE_KEY))
    stored = write_table(
        history, f"{store}/harmonized_history", partition_by=["vintage"]
    )
    return compute_harmonized_first_dates(stored)
