"""End-to-end pipeline from listing pages, release files and lookup files to the map's CSV."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from gradatlas.columns import CELL_KEY_COLUMNS, COUNT_COLUMNS, EXPANSION_COLUMNS
from gradatlas.functions.counts import WIDE_DECIMAL_TYPE
from gradatlas.functions.labels import FILE_TEMPLATE
from gradatlas.functions.text import empty_to_null
from gradatlas.plans.expansion import build_expansion_from_counts, build_expansion_parts
from gradatlas.plans.file_records import select_or_null, stack_files
from gradatlas.plans.history import HISTORY_ORDER, graduate_count_history
from gradatlas.plans.lookup_load import load_lookup
from gradatlas.plans.lookups import id_pairs, resolve_institution_locations, is_accepted
from gradatlas.plans.release_load import load_history, plan_load
from gradatlas.runtime.scratch import (
    materialize,
    make_scratch_path,
    materialize_if_large,
    scratch_scope,
)
from gradatlas.runtime.session import run_concurrently
from gradatlas.sinks.exports import validate_csv_target, write_csv
from gradatlas.sinks.quarantine import Quarantine
from gradatlas.sinks.tables import fail_if_exists, write_table
from gradatlas.sources.csv_files import read_text_csv, stack_by_name
from gradatlas.sources.tables import read_tables

# Maps each staging table to its school ID column.
STAGE_ID_COLUMNS = {
    "history": "institution",
    "count_long": "institution",
    "first_count": "opeid",
    "geocode": "unitid",
    "xwalk_raw": "opeid",
    "xwalk": "opeid",
    "viz_data": "opeid",
}
_COUNTED_STAGES = ("count_long", "first_count", "viz_data")
_REQUIRED_COLUMNS = [*CELL_KEY_COLUMNS, *COUNT_COLUMNS]


@dataclass(frozen=True)
class RawInputs:
    """Unparsed pipeline inputs and the site-relative path template for release files."""

    listing_pages: DataFrame
    release_files: DataFrame
    lookup_files: DataFrame
    template: str = FILE_TEMPLATE

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "RawInputs":
        return cls(
            *read_tables(
                spark, data_dir, "listing_pages", "release_files", "lookup_files"
            )
        )


def export_expansion(
    inputs: RawInputs,
    output_path: str,
    quarantine: Quarantine,
    *,
    single_file: bool = False,
) -> None:
    """Build the expansion table from raw inputs and write it as CSV, without staging tables."""
    spark = inputs.listing_pages.sparkSession
    validate_csv_target(spark, output_path)

    def load_counts() -> DataFrame:
        selected_files = plan_load(
            inputs.listing_pages, inputs.release_files, quarantine, inputs.template
        )
        history = stack_files(
            inputs.release_files, selected_files, ["vintage"], _REQUIRED_COLUMNS
        )
        return materialize(graduate_count_history(history))

    def materialize_lookup(kind: str) -> DataFrame:
        return materialize(load_lookup(inputs.lookup_files, kind, quarantine))

    with scratch_scope(spark):
        counts, crosswalk, locations = run_concurrently(
            spark,
            [
                load_counts,
                partial(materialize_lookup, "crosswalk"),
                partial(materialize_lookup, "locations"),
            ],
        )
        expansion = build_expansion_from_counts(
            counts, resolve_institution_locations(crosswalk, locations)
        )
        write_csv(expansion, output_path, single_file=single_file)


def build_stages(
    inputs: RawInputs,
    staging_dir: str,
    output_path: str,
    quarantine: Quarantine,
    *,
    force: bool = False,
    single_file: bool = False,
) -> dict[str, DataFrame]:
    """Export the same CSV as ``export_expansion`` and return the tables staged in ``staging_dir``.

    Unless ``force`` is set, fail before writing anything if any staging table already exists,
    even a partially written one.
    """
    spark = inputs.listing_pages.sparkSession
    validate_csv_target(spark, output_path)
    if not force:
        fail_if_exists(spark, (f"{staging_dir}/{stage}" for stage in STAGE_ID_COLUMNS))
    stages = {}

    def write_stage(stage: str, df: DataFrame, **options) -> DataFrame:
        stages[stage] = write_table(
            df, f"{staging_dir}/{stage}", replace=force, **options
        )
        return stages[stage]

    def load_counts() -> DataFrame:
        stages["history"] = load_history(
            inputs.listing_pages,
            inputs.release_files,
            f"{staging_dir}/history",
            quarantine,
            force=force,
            template=inputs.template,
        )
        history = select_or_null(stages["history"], ["vintage", *_REQUIRED_COLUMNS])
        return write_stage(
            "count_long",
            materialize_if_large(graduate_count_history(history)),
            order_by=HISTORY_ORDER,
        )

    def load_crosswalk() -> DataFrame:
        records = load_lookup(inputs.lookup_files, "crosswalk", quarantine)
        accepted_records = write_stage("xwalk_raw", records.filter(is_accepted()))
        write_stage("xwalk", id_pairs(accepted_records))
        return accepted_records

    def load_locations() -> DataFrame:
        return write_stage(
            "geocode", load_lookup(inputs.lookup_files, "locations", quarantine)
        )

    with scratch_scope(spark):
        counts, crosswalk, locations = run_concurrently(
            spark, [load_counts, load_crosswalk, load_locations]
        )
        details, subtotals = build_expansion_parts(
            counts, resolve_institution_locations(crosswalk, locations)
        )
        details = write_stage("first_count", details)
        expansion = write_stage(
            "viz_data", details.select(*EXPANSION_COLUMNS).unionByName(subtotals)
        )
        write_csv(expansion, output_path, single_file=single_file)
    return {stage: stages[stage] for stage in STAGE_ID_COLUMNS}


def build_stage_report(stages: dict[str, DataFrame]) -> DataFrame:
    """Count rows, distinct schools and graduates per stage to show where records are dropped."""
    spark = stages["history"].sparkSession
    stage_rows = stack_by_name(
        _normalize_stage_rows(stage, df) for stage, df in stages.items()
    )
    # Add a null-weight placeholder row per stage so empty stages still appear in the report.
    placeholder_rows = spark.range(1).select(explode(lit(list(stages))).alias("stage"))
    return (
        stage_rows.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("stage", "id")
        .agg(count("weight").alias("rows"), F.sum("grad_count").alias("graduates"))
        .groupBy("stage")
        .agg(
            F.sum("rows").alias("row_count"),
            count("id").alias("id_count"),
            F.sum("graduates").try_cast("bigint").alias("grad_total"),
        )
    )


def _normalize_stage_rows(stage: str, df: DataFrame) -> DataFrame:
    id_col = STAGE_ID_COLUMNS[stage]
    return df.select(
        lit(stage).alias("stage"),
        lit(1).alias("weight"),
        (col(id_col) if id_col in df.columns else lit(None).cast("string")).alias("id"),
        (col("grad_count") if stage in _COUNTED_STAGES else lit(None))
        .cast(WIDE_DECIMAL_TYPE)
        .alias("grad_count"),
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported expansion table and cast ``grad_count`` back to bigint."""
    df = read_text_csv(spark, path, EXPANSION_COLUMNS)
    return df.withColumn("grad_count", empty_to_null("grad_count").cast("bigint"))


def run_expansion_export(
    spark: SparkSession, data_dir: str, store: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the map's CSV from the raw pages and files, and read it back."""
    store = store or make_scratch_path(spark, "export")
    output_path = f"{store}/expansion.csv"
    quarantine = Quarantine(f"{store}/rejected", strict)
    export_expansion(RawInputs.from_tables(spark, data_dir), output_path, quarantine)
    return read_export(spark, output_path)


def run_expansion_staged_build(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    strict: bool = False,
    force: bool = False,
) -> DataFrame:
    """Build the map's CSV, save the staging tables for inspection and report per-stage metrics."""
    store = store or make_scratch_path(spark, "staged-build")
    stages = build_stages(
        RawInputs.from_tables(spark, data_dir),
        f"{store}/stages",
        f"{store}/expansion.csv",
        Quarantine(f"{store}/rejected", strict),
        force=force,
    )
    return build_stage_report(stages)
