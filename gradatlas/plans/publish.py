"""Publish the history in its source format: one compressed CSV partition per release."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, spark_partition_id

from gradatlas.columns import CELL_KEY_COLUMNS, PUBLISHED_COLUMNS
from gradatlas.plans.file_records import select_or_null
from gradatlas.runtime.scratch import make_scratch_path
from gradatlas.runtime.sizing import repartition_for_parallelism
from gradatlas.sinks.exports import csv_writer
from gradatlas.sinks.tables import STATIC_OVERWRITE_OPTIONS, check_safe_to_overwrite
from gradatlas.sources.csv_files import read_labelled_folders
from gradatlas.sources.tables import read_table

_OPTIONAL_COLUMNS = [name for name in PUBLISHED_COLUMNS if name not in CELL_KEY_COLUMNS]


def group_releases_by_schema(history: DataFrame) -> dict[tuple[str, ...], list[str]]:
    """Group releases by schema: the cell key plus each optional column that is not entirely null."""
    non_null_counts = history.groupBy("vintage").agg(
        *(count(name).alias(name) for name in _OPTIONAL_COLUMNS)
    )
    by_schema = defaultdict(list)
    # Safe to collect: there is at most one row per quarter.
    for release in non_null_counts.collect():
        by_schema[
            (*CELL_KEY_COLUMNS, *(name for name in _OPTIONAL_COLUMNS if release[name]))
        ].append(release.vintage)
    return by_schema


def publish_releases(history: DataFrame, root: str) -> None:
    """Write ``<root>/vintage=<label>`` for every release, overwriting any previous output.

    Releases with the same schema are written together, and each write reads only its releases.
    """
    check_safe_to_overwrite(history.sparkSession, root, prefix="vintage=")
    by_schema = group_releases_by_schema(history) or {tuple(CELL_KEY_COLUMNS): []}
    for i, (columns, vintages) in enumerate(by_schema.items()):
        rows = history.filter(col("vintage").isin(vintages)).select("vintage", *columns)
        rows = repartition_for_parallelism(rows, "vintage", spark_partition_id())
        writer = (
            csv_writer(rows)
            .partitionBy("vintage")
            .options(compression="gzip", **STATIC_OVERWRITE_OPTIONS)
        )
        writer.mode("append" if i else "overwrite").save(root)


def run_release_csv_publish(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Publish each release as gzip CSV with its own schema, then read all partitions back."""
    root = f"{store or make_scratch_path(spark, 'publication')}/releases"
    publish_releases(read_table(spark, data_dir, "release_rows"), root)
    return select_or_null(
        read_labelled_folders(spark, root, "vintage"), ["vintage", *PUBLISHED_COLUMNS]
    )
