"""Read raw input files, such as a mirror of the publishers' sites made with ``wget -m``.

Each reader returns the columns of the corresponding input table, so the same jobs run on both.
CSV files are referenced by path and streamed later, so they can be of any size.
"""

from collections.abc import Mapping
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, regexp_replace, xxhash64

from gradatlas.sources.csv_payloads import make_file_reference

LISTING_NAME = "index.html"


def read_mirrored_pages(spark: SparkSession, root: str) -> DataFrame:
    """Read each listing under ``root`` as ``listing_pages``, with its directory as the site URL."""
    return _read_files(spark, root, LISTING_NAME).select(
        col("file_id").alias("page_id"),
        regexp_replace("url", "[^/]*$", "").alias("url"),
        "fetched_at",
        col("content").cast("string").alias("html"),
    )


def read_mirrored_releases(spark: SparkSession, root: str) -> DataFrame:
    """Read all gzip files under ``root`` as ``release_files``."""
    return _read_files(spark, root, "*.gz").withColumn(
        "content", make_file_reference(col("url"), True)
    )


def read_lookup_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each lookup kind's CSV file or directory, plain or gzipped, as ``lookup_files``."""
    return list_files(spark, paths).select(
        "file_id",
        col("table").alias("kind"),
        make_file_reference(col("path"), col("gzipped")),
    )


def list_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """List the files at each table's path as ``table``, ``path``, ``file_id`` and ``gzipped``.

    The paths come from Spark's file index, because a scan would skip empty files.
    """
    file_entries = [
        {"table": table, "path": unquote(uri)}
        for table, path in paths.items()
        for uri in _read_files(spark, path).inputFiles()
    ]
    schema = pa.schema({"table": pa.string(), "path": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist(file_entries, schema)
    ).withColumns(
        {"file_id": xxhash64("path"), "gzipped": lower("path").endswith(".gz")}
    )


def _read_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files_df.select(
        xxhash64("path").alias("file_id"),
        col("path").alias("url"),
        col("modificationTime").alias("fetched_at"),
        "content",
    )
