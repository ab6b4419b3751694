"""Audit reports on missing or invalid downloads and schema drift between releases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    nullif,
    posexplode,
    struct,
    when,
)

from gradatlas.functions.labels import build_release_url
from gradatlas.operators.joins import skew_join
from gradatlas.plans.discovery import (
    RELEASE_KEY,
    find_delisted_releases,
    parse_page_visits,
    build_release_manifest,
)
from gradatlas.plans.file_records import contents_of
from gradatlas.plans.release_load import (
    RECENCY_ORDER,
    RELEASE_INPUTS,
    select_release_files,
)
from gradatlas.runtime.scratch import materialize
from gradatlas.sources.csv_payloads import with_validation_results
from gradatlas.sources.tables import read_tables


def get_release_headers(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return the ``header`` of the file the loader would select, for each release that has one."""
    valid_files = with_validation_results(files).filter(col("status") == "ok")
    selected_files = select_release_files(
        build_release_manifest(parse_page_visits(pages)), valid_files
    )
    return selected_files.filter(col("file_id").isNotNull()).select(
        *RELEASE_KEY, "header"
    )


def explode_release_columns(headers: DataFrame) -> DataFrame:
    """Return one row per header field, with that column's earliest release and file count."""
    fields = materialize(headers).select(
        *RELEASE_KEY, posexplode("header").alias("offset", "column_name")
    )
    column_stats = fields.groupBy("column_name").agg(
        F.min("vintage").alias("first_vintage"), count("*").alias("file_count")
    )
    return skew_join(fields, column_stats, ["column_name"]).select(
        *RELEASE_KEY,
        (col("offset") + 1).alias("position"),
        "column_name",
        "first_vintage",
        "file_count",
    )


def release_schema_drift(headers: DataFrame) -> DataFrame:
    """Return the columns each release added, dropped or moved since its site's previous release."""
    site_window = Window.partitionBy("site").orderBy("vintage")
    old_position, new_position = (
        nullif(array_position(header_col, col("column_name")), lit(0)).cast("int")
        for header_col in ("previous_header", "header")
    )
    change_type = (
        when(old_position.isNull(), "added")
        .when(new_position.isNull(), "dropped")
        .otherwise("moved")
    )
    return (
        headers.withColumns(
            {
                "previous_vintage": lag("vintage").over(site_window),
                "previous_header": lag("header").over(site_window),
            }
        )
        .filter(col("previous_header") != col("header"))
        .withColumn("column_name", explode(array_union("previous_header", "header")))
        .filter(~old_position.eqNullSafe(new_position))
        .select(
            *RELEASE_KEY,
            "column_name",
            "previous_vintage",
            change_type.alias("change"),
            old_position.alias("old_position"),
            new_position.alias("new_position"),
        )
    )


def reconcile_manifest(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per listed or fetched URL, with its download status."""
    is_valid = col("status") == "ok"
    download_stats = (
        with_validation_results(files, digest=True)
        .groupBy("url")
        .agg(
            count("*").alias("fetches"),
            count_if(is_valid).alias("good_fetches"),
            count_distinct(when(is_valid, col("digest"))).alias("versions"),
            max_by(is_valid, struct(*RECENCY_ORDER)).alias("newest_is_good"),
        )
    )
    manifest = build_release_manifest(parse_page_visits(pages)).withColumnRenamed(
        "file_url", "url"
    )
    status = (
        when(col("vintage").isNull(), "unlisted")
        .when(col("fetches").isNull(), "missing")
        .when(col("good_fetches") == 0, "unusable")
        .when(~col("newest_is_good"), "stale")
        .otherwise("current")
    )
    return (
        manifest.join(download_stats, "url", "full")
        .select("url", status.alias("status"), "fetches", "good_fetches", "versions")
        .fillna(0)
    )


def find_withdrawn_releases(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return the ``find_delisted_releases`` rows with the ``file_id`` the loader selects for each.

    Only downloads of delisted releases are decompressed. Releases without a valid download were
    never loaded and are omitted.
    """
    delisted_releases = materialize(
        find_delisted_releases(materialize(parse_page_visits(pages)))
    )
    release_urls = delisted_releases.withColumn(
        "url", build_release_url("site", "vintage")
    )
    downloads = materialize(skew_join(files.drop("content"), release_urls, ["url"]))
    return (
        with_validation_results(contents_of(files, downloads))
        .filter(col("status") == "ok")
        .groupBy(*delisted_releases.columns)
        .agg(max_by("file_id", struct(*RECENCY_ORDER)).alias("file_id"))
    )


def run_release_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every release's columns and when each column first appeared."""
    return explode_release_columns(
        get_release_headers(*read_tables(spark, data_dir, *RELEASE_INPUTS))
    )


def run_release_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each site's consecutive releases."""
    return release_schema_drift(
        get_release_headers(*read_tables(spark, data_dir, *RELEASE_INPUTS))
    )


def run_manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the release manifest with the downloaded files."""
    return reconcile_manifest(*read_tables(spark, data_dir, *RELEASE_INPUTS))


def run_withdrawn_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find releases that are still loaded but no longer listed on their site."""
    return find_withdrawn_releases(*read_tables(spark, data_dir, *RELEASE_INPUTS))
