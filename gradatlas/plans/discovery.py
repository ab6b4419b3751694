"""Discover published releases from each site's listing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    explode,
    lit,
    posexplode_outer,
    struct,
)

from gradatlas.functions.labels import (
    FILE_TEMPLATE,
    extract_release_labels,
    build_release_url,
)
from gradatlas.runtime.scratch import materialize, make_scratch_path
from gradatlas.sinks.quarantine import Quarantine
from gradatlas.sources.listings import with_table_links
from gradatlas.sources.tables import read_table

RELEASE_KEY = ["site", "vintage"]


def extract_listing_links(pages: DataFrame) -> DataFrame:
    """Return one row per link with its 1-based position on the page.

    A page that fails to parse yields a single row at position 0.
    """
    return (
        with_table_links(pages.select("page_id", "html"))
        .select("page_id", "error", posexplode_outer("hrefs").alias("offset", "href"))
        .filter(col("href").isNotNull() | col("error").isNotNull())
        .select(
            "page_id",
            coalesce(col("offset") + 1, lit(0)).alias("position"),
            "href",
            "error",
        )
    )


def parse_page_visits(pages: DataFrame) -> DataFrame:
    """Return each page with its ``site``, linked ``vintages`` and parse ``error``, if any."""
    return (
        with_table_links(pages)
        .withColumn("vintages", extract_release_labels("hrefs"))
        .drop("hrefs")
        .withColumnRenamed("url", "site")
    )


def sightings(visits: DataFrame) -> DataFrame:
    """Explode page visits into one row per page and linked release."""
    return visits.withColumn("vintage", explode("vintages")).drop("vintages", "error")


def build_release_manifest(
    visits: DataFrame, template: str = FILE_TEMPLATE
) -> DataFrame:
    """Return the distinct releases across all page visits, with their file URLs."""
    releases = sightings(visits).select(*RELEASE_KEY).distinct()
    return releases.withColumn(
        "file_url", build_release_url("site", "vintage", template)
    )


def find_delisted_releases(visits: DataFrame) -> DataFrame:
    """Return previously listed releases that are missing from their site's latest valid page.

    A valid page counts as the latest even if it has no links. ``visits`` is scanned twice.
    """
    latest_visit_expr = F.max(struct("fetched_at", "page_id", "vintages")).alias(
        "newest"
    )
    latest_visits = (
        visits.filter(col("error").isNull()).groupBy("site").agg(latest_visit_expr)
    )
    return (
        sightings(visits)
        .groupBy(*RELEASE_KEY)
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .join(latest_visits, "site")
        .filter(~array_contains("newest.vintages", col("vintage")))
        .withColumn("newest_listing", col("newest.fetched_at"))
        .drop("newest")
    )


def discover_releases(
    pages: DataFrame, quarantine: Quarantine, template: str = FILE_TEMPLATE
) -> DataFrame:
    """Parse the pages once, quarantine invalid ones and build the manifest from the rest."""
    visits = materialize(parse_page_visits(pages))
    invalid_pages = visits.filter(col("error").isNotNull()).drop("vintages")
    quarantine.set_aside(
        "listing_pages", invalid_pages.withColumnRenamed("error", "reason")
    )
    return build_release_manifest(visits, template)


def run_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links in each listing page's table and flag pages that fail to parse."""
    return extract_listing_links(read_table(spark, data_dir, "listing_pages"))


def run_release_manifest(
    spark: SparkSession, data_dir: str, store: str | None = None, strict: bool = False
) -> DataFrame:
    """List the published releases with their file URLs."""
    quarantine = Quarantine(
        f"{store or make_scratch_path(spark, 'manifest')}/rejected", strict
    )
    return discover_releases(read_table(spark, data_dir, "listing_pages"), quarantine)
