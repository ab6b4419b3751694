"""Geospatial outputs for partners: GeoJSON, map tiles, marker clusters and nearest neighbours."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    lit,
    sequence,
    zeroifnull,
)

from gradatlas.columns import LOCATION_COLUMNS
from gradatlas.functions.counts import overflow_safe_sum
from gradatlas.functions.geo import mercator_tile, unit_vector
from gradatlas.operators.joins import skew_join
from gradatlas.operators.spatial import nearest_neighbour, cluster_by_radius
from gradatlas.plans.expansion import read_mapped_series
from gradatlas.plans.lookups import deduplicate_school_locations, with_coordinates
from gradatlas.runtime.scratch import materialize, make_scratch_path
from gradatlas.sinks.exports import write_geojson_points
from gradatlas.sources.tables import read_table

MAX_ZOOM = 12
MARKER_RADIUS_KM = 1.0


def point() -> Column:
    return unit_vector("latitude", "longitude").alias("point")


def partner_points(series: DataFrame) -> DataFrame:
    """Return one row per institution with valid coordinates.

    Each row includes the first release date, number of degree levels and total graduates.
    """
    partners = series.groupBy("opeid", "unitid", *LOCATION_COLUMNS).agg(
        F.min("date_release").alias("joined"),
        count("degree_level").cast("int").alias("degree_levels"),
        zeroifnull(F.sum("kept_total")).try_cast("bigint").alias("graduates"),
    )
    return (
        with_coordinates(partners)
        .filter(col("point_status") == "ok")
        .select(
            *("opeid", "unitid", "name", "st", "latitude", "longitude"),
            *("joined", "degree_levels", "graduates"),
        )
    )


def map_tile_pyramid(partners: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Aggregate partners by web map tile at ``max_zoom``, then roll up to lower zoom levels."""
    max_zoom_tiles = (
        partners.withColumns(mercator_tile(col("latitude"), col("longitude"), max_zoom))
        .groupBy("tile_x", "tile_y")
        .agg(
            count("*").alias("institutions"),
            overflow_safe_sum("graduates").alias("graduates"),
            F.min("joined").alias("first_joined"),
        )
    )
    parent_tile_coords = {
        axis: call_function("shiftright", axis, max_zoom - col("zoom"))
        for axis in ("tile_x", "tile_y")
    }
    return (
        max_zoom_tiles.withColumn("zoom", explode(sequence(lit(0), lit(max_zoom))))
        .withColumns(parent_tile_coords)
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.sum("institutions").alias("institutions"),
            overflow_safe_sum("graduates").alias("graduates"),
            F.min("first_joined").alias("first_joined"),
        )
    )


def nearest_partner(partners: DataFrame, locations: DataFrame) -> DataFrame:
    """Find the nearest partner and distance for each non-partner school with valid coordinates."""
    partners = materialize(partners.select(col("opeid").alias("id"), "unitid", point()))
    non_partners = (
        with_coordinates(deduplicate_school_locations(locations))
        .filter(col("point_status") == "ok")
        .join(partners.select("unitid").distinct(), "unitid", "left_anti")
        .select(col("unitid").alias("id"), "st", point())
    )
    return nearest_neighbour(non_partners, partners).select(
        col("id").alias("unitid"),
        "st",
        col("nearest").alias("nearest_opeid"),
        "distance_km",
    )


def cluster_map_markers(
    partners: DataFrame, radius_km: float = MARKER_RADIUS_KM
) -> DataFrame:
    """Assign each partner to a marker cluster, transitively linking those within ``radius_km``."""
    points = materialize(partners.select("opeid", "graduates", "joined", point()))
    cluster_members = materialize(cluster_by_radius(points, radius_km).drop("point"))
    cluster_stats = cluster_members.groupBy("cluster").agg(
        F.min("opeid").alias("cluster_id"),
        count("*").alias("cluster_size"),
        overflow_safe_sum("graduates").alias("cluster_graduates"),
        F.min("joined").alias("cluster_joined"),
    )
    return skew_join(
        cluster_members.select("opeid", "cluster"), cluster_stats, ["cluster"]
    ).drop("cluster")


def read_partner_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return partner_points(read_mapped_series(spark, data_dir))


def run_partner_points(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Export one GeoJSON point per partner."""
    partners = materialize(read_partner_points(spark, data_dir))
    store = store or make_scratch_path(spark, "points")
    write_geojson_points(partners, f"{store}/partner_points.geojsonl")
    return partners


def run_map_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate partners into map tiles at every zoom level."""
    return map_tile_pyramid(read_partner_points(spark, data_dir))


def run_nearest_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage gaps as the distance from each non-partner school to its nearest partner."""
    locations = read_table(spark, data_dir, "school_locations")
    return nearest_partner(read_partner_points(spark, data_dir), locations)


def run_map_marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster partners that would overlap on the map into shared markers."""
    return cluster_map_markers(read_partner_points(spark, data_dir))
