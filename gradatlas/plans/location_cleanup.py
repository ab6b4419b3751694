"""Clean the third-party school locations by cross-checking them against their yearly editions."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    max_by,
    regexp_replace,
    replace,
    struct,
    trim,
    when,
    zeroifnull,
)

from gradatlas.functions.addresses import name_address_key
from gradatlas.functions.geo import great_circle_km, point_status, unit_vector
from gradatlas.operators.graph import connected_components
from gradatlas.operators.joins import skew_join
from gradatlas.runtime.scratch import materialize
from gradatlas.runtime.sizing import repartition_for_parallelism
from gradatlas.sources.tables import read_tables

# Treat lat/lon as swapped if they are within this distance of the edition's point only when reversed.
SAME_AREA_KM = 100.0


def resolve_school_ids(
    locations: DataFrame, address_editions: DataFrame | None = None
) -> DataFrame:
    """Map each ``unitid`` to a canonical ``school_id``, the smallest id listed for its school.

    Ids belong to the same school if they share a normalized name, street and postal code, directly
    or transitively. A shared name or building alone is not a match. Historical addresses and former
    ids in ``address_editions`` also create links, but former ids are excluded from the output.
    """
    has_id = col("unitid") != ""
    match_columns = ("name", "street", "zip")
    entries = locations.select("unitid", *match_columns)
    if address_editions is not None:
        entries = entries.union(address_editions.select("unitid", *match_columns))
    keyed = repartition_for_parallelism(entries.filter(has_id)).withColumn(
        "address", name_address_key(*match_columns)
    )
    id_addresses = materialize(keyed.select("unitid", "address").distinct()).dropna()
    min_ids = id_addresses.groupBy("address").agg(F.min("unitid").alias("dst"))
    edges = skew_join(id_addresses, min_ids, ["address"]).filter(
        col("unitid") != col("dst")
    )
    components = connected_components(
        materialize(edges.select(col("unitid").alias("src"), "dst"))
    )

    current_ids = locations.filter(has_id).select("unitid").distinct()
    members = materialize(
        current_ids.join(
            components.toDF("unitid", "component"), "unitid", "left"
        ).withColumn("component", coalesce("component", "unitid"))
    )
    canonical_ids = members.groupBy("component").agg(F.min("unitid").alias("school_id"))
    return skew_join(members, canonical_ids, ["component"]).select(
        "unitid", "school_id"
    )


def parse_coordinates(records: DataFrame) -> DataFrame:
    """Add numeric ``latitude`` and ``longitude`` where parseable, along with ``point_source``."""
    lat, lon = (replace(trim(name), lit(","), lit(".")) for name in ("lat", "lon"))
    source = (
        when(point_status(col("lat"), col("lon")) == "ok", "as_written")
        .when(point_status(lat, lon) == "ok", "reformatted")
        .when(point_status(lon, lat) == "ok", "swapped")
    )
    is_swapped = col("point_source") == "swapped"
    return records.withColumn("point_source", source).withColumns(
        {
            "latitude": when(is_swapped, lon).when(~is_swapped, lat).cast("double"),
            "longitude": when(is_swapped, lat).when(~is_swapped, lon).cast("double"),
        }
    )


def resolve_text_field(candidates: DataFrame, field: str) -> DataFrame:
    """Select one value of ``field`` per school and record its provenance in ``<field>_source``.

    Values in the current file take precedence over those found only in editions. Ties are broken by
    most editions, then latest edition, then containing lowercase letters, then shortest length.
    """
    value = col(field)
    is_current = col("is_current")
    value_stats = (
        candidates.filter(value != "")
        .groupBy("school_id", field)
        .agg(
            bool_or(col("edition").isNull()).alias("is_current"),
            count("edition").alias("editions"),
            F.max("edition").alias("newest"),
        )
    )
    has_lowercase = value.rlike(r"\p{Ll}")
    priority = struct(
        is_current, "editions", "newest", has_lowercase, -length(value), value
    )
    num_current = count_if(is_current)
    source = (
        when(num_current == 0, "edition")
        .when(num_current == 1, "as_written")
        .otherwise("settled")
    )
    return value_stats.groupBy("school_id").agg(
        max_by(value, priority).alias(field), source.alias(f"{field}_source")
    )


def resolve_coordinates(candidates: DataFrame) -> DataFrame:
    """Select each school's current point nearest to its latest edition point.

    Falls back to the edition point if the school has no valid current point.
    """
    points = candidates.filter(col("point_source").isNotNull())
    lat, lon = col("latitude"), col("longitude")
    edition_point = _point_struct(lat, lon, lit("edition"))
    reference_points = (
        points.filter(col("edition").isNotNull())
        .groupBy("school_id")
        .agg(max_by(edition_point, struct("edition", lat, lon)).alias("known"))
    )
    reference_vector = unit_vector("known.latitude", "known.longitude")
    original_km = great_circle_km(unit_vector(lat, lon), reference_vector)
    swapped_km = great_circle_km(unit_vector(lon, lat), reference_vector)
    is_swapped = (
        (original_km > SAME_AREA_KM) & (swapped_km <= SAME_AREA_KM) & (F.abs(lon) <= 90)
    )
    current_points = points.filter(col("edition").isNull())
    scored_points = skew_join(
        current_points, reference_points, ["school_id"], "left"
    ).select(
        "school_id",
        zeroifnull(when(is_swapped, swapped_km).otherwise(original_km)).alias("doubt"),
        when(is_swapped, _point_struct(lon, lat, lit("swapped")))
        .otherwise(_point_struct(lat, lon, col("point_source")))
        .alias("point"),
    )
    fallback_points = reference_points.select("school_id", lit(math.inf), "known")
    return (
        scored_points.union(fallback_points)
        .groupBy("school_id")
        .agg(F.min(struct("doubt", "point")).alias("best"))
        .select("school_id", "best.point.*")
    )


def _point_struct(latitude: Column, longitude: Column, source: Column) -> Column:
    return struct(
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        source.alias("point_source"),
    )


def clean_location_records(
    locations: DataFrame,
    location_editions: DataFrame,
    address_editions: DataFrame | None = None,
) -> DataFrame:
    """Return one row per current ``unitid`` with its school's resolved id, name, state and point."""
    school_ids = materialize(resolve_school_ids(locations, address_editions))
    records = locations.unionByName(location_editions, allowMissingColumns=True)
    raw_candidates = (
        skew_join(records, school_ids, ["unitid"])
        .select("school_id", "edition", "name", col("stfip").alias("st"), "lat", "lon")
        .distinct()
    )
    normalized_text = {
        name: trim(regexp_replace(name, r"\s+", " ")) for name in ("name", "st")
    }
    candidates = materialize(
        parse_coordinates(raw_candidates)
        .withColumns(normalized_text)
        .drop("lat", "lon")
    )
    resolved = (
        candidates.select("school_id")
        .distinct()
        .join(resolve_text_field(candidates, "name"), "school_id", "left")
        .join(resolve_text_field(candidates, "st"), "school_id", "left")
        .join(resolve_coordinates(candidates), "school_id", "left")
    )
    return skew_join(school_ids, resolved, ["school_id"]).select(
        "unitid", *resolved.columns
    )


def run_location_record_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge schools listed under multiple ids, resolve their names and repair their coordinates."""
    return clean_location_records(
        *read_tables(
            spark, data_dir, "school_locations", "location_editions", "address_editions"
        )
    )
