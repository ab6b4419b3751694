"""Cluster partners into geographic regions for use as map zoom targets."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, array_position, lit, transform

from gradatlas.plans.geography import point, read_partner_points
from gradatlas.runtime.scratch import materialize

NUM_REGIONS = 12
SEED = 7


def cluster_partner_regions(
    partners: DataFrame, num_regions: int = NUM_REGIONS
) -> DataFrame:
    """Assign each partner a ``region`` and its centre, using k-means on the unit sphere.

    Centroids of points on a sphere lie inside it, so they are projected onto the surface. Points
    are then reassigned so that each belongs to its nearest output centre.
    """
    points = materialize(partners.select("opeid", point()))
    coords = array("point.x", "point.y", "point.z")
    # With at most ``num_regions`` distinct points, skip k-means and make each its own region.
    centroids = points.select("point.*").distinct().take(num_regions + 1) or [
        (1.0, 0.0, 0.0)
    ]
    if len(centroids) > num_regions:
        vectors = points.select(array_to_vector(coords).alias("features"))
        centroids = (
            KMeans(k=num_regions, seed=SEED, tol=1e-3).fit(vectors).clusterCenters()
        )

    angles = [
        (math.atan2(z, math.hypot(x, y)), math.atan2(y, x)) for x, y, z in centroids
    ]
    unit_centroids = [
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
        for lat, lon in angles
    ]
    cosine_similarities = transform(
        lit(unit_centroids),
        lambda centre: sum(centre[axis] * coords[axis] for axis in range(3)),
    )
    region = array_position("closeness", array_max("closeness")).cast("int") - 1
    latitudes, longitudes = (
        lit([math.degrees(a) for a in axis]) for axis in zip(*angles)
    )
    return points.withColumn("closeness", cosine_similarities).select(
        "opeid",
        region.alias("region"),
        latitudes[region].alias("center_latitude"),
        longitudes[region].alias("center_longitude"),
    )


def run_partner_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the partners into twelve regions."""
    return cluster_partner_regions(read_partner_points(spark, data_dir))
