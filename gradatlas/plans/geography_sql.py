"""DuckDB SQL equivalents of the ``geography`` plans, using brute-force pairwise distances."""

from gradatlas.plans.expansion_sql import DETAILS_CTE

POINTS_CTE = f"""{DETAILS_CTE},
points AS (
    SELECT opeid, unitid, d.name, d.st, latitude, longitude, min(date_release) AS joined,
           count(DISTINCT degree_level)::INT AS degree_levels,
           try_cast(coalesce(sum(grad_count), 0) AS BIGINT) AS graduates
    FROM details d JOIN directory USING (unitid) WHERE point_status = 'ok' GROUP BY ALL
)"""

_HAVERSINE_KM = """2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude))
    * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""

PARTNER_POINTS = f"WITH {POINTS_CTE} SELECT * FROM points"

MAP_TILE_PYRAMID = f"""
WITH {POINTS_CTE},
zoomed AS (
    SELECT *, 1 << zoom AS n, radians(greatest(-85.0511, least(85.0511, latitude))) AS phi
    FROM points, range(13) zooms(zoom)
)
SELECT zoom::INT AS zoom,
       greatest(0, least(n - 1, floor(n * (longitude + 180) / 360)))::INT AS tile_x,
       greatest(0, least(n - 1, floor(n * (1 - asinh(tan(phi)) / pi()) / 2)))::INT AS tile_y,
       count(*) AS institutions, try_cast(sum(graduates) AS BIGINT) AS graduates,
       min(joined) AS first_joined
FROM zoomed GROUP BY ALL"""

NEAREST_PARTNER = f"""
WITH {POINTS_CTE},
distances AS (
    SELECT a.unitid, a.st, b.opeid, IF(b.opeid IS NULL, NULL, {_HAVERSINE_KM}) AS km
    FROM directory a LEFT JOIN points b ON true
    WHERE a.point_status = 'ok' AND a.unitid NOT IN (SELECT unitid FROM points)
    QUALIFY km IS NULL OR km <= min(km) OVER (PARTITION BY a.unitid) + 1e-6
)
SELECT unitid, st, min(opeid) AS nearest_opeid, min(km) AS distance_km
FROM distances GROUP BY ALL"""

MAP_MARKER_CLUSTERS = f"""
WITH RECURSIVE {POINTS_CTE},
links AS (SELECT a.opeid AS src, b.opeid AS dst FROM points a, points b WHERE {_HAVERSINE_KM} <= 1),
reached(origin, member) AS (
    SELECT opeid, opeid FROM points
    UNION SELECT origin, dst FROM reached JOIN links ON src = member
)
SELECT origin AS opeid, min(member) AS cluster_id, count(*) AS cluster_size,
       try_cast(sum(graduates) AS BIGINT) AS cluster_graduates, min(joined) AS cluster_joined
FROM reached JOIN points ON points.opeid = member GROUP BY origin"""
