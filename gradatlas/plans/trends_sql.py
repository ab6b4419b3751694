"""DuckDB SQL equivalents of the queries in ``trends``."""

from gradatlas.plans.history_sql import COUNTS_CTE, FIRST_RELEASES_CTE

_SERIES_CTE = f"""{COUNTS_CTE},
series AS (
    SELECT institution, degree_level, vintage, max(grad_count) AS grad_count
    FROM counts WHERE institution IS NOT NULL AND degree_level IS NOT NULL GROUP BY ALL
)"""

COUNT_VALIDITY_INTERVALS = f"""
WITH {_SERIES_CTE},
starts AS (
    SELECT *, row_number() OVER in_order AS place,
           count(*) OVER (PARTITION BY institution, degree_level) AS places
    FROM series WINDOW in_order AS (PARTITION BY institution, degree_level ORDER BY vintage)
    QUALIFY place = 1 OR grad_count IS DISTINCT FROM lag(grad_count) OVER in_order
)
SELECT institution, degree_level, vintage AS valid_from, lead(vintage) OVER runs AS valid_to,
       (coalesce(lead(place) OVER runs, places + 1) - place)::INT AS releases, grad_count,
       try_cast(grad_count::HUGEINT - lag(grad_count) OVER runs AS BIGINT) AS revision
FROM starts WINDOW runs AS (PARTITION BY institution, degree_level ORDER BY vintage)"""

COUNT_OUTLIERS = f"""
WITH {_SERIES_CTE},
kept AS (SELECT * FROM series WHERE grad_count > 0),
usual AS (
    SELECT institution, degree_level, median(grad_count::DOUBLE) AS median_count,
           min(vintage) AS first_vintage
    FROM kept GROUP BY ALL HAVING count(*) >= 5
)
SELECT institution, degree_level, vintage, grad_count, median_count,
       vintage = first_vintage AS is_first
FROM kept JOIN usual USING (institution, degree_level)
WHERE grad_count >= 3 * median_count OR 3 * grad_count::DOUBLE <= median_count"""

COUNT_TREND_FORECAST = f"""
WITH {_SERIES_CTE},
lines AS (
    SELECT institution, degree_level, count(*)::INT AS points, max(vintage) AS last_vintage,
           regr_slope(grad_count, x) AS rise,
           regr_intercept(grad_count, x) + regr_slope(grad_count, x) * (max(x) + 4) AS ahead
    FROM (SELECT *, vintage[2:5]::INT * 4 + vintage[7]::INT AS x FROM series WHERE grad_count > 0)
    GROUP BY institution, degree_level HAVING count(*) >= 4
)
SELECT institution, degree_level, points, last_vintage,
       IF(abs(rise) < 1e-6, 0, rise) AS slope, IF(ahead < 1e-6, 0, ahead) AS forecast
FROM lines"""

FIRST_COUNT_DRIFT = f"""
WITH {FIRST_RELEASES_CTE},
joined AS (
    SELECT institution, degree_level, vintage AS first_vintage,
           try_cast(sum(grad_count) AS BIGINT) AS first_count
    FROM firsts WHERE institution IS NOT NULL AND degree_level IS NOT NULL GROUP BY ALL
),
latest AS (
    SELECT institution, degree_level, vintage AS latest_vintage,
           try_cast(sum(grad_count) AS BIGINT) AS latest_count
    FROM counts GROUP BY institution, degree_level, vintage
    QUALIFY vintage = max(vintage) OVER (PARTITION BY institution, degree_level)
)
SELECT *, try_cast(nullif(latest_count, 0)::HUGEINT - first_count AS BIGINT) AS drift
FROM joined LEFT JOIN latest USING (institution, degree_level)"""
