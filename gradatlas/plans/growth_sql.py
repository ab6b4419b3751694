"""DuckDB SQL equivalents of the ``growth`` plans."""

from gradatlas.columns import DEGREE_LEVELS
from gradatlas.plans.expansion_sql import DETAILS_CTE

EXPANSION_TIMELINE = f"""
WITH {DETAILS_CTE},
months AS (SELECT DISTINCT date_release AS shown FROM details WHERE degree_level IS NOT NULL)
SELECT shown AS date_release, degree_level,
       count(DISTINCT opeid) FILTER (d.date_release = shown) AS new_institutions,
       try_cast(coalesce(sum(grad_count) FILTER (d.date_release = shown), 0) AS BIGINT)
           AS new_graduates,
       count(DISTINCT opeid) FILTER (d.date_release <= shown) AS total_institutions,
       try_cast(coalesce(sum(grad_count) FILTER (d.date_release <= shown), 0) AS BIGINT)
           AS total_graduates
FROM months, details d WHERE degree_level IS NOT NULL GROUP BY shown, degree_level"""

MAP_FRAMES = f"""
WITH {DETAILS_CTE}, frames AS (SELECT DISTINCT date_release AS frame FROM details)
SELECT frame, opeid, try_cast(sum(grad_count) AS BIGINT) AS graduates,
       count(DISTINCT degree_level)::INT AS degree_levels, min(date_release) = frame AS is_new,
       lat, lon
FROM frames JOIN details ON date_release <= frame GROUP BY frame, opeid, lat, lon"""

STATE_COVERAGE_GROWTH = f"""
WITH {DETAILS_CTE},
months AS (SELECT DISTINCT date_release FROM details),
joins AS (SELECT unitid, min(date_release) AS joined FROM details GROUP BY unitid)
SELECT st, date_release, count(*) AS schools,
       count(*) FILTER (joined = date_release) AS new_partners,
       count(*) FILTER (joined <= date_release) AS partners, partners / schools AS coverage
FROM places LEFT JOIN joins USING (unitid), months
WHERE st IS NOT NULL GROUP BY st, date_release"""

EXPANSION_CUBE = f"""
WITH {DETAILS_CTE}
SELECT grouping(st, degree_level, date_release)::INT AS margin, st, degree_level, date_release,
       count(*) AS row_count, count(DISTINCT opeid) AS institutions,
       try_cast(sum(grad_count) AS BIGINT) AS graduates
FROM details GROUP BY CUBE (st, degree_level, date_release) HAVING count(*) > 0"""

TOP_JOINERS = f"""
WITH {DETAILS_CTE}
SELECT date_release, opeid, st,
       (rank() OVER (PARTITION BY date_release, st ORDER BY grad_count DESC))::INT AS place,
       name, grad_count
FROM subtotals WHERE grad_count > 0 QUALIFY place <= 3"""

_LEVEL_COLUMNS = ", ".join(
    f"max(date_release) FILTER (degree_level = '{code}') AS level_{code}"
    for code in DEGREE_LEVELS
)

DEGREE_LEVEL_MATRIX = f"""
WITH {DETAILS_CTE}
SELECT opeid, min(date_release) AS joined, max(date_release) AS last_addition, {_LEVEL_COLUMNS},
       (count(DISTINCT degree_level) FILTER (degree_level NOT IN {tuple(DEGREE_LEVELS)}))::INT
           AS other_levels
FROM details GROUP BY opeid"""
