"""DuckDB SQL equivalents of the ``coverage_audit`` plans."""

from gradatlas.plans.expansion_sql import DETAILS_CTE
from gradatlas.plans.history_sql import IS_TOTAL_ROW, PLAIN_COUNT
from gradatlas.plans.lookups_sql import DIRECTORY_CTE, ID_MAPPING_CTE

UNMATCHED_INSTITUTIONS = f"""
WITH {DETAILS_CTE}
SELECT institution AS opeid,
       CASE WHEN NOT EXISTS (FROM crosswalk c WHERE c.opeid = institution) THEN 'not_in_crosswalk'
            WHEN NOT EXISTS (FROM crosswalk c WHERE c.opeid = institution
                             AND source IS DISTINCT FROM '5') THEN 'rejected'
            WHEN unitid IS NULL THEN 'null_unitid' ELSE 'no_location' END AS reason,
       unitid, min(vintage) AS first_vintage, count(*) AS lost_rows,
       try_cast(sum(grad_count) AS BIGINT) AS lost_graduates
FROM firsts LEFT JOIN translations t ON t.opeid = institution LEFT JOIN places USING (unitid)
WHERE institution IS NOT NULL AND name IS NULL
GROUP BY institution, unitid"""

EXPANSION_ATTRITION = f"""
WITH {DETAILS_CTE},
events AS (
    SELECT vintage, 'loaded' AS step FROM release_rows
    UNION ALL SELECT vintage, 'total' FROM release_rows WHERE {IS_TOTAL_ROW}
    UNION ALL SELECT vintage, 'first' FROM published
    UNION ALL SELECT vintage, IF(donor_count IS NULL, 'zero', 'repaired')
              FROM published WHERE grad_count = 0
    UNION ALL SELECT vintage, CASE WHEN unitid IS NULL THEN 'crosswalk'
                                   WHEN name IS NULL THEN 'location' ELSE 'detail' END
              FROM firsts LEFT JOIN translations ON opeid = institution
              LEFT JOIN places USING (unitid)
)
SELECT vintage,
       count(*) FILTER (step = 'loaded') AS loaded_rows,
       count(*) FILTER (step = 'total') AS total_rows,
       count(*) FILTER (step = 'first') AS first_rows,
       count(*) FILTER (step = 'repaired') AS repaired_rows,
       count(*) FILTER (step = 'zero') AS dropped_zero,
       count(*) FILTER (step = 'crosswalk') AS dropped_crosswalk,
       count(*) FILTER (step = 'location') AS dropped_location,
       count(*) FILTER (step = 'detail') AS detail_rows
FROM events GROUP BY vintage"""

STATE_TOTAL_RECONCILIATION = f"""
WITH {ID_MAPPING_CTE}, {DIRECTORY_CTE},
readable AS (
    SELECT *, {PLAIN_COUNT.format("y1_ipeds_count")} AS n FROM release_rows
    WHERE cipcode = '00' AND grad_cohort = '0000' AND institution IS NOT NULL
      AND degree_level IS NOT NULL AND n IS NOT NULL
),
states AS (
    SELECT vintage, institution AS st, degree_level, sum(n)::BIGINT AS published
    FROM readable WHERE inst_level = 'S' GROUP BY ALL
),
schools AS (
    SELECT vintage, st, degree_level, sum(n)::BIGINT AS located
    FROM readable JOIN translations ON opeid = institution JOIN places USING (unitid)
    WHERE inst_level = 'I' AND st IS NOT NULL GROUP BY ALL
)
SELECT *, coalesce(published, 0) - coalesce(located, 0) AS gap
FROM states FULL JOIN schools USING (vintage, st, degree_level)"""
