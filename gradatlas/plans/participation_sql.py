"""DuckDB reference queries for ``participation``."""

from gradatlas.plans.history_sql import IS_TOTAL_ROW

_PARTICIPATION_CTE = f"""
releases AS (
    SELECT vintage, row_number() OVER (ORDER BY vintage) AS place
    FROM release_rows WHERE {IS_TOTAL_ROW} GROUP BY vintage
),
attendance AS (
    SELECT DISTINCT institution, vintage, place, min(place) OVER (PARTITION BY institution) AS since
    FROM release_rows JOIN releases USING (vintage)
    WHERE {IS_TOTAL_ROW} AND institution IS NOT NULL
)"""

PARTICIPATION_SPELLS = f"""
WITH {_PARTICIPATION_CTE}
SELECT institution,
       (row_number() OVER (PARTITION BY institution ORDER BY min(vintage)))::INT AS spell,
       min(vintage) AS first_vintage, max(vintage) AS last_vintage, count(*)::INT AS releases,
       max(vintage) = (SELECT max(r.vintage) FROM releases r) AS is_open
FROM (SELECT *, place - row_number() OVER (PARTITION BY institution ORDER BY place) AS missed
      FROM attendance)
GROUP BY institution, missed"""

PARTNER_CHURN = f"""
WITH {_PARTICIPATION_CTE},
moves AS (
    SELECT coalesce(here.place, earlier.place + 1) AS place, here.since,
           here.place IS NOT NULL AS is_here, earlier.place IS NOT NULL AS was_here
    FROM attendance here
    FULL JOIN attendance earlier
      ON here.institution = earlier.institution AND here.place = earlier.place + 1
)
SELECT vintage, count(*) FILTER (is_here) AS present, count(*) FILTER (since = place) AS joined,
       count(*) FILTER (is_here AND was_here) AS stayed,
       count(*) FILTER (since < place AND NOT was_here) AS returned,
       count(*) FILTER (NOT is_here) AS departed
FROM releases LEFT JOIN moves USING (place) GROUP BY vintage"""

JOIN_COHORT_RETENTION = f"""
WITH {_PARTICIPATION_CTE},
cohorts AS (
    SELECT since, vintage AS join_vintage, count(*) AS cohort_size
    FROM attendance WHERE place = since GROUP BY ALL
),
remaining AS (SELECT since, place, count(*) AS n FROM attendance GROUP BY ALL)
SELECT join_vintage, vintage, (place - since)::INT AS age, cohort_size, coalesce(n, 0) AS present,
       coalesce(n, 0) / cohort_size AS retention
FROM cohorts JOIN releases ON place >= since LEFT JOIN remaining USING (since, place)"""
