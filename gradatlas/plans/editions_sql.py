"""DuckDB SQL equivalents of the ``editions`` plans."""

from gradatlas.plans.history_sql import FIRST_RELEASES_CTE
from gradatlas.plans.lookups_sql import ID_MAPPING_CTE

_LISTED_CTE = """
listed AS (
    SELECT * FROM location_editions WHERE unitid IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unitid, edition
        ORDER BY name, stfip NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) = 1
)"""

_MATCHED_CTE = """
matched AS (
    SELECT opeid, edition, min(ipedsmatch) AS unitid FROM crosswalk_editions
    WHERE source IS DISTINCT FROM '5' AND ipedsmatch IS NOT NULL GROUP BY ALL
)"""

LOCATION_CHANGE_HISTORY = f"""
WITH {_LISTED_CTE},
editions AS (
    SELECT edition, row_number() OVER (ORDER BY edition) AS place
    FROM location_editions GROUP BY edition
),
runs AS (
    SELECT unitid, name, stfip, lat, lon, min(edition) AS first_edition,
           max(edition) AS last_edition, min(place) AS first_place, max(place) AS last_place
    FROM (SELECT *, place - row_number() OVER (
              PARTITION BY unitid, name, stfip, lat, lon ORDER BY place) AS island
          FROM listed JOIN editions USING (edition))
    GROUP BY unitid, name, stfip, lat, lon, island
)
SELECT unitid, first_edition, last_edition, name, stfip, lat, lon,
       CASE WHEN lag(name) OVER in_order IS NULL THEN 'new'
            WHEN lag(last_place) OVER in_order < first_place - 1 THEN 'returned'
            WHEN lag(name) OVER in_order <> name THEN 'renamed' ELSE 'moved' END AS change,
       last_edition = (SELECT max(edition) FROM editions) AS is_current
FROM runs WINDOW in_order AS (PARTITION BY unitid ORDER BY first_edition)"""

EXPANSION_SYNCED_EDITIONS = f"""
WITH {FIRST_RELEASES_CTE}, {_LISTED_CTE}, {_MATCHED_CTE},
dated AS (SELECT *, institution AS opeid, vintage[2:5]::INT AS at_year FROM firsts),
crosswalk_choice AS (
    SELECT opeid, at_year,
           coalesce(max(edition) FILTER (edition <= at_year), min(edition)) AS edition
    FROM dated JOIN matched USING (opeid) GROUP BY ALL
),
translated AS (
    SELECT dated.*, unitid, edition AS crosswalk_edition
    FROM dated JOIN crosswalk_choice USING (opeid, at_year) JOIN matched USING (opeid, edition)
),
location_choice AS (
    SELECT unitid, at_year,
           coalesce(max(edition) FILTER (edition <= at_year), min(edition)) AS edition
    FROM translated JOIN listed USING (unitid) GROUP BY ALL
)
SELECT opeid, grad_count, date_release, degree_level, name, stfip AS st, lat, lon, unitid,
       crosswalk_edition, edition AS location_edition
FROM translated JOIN location_choice USING (unitid, at_year) JOIN listed USING (unitid, edition)"""

CROSSWALK_REFRESH_IMPACT = f"""
WITH {FIRST_RELEASES_CTE}, {ID_MAPPING_CTE}, {_MATCHED_CTE},
newest AS (SELECT * FROM matched WHERE edition = (SELECT max(edition) FROM crosswalk_editions))
SELECT institution AS opeid, t.unitid AS old_unitid, n.unitid AS new_unitid,
       CASE WHEN t.unitid IS NULL THEN 'gained' WHEN n.unitid IS NULL THEN 'lost'
            ELSE 'repointed' END AS change,
       try_cast(sum(grad_count) AS BIGINT) AS graduates
FROM firsts
LEFT JOIN translations t ON t.opeid = institution
LEFT JOIN newest n ON n.opeid = institution
WHERE t.unitid IS DISTINCT FROM n.unitid GROUP BY institution, t.unitid, n.unitid"""
