"""DuckDB reference queries for ``lookups``."""

ID_MAPPING_CTE = """
translations AS (
    SELECT opeid, min(ipedsmatch) AS unitid FROM crosswalk
    WHERE source IS DISTINCT FROM '5' AND opeid IS NOT NULL AND ipedsmatch IS NOT NULL
    GROUP BY opeid
)"""

DIRECTORY_CTE = r"""
places AS (
    SELECT unitid, name, stfip AS st, lat, lon, count(*) OVER (PARTITION BY unitid) AS versions
    FROM (SELECT DISTINCT unitid, name, stfip, lat, lon FROM school_locations)
    WHERE unitid IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unitid
        ORDER BY name, stfip NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) = 1
),
directory AS (
    SELECT *,
           CASE WHEN coalesce(lat, '') = '' OR coalesce(lon, '') = '' THEN 'missing'
                WHEN NOT regexp_full_match(lat, '-?[0-9]+(\.[0-9]+)?')
                  OR NOT regexp_full_match(lon, '-?[0-9]+(\.[0-9]+)?') THEN 'malformed'
                WHEN abs(lat::DOUBLE) > 90 OR abs(lon::DOUBLE) > 180 THEN 'out_of_range'
                ELSE 'ok' END AS point_status,
           IF(point_status = 'ok', try_cast(lat AS DOUBLE), NULL) AS latitude,
           IF(point_status = 'ok', try_cast(lon AS DOUBLE), NULL) AS longitude
    FROM places
)"""

CROSSWALK_CLEANUP = f"WITH {ID_MAPPING_CTE} SELECT * FROM translations"

SCHOOL_DIRECTORY = f"WITH {DIRECTORY_CTE} SELECT * FROM directory"

HISTORY_WITH_LOCATIONS = f"""
WITH {ID_MAPPING_CTE}, {DIRECTORY_CTE}
SELECT vintage, institution, degree_level, cipcode, grad_cohort, y1_ipeds_count,
       unitid, name, st, lat, lon,
       CASE WHEN unitid IS NULL THEN 'no_unitid'
            WHEN name IS NULL THEN 'no_location' ELSE 'located' END AS status
FROM release_rows
LEFT JOIN translations ON opeid = institution
LEFT JOIN places USING (unitid)
WHERE inst_level = 'I'"""
