"""DuckDB SQL equivalents of the ``identity`` plans, using brute-force traversal and matching."""

from gradatlas.plans.history_sql import FIRST_RELEASES_CTE
from gradatlas.plans.lookups_sql import DIRECTORY_CTE, ID_MAPPING_CTE

_LINKS_CTE = """
links AS (
    SELECT DISTINCT opeid, ipedsmatch AS unitid FROM {0}
    WHERE source IS DISTINCT FROM '5' AND opeid <> '' AND ipedsmatch <> ''
)"""

_NORMALIZED_TEXT = (
    "nullif(lower(trim(regexp_replace({0}, '[^A-Za-z0-9]+', ' ', 'g'))), '')"
)

CROSSWALK_CONFLICTS = f"""
WITH {_LINKS_CTE.format("crosswalk")}
SELECT id_kind, id, count(*) AS match_count, list(other ORDER BY other) AS matches
FROM (SELECT 'opeid' AS id_kind, opeid AS id, unitid AS other FROM links
      UNION ALL SELECT 'unitid', unitid, opeid FROM links)
GROUP BY ALL HAVING count(*) > 1"""

INSTITUTION_ID_FAMILIES = f"""
WITH RECURSIVE {_LINKS_CTE.format("crosswalk_editions")},
reached(origin, member) AS (
    SELECT opeid, opeid FROM links
    UNION SELECT origin, b.opeid
    FROM reached JOIN links a ON a.opeid = member JOIN links b ON b.unitid = a.unitid
)
SELECT origin AS opeid, min(member) AS family_id, count(DISTINCT member) AS opeids,
       count(DISTINCT unitid) AS unitids
FROM reached JOIN links ON links.opeid = member GROUP BY origin"""

SUCCESSOR_RESOLUTION = """
WITH RECURSIVE pointers AS (
    SELECT opeid, min(nullif(successor, '')) AS next_id
    FROM crosswalk WHERE opeid <> '' GROUP BY opeid
),
ending(opeid, final_opeid, hops) AS (
    SELECT id, id, 0 FROM (
        SELECT coalesce(next_id, opeid) AS id FROM pointers
        EXCEPT SELECT opeid FROM pointers WHERE next_id IS NOT NULL)
    UNION ALL
    SELECT p.opeid, final_opeid, hops + 1 FROM ending e JOIN pointers p ON p.next_id = e.opeid
)
SELECT opeid, final_opeid, hops, final_opeid IS NULL AS is_looping
FROM pointers LEFT JOIN ending USING (opeid)"""

SURVIVING_PARTNERS = f"""
WITH {FIRST_RELEASES_CTE},
successors AS ({SUCCESSOR_RESOLUTION}),
partners AS (
    SELECT institution AS opeid, min(date_release) AS joined,
           try_cast(sum(grad_count) AS BIGINT) AS graduates
    FROM firsts WHERE institution IS NOT NULL GROUP BY institution
)
SELECT coalesce(s.final_opeid, opeid) AS final_opeid, count(*) AS institutions,
       count(*) FILTER (hops > 0) AS absorbed, min(joined) AS joined,
       try_cast(sum(graduates) AS BIGINT) AS graduates
FROM partners LEFT JOIN successors s USING (opeid) GROUP BY 1"""

UNMATCHED_NAME_CANDIDATES = f"""
WITH {ID_MAPPING_CTE}, {DIRECTORY_CTE},
entries AS (
    SELECT opeid, stfip, zip, {_NORMALIZED_TEXT.format("instname")} AS label,
           {_NORMALIZED_TEXT.format("city")} AS town
    FROM crosswalk
    WHERE opeid IS NOT NULL
      AND opeid NOT IN (SELECT opeid FROM translations JOIN places USING (unitid))
),
schools AS (
    SELECT unitid, stfip, zip, {_NORMALIZED_TEXT.format("name")} AS label, {_NORMALIZED_TEXT.format("city")} AS town
    FROM school_locations WHERE unitid IS NOT NULL
),
pairs AS (
    SELECT opeid, unitid, levenshtein(e.label, s.label) AS edits,
           greatest(length(e.label), length(s.label)) AS longer
    FROM entries e JOIN schools s USING (stfip)
    WHERE stfip <> '' AND (nullif(e.zip, '') = s.zip OR e.town = s.town)
)
SELECT opeid,
       (row_number() OVER (PARTITION BY opeid ORDER BY min(edits / longer), unitid))::INT AS place,
       unitid, 1 - min(edits / longer) AS similarity
FROM pairs WHERE 5 * edits <= longer GROUP BY opeid, unitid QUALIFY place <= 3"""
