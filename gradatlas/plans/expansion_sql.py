"""DuckDB SQL equivalent of the ``expansion`` plan."""

from gradatlas.plans.history_sql import FIRST_RELEASES_CTE
from gradatlas.plans.lookups_sql import DIRECTORY_CTE, ID_MAPPING_CTE

DETAILS_CTE = f"""{FIRST_RELEASES_CTE}, {ID_MAPPING_CTE}, {DIRECTORY_CTE},
details AS (
    SELECT opeid, grad_count, date_release, degree_level, name, st, lat, lon, unitid, vintage
    FROM firsts JOIN translations ON opeid = institution JOIN places USING (unitid)
),
subtotals AS (
    SELECT opeid, try_cast(sum(grad_count) AS BIGINT) AS grad_count, date_release,
           '00' AS degree_level, name, st, lat, lon
    FROM details GROUP BY opeid, date_release, name, st, lat, lon
)"""

EXPANSION_TABLE = f"""
WITH {DETAILS_CTE}
SELECT * EXCLUDE (unitid, vintage) FROM details UNION ALL SELECT * FROM subtotals"""
