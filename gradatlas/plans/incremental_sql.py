"""DuckDB reference queries that fully recompute the results of the ``incremental`` merges."""

from gradatlas.plans.expansion_sql import EXPANSION_TABLE

EXPANSION_RELEASE_MERGE = f"""
WITH older_rows AS (
    SELECT * FROM release_rows WHERE vintage < (SELECT max(vintage) FROM release_rows)
),
old_table AS ({EXPANSION_TABLE.replace("release_rows", "older_rows")}),
new_table AS ({EXPANSION_TABLE})
SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS copies_before,
       count(*) FILTER (is_new) AS copies_after
FROM (SELECT *, false AS is_new FROM old_table UNION ALL SELECT *, true FROM new_table)
GROUP BY ALL HAVING copies_before <> copies_after"""

LATEST_CELL_UPSERT = """
SELECT inst_level, institution, degree_level, cipcode, grad_cohort, vintage,
       min(vintage) OVER cell AS first_vintage,
       y1_ipeds_count, y5_ipeds_count, y10_ipeds_count, loaded_at
FROM release_rows
WINDOW cell AS (PARTITION BY inst_level, institution, degree_level, cipcode, grad_cohort)
QUALIFY row_number() OVER (cell ORDER BY vintage DESC, loaded_at DESC,
    y1_ipeds_count DESC NULLS LAST, y5_ipeds_count DESC NULLS LAST,
    y10_ipeds_count DESC NULLS LAST) = 1"""
