"""DuckDB SQL equivalents of the ``history_audit`` plans."""

from gradatlas.plans.history_sql import LEADING_INTEGER, PLAIN_COUNT

COUNT_TEXT_AUDIT = f"""
SELECT column_name, raw_text, ({LEADING_INTEGER.format("raw_text")})::BIGINT AS parsed,
       count(*) AS row_count, min(vintage) AS first_vintage
FROM release_rows
UNPIVOT (raw_text FOR column_name IN (y1_ipeds_count, y5_ipeds_count, y10_ipeds_count))
GROUP BY column_name, raw_text HAVING raw_text <> parsed::VARCHAR"""

RELEASE_COLUMN_PROFILE = """
SELECT vintage, column_name, count(*) AS row_count, count(*) - count(field) AS null_count,
       count(*) FILTER (field = '') AS empty_count, count(DISTINCT field) AS distinct_count,
       max(length(field))::INT AS max_length
FROM release_rows
UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(* EXCLUDE (vintage, loaded_at))))
GROUP BY ALL"""

REPEATED_CELL_REPORT = """
SELECT vintage, inst_level, institution, degree_level, cipcode, grad_cohort, count(*) AS row_count,
       count(DISTINCT [y1_ipeds_count, y5_ipeds_count, y10_ipeds_count]) AS versions,
       count(DISTINCT loaded_at) AS loads,
       CASE WHEN versions > 1 THEN 'conflict' WHEN loads > 1 THEN 'reloaded'
            ELSE 'repeated' END AS verdict
FROM release_rows GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(*) > 1"""

MARGIN_RECONCILIATION = f"""
WITH parts AS (
    SELECT vintage, institution, degree_level,
           CASE WHEN cipcode = '00' AND grad_cohort = '0000' THEN 'total'
                WHEN cipcode <> '00' AND grad_cohort = '0000' THEN 'program'
                WHEN cipcode = '00' AND grad_cohort <> '0000' THEN 'cohort' END AS axis,
           sum(n)::BIGINT AS summed, count(*) - count(n) AS unreadable_rows
    FROM (SELECT *, {PLAIN_COUNT.format("y1_ipeds_count")} AS n FROM release_rows)
    WHERE inst_level = 'I' GROUP BY ALL
)
SELECT vintage, institution, degree_level, p.axis, t.summed AS published, p.summed,
       t.summed - p.summed AS gap, p.unreadable_rows
FROM parts t JOIN parts p USING (vintage, institution, degree_level)
WHERE t.axis = 'total' AND p.axis <> 'total' AND t.summed <> p.summed"""

RELEASE_DIFF = """
WITH steps AS (
    SELECT vintage, lag(vintage) OVER (ORDER BY vintage) AS previous_vintage
    FROM release_rows GROUP BY vintage QUALIFY previous_vintage IS NOT NULL
),
cells AS (
    SELECT vintage AS own, [inst_level, institution, degree_level, cipcode, grad_cohort] AS cell,
           list_sort(list(DISTINCT [y1_p50_earnings, y5_p50_earnings, y10_p50_earnings,
                                    y1_ipeds_count, y5_ipeds_count, y10_ipeds_count])) AS figures
    FROM release_rows GROUP BY ALL
),
newer AS (SELECT * FROM steps JOIN cells ON own = vintage),
older AS (SELECT * FROM steps JOIN cells ON own = previous_vintage)
SELECT vintage, cell[1] AS inst_level, cell[2] AS institution, cell[3] AS degree_level,
       cell[4] AS cipcode, cell[5] AS grad_cohort, previous_vintage,
       CASE WHEN older.own IS NULL THEN 'added' WHEN newer.own IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM newer FULL JOIN older USING (vintage, previous_vintage, cell)
WHERE newer.figures IS DISTINCT FROM older.figures"""
