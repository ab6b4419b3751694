"""DuckDB reference queries for the expected output of the ``loads`` jobs after all rows arrive."""

from gradatlas.plans.history_sql import COUNTS_CTE, IS_TOTAL_ROW, QUARTER_START

DISTINCT_ROWS = "SELECT DISTINCT * EXCLUDE (loaded_at) FROM release_rows"

DAILY_LOADS = f"""
SELECT to_timestamp(day_number * 86400) AS window_start, vintage, count(*) AS row_count,
       count(*) FILTER ({IS_TOTAL_ROW}) AS total_rows,
       count(*) FILTER (all_counts IS NULL) AS incomplete_rows,
       count(*) FILTER (all_counts = '') AS withheld_rows,
       day_number - ({QUARTER_START} - DATE '1970-01-01') > 120 AS is_late
FROM (SELECT *, floor(epoch_us(loaded_at) / 86400e6) AS day_number,
             y1_ipeds_count || y5_ipeds_count || y10_ipeds_count AS all_counts
      FROM release_rows)
GROUP BY day_number, vintage"""

FIRST_APPEARANCES = f"""
WITH {COUNTS_CTE},
marked AS (
    SELECT *, vintage = min(vintage) OVER (PARTITION BY institution, degree_level) AS is_first
    FROM counts WHERE institution IS NOT NULL AND degree_level IS NOT NULL
)
SELECT institution, degree_level, min(vintage) AS first_vintage, max(vintage) AS last_vintage,
       count(*) FILTER (is_first) AS first_rows,
       min(vintage) FILTER (grad_count <> 0) AS usable_vintage,
       first(grad_count ORDER BY vintage, grad_count) FILTER (grad_count <> 0) AS usable_count,
       coalesce(min(loaded_at) FILTER (NOT is_first) < min(loaded_at) FILTER (is_first), false)
           AS was_backdated
FROM marked GROUP BY institution, degree_level"""
