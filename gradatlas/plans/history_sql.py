"""DuckDB SQL equivalents of the ``history`` plans, plus fragments shared with other queries."""

IS_TOTAL_ROW = "(inst_level = 'I' AND grad_cohort = '0000' AND cipcode = '00')"

LEADING_INTEGER = r"""
CASE WHEN {0} IS NOT NULL THEN
    CASE WHEN regexp_matches({0}, '^[ \t-\r]*[+-]?0*[1-9][0-9]{{19}}')
         THEN IF(regexp_matches({0}, '^[ \t-\r]*-'), -9223372036854775808, 9223372036854775807)
         ELSE greatest(-9223372036854775808, least(9223372036854775807, coalesce(
             try_cast(regexp_extract({0}, '^[ \t-\r]*([+-]?[0-9]+)', 1) AS HUGEINT), 0)))
    END
END"""

PLAIN_COUNT = (
    "CASE WHEN regexp_full_match({0}, '[0-9]{{1,9}}') THEN CAST({0} AS BIGINT) END"
)

GRAD_COUNT = f"""try_cast(
    {LEADING_INTEGER.format("y1_ipeds_count")}
    + {LEADING_INTEGER.format("y5_ipeds_count")}
    + {LEADING_INTEGER.format("y10_ipeds_count")} AS BIGINT)"""

QUARTER_START = "make_date(vintage[2:5]::INT, vintage[7]::INT * 3 - 2, 1)"
DATE_RELEASE = f"strftime({QUARTER_START}, '%Y-%m')"

COUNTS_CTE = f"""
counts AS (
    SELECT vintage, institution, degree_level, {GRAD_COUNT} AS grad_count, loaded_at
    FROM release_rows WHERE {IS_TOTAL_ROW}
)"""

FIRST_RELEASES_CTE = f"""{COUNTS_CTE},
first_vintages AS (
    SELECT institution, degree_level, min(vintage) AS vintage FROM counts GROUP BY ALL
),
donors AS (
    SELECT institution, degree_level, vintage AS donor_vintage, grad_count AS donor_count
    FROM counts WHERE grad_count <> 0
    QUALIFY row_number() OVER (
        PARTITION BY institution, degree_level ORDER BY vintage, grad_count) = 1
),
published AS (
    SELECT vintage, institution, degree_level, grad_count, donor_vintage, donor_count
    FROM first_vintages
    LEFT JOIN counts USING (vintage, institution, degree_level)
    LEFT JOIN donors USING (institution, degree_level)
),
firsts AS (
    SELECT vintage, institution, degree_level,
           IF(grad_count = 0, donor_count, grad_count) AS grad_count,
           {DATE_RELEASE} AS date_release
    FROM published WHERE grad_count IS DISTINCT FROM 0 OR donor_count IS NOT NULL
)"""

GRADUATE_COUNT_HISTORY = f"""
WITH {COUNTS_CTE} SELECT vintage, institution, degree_level, grad_count FROM counts"""

EARLIEST_RELEASE = f"""
WITH {COUNTS_CTE}
SELECT institution, degree_level, min(vintage) AS first_vintage,
       min(vintage) FILTER (grad_count <> 0) AS first_counted_vintage
FROM counts GROUP BY ALL"""

FIRST_APPEARANCE = f"""
WITH {FIRST_RELEASES_CTE} SELECT vintage, institution, degree_level, grad_count FROM published"""

FIRST_RELEASE_COUNTS = f"""
WITH {FIRST_RELEASES_CTE}
SELECT vintage, institution, degree_level, grad_count, vintage[2:5] AS year,
       vintage[7] AS quarter, date_release[6:7] AS month, date_release
FROM firsts"""

ZERO_COUNT_REPAIRS = f"""
WITH {FIRST_RELEASES_CTE}
SELECT institution, degree_level, vintage AS first_vintage, count(*) AS zero_rows,
       donor_vintage, donor_count, IF(donor_count IS NULL, 'dropped', 'repaired') AS outcome
FROM published WHERE grad_count = 0 GROUP BY ALL"""

PROGRAM_FIRST_RELEASE = f"""
WITH programs AS (
    SELECT institution, degree_level, cipcode, vintage, {GRAD_COUNT} AS n
    FROM release_rows
    WHERE inst_level = 'I' AND grad_cohort = '0000' AND cipcode <> '00'
      AND institution IS NOT NULL AND degree_level IS NOT NULL
),
keys AS (
    SELECT institution, degree_level, cipcode, min(vintage) AS vintage,
           first(n ORDER BY vintage, n) FILTER (n <> 0) AS donor
    FROM programs GROUP BY ALL
)
SELECT institution, degree_level, cipcode, vintage, {DATE_RELEASE} AS date_release,
       IF(n = 0, donor, n) AS grad_count
FROM programs JOIN keys USING (institution, degree_level, cipcode, vintage)
WHERE n IS DISTINCT FROM 0 OR donor IS NOT NULL"""

HISTORY_DEGREE_SUBTOTALS = f"""
WITH {COUNTS_CTE}
SELECT vintage, institution, degree_level, grad_count, false AS is_subtotal FROM counts
UNION ALL
SELECT vintage, institution, '00', try_cast(sum(grad_count) AS BIGINT), true
FROM counts GROUP BY vintage, institution"""

RELEASE_CALENDAR = f"""
SELECT vintage, vintage[2:5] AS year, vintage[7] AS quarter,
       strftime({QUARTER_START}, '%m') AS month, {DATE_RELEASE} AS date_release,
       lag(vintage) OVER (ORDER BY vintage) AS previous_vintage,
       date_diff('month', lag({QUARTER_START}) OVER (ORDER BY vintage), {QUARTER_START})::INT
           AS months_since_previous,
       count(*) AS row_count, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM release_rows GROUP BY vintage"""
