"""DuckDB SQL equivalent of the ``earnings`` plan."""

PROGRAM_EARNINGS_BENCHMARK = """
WITH figures AS (
    SELECT institution, degree_level, cipcode, vintage, unnest([1, 5, 10]) AS horizon,
           unnest([y1_p50_earnings, y5_p50_earnings, y10_p50_earnings]) AS amount,
           unnest([y1_ipeds_count, y5_ipeds_count, y10_ipeds_count]) AS people
    FROM release_rows
    WHERE inst_level = 'I' AND grad_cohort = '0000' AND cipcode <> '00'
      AND institution IS NOT NULL AND degree_level IS NOT NULL
),
newest AS (
    SELECT institution, degree_level, cipcode, horizon, vintage,
           try_cast(amount AS BIGINT) AS earnings, try_cast(people AS BIGINT) AS graduates
    FROM figures
    WHERE regexp_full_match(amount, '[0-9]{1,9}') AND regexp_full_match(people, '[0-9]{1,9}')
      AND earnings > 0 AND graduates > 0
    QUALIFY 1 = row_number() OVER (PARTITION BY institution, degree_level, cipcode, horizon
                                   ORDER BY vintage DESC, graduates DESC, earnings DESC)
),
cumulated AS (
    SELECT *, count(*) OVER same AS peers, sum(graduates) OVER same AS total,
           sum(graduates) OVER (same ORDER BY earnings) AS no_more,
           sum(graduates) OVER (same ORDER BY earnings DESC) AS no_less
    FROM newest WINDOW same AS (PARTITION BY degree_level, cipcode, horizon)
)
SELECT * EXCLUDE (total, no_more, no_less),
       min(IF(2 * no_more >= total, earnings, NULL))
           OVER (PARTITION BY degree_level, cipcode, horizon) AS benchmark,
       (total + no_more - no_less) / (2 * total) AS standing
FROM cumulated"""
