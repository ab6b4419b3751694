"""DuckDB SQL reference implementation of ``code_repair``."""

from gradatlas.columns import CELL_KEY_COLUMNS, COUNT_COLUMNS

_TRIMMED_COLUMNS = ", ".join(
    rf"regexp_replace({name}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS t_{name}"
    for name in CELL_KEY_COLUMNS
)
_RESULT_COLUMNS = ", ".join(
    f"IF(bad_column IS NULL, m_{name}, {name}) AS {name}" for name in CELL_KEY_COLUMNS
)


def _zero_pad(name: str, width: str) -> str:
    padding = f"repeat('0', IF(t_{name} ~ '^[0-9]+$', greatest({width} - length(t_{name}), 0), 0))"
    return f"{padding} || t_{name} AS m_{name}"


HISTORY_CODE_REPAIR = rf"""
WITH mended AS (
    SELECT *, translate(t_inst_level, 'is', 'IS') AS m_inst_level,
           IF(m_inst_level = 'S', 2, 8) AS width,
           {_zero_pad("institution", "width")}, {_zero_pad("degree_level", "2")},
           {_zero_pad("cipcode", "2")}, {_zero_pad("grad_cohort", "4")}
    FROM (SELECT *, {_TRIMMED_COLUMNS} FROM release_rows)
),
judged AS (
    SELECT *, CASE
        WHEN (m_inst_level IN ('I', 'S')) IS NOT TRUE THEN 'inst_level'
        WHEN (m_institution ~ '^[0-9]+$' AND length(m_institution) = width) IS NOT TRUE
            THEN 'institution'
        WHEN (m_degree_level ~ '^\d\d$') IS NOT TRUE THEN 'degree_level'
        WHEN (m_cipcode ~ '^\d\d(\.\d\d)?$') IS NOT TRUE THEN 'cipcode'
        WHEN (m_grad_cohort ~ '^\d\d\d\d$') IS NOT TRUE THEN 'grad_cohort' END AS bad_column
    FROM mended
)
SELECT vintage, {_RESULT_COLUMNS}, {", ".join(COUNT_COLUMNS)},
       CASE WHEN bad_column IS NOT NULL THEN 'quarantined'
            WHEN {" AND ".join(f"m_{name} = judged.{name}" for name in CELL_KEY_COLUMNS)} THEN 'clean'
            ELSE 'repaired' END AS status,
       bad_column
FROM judged"""
