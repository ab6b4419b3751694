"""DuckDB reference query for the published releases after a CSV round trip."""

from gradatlas.columns import CELL_KEY_COLUMNS, PUBLISHED_COLUMNS

_AS_TEXT = r"regexp_replace(coalesce({0}, ''), '\r\n?', chr(10), 'g')"
_IF_PUBLISHED = (
    f"CASE WHEN count({{0}}) OVER (PARTITION BY vintage) > 0 THEN {_AS_TEXT} END"
)
_COLUMNS = ", ".join(
    f"{(_AS_TEXT if name in CELL_KEY_COLUMNS else _IF_PUBLISHED).format(name)} AS {name}"
    for name in PUBLISHED_COLUMNS
)

RELEASE_CSV_PUBLISH = f"SELECT vintage, {_COLUMNS} FROM release_rows"
