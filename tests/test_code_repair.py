"""Repairing codes. The damaged ones are made up for the tests."""

from gradatlas.columns import CELL_KEY_COLUMNS
from gradatlas.plans.code_repair import repair_codes, run_history_code_repair
from gradatlas.plans.code_repair_sql import HISTORY_CODE_REPAIR
from gradatlas.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    make_total_row,
    write_tables,
)


def test_reading_large_repaired_history_does_not_recompute_repairs(
    spark, tmp_path, as_if_large
):
    school = make_total_row("R2021Q1", "00000100", "05", 4)
    state = school | {"inst_level": "S", "institution": "08"}
    codes = [
        None,
        "",
        "I",
        "S",
        "s",
        "5",
        "05",
        " 05",
        "05,00",
        "52.03",
        "5.03",
        "2016",
        "2016\n",
    ]
    rows = [
        row | {name: code}
        for row in (school, state)
        for name in CELL_KEY_COLUMNS
        for code in codes
    ]
    rows.append(school | {"degree_level": "05,00", "cipcode": None})
    tables = write_tables(tmp_path, release_rows=rows * 2)
    assert_matches_sql(
        run_history_code_repair(spark, tables), HISTORY_CODE_REPAIR, tables
    )

    repaired_df = repair_codes(read_table(spark, tables, "release_rows"))
    assert "lpad" not in get_physical_plan(repaired_df.filter("bad_column is null"))
    assert (
        get_physical_plan(repaired_df.filter("bad_column is not null")).count(
            "FileScan"
        )
        == 1
    )
