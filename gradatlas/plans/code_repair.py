"""Repair history codes that fail lookups because of whitespace, case or missing leading zeros."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lpad,
    translate,
    when,
)

from gradatlas.columns import (
    CELL_KEY_COLUMNS,
    COUNT_COLUMNS,
    SINGLE_INSTITUTION,
    STATE_AGGREGATE,
)
from gradatlas.runtime.scratch import make_scratch_path, materialize_if_large
from gradatlas.runtime.session import run_concurrently
from gradatlas.sinks.tables import write_table
from gradatlas.sources.tables import read_table

# Matches the five comma-joined codes of a row that needs no repair.
_CLEAN_CODES_PATTERN = (
    rf"\A(?:{SINGLE_INSTITUTION},[0-9]{{8}}|{STATE_AGGREGATE},[0-9]{{2}})"
    r",[0-9]{2},[0-9]{2}(?:\.[0-9]{2})?,[0-9]{4}\z"
)


def repair_codes(history: DataFrame) -> DataFrame:
    """Normalize each row's codes, adding ``status`` and ``bad_column`` (the first invalid one, if any).

    Codes are trimmed, the level is uppercased and numeric codes are zero-padded. Rows that still
    have an invalid code are marked ``quarantined`` and keep all their original codes. The rest are
    marked ``repaired`` or ``clean``. Rows are never merged, and no shuffle is needed.

    A single regex match identifies clean rows. The rest are materialized if large, to avoid
    normalizing them again each time the result is read.
    """
    is_clean = concat_ws(
        ",", *(coalesce(name, lit("")) for name in CELL_KEY_COLUMNS)
    ).rlike(_CLEAN_CODES_PATTERN)
    status_cols = {"status": lit("clean"), "bad_column": lit(None).cast("string")}
    clean_rows = history.filter(is_clean).withColumns(status_cols)
    return clean_rows.unionByName(
        materialize_if_large(_normalize_codes(history.filter(~is_clean)))
    )


def _normalize_codes(history: DataFrame) -> DataFrame:
    trimmed = {name: btrim(name, lit(whitespace)) for name in CELL_KEY_COLUMNS}
    inst_level = translate(trimmed["inst_level"], ascii_lowercase, ascii_uppercase)
    widths = {
        "institution": when(inst_level == STATE_AGGREGATE, 2).otherwise(8),
        "degree_level": lit(2),
        "cipcode": lit(2),
        "grad_cohort": lit(4),
    }
    normalized_exprs = {"inst_level": inst_level} | {
        n: _zero_pad(trimmed[n], width) for n, width in widths.items()
    }

    normalized_cols = {name: col(f"_mended_{name}") for name in CELL_KEY_COLUMNS}
    is_valid = {
        n: _is_numeric(normalized_cols[n]) & (length(normalized_cols[n]) == width)
        for n, width in widths.items()
    }
    is_valid["inst_level"] = normalized_cols["inst_level"].isin(
        SINGLE_INSTITUTION, STATE_AGGREGATE
    )
    is_valid["cipcode"] |= normalized_cols["cipcode"].rlike(r"\A[0-9]{2}\.[0-9]{2}\z")
    first_invalid_col = coalesce(
        *(when(is_valid[name], None).otherwise(name) for name in CELL_KEY_COLUMNS)
    )

    has_invalid_code = col("bad_column").isNotNull()
    is_unchanged = array(*CELL_KEY_COLUMNS) == array(*normalized_cols.values())
    status = (
        when(has_invalid_code, "quarantined")
        .when(is_unchanged, "clean")
        .otherwise("repaired")
    )
    output_cols = {
        name: when(has_invalid_code, col(name)).otherwise(normalized_cols[name])
        for name in CELL_KEY_COLUMNS
    }
    return (
        history.withColumns(
            {f"_mended_{name}": normalized_exprs[name] for name in CELL_KEY_COLUMNS}
        )
        .withColumn("bad_column", first_invalid_col)
        .withColumns(output_cols | {"status": status})
        .select(*history.columns, "status", "bad_column")
    )


def _is_numeric(code: Column) -> Column:
    return code.rlike(r"\A[0-9]+\z")


def _zero_pad(code: Column, width: Column) -> Column:
    needs_padding = (length(code) < width) & _is_numeric(code)
    return when(needs_padding, lpad(code, width, "0")).otherwise(code)


def run_history_code_repair(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the history with repaired codes, and write quarantined rows to a separate table."""
    store = store or make_scratch_path(spark, "code-repair")
    rows = repair_codes(read_table(spark, data_dir, "release_rows"))
    has_invalid_code = col("bad_column").isNotNull()
    valid_rows, quarantined_rows = run_concurrently(
        spark,
        [
            lambda: write_table(rows.filter(~has_invalid_code), f"{store}/history"),
            lambda: write_table(
                rows.filter(has_invalid_code), f"{store}/rejected/release_rows"
            ),
        ],
    )
    return valid_rows.unionByName(quarantined_rows).select(
        "vintage", *CELL_KEY_COLUMNS, *COUNT_COLUMNS, "status", "bad_column"
    )
