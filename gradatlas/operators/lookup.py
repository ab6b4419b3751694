"""Lookups that avoid join fan-out when the lookup table has duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, struct

from gradatlas.functions.conditions import all_not_null
from gradatlas.operators.joins import skew_join


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each non-null key, ordered by ``value_cols`` ascending, nulls first.

    All values come from the same row, and the result does not depend on input order.
    """
    return (
        df.filter(all_not_null(key_cols))
        .groupBy(*key_cols)
        .agg(F.min(struct(*value_cols)).alias("_chosen"))
        .select(*key_cols, "_chosen.*")
    )


def lookup_as_of(
    rows: DataFrame, editions: DataFrame, key_col: str, as_of_col: str, edition_col: str
) -> DataFrame:
    """Join each row to the edition of its key in effect at ``as_of_col``, dropping unmatched rows.

    ``editions`` must have one row per key and edition. A key's first edition also applies to all
    earlier times.
    """
    edition_window = Window.partitionBy(key_col).orderBy(edition_col)
    intervals = editions.withColumns(
        {
            "_is_first": lag(edition_col).over(edition_window).isNull(),
            "_until": lead(edition_col).over(edition_window),
        }
    )
    has_started = col("_is_first") | (col(edition_col) <= col(as_of_col))
    not_expired = col("_until").isNull() | (col(as_of_col) < col("_until"))
    return (
        skew_join(rows, intervals, [key_col], costly_rows=True)
        .filter(has_started & not_expired)
        .drop("_is_first", "_until")
    )
