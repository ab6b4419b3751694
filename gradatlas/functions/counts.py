"""Parse counts published as strings and sum them without overflow."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_substr,
    when,
)

LONG_MAX = 2**63 - 1
LONG_MIN = -(2**63)

# Holds any 64-bit value; Spark widens the precision as needed when summing.
WIDE_DECIMAL_TYPE = "decimal(19,0)"


def leading_integer(column: str) -> Column:
    """Parse a string's leading integer: ``' 3.9'`` gives 3, ``'n/a'`` gives 0, null stays null.

    Values are clamped to the signed 64-bit range.
    """
    text = col(column)
    digits = regexp_extract(text, r"^\s*([+-]?[0-9]+)", 1)
    overflow_bound = when(digits.startswith("-"), LONG_MIN).otherwise(LONG_MAX)
    # Fast path: nearly all counts are plain digits, and a cast is twice as fast as the regex.
    starts_with_digit = (text >= "0") & (text < ":")
    return coalesce(
        when(starts_with_digit, text.try_cast("bigint")),
        when(digits == "", 0).otherwise(digits.try_cast("bigint")),
        when(text.isNotNull(), overflow_bound),
    )


def plain_count(text: Column | str) -> Column:
    """Parse a string of one to nine ASCII digits; return null for any other input."""
    return regexp_substr(text, lit(r"\A[0-9]{1,9}\z")).cast("bigint")


def row_total(columns: Sequence[str]) -> Column:
    """Sum the columns' leading integers per row; return null on a null input or bigint overflow."""
    return reduce(
        add, (leading_integer(column).cast(WIDE_DECIMAL_TYPE) for column in columns)
    ).try_cast("bigint")


def overflow_safe_sum(column: str) -> Column:
    """Sum a column without intermediate overflow; return null if the total exceeds 64 bits."""
    return F.sum(col(column).cast("decimal(38,0)")).try_cast("bigint")
