"""Filter predicates with explicit null handling."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col


def matches_codes(codes: Mapping[str, str]) -> Column:
    """Check that each column equals its code exactly. Supports Parquet predicate pushdown."""
    return reduce(and_, (col(name) == code for name, code in codes.items()))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all the given columns are non-null. Empty strings count as non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def is_not_true(condition: Column) -> Column:
    """Return true where ``condition`` is false or null, matching the rows a SQL DELETE retains."""
    return ~condition.eqNullSafe(True)
