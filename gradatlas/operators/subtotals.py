"""Operators that compute subtotals and append them to detail rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gradatlas.functions.counts import overflow_safe_sum


def compute_subtotals(
    details: DataFrame, dimension: str, measures: Sequence[str], subtotal_code: str
) -> DataFrame:
    """Sum ``measures`` across ``dimension`` by all other columns, setting it to ``subtotal_code``."""
    group_cols = [
        name for name in details.columns if name != dimension and name not in measures
    ]
    return (
        details.groupBy(*group_cols)
        .agg(*(overflow_safe_sum(name).alias(name) for name in measures))
        .withColumn(dimension, lit(subtotal_code))
        .select(*details.columns)
    )


def with_subtotals(
    details: DataFrame, dimension: str, measures: Sequence[str], subtotal_code: str
) -> DataFrame:
    """Append subtotal rows to the detail rows, flagged by ``is_subtotal``.

    Uses a union because a rollup would merge duplicate detail rows.
    """
    subtotals = compute_subtotals(
        details, dimension, measures, subtotal_code
    ).withColumn("is_subtotal", lit(True))
    return details.withColumn("is_subtotal", lit(False)).unionByName(subtotals)
