"""Find the first release and initial value of each key in a history table.

Zero is a placeholder for "not known yet". It is imputed from the key's *donor*: its earliest
non-zero, non-null value, or the smallest if that release has several. Nulls are left unchanged.

Per-key summaries are aggregated and joined back. A window partitioned by key would be more concise,
but would send all the rows of a hot key to a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from gradatlas.functions.conditions import all_not_null, is_not_true
from gradatlas.functions.counts import WIDE_DECIMAL_TYPE
from gradatlas.operators.joins import skew_join
from gradatlas.runtime.scratch import materialize_if_large


@dataclass(frozen=True)
class FirstReleaseOperators:
    """First-release operators for history tables with the given key, release and value columns."""

    keys: Sequence[str]
    release: str
    value: str

    def earliest(self, history: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return one row per key with its first release, ``donor_release`` and ``donor_value``.

        ``all_rows`` is the key's row count across all releases. ``extra_aggs`` are evaluated over
        the distinct combinations of the history's non-value columns.
        """
        return self._per_key(
            self._per_release(history, history.drop(self.value).columns), *extra_aggs
        )

    def summary(self, history: DataFrame) -> DataFrame:
        """Return ``earliest`` plus first-release statistics, using a single scan and no join.

        ``first_rows`` is the row count and ``zero_rows`` the number of zero values. ``kept_rows``
        and ``kept_total`` (a decimal) are the row count and sum after imputation.
        """
        value = col(self.value)
        per_release = self._per_release(
            history,
            [*self.keys, self.release],
            count_if(value == 0).alias("zeros"),
            F.sum(value.cast(WIDE_DECIMAL_TYPE)).alias("total"),
        )
        has_key = all_not_null(self.keys)
        first_stats = min_by(
            when(has_key, struct("rows", "zeros", "total")), self.release
        )
        first = col("_first")
        donor = col("donor_value")
        num_rows = coalesce(first.rows, lit(1))
        num_zeros = coalesce(first.zeros, lit(0))
        return (
            self._per_key(per_release, first_stats.alias("_first"))
            .withColumns(
                {
                    "first_rows": num_rows,
                    "zero_rows": num_zeros,
                    "kept_rows": when(donor.isNull(), num_rows - num_zeros).otherwise(
                        num_rows
                    ),
                    "kept_total": first.total
                    + num_zeros * donor.cast(WIDE_DECIMAL_TYPE),
                }
            )
            .drop("_first")
        )

    def rows_of(
        self, history: DataFrame, first_releases: DataFrame, key_counts: DataFrame
    ) -> DataFrame:
        """Join ``history`` to ``first_releases`` on key and release, keeping the columns of both.

        Ties and duplicates are preserved. A key containing a null matches no history row and is
        emitted once with a null value. ``key_counts`` provides ``all_rows`` for every key, so hot
        keys can be detected without rescanning the history.
        """
        has_key = all_not_null(self.keys)
        counts = key_counts.select(*self.keys, "all_rows")
        matched = skew_join(
            history, first_releases, [*self.keys, self.release], counted=counts
        )
        return matched.unionByName(
            first_releases.filter(~has_key), allowMissingColumns=True
        )

    def repair(self, rows: DataFrame) -> DataFrame:
        """Replace zeros with ``donor_value``, dropping zero-valued rows that have no donor."""
        value = col(self.value)
        return rows.filter(
            is_not_true((value == 0) & col("donor_value").isNull())
        ).withColumn(self.value, when(value == 0, col("donor_value")).otherwise(value))

    def published_rows(self, history: DataFrame) -> DataFrame:
        """Return all rows from each key's first release, as originally published."""
        return self._first_rows(history).select(*history.columns)

    def repaired_rows(self, history: DataFrame) -> DataFrame:
        """Return each key's first-release rows, with zeros imputed, or dropped if no donor exists."""
        return self.repair(self._first_rows(history)).select(*history.columns)

    def deciding_rows(self, history: DataFrame) -> DataFrame:
        """Compact the history to a subset that gives the same results after any later appends.

        Keeps each key's first-release rows, plus its donor if that comes from a later release.
        Scans ``history`` more than once.
        """
        first_releases = materialize_if_large(self.earliest(history))
        donors = first_releases.filter(col("donor_release") > col(self.release)).select(
            *self.keys,
            col("donor_release").alias(self.release),
            col("donor_value").alias(self.value),
        )
        return (
            self.rows_of(history, first_releases, first_releases)
            .select(*donors.columns)
            .unionByName(donors)
        )

    def _first_rows(self, history: DataFrame) -> DataFrame:
        history = materialize_if_large(history)
        first_releases = materialize_if_large(self.earliest(history))
        return self.rows_of(history, first_releases, first_releases)

    def _per_release(
        self, history: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        """Pre-aggregate numeric values only, so Spark can use hash aggregation and avoid a sort."""
        value = col(self.value)
        min_nonzero = F.min(when(value != 0, value)).alias(self.value)
        return history.groupBy(*group_cols).agg(
            count("*").alias("rows"), min_nonzero, *extra_aggs
        )

    def _per_key(self, per_release: DataFrame, *extra_aggs: Column) -> DataFrame:
        donor = F.min(
            when(col(self.value).isNotNull(), struct(self.release, self.value))
        )
        return per_release.groupBy(*self.keys).agg(
            F.min(self.release).alias(self.release),
            donor[self.release].alias("donor_release"),
            donor[self.value].alias("donor_value"),
            F.sum("rows").alias("all_rows"),
            *extra_aggs,
        )
