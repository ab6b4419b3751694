"""Time-series operators for low-cardinality periods: releases, release months or yearly editions.

Inputs must have at most one row per key and period. This bounds each key's window partition by the
number of periods, regardless of how many source rows the key had.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    lag,
    lead,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    when,
)

# Four quarters for every four-digit year.
MAX_PERIODS = 40_000


class PeriodIndex:
    """A sorted index of a column's distinct release labels or months, for use in expressions."""

    def __init__(self, rows: DataFrame, period_col: str):
        distinct_periods = rows.select(period_col).distinct()
        self.values = [
            row[0] for row in distinct_periods.orderBy(period_col).take(MAX_PERIODS + 1)
        ]
        if len(self.values) > MAX_PERIODS:
            raise ValueError(
                f"{period_col} has over {MAX_PERIODS} values and cannot be a period"
            )
        self.array = lit(self.values).cast(f"array<{distinct_periods.dtypes[0][1]}>")

    def __len__(self) -> int:
        return len(self.values)

    def position(self, period_col: str) -> Column:
        """Return the 1-based position of a period in the index."""
        return array_position(self.array, col(period_col)).cast("int")

    def at(self, position: Column) -> Column:
        """Return the period at a 1-based position, or null if out of range."""
        return get(self.array, position - 1)


def rank_editions(rows: DataFrame, edition_col: str) -> DataFrame:
    """Return each distinct value of a 32-bit column with its 1-based rank as ``position``.

    Unlike release labels, editions have no format that limits their cardinality. They are ranked by
    their upper and then their lower 16 bits, so no window partition exceeds 65,536 rows.
    """
    bucket_size = size("editions")
    upper_bits = shiftright(edition_col, 16).alias("upper")
    return (
        rows.groupBy(upper_bits)
        .agg(sort_array(collect_set(edition_col)).alias("editions"))
        .withColumn(
            "before", F.sum(bucket_size).over(Window.orderBy("upper")) - bucket_size
        )
        .select("before", posexplode("editions").alias("offset", edition_col))
        .select(edition_col, (col("before") + col("offset") + 1).alias("position"))
    )


def collapse_consecutive_periods(
    rows: DataFrame,
    key_cols: Sequence[str],
    period_col: str,
    value_cols: Sequence[str] = (),
    *extra_aggs: Column,
    gaps_break: bool = False,
) -> DataFrame:
    """Collapse each key's consecutive periods with equal ``value_cols`` (null-safe) into one row.

    Adds a 1-based ``run`` number, ``run_start``, ``run_end``, ``run_length`` and any ``extra_aggs``.
    With ``gaps_break``, ``period_col`` must hold integer positions, and a missing position also
    ends a run.
    """
    period_window = Window.partitionBy(*key_cols).orderBy(period_col)
    previous_period = lag(period_col).over(period_window)
    continues_run = (
        previous_period.eqNullSafe(col(period_col) - 1)
        if gaps_break
        else previous_period.isNotNull()
    )
    for name in value_cols:
        continues_run &= col(name).eqNullSafe(lag(name).over(period_window))
    return (
        rows.withColumn("_starts", ~continues_run)
        .withColumn("run", count_if("_starts").over(period_window).cast("int"))
        .groupBy(*key_cols, "run", *value_cols)
        .agg(
            F.min(period_col).alias("run_start"),
            F.max(period_col).alias("run_end"),
            count("*").cast("int").alias("run_length"),
            *extra_aggs,
        )
    )


def compute_running_totals(
    rows: DataFrame,
    key_cols: Sequence[str],
    period_col: str,
    period_index: PeriodIndex,
    total_cols: Mapping[str, str],
    *,
    from_start: bool = False,
) -> DataFrame:
    """Return running totals with one row per key and period, filling in missing periods.

    ``total_cols`` maps each measure to its running total column. A key's output starts at its own
    first period, or at the start of ``period_index`` if ``from_start`` is set. In that case, a key
    with no periods can be passed as one row with a null period. Measures are null in filled
    periods, totals are null until their first value, and other columns are copied into filled rows.
    """
    period_window = Window.partitionBy(*key_cols).orderBy(period_col)
    source_period = col(period_col)
    output_period = col("_shown")
    intervals = rows.withColumns(
        {
            **{
                total: F.sum(measure).over(period_window)
                for measure, total in total_cols.items()
            },
            "_reaches_back": lag(period_col).over(period_window).isNull()
            & lit(from_start),
            "_until": lead(period_col).over(period_window),
        }
    )

    def is_in_interval(period: Column) -> Column:
        has_started = col("_reaches_back") | (period >= source_period)
        return has_started & (col("_until").isNull() | (period < col("_until")))

    return (
        intervals.withColumn(
            "_shown", explode(F.filter(period_index.array, is_in_interval))
        )
        .withColumns(
            {
                **{
                    measure: when(output_period == source_period, col(measure))
                    for measure in total_cols
                },
                **{
                    total: when(output_period >= source_period, col(total))
                    for total in total_cols.values()
                },
                period_col: output_period,
            }
        )
        .drop("_reaches_back", "_until", "_shown")
    )
