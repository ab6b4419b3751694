"""Global sorting and row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    ceil,
    col,
    collect_list,
    from_json,
    get,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from gradatlas.functions.values import bind, array_literal
from gradatlas.runtime.scratch import materialize
from gradatlas.runtime.sizing import get_shuffle_partitions

_SAMPLES_PER_RANGE = 40


@dataclass(frozen=True)
class Splitters:
    """A constant, ascending array of boundaries that splits the key space into ``ranges`` ranges.

    Unlike ``repartitionByRange``, this exposes the range ID as a column, so a window over a range
    needs no second shuffle and every pass over the table sees the same ranges. ``crowded``
    indicates skew: the rows of a single key would fill more than one range.
    """

    keys: Column
    ranges: int
    crowded: bool = False

    @classmethod
    def at(cls, boundaries: Sequence[int]) -> "Splitters":
        return cls(array_literal(boundaries, "bigint"), len(boundaries) + 1)

    @classmethod
    def sampled(cls, df: DataFrame, key: Column) -> "Splitters":
        """Sample boundaries for about one range per shuffle partition.

        The sample size scales with the partition count, not the data size.
        """
        num_ranges = get_shuffle_partitions(df)
        fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(df.count(), 1))
        sample_df = (
            df.sample(fraction, seed=0)
            .select(key.alias("key"))
            .agg(sort_array(collect_list("key")).alias("keys"))
        )
        step = ceil(size("keys") / num_ranges)
        boundaries = F.filter(
            "keys", lambda _, index: (index > 0) & (index % step == 0)
        )
        has_duplicates = size(array_distinct(boundaries)) < size(boundaries)
        boundaries_json, num_boundaries, is_skewed = sample_df.select(
            to_json(boundaries), size(boundaries), has_duplicates
        ).first()
        return cls(
            from_json(lit(boundaries_json), sample_df.schema["keys"].dataType),
            num_boundaries + 1,
            is_skewed,
        )

    def range_of(self, key: Column) -> Column:
        """Return the range ID, the number of boundaries <= ``key``, using binary search."""
        steps = lit([1 << bit for bit in reversed(range(self.ranges.bit_length()))])

        def binary_search(search_key: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                can_advance = get(self.keys, index + step - 1) <= search_key
                return when(can_advance, index + step).otherwise(index)

            return aggregate(steps, lit(0), advance)

        return bind(key, binary_search)


def with_position(
    df: DataFrame,
    key: Column,
    weight: Column | int = 1,
    tie_breaks: Sequence[Column] = (),
) -> tuple[DataFrame, int]:
    """Add ``position``, the exclusive prefix sum of ``weight`` in ``key`` order; also return the total.

    With the default weight this is a 0-based row number. Rows with a skewed key are spread across
    multiple tasks. The key columns are scanned three times, so materialize the input first if it
    is expensive to compute.
    """
    weight = lit(weight).cast("bigint")
    ranged_df, num_ranges = _with_range_partition(df, key, tie_breaks)
    range_totals = dict(ranged_df.groupBy("_range").agg(F.sum(weight)).collect())
    range_offsets = [
        0,
        *accumulate(range_totals.get(range_id, 0) for range_id in range(num_ranges)),
    ]

    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(key, *tie_breaks)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    range_offset = get(array_literal(range_offsets, "bigint"), col("_range"))
    numbered_df = ranged_df.repartitionById(num_ranges, "_range").withColumn(
        "position", range_offset + F.sum(weight).over(cumulative_window) - weight
    )
    return numbered_df.drop("_range"), range_offsets[-1]


def _with_range_partition(
    df: DataFrame, key: Column, tie_breaks: Sequence[Column]
) -> tuple[DataFrame, int]:
    """Add ``_range`` and return the range count. Tie-breakers cost more, so are used only on skew."""
    splitters = Splitters.sampled(df, key)
    if splitters.crowded:
        # The partition ID separates even identical rows. Materialize it so it is stable across passes.
        key_parts = enumerate([key, *tie_breaks, spark_partition_id()])
        composite_key = struct(*(part.alias(f"part_{i}") for i, part in key_parts))
        df = materialize(df.withColumn("_key", composite_key))
        key = col("_key")
        splitters = Splitters.sampled(df, key)
    return (
        df.withColumn("_range", splitters.range_of(key)).drop("_key"),
        splitters.ranges,
    )
