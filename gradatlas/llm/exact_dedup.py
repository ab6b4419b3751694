"""Sort-based exact deduplication.

Normalised bytes are range-partitioned using sampled boundaries. Spark's external sort makes equal
texts adjacent, and each is compared with the previous one in full, never by hash. Large duplicate
groups are split across partitions, and only the first row from each partition is compared again.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    first,
    get,
    lag,
    length,
    lit,
    lower,
    octet_length,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from gradatlas.functions.values import bind
from gradatlas.llm.ordering import Splitters
from gradatlas.llm.rows import row_hash, unpack_row, pack_row
from gradatlas.runtime.scratch import materialize

KeepStrategy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

_ID_SORT_ORDERS = {"smallest": asc_nulls_last, "largest": desc_nulls_last}

# Range boundaries store only this many leading bytes plus a content hash, to keep them small.
_RANGE_KEY_PREFIX_BYTES = 16


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def exact_duplicates(
    documents: DataFrame,
    normalise: Normaliser = lower_ascii,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows are grouped by normalised text, and the row with the smallest or largest id is kept, with
    null ids sorted last. Null and empty texts form one group. Identical rows all count towards the
    group size, and exactly one row per group is marked ``kept``. Other columns are ignored, texts
    may have any length, and empty input returns no rows.
    """
    flagged_df = _mark_first_in_run(documents.select("doc_id", "text"), normalise, keep)
    partition_window = Window.partitionBy("range").orderBy("place")
    run_window = _with_unbounded_frame(
        Window.partitionBy("range", "run").orderBy("place")
    )
    runs_df = materialize(
        flagged_df.withColumn("text_sha256", sha2("content", 256))
        .drop("row", "content")
        .withColumn("run", count_if("leads").over(partition_window))
        .withColumns(
            {
                "keep_id": first("doc_id").over(run_window),
                "size": count("*").over(run_window),
            }
        )
    )

    group_window = _duplicate_group_window(keep)
    boundary_runs_df = materialize(
        runs_df.filter(col("cut_content").isNotNull()).select(
            "range",
            "run",
            first("doc_id")
            .over(_with_unbounded_frame(group_window))
            .alias("group_keep_id"),
            F.sum("size").over(_with_unbounded_frame(group_window)).alias("group_size"),
            (row_number().over(group_window) == 1).alias("first_part"),
        )
    )
    return runs_df.join(boundary_runs_df, ["range", "run"], "left").select(
        "doc_id",
        coalesce("group_keep_id", "keep_id").alias("keep_id"),
        coalesce("group_size", "size").alias("group_size"),
        (col("leads") & coalesce("first_part", lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    normalise: Normaliser = lower_ascii,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Deduplicate as in ``exact_duplicates``, preserving all columns and shuffling the text once.

    Ties between duplicates with the same id are broken by row hash.
    """
    flagged_df = _mark_first_in_run(documents, normalise, keep, row_hash())
    first_rows_df = materialize(
        flagged_df.filter("leads").select("row", "doc_id", "range", "cut_content")
    )
    is_boundary = col("cut_content").isNotNull()
    boundary_runs_df = first_rows_df.filter(is_boundary).withColumn(
        "part", row_number().over(_duplicate_group_window(keep))
    )
    return unpack_row(first_rows_df.filter(~is_boundary)).union(
        unpack_row(boundary_runs_df.filter(col("part") == 1))
    )


def _mark_first_in_run(
    documents: DataFrame,
    normalise: Normaliser,
    keep: KeepStrategy,
    *tie_breakers: Column,
) -> DataFrame:
    """Sort each ``range`` partition and set ``leads`` on the first row per run of equal ``content``.

    ``cut_content`` holds that row's content if the run may cross a partition boundary.
    """
    if keep not in _ID_SORT_ORDERS:
        raise ValueError(f"keep must be one of {tuple(_ID_SORT_ORDERS)}, not {keep!r}")
    packed_df = pack_row(documents)
    doc_id = col("row.doc_id")
    content = normalise(coalesce("row.text", lit(""))).cast("binary")
    # The input partition id lets even identical rows be split up, and is stable across task retries.
    partition_key = struct(
        bind(content, _range_partition_key).alias("text"),
        doc_id,
        spark_partition_id().alias("origin"),
    )
    splitters = Splitters.sampled(packed_df, partition_key)
    partitioned_df = (
        packed_df.withColumn("range", splitters.range_of(partition_key))
        .repartitionById(splitters.ranges, "range")
        .withColumns({"doc_id": doc_id, "content": content})
    )

    partition_window = Window.partitionBy("range").orderBy(
        "content", _ID_SORT_ORDERS[keep]("doc_id"), *tie_breakers
    )
    boundary_keys = (
        get(splitters.keys, col("range") - offset)["text"] for offset in (1, 0)
    )
    is_boundary = array_contains(
        array(*boundary_keys), _range_partition_key(col("content"))
    )
    return partitioned_df.withColumns(
        {
            "place": row_number().over(partition_window),
            "leads": ~col("content").eqNullSafe(lag("content").over(partition_window)),
        }
    ).withColumn("cut_content", when(col("leads") & is_boundary, col("content")))


def _range_partition_key(content: Column) -> Column:
    return struct(
        substring(content, 1, _RANGE_KEY_PREFIX_BYTES).alias("head"),
        xxhash64(content).alias("hash"),
    )


def _duplicate_group_window(keep: KeepStrategy) -> WindowSpec:
    """Return a window over a duplicate group's first row per partition, ordered by ``keep``."""
    return Window.partitionBy("cut_content").orderBy(
        _ID_SORT_ORDERS[keep]("doc_id"), "range"
    )


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
