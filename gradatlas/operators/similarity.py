"""Exact top-k string similarity search that avoids comparing every pair in a block.

*Similarity* is one minus the edit distance divided by the length of the longer text. Each query is
split into non-overlapping n-grams. An edit changes at most one n-gram, so after k edits at least
one of any k + 1 n-grams appears unchanged in the other text at nearly the same position (Qin et al.,
"Efficient exact edit similarity query processing with the asymmetric signature scheme", 2011).

Rare n-grams are looked up first: long ones for close matches and short ones for the rest. The
matches found tighten the edit distance bound, which reduces the number of n-grams left to look up.
Queries that would still need very frequent n-grams skip the n-gram join. Instead, they scan batches
of targets of compatible length and keep only the top matches per batch, so their candidate pairs
are never exploded into rows.

Generating n-grams replicates each text dozens of times, which is only worthwhile in blocks with
many targets and many queries. All other blocks use pairwise comparison in a single join.
"""

from collections.abc import Callable, Sequence
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_position,
    bit_count,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from gradatlas.functions.values import bind
from gradatlas.operators.joins import skew_join
from gradatlas.runtime.scratch import materialize, materialize_result, release
from gradatlas.runtime.sizing import repartition_for_parallelism

MIN_SIMILARITY = 0.8

# Pairwise comparison is cheapest for blocks with at most this many targets or this many queries.
FEW_TEXTS = 256

# A text of length n is at most n // 4 edits from a match and has n // 4 + 1 short n-grams.
_CHUNK_WIDTHS = [4, 12]

# Maximum n-gram frequency for the first pass. Each later pass raises the limit.
RARE_CHUNK = 32
_REACH_GROWTH = 16

# Approximate per-target cost of an n-gram lookup relative to a batch scan.
_LOOKUP_COST = 4
_TARGETS_PER_PACK = 1024

# Letter counts are unary-encoded in three 64-bit words: nine letters per word, each capped at seven.
_LETTER_GROUPS = [f"{ascii_lowercase} "[start : start + 9] for start in (0, 9, 18)]
_LETTER_BITS = 7

_ROUNDING_SLACK = 1e-9


def find_most_similar(
    queries: DataFrame,
    targets: DataFrame,
    block: Sequence[str],
    count: int,
    initial_max_frequency: int = RARE_CHUNK,
) -> DataFrame:
    """For each ``query``, return the ``count`` ids in its block with the most similar ``target``.

    An ``id`` may have several texts, and texts must be non-empty. The result is that of
    ``select_top_ids``, excluding similarities below ``MIN_SIMILARITY``.
    """
    query_keys = [*block, "query"]

    def find_large_blocks(texts: DataFrame) -> DataFrame:
        block_sizes = texts.groupBy(*block).agg(F.count("*").alias("texts"))
        return materialize(block_sizes.filter(col("texts") > FEW_TEXTS).select(*block))

    def filter_to_blocks(blocks: DataFrame, *dfs: DataFrame) -> list[DataFrame]:
        return [materialize(skew_join(df, blocks, block, "left_semi")) for df in dfs]

    def match_pairwise(
        excluded_blocks: DataFrame, large_side: DataFrame, small_side: DataFrame
    ) -> DataFrame:
        large_side, small_side = (
            skew_join(df, excluded_blocks, block, "left_anti")
            for df in (large_side, small_side)
        )
        return select_top_ids(
            _verify_unique_pairs(skew_join(large_side, small_side, block), query_keys),
            query_keys,
            count,
        )

    def search() -> DataFrame:
        unique_targets = materialize(_deduplicate_targets(targets, block, count))
        query_stats = {**_text_stats("query"), "bar": lit(MIN_SIMILARITY)}
        unique_queries = materialize(
            queries.select(*query_keys).distinct().withColumns(query_stats)
        )

        large_target_blocks = find_large_blocks(unique_targets)
        top_matches = match_pairwise(
            large_target_blocks, unique_queries, small_side=unique_targets
        )
        if large_target_blocks.isEmpty():
            return top_matches

        unique_queries, unique_targets = filter_to_blocks(
            large_target_blocks, unique_queries, unique_targets
        )
        ngram_blocks = find_large_blocks(unique_queries)
        top_matches = top_matches.unionByName(
            match_pairwise(ngram_blocks, unique_targets, small_side=unique_queries)
        )
        if ngram_blocks.isEmpty():
            return top_matches

        unique_queries, unique_targets = filter_to_blocks(
            ngram_blocks, unique_queries, unique_targets
        )
        return top_matches.unionByName(
            _search_by_ngrams(
                unique_queries, unique_targets, block, count, initial_max_frequency
            )
        )

    return materialize_result(queries.sparkSession, search)


def select_top_ids(
    matches: DataFrame, group_cols: Sequence[str], count: int
) -> DataFrame:
    """Return each group's top ``count`` ids by ``similarity``, ranked in ``place``; break ties by id."""
    rank_window = Window.partitionBy(*group_cols).orderBy(desc("similarity"), "id")
    return (
        matches.groupBy(*group_cols, "id")
        .agg(F.max("similarity").alias("similarity"))
        .select(
            *group_cols,
            row_number().over(rank_window).alias("place"),
            "id",
            "similarity",
        )
        .filter(col("place") <= count)
    )


def _search_by_ngrams(
    queries: DataFrame,
    texts: DataFrame,
    block: Sequence[str],
    count: int,
    initial_max_frequency: int,
) -> DataFrame:
    """Run the ``find_most_similar`` search on blocks too large for pairwise comparison."""
    query_keys = [*block, "query"]
    ngram_keys = [*block, "piece"]
    target_ngrams = _with_pieces(
        repartition_for_parallelism(texts), "target", step=lit(1)
    ).drop("width")
    query_ngrams = materialize(_rank_ngrams_by_frequency(queries, target_ngrams, block))

    top_matches, max_frequency = None, initial_max_frequency
    while True:
        in_current_pass = col("looks_up") & (col("occurrences") <= max_frequency)
        matches = _verified(
            skew_join(target_ngrams, query_ngrams.filter(in_current_pass), ngram_keys),
            query_keys,
        )
        matches = (
            matches
            if top_matches is None
            else matches.unionByName(top_matches.drop("place"))
        )
        stale_tables = [
            table for table in (top_matches, query_ngrams) if table is not None
        ]
        top_matches = materialize(select_top_ids(matches, query_keys, count))
        kth_matches = top_matches.filter(col("place") == count)
        query_ngrams = materialize(
            _prune_ngrams(
                query_ngrams.filter(~in_current_pass), kth_matches, query_keys
            )
        )
        release(*stale_tables)
        if query_ngrams.isEmpty():
            return top_matches
        if query_ngrams.filter("looks_up").isEmpty():
            batch_matches = _best_of_packs(
                _join_target_batches(query_ngrams, texts, block), query_keys, count
            )
            return select_top_ids(
                batch_matches.unionByName(top_matches.drop("place")), query_keys, count
            )
        max_frequency *= _REACH_GROWTH


def _deduplicate_targets(
    targets: DataFrame, block: Sequence[str], count: int
) -> DataFrame:
    """Return one row per block and text with its ``count`` smallest ``ids``; others lose the tie-break."""
    target_keys = [*block, "target"]
    return (
        targets.select(*target_keys, "id")
        .distinct()
        .withColumn(
            "order", row_number().over(Window.partitionBy(*target_keys).orderBy("id"))
        )
        .filter(col("order") <= count)
        .groupBy(*target_keys)
        .agg(sort_array(collect_list("id")).alias("ids"))
        .withColumns(_text_stats("target"))
    )


def _with_pieces(texts: DataFrame, text: str, step: Column) -> DataFrame:
    """Emit an n-gram (``piece``) of each ``width`` every ``step`` characters, up to one past the end.

    Every text also gets an empty n-gram, a sentinel for matches that no other n-gram would find.
    """
    start = col(f"{text}_start")
    width = col("width")
    start_positions = array_append(sequence(lit(1), col(f"{text}_length") + 1, step), 0)
    ngram = rpad(
        substring(text, start, width), when(start > 0, width).otherwise(0), " "
    )
    return (
        texts.withColumn("width", explode(lit(_CHUNK_WIDTHS)))
        .withColumn(f"{text}_start", explode(start_positions))
        .withColumn("piece", ngram)
    )


def _rank_ngrams_by_frequency(
    queries: DataFrame, target_ngrams: DataFrame, block: Sequence[str]
) -> DataFrame:
    """Return the query n-grams found in the targets, with a 0-based rank (``rarer``), rarest first."""
    ngram_keys = [*block, "piece"]
    is_empty = col("piece") == ""
    query_ngrams = _with_pieces(queries, "query", step=col("width"))
    distinct_ngrams = materialize(query_ngrams.select(*ngram_keys).distinct())
    frequencies = (
        skew_join(target_ngrams, distinct_ngrams, ngram_keys)
        .groupBy(*ngram_keys)
        .agg(F.count("*").alias("occurrences"))
    )
    width_window = Window.partitionBy(*block, "query", "width")
    frequency_window = width_window.orderBy(is_empty, "occurrences", "query_start")
    block_size = F.max(when(is_empty, col("occurrences"))).over(width_window) / len(
        _CHUNK_WIDTHS
    )
    return (
        skew_join(
            query_ngrams, materialize(frequencies), ngram_keys, "left", costly_rows=True
        )
        .withColumn("rarer", row_number().over(frequency_window) - 1)
        .withColumns({"block_size": block_size, "looks_up": ~is_empty})
        .filter(col("occurrences").isNotNull())
    )


def _prune_ngrams(
    query_ngrams: DataFrame, kth_matches: DataFrame, asked: Sequence[str]
) -> DataFrame:
    """Raise each query's threshold (``bar``) to its k-th best similarity and prune unneeded n-grams.

    A query is complete once either width has no n-grams left. Otherwise, ``looks_up`` flags the
    n-grams of the cheaper width for lookup, unless a batch scan would cost less.
    """
    thresholds = kth_matches.select(*asked, "similarity")
    threshold = col("bar")
    cost = col("cost")
    query_window = Window.partitionBy(*asked)
    is_cheaper_width = (
        col("width") == F.min(struct("cost", "width")).over(query_window)["width"]
    )
    return (
        query_ngrams.join(thresholds, list(asked), "left")
        .withColumn("bar", coalesce("similarity", threshold))
        .filter(col("rarer") <= _max_edit_distance(col("query_length") / threshold))
        .withColumn(
            "is_open",
            F.min("width").over(query_window) < F.max("width").over(query_window),
        )
        .filter("is_open")
        .withColumn(
            "cost", F.sum("occurrences").over(Window.partitionBy(*asked, "width"))
        )
        .withColumn(
            "looks_up", is_cheaper_width & (cost * _LOOKUP_COST <= col("block_size"))
        )
        .select(query_ngrams.columns)
    )


def _verified(meetings: DataFrame, asked: Sequence[str]) -> DataFrame:
    """Return ids and similarities for pairs that share an n-gram and meet the threshold (``bar``)."""
    max_length = greatest("query_length", "target_length")
    offset = col("target_start") - col("query_start")
    length_diff = col("target_length") - col("query_length")
    min_edits = greatest(
        "rarer",
        F.abs(offset) + F.abs(length_diff - offset),
        _edit_distance_lower_bound(col),
    )
    pairs = (
        meetings.filter(min_edits <= _max_edit_distance(max_length))
        .groupBy(*asked, "target", "ids")
        .agg(
            F.max(_max_edit_distance(max_length)).alias("allowed"),
            F.max(max_length).alias("longer"),
        )
    )
    return _filter_by_edit_distance(pairs, asked)


def _verify_unique_pairs(pairs: DataFrame, asked: Sequence[str]) -> DataFrame:
    """Verify already distinct pairs like ``_verified``, without the deduplication shuffle."""
    max_length = greatest("query_length", "target_length")
    length_diff = col("target_length") - col("query_length")
    candidates = pairs.withColumns(
        {"allowed": _max_edit_distance(max_length), "longer": max_length}
    ).filter(
        greatest(F.abs(length_diff), _edit_distance_lower_bound(col)) <= col("allowed")
    )
    return _filter_by_edit_distance(candidates, asked)


def _filter_by_edit_distance(pairs: DataFrame, asked: Sequence[str]) -> DataFrame:
    return (
        pairs.withColumn(
            "edits", call_function("levenshtein", "query", "target", "allowed")
        )
        # Filter via explode: Spark would push down a predicate and compute the distance twice.
        .withColumn("id", explode(when(col("edits") >= 0, col("ids")))).select(
            *asked, "id", (1 - col("edits") / col("longer")).alias("similarity")
        )
    )


def _join_target_batches(
    query_ngrams: DataFrame, texts: DataFrame, block: Sequence[str]
) -> DataFrame:
    """Join each query to every batch of ``targets`` whose text length could meet its threshold."""
    length_keys = [*block, "target_length"]
    length = col("query_length")
    threshold = col("bar")
    candidate_lengths = sequence(
        length - _max_edit_distance(length),
        length + _max_edit_distance(length / threshold),
    )
    probes = (
        query_ngrams.select(*block, "query", *_text_stats("query"), threshold)
        .distinct()
        .withColumn("target_length", explode(candidate_lengths))
    )
    batch_counts = materialize(
        texts.groupBy(*length_keys)
        .agg(ceil(F.count("*") / _TARGETS_PER_PACK).alias("packs"))
        .join(probes.select(*length_keys).distinct(), length_keys)
    )
    batches = (
        skew_join(texts, batch_counts, length_keys)
        .groupBy(*length_keys, pmod(xxhash64("target"), col("packs")).alias("pack"))
        .agg(
            collect_list(struct("target", "ids", *_text_stats("target"))).alias(
                "targets"
            )
        )
    )
    probes = skew_join(probes, batch_counts, length_keys).withColumn(
        "pack", explode(sequence(lit(0), col("packs") - 1))
    )
    return skew_join(
        repartition_for_parallelism(materialize(probes)),
        materialize(batches),
        [*length_keys, "pack"],
    )


def _best_of_packs(visits: DataFrame, asked: Sequence[str], count: int) -> DataFrame:
    """Verify each row's batch of targets like ``_verified``, keeping its top ``count`` ids."""
    max_length = greatest("query_length", "target_length")
    max_edits = _max_edit_distance(max_length)

    def match_target(target: Column) -> Column:
        def expand_ids(edits: Column) -> Column:
            ids = F.filter(target["ids"], lambda _: edits >= 0)
            return transform(
                ids,
                lambda target_id: struct(edits.alias("edits"), target_id.alias("id")),
            )

        return bind(
            call_function("levenshtein", "query", target["target"], max_edits),
            expand_ids,
        )

    def take_top_matches(ranked: Column) -> Column:
        top_ids = F.slice(array_distinct(ranked["id"]), 1, count)
        positions = transform(
            top_ids, lambda target_id: array_position(ranked["id"], target_id)
        )
        return transform(
            positions, lambda position: element_at(ranked, position.cast("int"))
        )

    candidates = F.filter(
        "targets",
        lambda target: _edit_distance_lower_bound(target.getField) <= max_edits,
    )
    ranked = sort_array(flatten(transform(candidates, match_target)))
    matches = visits.select(
        *asked, max_length.alias("longer"), inline(bind(ranked, take_top_matches))
    )
    return matches.select(
        *asked, "id", (1 - col("edits") / col("longer")).alias("similarity")
    )


def _max_edit_distance(longer: Column) -> Column:
    return (longer * (1 - col("bar")) + _ROUNDING_SLACK).cast("int")


def _text_stats(text: str) -> dict[str, Column]:
    """Return the length and letter-count columns used for cheap edit distance bounds."""

    def encode_letter_count(letter: str, position: int) -> str:
        count_expr = f"least(length({text}) - length(replace({text}, '{letter}')), {_LETTER_BITS})"
        return f"shiftleft(shiftleft(1L, {count_expr}) - 1, {position * _LETTER_BITS})"

    stats = {f"{text}_length": F.length(text)}
    for group_index, letters in enumerate(_LETTER_GROUPS):
        encoded_counts = (
            encode_letter_count(letter, position)
            for position, letter in enumerate(letters)
        )
        stats[f"{text}_letters_{group_index}"] = expr(" | ".join(encoded_counts))
    return stats


def _edit_distance_lower_bound(get_target_col: Callable[[str], Column]) -> Column:
    """Compute a lower bound from letter counts: each surplus letter in one text requires an edit."""
    bitmask_pairs = [
        (
            col(f"query_letters_{group_index}"),
            get_target_col(f"target_letters_{group_index}"),
        )
        for group_index in range(len(_LETTER_GROUPS))
    ]
    query_surplus = sum(
        bit_count(query.bitwiseAND(bitwise_not(target)))
        for query, target in bitmask_pairs
    )
    target_surplus = sum(
        bit_count(target.bitwiseAND(bitwise_not(query)))
        for query, target in bitmask_pairs
    )
    return greatest(query_surplus, target_surplus)
