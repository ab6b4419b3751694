"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

Two sets are a candidate pair if they share a token-combination signature (see ``prefixes``). The
grouping has no false negatives and avoids enumerating all pairs within a group:

1. Deduplicate identical sets.
2. Sort the sets by MinHash, so that most matches are close together, and split them into blocks of
   bounded size. Compare each block with itself and with the first set containing each of its
   signatures. This connects a large cluster of near duplicates in linear time.
3. For signatures that still span multiple components, compare the affected blocks in tiles.

Only sets that share a signature but remain unconnected take quadratic time, distributed across the
tiles. ``join_similar_sets`` skips the shortcut in step 2 in order to return every matching pair.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    flatten,
    greatest,
    inline,
    least,
    lit,
    max_by,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gradatlas.llm.ordering import with_position
from gradatlas.llm.prefixes import PrefixScheme
from gradatlas.llm.rows import unpack_row, pack_row
from gradatlas.llm.shingle_sets import build_shingle_sets
from gradatlas.llm.verification import (
    LINKS_SCHEMA,
    PAIRS_SCHEMA,
    similar_pairs,
    spanning_links,
)
from gradatlas.operators.graph import connected_components
from gradatlas.operators.joins import skew_join
from gradatlas.runtime.scratch import materialize, materialize_result, release
from gradatlas.runtime.session import settings
from gradatlas.runtime.sizing import get_shuffle_partitions

_SHINGLES_PER_BLOCK = 1 << 17

# Each step is materialized, so its shuffle files can be deleted before the next step writes more.
_REMOVE_USED_SHUFFLES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def near_duplicate_groups(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    class_limits: Sequence[int] = (16, 1024),
    sets_per_block: int = 128,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its group's smallest ID.

    Each document is represented by its distinct shingles of ``width`` words, tokenized on ASCII
    whitespace with A-Z lowercased and compared by 64-bit hash. Two documents match if their Jaccard
    similarity is at least ``threshold``, and groups are the connected components of the matches.
    Shingles with a document frequency above the first of ``class_limits`` are indexed in pairs, and
    above the second in triples. Neither ``class_limits`` nor ``sets_per_block`` affects the result.

    Text shorter than ``width`` words forms one shingle. Null or empty text has no shingles and
    never matches, and long text is not truncated. Rows with the same ID form one document with the
    union of their shingles, and rows with a null ID are dropped. Other columns are ignored. Empty
    input returns no rows.
    """
    scheme = _build_prefix_scheme(width, threshold, class_limits)

    def compute_groups() -> DataFrame:
        sets = materialize(build_shingle_sets(documents, width, scheme))
        placed = materialize(_assign_sets_to_blocks(sets, sets_per_block))
        return _assign_document_groups(sets, placed, _components(placed, scheme))

    with settings(documents.sparkSession, _REMOVE_USED_SHUFFLES):
        return materialize_result(documents.sparkSession, compute_groups)


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep rows with the smallest ID in their group or a null ID, preserving all columns."""
    groups = near_duplicate_groups(documents, width, threshold)
    duplicate_ids = materialize(
        groups.where(col("doc_id") != col("component_id")).select("doc_id")
    )
    packed_rows = pack_row(documents, doc_id=col("doc_id").cast("bigint"))
    return unpack_row(skew_join(packed_rows, duplicate_ids, ["doc_id"], "left_anti"))


@dataclass(frozen=True)
class SimilarityJoinResult:
    """Join result over deduplicated sets, each keyed by its smallest document ID, ``set_id``.

    ``members`` maps each ``doc_id`` to ``n_shingles``, ``set_id`` and ``n_links``, the number of
    other documents it matches, including exact duplicates. ``pairs`` has one row per matching pair
    of distinct sets: ``set_id``, the larger ``other_id`` and their ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def join_similar_sets(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    class_limits: Sequence[int] = (16, 1024),
    sets_per_block: int = 128,
) -> SimilarityJoinResult:
    """Find all matching pairs, with the rules and edge-case handling of ``near_duplicate_groups``.

    Exact duplicates add no extra cost. A cluster of mutually similar documents produces a quadratic
    number of pairs, verified in tiles of two blocks, so prefer ``near_duplicate_groups`` when only
    group membership is needed.
    """
    scheme = _build_prefix_scheme(width, threshold, class_limits)
    with settings(documents.sparkSession, _REMOVE_USED_SHUFFLES):
        sets = materialize(build_shingle_sets(documents, width, scheme))
        placed = materialize(_assign_sets_to_blocks(sets, sets_per_block))
        pairs = materialize_result(
            documents.sparkSession, partial(_find_similar_pairs, placed, scheme)
        )
        members = materialize_result(
            documents.sparkSession, partial(_count_links, sets, pairs)
        )
    release(sets, placed)
    return SimilarityJoinResult(members, pairs)


def _build_prefix_scheme(
    width: int, threshold: float, class_limits: Sequence[int]
) -> PrefixScheme:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be at least 1, and the threshold above 0 and at most 1"
        )
    return PrefixScheme(
        Fraction(threshold).limit_denominator(1_000_000), tuple(class_limits)
    )


def _assign_sets_to_blocks(sets: DataFrame, sets_per_block: int) -> DataFrame:
    """Deduplicate by fingerprint and give each set a unique ``place`` that determines its block."""
    candidate_sets = sets.where(col("anchor").isNotNull())
    distinct_sets = candidate_sets.groupBy("fingerprint", "anchor", "size").agg(
        F.min("doc_id").alias("doc_id")
    )
    weight = greatest(col("size"), lit(max(_SHINGLES_PER_BLOCK // sets_per_block, 1)))
    ordered_sets, _ = with_position(
        materialize(distinct_sets.drop("fingerprint")),
        struct("anchor", "size", "doc_id"),
        weight,
    )
    # Assign blocks by midpoint so that a very large set gets its own block.
    place = col("position") + shiftright(weight, 1)
    return candidate_sets.join(
        ordered_sets.select("doc_id", place.alias("place")), "doc_id"
    )


def _components(placed: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return the connected ``component`` of each ``place`` with at least one match."""
    cross_block_signatures = materialize(_find_cross_block_signatures(placed))
    edges = materialize(
        _verify(_build_home_block_tiles(placed, cross_block_signatures), scheme)
    )
    components = connected_components(edges).toDF("place", "component")

    postings = _find_unresolved_postings(cross_block_signatures, components)
    if postings is None:
        return components
    new_edges = materialize(_verify(_build_cross_block_tiles(placed, postings), scheme))
    if new_edges.isEmpty():
        return components
    return connected_components(edges.union(new_edges)).toDF("place", "component")


def _find_similar_pairs(placed: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Verify candidate pairs within each block and between all blocks that share a signature."""
    singletons = placed.withColumn("component", col("doc_id"))
    block = _block(col("place"))
    intra_block_tiles = singletons.withColumns(
        {"block": block, "lane": block, "probes": lit(True)}
    )
    entries = _find_cross_block_signatures(placed).join(
        singletons.select("place", "component"), "place"
    )
    cross_block_tiles = _build_cross_block_tiles(
        placed, _build_postings(entries, leading=lit(False))
    )
    tiles = _partition_by_tile(intra_block_tiles.unionByName(cross_block_tiles))
    return tiles.mapInArrow(
        partial(similar_pairs, scheme=scheme), from_arrow_schema(PAIRS_SCHEMA)
    )


def _find_cross_block_signatures(placed: DataFrame) -> DataFrame:
    """Return the index entries of signatures that may produce cross-block matches.

    ``first`` is the smallest ``place`` among the sets containing the signature.
    """
    entries = placed.select(
        "place", "size", inline(arrays_zip("signatures", "reaches"))
    ).toDF("place", "size", "signature", "reach")
    is_candidate = (_block(F.min("place")) < _block(F.max("place"))) & (
        F.min("size") <= F.max("reach")
    )
    first_sets = entries.groupBy("signature").agg(
        when(is_candidate, F.min("place")).alias("first")
    )
    return skew_join(entries, materialize(first_sets.dropna()), ["signature"])


def _build_home_block_tiles(
    placed: DataFrame, cross_block_signatures: DataFrame
) -> DataFrame:
    """Build a tile per block from its sets and the first set containing each of their signatures."""
    replica_assignments = (
        cross_block_signatures.select(
            _block(col("place")).alias("block"), col("first").alias("place")
        )
        .where(col("block") != _block(col("place")))
        .distinct()
    )
    members = placed.withColumn("block", _block(col("place"))).unionByName(
        skew_join(materialize(replica_assignments), placed, ["place"])
    )
    return members.withColumns(
        {"lane": lit(0), "probes": lit(True), "component": col("place")}
    )


def _find_unresolved_postings(
    cross_block_signatures: DataFrame, components: DataFrame
) -> DataFrame | None:
    """Return per-block posting lists for signatures spanning multiple components, or ``None``.

    Sets in a signature's largest component are listed separately and flagged as ``leading``. They
    need not be compared with each other, so a few outliers in a large cluster take linear time.
    """
    labelled_entries = materialize(
        cross_block_signatures.join(components, "place", "left").withColumn(
            "component", coalesce("component", "place")
        )
    )
    unresolved_signatures = materialize(
        labelled_entries.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(when(count("*") > 1, max_by("component", "count")).alias("largest"))
        .dropna()
    )
    if unresolved_signatures.isEmpty():
        return None
    entries = skew_join(labelled_entries, unresolved_signatures, ["signature"])
    return _build_postings(entries, leading=col("component") == col("largest"))


def _build_postings(entries: DataFrame, leading: Column) -> DataFrame:
    group_keys = (
        "signature",
        _block(col("place")).alias("block"),
        leading.alias("leading"),
    )
    return materialize(
        entries.groupBy(*group_keys).agg(
            sort_array(collect_list(struct("place", "component"))).alias("holders"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            when(F.min("component") == F.max("component"), F.min("component")).alias(
                "only"
            ),
        )
    )


def _build_cross_block_tiles(placed: DataFrame, postings: DataFrame) -> DataFrame:
    """Build a tile of candidate sets for each pair of blocks that may still contain a match.

    The self-join for a frequent signature is distributed across multiple tasks.
    """
    left = postings.where(~col("leading")).select("signature", struct("*").alias("a"))
    right = postings.select("signature", struct("*").alias("b"))
    is_candidate = (
        (col("a.block") != col("b.block"))
        & (col("b.leading") | (col("a.block") < col("b.block")))
        & (col("a.size") <= col("b.reach"))
        & (col("b.size") <= col("a.reach"))
        & coalesce(col("a.only") != col("b.only"), lit(True))
    )
    merged_postings = flatten(
        concat(collect_set("a.holders"), collect_set("b.holders"))
    )
    members = (
        skew_join(left, right, ["signature"])
        .where(is_candidate)
        .groupBy(
            least("a.block", "b.block").alias("block"),
            greatest("a.block", "b.block").alias("lane"),
        )
        .agg(array_distinct(merged_postings).alias("holders"))
        .select("block", "lane", inline("holders"))
    )
    return skew_join(materialize(members), placed, ["place"]).withColumn(
        "probes", _block(col("place")) == col("lane")
    )


def _verify(members: DataFrame, scheme: PrefixScheme) -> DataFrame:
    tiles = _partition_by_tile(members)
    return tiles.mapInArrow(
        partial(spanning_links, scheme=scheme), from_arrow_schema(LINKS_SCHEMA)
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    is_in_home_block = _block(col("place")) == col("block")
    set_columns = ("place", "component", "size", "shared", "signatures")
    return (
        members.select("block", "lane", "probes", *set_columns)
        .repartition(get_shuffle_partitions(members), "block", "lane")
        .withColumn("is_host", is_in_home_block)
        .sortWithinPartitions("block", "lane", desc("is_host"), "place")
    )


def _assign_document_groups(
    sets: DataFrame, placed: DataFrame, components: DataFrame
) -> DataFrame:
    labelled_sets = materialize(
        placed.join(components, "place", "left").select(
            "fingerprint", "doc_id", coalesce("component", "place").alias("component")
        )
    )
    component_ids = labelled_sets.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    labels = skew_join(labelled_sets, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )

    doc_sizes = sets.select("doc_id", col("size").alias("n_shingles"), "fingerprint")
    is_singleton = col("fingerprint").isNull()
    singletons = doc_sizes.where(is_singleton).withColumn("component_id", col("doc_id"))
    candidate_docs = skew_join(doc_sizes.where(~is_singleton), labels, ["fingerprint"])
    return singletons.unionByName(candidate_docs).drop("fingerprint")


def _count_links(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count matches once per distinct set, weighting each matched set by its document count."""
    doc_sizes = sets.select("doc_id", col("size").alias("n_shingles"), "fingerprint")
    is_singleton = col("fingerprint").isNull()
    distinct_sets = materialize(
        doc_sizes.where(~is_singleton)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
    )
    symmetric_pairs = pairs.select("set_id", "other_id").union(
        pairs.select("other_id", "set_id")
    )
    neighbour_counts = (
        skew_join(symmetric_pairs, distinct_sets.select("set_id", "copies"), ["set_id"])
        .groupBy(col("other_id").alias("set_id"))
        .agg(F.sum("copies").alias("partners"))
    )
    n_links = col("copies") - 1 + zeroifnull("partners")
    link_counts = distinct_sets.join(neighbour_counts, "set_id", "left").withColumn(
        "n_links", n_links
    )

    columns = ("doc_id", "n_shingles", "set_id", "n_links")
    singletons = doc_sizes.where(is_singleton).withColumns(
        {"set_id": col("doc_id"), "n_links": lit(0)}
    )
    candidate_docs = skew_join(
        doc_sizes.where(~is_singleton), link_counts, ["fingerprint"]
    )
    return singletons.select(*columns).union(candidate_docs.select(*columns))


def _block(place: Column) -> Column:
    return call_function("div", place, lit(_SHINGLES_PER_BLOCK))
