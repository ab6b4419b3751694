"""Entity resolution for schools: ID conflicts, linked IDs, mergers and fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    substr,
    when,
)

from gradatlas.functions.counts import overflow_safe_sum
from gradatlas.functions.labels import release_month
from gradatlas.functions.text import empty_to_null, fold
from gradatlas.operators.graph import connected_components, resolve_pointer_chains
from gradatlas.operators.joins import skew_join
from gradatlas.operators.similarity import select_top_ids, find_most_similar
from gradatlas.plans.history import summarize_institutions
from gradatlas.plans.lookups import get_distinct_id_pairs, resolve_institution_locations
from gradatlas.runtime.scratch import materialize, materialize_if_large
from gradatlas.sources.tables import read_table, read_tables

MAX_SUGGESTIONS = 3

_BLOCKING_KEY = ["stfip", "town"]


def find_crosswalk_conflicts(crosswalk: DataFrame) -> DataFrame:
    """Find opeids that the crosswalk maps to multiple unitids, and vice versa."""
    directions = [
        struct(lit(src).alias("id_kind"), col(src).alias("id"), col(dst).alias("match"))
        for src, dst in [("opeid", "unitid"), ("unitid", "opeid")]
    ]
    return (
        get_distinct_id_pairs(crosswalk)
        .select(inline(array(*directions)))
        .groupBy("id_kind", "id")
        .agg(
            count("*").alias("match_count"),
            sort_array(collect_list("match")).alias("matches"),
        )
        .filter(col("match_count") > 1)
    )


def group_linked_institution_ids(crosswalk_editions: DataFrame) -> DataFrame:
    """Assign each opeid to a family: its connected component across all crosswalk editions."""
    # A one-letter prefix prevents collisions between an opeid and a unitid with the same value.
    edges = materialize_if_large(
        get_distinct_id_pairs(crosswalk_editions).select(
            concat(lit("o"), "opeid").alias("src"),
            concat(lit("u"), "unitid").alias("dst"),
        )
    )
    opeid = when(col("node").startswith("o"), substr("node", lit(2)))
    members = connected_components(edges).select("component", opeid.alias("opeid"))
    component_stats = members.groupBy("component").agg(
        F.min("opeid").alias("family_id"),
        count("opeid").alias("opeids"),
        count_if(col("opeid").isNull()).alias("unitids"),
    )
    return skew_join(members.dropna(), component_stats, ["component"]).drop("component")


def resolve_successors(crosswalk: DataFrame) -> DataFrame:
    """Resolve each opeid to its final successor, or null if its merger chain contains a cycle."""
    pointers = (
        crosswalk.filter(col("opeid") != "")
        .groupBy(col("opeid").alias("node"))
        .agg(F.min(empty_to_null("successor")).alias("next"))
    )
    return resolve_pointer_chains(pointers).select(
        col("node").alias("opeid"),
        col("target").alias("final_opeid"),
        col("hops").cast("int"),
        col("target").isNull().alias("is_looping"),
    )


def aggregate_partners_by_successor(
    history: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Aggregate partners by final successor ID so that merged institutions are counted once.

    An institution keeps its own ID if it is not in the crosswalk or its merger chain has a cycle.
    """
    return (
        summarize_institutions(history)
        .join(resolve_successors(crosswalk), "opeid", "left")
        .groupBy(coalesce("final_opeid", "opeid").alias("final_opeid"))
        .agg(
            count("*").alias("institutions"),
            count_if(col("hops") > 0).alias("absorbed"),
            release_month(F.min("first_vintage")).alias("joined"),
            overflow_safe_sum("graduates").alias("graduates"),
        )
    )


def unmatched_name_candidates(
    crosswalk: DataFrame, locations: DataFrame, top_k: int = MAX_SUGGESTIONS
) -> DataFrame:
    """Return the top name matches in the same city or ZIP for each opeid without a location."""
    matched = resolve_institution_locations(crosswalk, locations).filter(
        col("name").isNotNull()
    )
    unmatched = skew_join(crosswalk, matched.select("opeid"), ["opeid"], "left_anti")
    queries = materialize(
        _build_name_blocks(unmatched, "opeid", "instname", "query").distinct()
    )
    targets = _build_name_blocks(locations, "unitid", "name", "target")
    name_matches = find_most_similar(
        queries, targets.withColumnRenamed("unitid", "id"), _BLOCKING_KEY, top_k
    )
    candidates = skew_join(queries, name_matches, [*_BLOCKING_KEY, "query"])
    return select_top_ids(candidates, ["opeid"], top_k).withColumnRenamed(
        "id", "unitid"
    )


def _build_name_blocks(
    df: DataFrame, id_column: str, name_column: str, alias: str
) -> DataFrame:
    """Return each ID's normalized names under two blocking keys: ZIP code and city."""
    blocking_keys = array(
        concat(lit("zip "), empty_to_null("zip")),
        concat(lit("city "), empty_to_null(fold("city"))),
    )
    return (
        df.filter(col(id_column).isNotNull() & (col("stfip") != ""))
        .filter(col(name_column).rlike("[A-Za-z0-9]"))
        .withColumn(alias, fold(name_column))
        .select(id_column, "stfip", explode(blocking_keys).alias("town"), alias)
        .filter(col("town").isNotNull())
    )


def run_crosswalk_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IDs that the crosswalk maps ambiguously."""
    return find_crosswalk_conflicts(read_table(spark, data_dir, "crosswalk"))


def run_institution_id_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IDs of merged and split schools so that each school can be counted once."""
    return group_linked_institution_ids(
        read_table(spark, data_dir, "crosswalk_editions")
    )


def run_successor_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merger chain to its final successor."""
    return resolve_successors(read_table(spark, data_dir, "crosswalk"))


def run_surviving_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count partners and their graduates after applying all mergers."""
    return aggregate_partners_by_successor(
        *read_tables(spark, data_dir, "release_rows", "crosswalk")
    )


def run_unmatched_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest candidate schools for crosswalk entries with no matching location."""
    return unmatched_name_candidates(
        *read_tables(spark, data_dir, "crosswalk", "school_locations")
    )
