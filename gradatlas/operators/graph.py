"""Graph operators whose iteration count is logarithmic in the graph's depth."""

from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
    zeroifnull,
)

from gradatlas.operators.joins import skew_join
from gradatlas.operators.local_components import local_leaders
from gradatlas.runtime.scratch import materialize, materialize_result, release

EDGES_PER_COMBINE = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_combine: int = EDGES_PER_COMBINE
) -> DataFrame:
    """Label each ``node`` in the undirected ``src, dst`` edges with its ``component`` (a node ID).

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration ranks nodes by a reseeded hash, merges each into the
    lowest-ranked reachable node and keeps the edges between different groups, so the graph shrinks
    by a constant factor regardless of topology. Reachability uses only a task's local edges. No
    task needs all the edges of a node, so high-degree nodes do not cause skew.
    """
    contractions = []
    for seed in count():
        leaders = materialize(_choose_representatives(edges, seed, edges_per_combine))
        contractions.append(leaders)
        remaining = materialize_result(
            edges.sparkSession, partial(_contract_edges, edges, leaders)
        )
        if seed:
            release(edges)
        edges = remaining
        if edges.isEmpty():
            break
    release(edges)

    components = contractions.pop()
    for leaders in reversed(contractions):
        parent_components = components
        components = materialize(
            skew_join(
                leaders,
                parent_components.toDF("leader", "component"),
                ["leader"],
                "left",
            ).select("node", coalesce("component", "leader").alias("component"))
        )
        release(leaders, parent_components)
    return components.toDF("node", "component")


def _choose_representatives(
    edges: DataFrame, seed: int, edges_per_combine: int
) -> DataFrame:
    node_type = edges.schema["src"].dataType.simpleString()
    ranks = {
        f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in ("src", "dst")
    }
    combine = partial(local_leaders, limit=edges_per_combine)
    return (
        edges.select("src", "dst")
        .withColumns(ranks)
        .mapInArrow(combine, f"node {node_type}, leader {node_type}, rank bigint")
        .groupBy("node")
        .agg(min_by("leader", "rank").alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    src_mapped = skew_join(edges, leaders.toDF("src", "a"), ["src"])
    mapped_edges = skew_join(
        src_mapped, leaders.toDF("dst", "b"), ["dst"], costly_rows=True
    )
    return (
        mapped_edges.filter(col("a") != col("b"))
        .select(least("a", "b").alias("src"), greatest("a", "b").alias("dst"))
        .distinct()
    )


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Follow ``next`` from each ``node`` and return its final ``target`` and number of ``hops``.

    ``pointers`` has one row per node. A walk ends at a node with a null ``next`` or without a row;
    both results are null if it never ends. Pointer jumping doubles the length of unfinished walks
    on each iteration. Once an iteration finishes none, no terminating walk of that length or longer
    exists, so the remaining walks are in cycles.
    """
    is_finished = col("ended")
    walks = materialize(
        pointers.select(
            "node",
            coalesce("next", "node").alias("target"),
            col("next").isNotNull().cast("bigint").alias("hops"),
            col("next").isNull().alias("ended"),
        )
    )
    finished = []
    while True:
        finished.append(materialize(walks.filter(is_finished)))
        previous_walks = walks
        unfinished = walks.filter(~is_finished)
        known_walks = reduce(DataFrame.unionByName, finished, unfinished)
        walks = materialize(_extend_walks(unfinished, known_walks))
        release(previous_walks)
        if walks.filter(is_finished).isEmpty():
            break

    resolved = reduce(DataFrame.unionByName, finished).drop("ended")
    return resolved.unionByName(
        walks.filter(~is_finished).select("node"), allowMissingColumns=True
    )


def _extend_walks(walks: DataFrame, known_walks: DataFrame) -> DataFrame:
    """Extend each walk with the known walk that starts at its current ``target``."""
    next_walks = known_walks.toDF("target", "next_target", "next_hops", "next_ended")
    return skew_join(walks, next_walks, ["target"], "left").select(
        "node",
        coalesce("next_target", "target").alias("target"),
        (col("hops") + zeroifnull("next_hops")).alias("hops"),
        coalesce("next_ended", lit(True)).alias("ended"),
    )
