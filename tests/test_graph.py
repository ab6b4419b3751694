from collections import defaultdict
from random import Random

import pytest

from gradatlas.operators.graph import connected_components, resolve_pointer_chains
from tests.by_hand import find_connected_components
from tests.support import assert_rows_equal, frame, collect_tuples


def _to_node_sets(components):
    members = defaultdict(set)
    for node, component in collect_tuples(components):
        members[component].add(node)
    assert all(component in nodes for component, nodes in members.items())
    return {frozenset(nodes) for nodes in members.values()}


def _make_mixed_edges():
    rng = Random(5)
    path = [(n, n + 1) for n in range(200)]
    star = [(1000, 1000 + n) for n in range(150)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(100)
    ]
    edges = path + star + random_edges + [(5000, 5000)] + path[:20]
    rng.shuffle(edges)
    return edges


def test_connected_components_of_paths_stars_and_self_loops(spark):
    edges = [(str(a), str(b)) for a, b in _make_mixed_edges()]
    components = connected_components(frame(spark, "src string, dst string", edges))
    assert _to_node_sets(components) == find_connected_components(edges)


def test_connected_components_with_few_edges_per_task(spark, as_if_large):
    edges = _make_mixed_edges()
    components = connected_components(
        frame(spark, "src int, dst int", edges), edges_per_combine=40
    )
    assert _to_node_sets(components) == find_connected_components(edges)


def _follow_pointers(pointers, node):
    for hops in range(len(pointers) + 1):
        if pointers.get(node) is None:
            return node, hops
        node = pointers[node]
    return None, None


@pytest.mark.parametrize(
    "pointers",
    [
        {n: n + 1 for n in range(70)}
        | {100: 100, 101: 102, 102: 103, 103: 101, 104: 101, 200: None},
        {n: n + 1 for n in range(8)} | {8: None},
        {n: (n + 1) % 16 for n in range(16)},
    ],
    ids=["mixed", "chain-to-a-listed-end", "only-a-loop"],
)
def test_pointer_chains_resolve_to_terminal_node_or_null_on_cycle(spark, pointers):
    resolved = resolve_pointer_chains(
        frame(spark, "node int, next int", pointers.items())
    )
    assert_rows_equal(
        resolved, [(node, *_follow_pointers(pointers, node)) for node in pointers]
    )
