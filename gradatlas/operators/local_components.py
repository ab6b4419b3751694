"""Partition-local connected components, used as the combiner for ``graph.connected_components``."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def local_leaders(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to its component's lowest-ranked node, per chunk of about ``limit`` edges."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, limit):
            buffer.append(batch.slice(start, limit))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= limit:
                yield from _find_representatives(
                    pa.Table.from_batches(buffer)
                ).to_batches()
                buffer, buffered_rows = [], 0
    if buffer:
        yield from _find_representatives(pa.Table.from_batches(buffer)).to_batches()


def _find_representatives(edges: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    nodes = endpoints.dictionary
    node_indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(nodes), np.int64)
    ranks[node_indices] = np.concatenate(
        [edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()]
    )

    rank_order = np.argsort(ranks)
    src, dst = np.split(np.argsort(rank_order)[node_indices], 2)
    representatives = rank_order[_union_find(src, dst, len(nodes))]
    return pa.table(
        {
            "node": nodes.take(rank_order),
            "leader": nodes.take(representatives),
            "rank": ranks[representatives],
        }
    )


def _union_find(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Run vectorized union-find: link each root to its smallest adjacent root, then compress paths."""
    roots = np.arange(num_nodes)
    while ((src_roots := roots[src]) != (dst_roots := roots[dst])).any():
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
