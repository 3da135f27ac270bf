"""Executor-side logic for computing connected components."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def collapse_chunks(
    seed: int, chunk_edges: int, edges: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Process edges in chunks of about `chunk_edges`, mapping each node to its component root.

    The root is the lowest-priority node of its component within the chunk. Priorities are a
    pseudorandom node ordering that depends only on the seed, so they are consistent across chunks.
    """
    chunk, edge_count = [], 0
    batch_slices = (
        batch.slice(offset, chunk_edges)
        for batch in edges
        for offset in range(0, len(batch), chunk_edges)
    )
    for batch_slice in batch_slices:
        chunk.append(batch_slice)
        edge_count += len(batch_slice)
        if edge_count >= chunk_edges:
            yield _contract_components(pa.Table.from_batches(chunk), seed)
            chunk, edge_count = [], 0
    if edge_count:
        yield _contract_components(pa.Table.from_batches(chunk), seed)


def _contract_components(edges: pa.Table, seed: int) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    priorities, first_indices, node_indices = np.unique(
        _hash_priorities(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = _find_component_roots(len(nodes), *np.split(node_indices, 2))
    return pa.RecordBatch.from_pydict(
        {"node": nodes, "root": nodes[roots], "priority": priorities[roots]}
    )


def _hash_priorities(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash node ids with multiply-xorshift rounds. Odd multipliers keep the hash bijective."""
    hashes = nodes.astype(np.uint64)
    for factor in np.random.default_rng(seed).integers(
        2**62, 2**63, size=3, dtype=np.uint64
    ):
        hashes = (hashes + factor) * (factor | np.uint64(1))
        hashes ^= hashes >> np.uint64(32)
    return hashes.astype(np.int64)


def _find_component_roots(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Link each root to its smallest adjacent root and compress paths until convergence."""
    roots = np.arange(node_count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
