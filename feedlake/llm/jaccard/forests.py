"""Compute connected components, locally within a task or distributed across the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlake.operators.graphs import contract_graph, resolve_merges

# Below this edge count, a distributed pass is dominated by overhead.
MAX_LOCAL_EDGES = 10_000


def find_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each ``node`` with ``component``, the minimum node id in its connected component.

    Expects materialized edges (``a``, ``b``). The graph is contracted in distributed passes until the
    remaining edges can be resolved in a single task.
    """
    leader_maps = []
    while edges.count() > max_local_edges:
        leaders, edges = contract_graph(edges, seed=len(leader_maps))
        leader_maps.append(leaders)
    components = edges.coalesce(1).mapInArrow(
        _resolve_components_locally, "node long, component long"
    )
    return (
        resolve_merges([*leader_maps, components.toDF("node", "leader")])
        if leader_maps
        else components
    )


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.column_stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints).ravel(), return_inverse=True
        )
        roots = update_component_roots(
            np.arange(len(nodes)), node_indices[::2], node_indices[1::2]
        )
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def update_component_roots(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the union-find roots after adding edges (``left``, ``right``). A root is its component's minimum node."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        roots = roots.copy()
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
