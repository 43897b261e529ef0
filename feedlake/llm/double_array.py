"""A byte-level double-array trie (Aoe, 1989) with prefix search vectorized across start offsets."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping

import numpy as np

ROOT, NONE = 0, -1


class DoubleArrayTrie:
    """Node ``s`` transitions on byte ``b`` to ``t = base[s] + b`` if ``check[t] == s``.

    A key that ends at node ``t`` maps to ``value[t]``.
    """

    def __init__(self, values: Mapping[bytes, int]):
        bases, parents, terminal_values = {}, {}, {}
        occupied, search_from = bytearray(b"\1"), 0
        stack = [(ROOT, 0, sorted(values))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                terminal_values[node] = values[keys.pop(0)]
            branches = {
                byte: list(group)
                for byte, group in itertools.groupby(keys, lambda key: key[depth])
            }
            if not branches:
                continue
            bases[node] = _find_free_base(occupied, list(branches), search_from)
            # Skip free slots far behind the latest allocation to keep build time linear.
            search_from = max(search_from, bases[node] - 256)
            for byte, group in branches.items():
                child = bases[node] + byte
                occupied[child], parents[child] = 1, node
                stack.append((child, depth + 1, group))

        size = max(bases.values(), default=0) + 256
        self.base = _to_dense_array(bases, size, 0)
        self.check = _to_dense_array(parents, size, NONE)
        self.value = _to_dense_array(terminal_values, size, NONE)

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (offsets, values) for all keys found in the data, one pair per key length, shortest first.

        A key that starts at offset ``i`` must end at or before ``limits[i]``.
        """
        offsets = np.arange(len(data))
        nodes = np.full(len(data), ROOT, np.int32)
        for depth in itertools.count():
            if not len(offsets):
                return
            children = self.base[nodes] + data[offsets + depth]
            valid_idx = np.flatnonzero(self.check[children] == nodes)
            offsets = offsets[valid_idx]
            nodes = children[valid_idx]
            values = self.value[nodes]
            match_idx = np.flatnonzero(values != NONE)
            yield offsets[match_idx], values[match_idx]
            active_idx = np.flatnonzero(offsets + depth + 1 < limits[offsets])
            offsets = offsets[active_idx]
            nodes = nodes[active_idx]


def _find_free_base(occupied: bytearray, labels: list[int], search_from: int) -> int:
    """Find the first base with a free slot for every label, growing ``occupied`` as needed. Labels must be sorted."""
    slot = search_from + labels[0]
    while True:
        occupied.extend(bytes(max(slot + 1024 - len(occupied), 0)))
        slot = occupied.index(0, slot)
        base = slot - labels[0]
        if not any(occupied[base + label] for label in labels):
            return base
        slot += 1


def _to_dense_array(entries: Mapping[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
