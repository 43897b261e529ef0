"""Test the graph algorithms against plain Python reference results."""

from __future__ import annotations

import itertools
import random

from feedlake.operators import graphs
from tests.support import to_multiset, make_df


def count_passes(monkeypatch) -> list:
    passes, materialize = [], graphs.materialize
    monkeypatch.setattr(
        graphs, "materialize", lambda *args: passes.append(1) or materialize(*args)
    )
    return passes


def test_connected_components_handles_long_chains_stars_and_cycles(spark, monkeypatch):
    rng = random.Random(1)
    node_ids = rng.sample(range(-1000, 1000), 1500)
    chain = node_ids[:1000]
    star = node_ids[1000:1490]
    cycle = node_ids[1490:]
    sorted_chain = list(range(2**62, 2**62 + 300))
    edges = [
        *itertools.pairwise(chain),
        *itertools.pairwise(cycle + cycle),
        *itertools.pairwise(sorted_chain),
    ]
    edges += [(star[0], leaf) for leaf in star] + [(5000, 5000)]
    passes = count_passes(monkeypatch)
    components_df = graphs.connected_components(make_df(spark, "a long, b long", edges))
    assert to_multiset(components_df) == to_multiset(
        (node, min(component))
        for component in (chain, star, cycle, sorted_chain, [5000])
        for node in component
    )
    assert len(passes) < 25


def breadth_first_search(nodes, edges) -> list[tuple]:
    sources = {node for node, _ in edges}
    visited = frontier = {node: (0, node) for node in nodes if node not in sources}
    while frontier:
        candidates = [
            (node, frontier[target])
            for node, target in edges
            if target in frontier and node not in visited
        ]
        frontier = {
            node: (distance + 1, sink)
            for node, (distance, sink) in sorted(candidates, reverse=True)
        }
        visited = visited | frontier
    return [(node, *visited.get(node, (None, None))) for node in nodes]


def test_find_nearest_sinks_handles_ties_cycles_and_long_chains(spark, monkeypatch):
    rng, nodes = random.Random(2), range(1000)
    edges = {tuple(rng.sample(range(200), 2)) for _ in range(400)}
    edges |= {
        *itertools.pairwise(range(300, 900)),
        (950, 951),
        (951, 952),
        (952, 950),
        (953, 950),
        (954, 950),
        (954, 999),
    }
    passes = count_passes(monkeypatch)
    edges_df = make_df(
        spark, "node long, target long, length long", [(*edge, 1) for edge in edges]
    )
    nearest_sinks_df = graphs.find_nearest_sinks(
        make_df(spark, "node long", zip(nodes)), edges_df
    )
    assert to_multiset(nearest_sinks_df) == to_multiset(
        breadth_first_search(nodes, edges)
    )
    assert len(passes) < 15
