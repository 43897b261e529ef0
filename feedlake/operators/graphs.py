"""Graph algorithms built on iterative joins. Each iteration is written to shared storage to truncate the lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.frames import union_all
from feedlake.operators.joins import lookup
from feedlake.scratch import materialize

# Longer than any shortest path. Caps shortcut lengths, which would otherwise keep doubling in a cycle.
MAX_SHORTCUT_LENGTH = 2**48


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with ``component``, the smallest node in its component.

    Each iteration merges every node into the minimum-hash node among itself and its neighbours.
    The graph shrinks by a constant factor on average, so long chains take logarithmically many
    iterations, each cheaper than the last (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leaders, edges = contract_graph(edges, seed=len(leader_mappings))
        leader_mappings.append(leaders)
    return resolve_merges(leader_mappings)


def contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction step and return the ``node``-to-``leader`` mapping and the remaining edges between leaders."""
    labelled_edges = materialize(_with_leaders(edges.distinct(), seed), "components")
    endpoints = [
        F.struct(F.col(side).alias("node"), F.col(f"{side}_leader").alias("leader"))
        for side in "ab"
    ]
    remaining_edges = labelled_edges.select(
        F.col("a_leader").alias("a"), F.col("b_leader").alias("b")
    ).filter("a <> b")
    return (
        labelled_edges.select(F.inline(F.array(*endpoints))).distinct(),
        remaining_edges,
    )


def resolve_merges(leader_mappings: list[DataFrame]) -> DataFrame:
    """Label each ``node`` of the first mapping with ``component``, the smallest node that shares its final leader."""
    *earlier_mappings, leaders = leader_mappings
    for mapping in reversed(earlier_mappings):
        joined = lookup(
            mapping, leaders.toDF("leader", "last_leader"), ["leader"], "left"
        )
        leaders = joined.select(
            "node", F.coalesce("last_leader", "leader").alias("leader")
        )
    leaders = materialize(leaders, "components")
    component_ids = leaders.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup(leaders, component_ids, ["leader"]).select("node", "component")


def _with_leaders(edges: DataFrame, seed: int) -> DataFrame:
    priorities = [
        F.struct(F.xxhash64(side, F.lit(seed)).alias("lot"), F.col(side).alias("node"))
        for side in "ab"
    ]
    nodes = (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*priorities).alias("drawn"),
        )
        .groupBy("node")
        .agg(F.min("drawn")["node"], F.count("*") == 1)
    )
    for side in "ab":
        edges = lookup(
            edges, nodes.toDF(side, f"{side}_choice", f"{side}_is_leaf"), [side]
        )
    # A leaf takes its neighbour's leader, so a star graph collapses in one iteration.
    leaders = [
        F.when(F.col(f"{side}_is_leaf"), F.col(f"{other}_choice")).otherwise(
            F.col(f"{side}_choice")
        )
        for side, other in ("ab", "ba")
    ]
    return edges.select("a", "b", *leaders).toDF("a", "b", "a_leader", "b_leader")


def find_nearest_sinks(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find each node's nearest sink (a node with no outgoing edges), given edges (``node``, ``target``, ``length``).

    ``steps`` is the shortest path length and ``end`` is the smallest sink at that distance; both are
    null if no sink is reachable. Uses pointer jumping: besides its edges, every node follows one
    shortcut whose hop count doubles each iteration, so a long chain doesn't need one iteration per edge.
    """
    self_loops = nodes.select(
        "node", F.col("node").alias("target"), F.lit(0).cast("long").alias("length")
    )
    # Initialize each node's shortcut to one of its outgoing edges; only sinks fall back to a self-loop.
    candidates = union_all(
        [
            edges.withColumn("is_end", F.lit(False)),
            self_loops.withColumn("is_end", F.lit(True)),
        ]
    )
    state = candidates.groupBy("node").agg(
        F.min(F.struct("is_end", "target", "length")).alias("shortcut")
    )
    sink_path = F.struct(F.col("length").alias("steps"), F.col("node").alias("end"))
    state = state.select("node", "shortcut.*").withColumn(
        "best", F.when(F.col("is_end"), sink_path)
    )
    while True:
        state = materialize(_pointer_jump_step(state, edges), "paths")
        if state.filter("improved").isEmpty():
            return state.select("node", "best.steps", "best.end")


def _pointer_jump_step(state: DataFrame, edges: DataFrame) -> DataFrame:
    state = state.select("node", "target", "length", "best")
    shortcuts = state.withColumnRenamed("best", "before").withColumn(
        "is_shortcut", F.lit(True)
    )
    target_state = state.toDF("target", "next_target", "next_length", "reached")
    joined = lookup(union_all([shortcuts, edges]), target_state, ["target"])

    target_path = F.col("reached")
    length = F.col("length")
    candidate_path = target_path.withField("steps", target_path["steps"] + length)
    shortcut_length = F.least(length + F.col("next_length"), F.lit(MAX_SHORTCUT_LENGTH))
    return joined.groupBy("node").agg(
        F.min(F.when(F.col("is_shortcut"), F.col("next_target"))).alias("target"),
        F.min(F.when(F.col("is_shortcut"), shortcut_length)).alias("length"),
        F.min(candidate_path).alias("best"),
        (~F.min(candidate_path).eqNullSafe(F.min("before"))).alias("improved"),
    )
