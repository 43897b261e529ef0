"""Compute exact Jaccard link counts within candidate groups, without emitting individual pairs.

Each group is split into blocks, and each block pair (a tile) is compared by matrix multiplication. For a
large group, a centroid is computed first: the shingles present in most of its sets. The sets closest to it
form the core. Core sets are guaranteed to link to each other, so a group of near-duplicates needs no tiles.

In a sparse group, such as a long chain of revisions, most tiles would compare unrelated sets. Such a group
is partitioned by candidate search cluster instead, and each pair is counted only in its first shared cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.jaccard.forests import update_component_roots
from feedlake.llm.jaccard.shingles import shingle_sets
from feedlake.llm.tasks import sizes_to_offsets, iter_chunks, ensure_contiguous
from feedlake.operators.frames import repartition_for_parallelism, union_all
from feedlake.operators.joins import lookup
from feedlake.operators.ranking import top_n_per_group
from feedlake.scratch import materialize

# Target number of sets per block. Blocks hold fewer when the sets are large.
SETS_PER_BLOCK = 1_000
SHINGLES_PER_BLOCK = 1_000_000
MATRIX_CELLS = 4_000_000
# Number of sets sampled to estimate a centroid. A poor estimate only makes the core smaller.
CENTROID_SAMPLE_SIZE = 9
# A set belongs to about this many clusters, so groups with fewer blocks are cheaper to compare unpartitioned.
SMALL_GROUP_BLOCKS = 16


def count_links(
    members: DataFrame,
    threshold: float,
    width: int,
    block_sets: int = SETS_PER_BLOCK,
    clusters: DataFrame | None = None,
) -> DataFrame:
    """Count links within each group, given materialized rows of id, group, size, copies and text.

    ``clusters`` maps each ``id`` to every ``cluster`` it belongs to. If omitted, no group is partitioned by cluster.

    Returns one row per set for each tile or core in which it has matches: its ``id``, the sum of the matches' copies
    as ``links``, the minimum id in its local connected component as ``root``, and whether its group is ``divided``.
    """
    large_groups = (
        members.groupBy("group")
        .agg(_block_count(F.lit(True), block_sets).alias("blocks"))
        .filter("blocks > 1")
    )
    large_groups = materialize(large_groups, "large-groups")
    small_members = _assign_single_partition(
        lookup(members, large_groups, ["group"], "left_anti")
    ).withColumn("divided", F.lit(False))
    small_members = small_members.withColumns(
        dict.fromkeys(["block", "row", "column"], F.lit(0).cast("long"))
    )
    (max_blocks,) = large_groups.agg(F.max("blocks")).first()
    if not max_blocks:
        return _compare_tiles(small_members, threshold, width)

    flagged_members = materialize(
        _flag_core_members(lookup(members, large_groups, ["group"]), threshold, width)
    )
    core_members = flagged_members.filter("in_core")
    core_totals = core_members.groupBy("group").agg(
        F.sum("copies").alias("total"), F.min("id").alias("root")
    )
    core_links = lookup(core_members, core_totals, ["group"]).selectExpr(
        "id", "total - copies AS links", "root", "true AS divided"
    )

    consider_clusters = clusters is not None and max_blocks > SMALL_GROUP_BLOCKS
    parts = (
        _partition_by_cluster_if_cheaper(flagged_members, clusters, block_sets)
        if consider_clusters
        else _assign_single_partition(flagged_members)
    )
    # Non-core (rim) blocks are numbered first and paired with all blocks. Core blocks are paired only with rim blocks.
    block_id = F.expr(
        "if(in_core, rim_blocks + pmod(xxhash64(id), core_blocks), pmod(xxhash64(id), rim_blocks))"
    )
    tiled = (
        lookup(parts, _plan_block_layouts(parts, block_sets), ["group", "part"])
        .filter("rim_blocks > 0")
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0, rim_blocks + if(in_core, 0, core_blocks) - 1))"
            ),
        )
        .withColumns(
            {
                "block": block_id,
                "row": F.least(block_id, "other"),
                "column": F.greatest(block_id, "other"),
            }
        )
        .withColumn("divided", F.lit(True))
    )
    return _compare_tiles(
        union_all([small_members, tiled]), threshold, width
    ).unionByName(core_links)


def _block_count(condition: Column, block_sets: int) -> Column:
    set_count = F.count_if(condition)
    shingle_count = F.sum(F.when(condition, F.col("size")))
    return F.least(
        F.ceil(F.greatest(set_count / block_sets, shingle_count / SHINGLES_PER_BLOCK)),
        set_count,
    )


def _plan_block_layouts(parts: DataFrame, block_sets: int) -> DataFrame:
    """Return each partition's rim and core block counts, and its ``cost``: the total number of texts in its tiles."""
    in_core = F.col("in_core")
    rim_blocks = _block_count(~in_core, block_sets)
    core_blocks = _block_count(in_core, block_sets)
    cost = F.count("*") * rim_blocks + F.count_if(~in_core) * core_blocks
    return parts.groupBy("group", "part").agg(
        rim_blocks.alias("rim_blocks"),
        core_blocks.alias("core_blocks"),
        cost.alias("cost"),
    )


def _assign_single_partition(members: DataFrame) -> DataFrame:
    return members.withColumns(
        {"part": F.lit(0).cast("long"), "earlier": F.array().cast("array<long>")}
    )


def _partition_by_cluster_if_cheaper(
    flagged_members: DataFrame, clusters: DataFrame, block_sets: int
) -> DataFrame:
    """Return one row per set and partition (``part``) it is compared in, with its preceding partitions as ``earlier``."""

    def estimate_group_costs(parts: DataFrame, cost_col: str) -> DataFrame:
        return (
            _plan_block_layouts(parts, block_sets)
            .groupBy("group")
            .agg(F.sum("cost").alias(cost_col))
        )

    clustered = materialize(
        flagged_members.drop("text").join(
            clusters.withColumnRenamed("cluster", "part"), "id"
        ),
        "clusters",
    )
    group_costs = estimate_group_costs(clustered, "divided").join(
        estimate_group_costs(_assign_single_partition(flagged_members), "whole"),
        "group",
    )
    partitioned_members = lookup(
        clustered, group_costs.filter("divided < whole"), ["group"], "left_semi"
    )
    parts_by_id = partitioned_members.groupBy("id").agg(
        F.sort_array(F.collect_list("part")).alias("parts")
    )
    return (
        flagged_members.join(parts_by_id, "id", "left")
        .withColumn("parts", F.expr("coalesce(parts, array(0L))"))
        .select("*", F.posexplode("parts").alias("place", "part"))
        .select(
            *flagged_members.columns,
            "part",
            F.slice("parts", 1, F.col("place")).alias("earlier"),
        )
    )


def _flag_core_members(members: DataFrame, threshold: float, width: int) -> DataFrame:
    """Add the ``in_core`` flag. Each group's sample is replicated to all its blocks so they compute the same centroid."""
    hashed_members = members.withColumn("lot", F.xxhash64("id"))
    samples = top_n_per_group(
        hashed_members, ["group"], ["lot"], CENTROID_SAMPLE_SIZE
    ).selectExpr(
        "group", "text", "true AS is_voter", "explode(sequence(0, blocks - 1)) AS block"
    )
    block_rows = union_all(
        [
            hashed_members.selectExpr(
                "*", "false AS is_voter", "pmod(lot, blocks) AS block"
            ),
            samples,
        ]
    )

    def flag_block(block: pa.Table) -> pa.Table:
        sample_sets = _build_shingle_sets(block.filter(block["is_voter"]), width)
        shingles, doc_freqs = np.unique(np.concatenate(sample_sets), return_counts=True)
        centroid = shingles[2 * doc_freqs > len(sample_sets)]
        rows = block.filter(pc.invert(block["is_voter"])).select(
            ["id", "group", "size", "copies", "text"]
        )
        core_flags = [
            _is_in_core(shingle_set, centroid, threshold)
            for shingle_set in _build_shingle_sets(rows, width)
        ]
        return rows.append_column("in_core", pa.array(core_flags, pa.bool_()))

    blocks = repartition_for_parallelism(block_rows, "group", "block").groupBy(
        "group", "block"
    )
    return blocks.applyInArrow(
        flag_block,
        "id long, group long, size long, copies long, text string, in_core boolean",
    )


def _is_in_core(shingles: np.ndarray, centroid: np.ndarray, threshold: float) -> bool:
    """Check whether a set is close enough to the centroid to guarantee a link to every other core set.

    The intersection of two sets is at least the centroid minus the shingles each is missing,
    and their union is at most the centroid plus the extra shingles in each.
    """
    num_shared = len(np.intersect1d(shingles, centroid, assume_unique=True))
    num_missing = len(centroid) - num_shared
    num_extra = len(shingles) - num_shared
    return (len(centroid) - 2 * num_missing) / (
        len(centroid) + 2 * num_extra
    ) >= threshold


def _build_shingle_sets(rows: pa.Table, width: int) -> list[np.ndarray]:
    return [
        shingles
        for texts in iter_chunks(ensure_contiguous(rows["text"]))
        for shingles in shingle_sets(texts, width)
    ]


def _compare_tiles(tiled: DataFrame, threshold: float, width: int) -> DataFrame:
    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile.sort_by("id"), threshold, width)

    tile_key = ["group", "part", "row", "column"]
    tiles = repartition_for_parallelism(
        tiled.select(*tile_key, "divided", "earlier", "block", "id", "copies", "text"),
        *tile_key,
    ).groupBy(*tile_key)
    return tiles.applyInArrow(
        compare, "id long, links long, root long, divided boolean"
    )


def _compare_tile(tile: pa.Table, threshold: float, width: int) -> pa.Table:
    sets = _build_shingle_sets(tile, width)
    ids, copies, block_ids = (
        tile[name].to_numpy() for name in ("id", "copies", "block")
    )
    rows, columns = (
        np.flatnonzero(block_ids == tile[axis][0].as_py()) for axis in ("row", "column")
    )
    sizes = np.array([len(shingles) for shingles in sets])

    intersections = _intersection_sizes(sets, sizes, rows, columns)
    adjacency = (
        intersections / (sizes[rows, None] + sizes[columns] - intersections)
        >= threshold
    ) & (rows[:, None] != columns)
    if (earlier_counts := pc.list_value_length(tile["earlier"]).to_numpy()).any():
        adjacency &= (
            _intersection_sizes(
                list(tile["earlier"].to_numpy()), earlier_counts, rows, columns
            )
            == 0
        )
    link_counts = np.zeros(len(ids), np.int64)
    link_counts[rows], link_counts[columns] = (
        adjacency @ copies[columns],
        copies[rows] @ adjacency,
    )
    left, right = np.nonzero(adjacency)
    roots = update_component_roots(np.arange(len(ids)), rows[left], columns[right])
    output_columns = {
        "id": ids,
        "links": link_counts,
        "root": ids[roots],
        "divided": tile["divided"].to_numpy(),
    }
    return pa.table(
        {name: values[link_counts > 0] for name, values in output_columns.items()}
    )


def _intersection_sizes(
    sets: list[np.ndarray], sizes: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each row set with each column set by multiplying binary incidence matrices."""
    shingles = np.concatenate(sets)
    sort_order = np.argsort(shingles)
    set_indices = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[sort_order]
    shingles = shingles[sort_order]
    doc_freqs = np.diff(
        np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1], True])
    )
    set_indices = set_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]

    intersections = np.zeros((len(rows), len(columns)))
    offsets = sizes_to_offsets(doc_freqs)
    chunk_size = MATRIX_CELLS // len(sets) + 1
    for start in range(0, len(doc_freqs), chunk_size):
        chunk = doc_freqs[start : start + chunk_size]
        incidence = np.zeros((len(sets), len(chunk)), np.float32)
        incidence[
            set_indices[offsets[start] : offsets[start + len(chunk)]],
            np.repeat(np.arange(len(chunk)), chunk),
        ] = 1
        intersections += incidence[rows] @ incidence[columns].T
    return intersections
