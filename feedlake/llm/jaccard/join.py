"""Jaccard similarity self-join on word n-grams, and near-duplicate removal built on it.

Documents with identical shingles are first deduplicated into one set. The Chosen Path search then connects
candidate sets, and only their texts are re-read for exact verification within each connected component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.bloom import BloomFilter
from feedlake.llm.columns import restore_columns, stash_columns
from feedlake.llm.jaccard.chosen_paths import SMALL_BUCKET_SIZE, candidate_edges
from feedlake.llm.jaccard.exact import SETS_PER_BLOCK, count_links
from feedlake.llm.jaccard.forests import find_components
from feedlake.llm.jaccard.shingles import shingle_signature
from feedlake.llm.tasks import prepare_tasks
from feedlake.operators.joins import lookup
from feedlake.scratch import materialize


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.999,
    *,
    small_bucket: int = SMALL_BUCKET_SIZE,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return one row per ``doc_id``, with ``class_id``, ``n_links`` and ``copy_of``.

    Two documents are linked if the Jaccard similarity of the ``width``-word shingles of their ``text`` is
    at least ``threshold``. ``n_links`` is a document's number of links, ``class_id`` is the minimum id in
    its connected component, and ``copy_of`` is the minimum id with identical shingles. Every link is
    verified exactly, and each is found with a probability of at least ``recall``. ``small_bucket`` and
    ``block_sets`` only control how the work is partitioned.

    A text shorter than ``width`` words is a single shingle, so null and blank texts are duplicates of each
    other. Rows with the same id are deduplicated, keeping the text with the lowest hash. Rows with a null
    id and all other columns are ignored. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and width > 0):
        raise ValueError(
            "the threshold must be in (0, 1], the recall in (0, 1), and the width positive"
        )
    prepare_tasks(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").dropna(
        subset="id"
    )
    signatures = texts.select(
        "id",
        F.xxhash64("text").alias("lot"),
        shingle_signature("text", width).alias("set"),
    )
    signatures = materialize(signatures.select("id", "lot", "set.*"), "shingles")
    doc_digests = signatures.groupBy("id").agg(
        F.min_by("digest", "lot").alias("digest")
    )
    digest_stats = doc_digests.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    sets = materialize(
        signatures.drop("id", "lot")
        .dropDuplicates(["digest"])
        .join(digest_stats, "digest"),
        "sets",
    )

    candidates = candidate_edges(sets, threshold, recall, small_bucket)
    edges = materialize(candidates.select("a", "b").distinct(), "candidates")
    groups = materialize(find_components(edges).toDF("id", "group"), "groups")
    candidate_texts = (
        BloomFilter.of(groups, "id")
        .probe(texts, "id", "possible")
        .filter("possible")
        .drop("possible")
    )
    members = (
        _deduplicate_by_id(candidate_texts)
        .join(groups, "id")
        .join(sets.select("id", "size", "copies"), "id")
    )
    clusters = candidates.select(
        F.explode(F.array("a", "b")).alias("id"), "cluster"
    ).distinct()
    tile_links = materialize(
        count_links(
            materialize(members, "members"), threshold, width, block_sets, clusters
        ),
        "links",
    )

    set_results = lookup(
        sets.select("digest", "id", "copies"),
        _merge_tile_components(tile_links),
        ["id"],
        "left",
    ).select(
        "digest",
        F.coalesce("root", "id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.col("id").alias("copy_of"),
    )
    return lookup(
        doc_digests.withColumnRenamed("id", "doc_id"), set_results, ["digest"], "left"
    ).drop("digest")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep only the row with the minimum id in each class of near duplicates, leaving its values unchanged.

    ``options`` are passed to ``jaccard_join``. Rows with a null id belong to no class and are all kept.
    """
    canonical_ids = (
        jaccard_join(docs, **options)
        .filter("doc_id = class_id")
        .select(F.col("doc_id").alias("id"))
    )
    deduped = _deduplicate_by_id(
        stash_columns(docs, id=F.col("doc_id").cast("long"), lot=F.xxhash64("text")),
        lot="lot",
    )
    return restore_columns(deduped.join(canonical_ids, "id", "left_semi"), docs).union(
        docs.filter("doc_id IS NULL")
    )


def _deduplicate_by_id(df: DataFrame, lot: str = "xxhash64(text)") -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.expr(lot)))
    return df.withColumn("rank", rank).filter("rank = 1").drop("rank")


def _merge_tile_components(tile_links: DataFrame) -> DataFrame:
    """Aggregate each linked set's ``links`` and ``root`` across tiles. Only multi-block groups need roots merged."""
    totals = tile_links.groupBy("id").agg(
        F.sum("links").alias("links"), F.min("root").alias("root")
    )
    local_roots = tile_links.filter("divided").select("id", F.col("root").alias("a"))
    if local_roots.isEmpty():
        return totals
    root_edges = local_roots.join(
        totals.select("id", F.col("root").alias("b")), "id"
    ).select("a", "b")
    components = find_components(
        materialize(root_edges.filter("a <> b").distinct(), "roots")
    ).toDF("root", "least")
    return lookup(totals, components, ["root"], "left").select(
        "id", "links", F.coalesce("least", "root").alias("root")
    )
