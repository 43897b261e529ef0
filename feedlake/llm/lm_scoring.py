"""Score documents by cross-entropy difference between a target and a background model (Moore and Lewis, 2010).

The target model counts the n-grams of selected documents, and the background model those of the whole corpus.
Both use the same order, smoothing and vocabulary: every word in the corpus, plus an end token. Each
order is interpolated with the next lower one, down to the uniform distribution over that vocabulary.
Scoring is leave-one-out: a document's own n-grams are subtracted from the counts used to score it.

Counts are never pruned and models are never broadcast. Documents are partitioned into blocks and n-grams
into shards. Each block sends its partial counts to the matching shards and receives the global totals.
This pre-aggregation avoids skew: a shard gets one count per block for an n-gram, however frequent it is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.packing import pack_varints, pack_fixed, unpack_varints, unpack_fixed
from feedlake.llm.tasks import (
    sizes_to_offsets,
    map_chunks,
    iter_chunks,
    prepare_tasks,
    ensure_contiguous,
)
from feedlake.llm.words import TokenizedBatch, extend_hash
from feedlake.operators.frames import repartition_for_parallelism, union_all
from feedlake.operators.joins import lookup
from feedlake.scratch import materialize

# A task needs about 200 bytes of memory per token in a block, and 60 per n-gram in a shard.
BLOCK_BYTES = 6_000_000
BLOCKS_PER_SHARD = 2
# Heavily duplicated rows are grouped into bundles of up to this many copies and scored once per bundle.
COPIES_PER_BUNDLE = 1_000
# Within a shard, an n-gram is keyed by 48 bits of its hash. About one in 10^8 collides with another.
KEY_BYTES = 6
MODELS = ("target", "background")
START, END = np.uint64(1), np.uint64(2)


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    order: int = 2,
    weight: float = 0.7,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``in_target``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` for each row.

    ``target`` lists the doc_ids of the in-domain documents. Tokens are the words of the full ``text``
    plus the end token, so a null or empty text has one token. Losses are in bits per token, and the
    score is target loss minus background loss: lower means closer to the target. ``weight`` is the
    interpolation weight of each order against all lower orders, applied where its context has been
    seen. Deduplicate the input first, since duplicates leak a text into the background model.

    Duplicate rows and rows that share an id are counted and scored as separate documents, across several
    tasks if there are many. A null id is never in the target, an empty target gives a uniform target
    model, other columns are ignored, and empty input returns no rows.
    """
    if order < 1 or not 0 < weight < 1:
        raise ValueError("the order must be positive and the weight between 0 and 1")
    prepare_tasks(docs.sparkSession)
    blocks, block_count = assign_blocks(docs, target, block_bytes)
    models = _LanguageModels(
        order,
        weight,
        vocabulary_size(docs),
        math.ceil(block_count * order / 2 / BLOCKS_PER_SHARD),
    )

    counts_schema = "block long, shard long, n int, target binary, background binary"
    partial_counts = blocks.groupBy("block").applyInArrow(
        lambda rows: models.ask(rows), f"{counts_schema}, keys binary"
    )
    global_counts = (
        repartition_for_parallelism(partial_counts, "shard")
        .groupBy("shard")
        .applyInArrow(_aggregate_shard_counts, counts_schema)
    )
    cogrouped = blocks.groupBy("block").cogroup(
        repartition_for_parallelism(global_counts, "block").groupBy("block")
    )
    scored = cogrouped.applyInArrow(
        lambda rows, totals: models.score(rows, totals),
        "doc_id long, in_target boolean, n_tokens long, target_loss double, background_loss double",
    )
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def assign_blocks(
    docs: DataFrame, target: DataFrame, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, int]:
    """Return the texts with their ``block`` and number of ``copies``, along with the block count.

    Target ids are included as marker rows with ``is_mark`` set. Texts are partitioned by id, which co-locates
    them with their markers without a join. Hot ids, repeated enough to fill a block, are also split by text.
    """
    partition_hash = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(
        F.xxhash64("doc_id")
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.lit(1).alias("copies")
    ).withColumn("lot", partition_hash)
    markers = (
        target.select(F.col("doc_id").cast("long"), F.lit(True).alias("is_mark"))
        .dropna()
        .distinct()
    )
    size_bytes = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)
    key_stats = texts.groupBy("lot").agg(
        size_bytes.alias("size"),
        ((F.count("*") > 1) & (size_bytes > block_bytes)).alias("hot"),
    )
    total_bytes, has_hot_keys = key_stats.agg(F.sum("size"), F.bool_or("hot")).first()

    parts = [texts]
    if has_hot_keys:
        hot_keys = materialize(key_stats.filter("hot").select("lot"), "hot-ids")
        bundles = materialize(
            _bundle_duplicates(lookup(texts, hot_keys, ["lot"], "left_semi")), "bundles"
        )
        bundle_markers = lookup(bundles.select("doc_id", "lot"), markers, ["doc_id"])
        parts = [lookup(texts, hot_keys, ["lot"], "left_anti"), bundles, bundle_markers]
    combined = union_all(
        [*parts, markers.withColumn("lot", F.xxhash64("doc_id"))]
    ).fillna({"is_mark": False})
    block_count = (total_bytes or 0) // block_bytes + 1
    return (
        repartition_for_parallelism(
            combined.withColumn("block", F.pmod("lot", F.lit(block_count))).drop("lot"),
            "block",
        ),
        block_count,
    )


def _bundle_duplicates(texts: DataFrame) -> DataFrame:
    """Collapse duplicate rows into bundles, each with its own partition hash in ``lot``."""
    bundle_starts = F.explode(
        F.sequence(F.lit(0), F.col("count") - 1, F.lit(COPIES_PER_BUNDLE))
    )
    copies = (
        F.least(F.col("count") - F.col("first"), F.lit(COPIES_PER_BUNDLE))
        .cast("int")
        .alias("copies")
    )
    bundles = texts.groupBy("doc_id", "text").count().withColumn("first", bundle_starts)
    return bundles.select(
        "doc_id", "text", copies, F.xxhash64("doc_id", "text", "first").alias("lot")
    )


def vocabulary_size(docs: DataFrame) -> int:
    """Return the number of distinct words across all texts, plus one for the end token."""
    return (
        docs.select(
            F.explode(map_chunks(_first_seen_word_hashes, "text", "array<long>"))
        )
        .distinct()
        .count()
        + 1
    )


def _first_seen_word_hashes(texts: pa.Array) -> pa.Array:
    """For each text, return the hashes of the words not seen earlier in the chunk."""
    words = TokenizedBatch(texts)
    is_new = np.diff(np.maximum.accumulate(words.codes), prepend=-1) > 0
    offsets = sizes_to_offsets(words.total(is_new)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, words.hashes()[is_new].view(np.int64))


class _TokenBlock:
    """The tokens of a block's documents, concatenated into one array."""

    def __init__(self, rows: pa.Table):
        docs = rows.filter(pc.invert(rows["is_mark"]))
        self.ids = docs["doc_id"]
        self.copies = docs["copies"].to_numpy()
        self.in_target = np.asarray(
            pc.is_in(
                self.ids, ensure_contiguous(rows["doc_id"].filter(rows["is_mark"]))
            ),
            bool,
        )
        tokens, lengths = [], []
        for words in map(TokenizedBatch, iter_chunks(ensure_contiguous(docs["text"]))):
            tokens.append(
                np.insert(words.hashes(), sizes_to_offsets(words.counts)[1:], END)
            )
            lengths.append(words.counts + 1)
        self.tokens = np.concatenate(tokens)
        self.lengths = np.concatenate(lengths)
        self.bounds = sizes_to_offsets(self.lengths)
        self.owners = np.repeat(np.arange(len(docs)), self.lengths)

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n from 0, yield the sorted distinct n-gram hashes and the index of the one ending at each token.

        The single 0-gram occurs at every token, so its total count is the corpus size.
        """
        hashes = np.zeros(len(self.tokens), np.uint64)
        yield hashes[:1], hashes.astype(np.intp)
        for n in range(order):
            context = np.roll(hashes, 1)
            if n:
                context[self.bounds[:-1]] = START + np.uint64(n)
            hashes = extend_hash(context, self.tokens)
            yield np.unique(hashes, return_inverse=True)

    def count(
        self, ngram_indices: np.ndarray, included: np.ndarray | bool = True
    ) -> np.ndarray:
        """Count the occurrences of each n-gram in the included documents and their copies."""
        return np.bincount(ngram_indices, (self.copies * included)[self.owners]).astype(
            np.int64
        )


@dataclass(frozen=True)
class _LanguageModels:
    order: int
    weight: float
    vocabulary: int
    shards: int

    def ask(self, rows: pa.Table) -> pa.Table:
        """Return a block's n-gram keys and partial counts, with one row per order and shard."""
        block, partial_counts = _TokenBlock(rows), []
        for n, (keys, ngram_indices) in enumerate(block.ngrams(self.order)):
            # Shards are hash ranges, so the sorted keys are already ordered by shard.
            shard_ids = (keys >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(
                32
            )
            shards, sizes = np.unique(shard_ids.astype(np.int64), return_counts=True)
            offsets = sizes_to_offsets(sizes)
            columns = {
                "block": np.full(len(shards), rows["block"][0].as_py()),
                "shard": shards,
                "n": np.full(len(shards), n, np.int32),
                "target": pack_varints(
                    block.count(ngram_indices, block.in_target), offsets
                ),
                "background": pack_varints(block.count(ngram_indices), offsets),
                "keys": pack_fixed(extend_hash(keys, keys), offsets, KEY_BYTES),
            }
            partial_counts.append(pa.table(columns))
        return pa.concat_tables(partial_counts)

    def score(self, rows: pa.Table, global_counts: pa.Table) -> pa.Table:
        """Compute the losses of a block's documents from the global counts of its n-grams."""
        block = _TokenBlock(rows)
        global_counts = global_counts.sort_by("shard")
        probabilities = {
            model: np.full(len(block.tokens), 1 / self.vocabulary) for model in MODELS
        }
        context_counts, start_counts = {}, {}
        for n, (_, ngram_indices) in enumerate(block.ngrams(self.order)):
            totals = global_counts.filter(pc.equal(global_counts["n"], n))
            in_doc_counts = _counts_in_document(block.owners, ngram_indices)
            for model, included in zip(MODELS, (block.in_target[block.owners], True)):
                counts = (
                    unpack_varints(totals[model])[ngram_indices]
                    - in_doc_counts * included
                )
                if n:
                    has_context = context_counts[model] > 0
                    probs = probabilities[model]
                    probs[has_context] += self.weight * (
                        counts[has_context] / context_counts[model][has_context]
                        - probs[has_context]
                    )
                context_counts[model] = np.roll(counts, 1)
                # Document starts and ends are equally frequent, so reuse the count at each document's end token.
                if n < 2:
                    start_counts[model] = counts[block.bounds[1:] - 1]
                context_counts[model][block.bounds[:-1]] = start_counts[model]
        losses = {
            f"{model}_loss": np.bincount(
                block.owners, -np.log2(probabilities[model]), len(block.ids)
            )
            / block.lengths
            for model in MODELS
        }
        scored = pa.table(
            {
                "doc_id": block.ids,
                "in_target": block.in_target,
                "n_tokens": block.lengths,
                **losses,
            }
        )
        return scored.take(np.repeat(np.arange(len(scored)), block.copies))


def _counts_in_document(
    doc_indices: np.ndarray, ngram_indices: np.ndarray
) -> np.ndarray:
    _, pair_indices, counts = np.unique(
        doc_indices << 32 | ngram_indices, return_inverse=True, return_counts=True
    )
    return counts[pair_indices]


def _aggregate_shard_counts(questions: pa.Table) -> pa.Table:
    """Sum one shard's partial counts and return the same rows with global totals in place of per-block counts."""
    keys, offsets = unpack_fixed(questions["keys"], KEY_BYTES)
    _, ngram_indices = np.unique(keys, return_inverse=True)
    global_counts = questions.select(["block", "shard", "n"])
    for model in MODELS:
        totals = np.bincount(ngram_indices, unpack_varints(questions[model])).astype(
            np.int64
        )
        global_counts = global_counts.append_column(
            model, pack_varints(totals[ngram_indices], offsets)
        )
    return global_counts
