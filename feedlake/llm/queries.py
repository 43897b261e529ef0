"""Jobs that apply the corpus operators to the tables in a data directory.

``documents`` has doc_id, text, lang, source and n_chars; ``pages`` has page_id, url and html; and
``labels`` has quality and toxic, each 0 or 1, for a subset of doc_ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import mixing, quality, sharding, unigram
from feedlake.llm.fingerprints import add_fingerprints
from feedlake.llm.html_text import extract_text
from feedlake.llm.jaccard.join import jaccard_join
from feedlake.llm.lm_scoring import cross_entropy_difference
from feedlake.llm.pii.redaction import find_personal_data
from feedlake.llm.pii.training import fit_span_model, generate_synthetic_labels
from feedlake.llm.text_signals import measure
from feedlake.llm.url_filter import filter_urls
from feedlake.scratch import materialize, scratch_dir
from feedlake.sources.tables import load_table

SHARDS = 64
MODEL_FILE = "piece_bpe_32k.model"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, filter flags and quality score (probability of being good)."""
    signals_df = materialize(
        measure(_load_texts(spark, data_dir)).drop("text"), "signals"
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored_df = quality.score_quality(signals_df, quality.fit_label_model(signals_df))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle tree and root hash, to be stored and compared with a later version."""
    return add_fingerprints(_load_texts(spark, data_dir)).drop("text")


def page_verdicts(
    spark: SparkSession, data_dir: str, *, blocklist: str = "blocklist"
) -> DataFrame:
    """Mark each page as allowed, or as blocked if the blocklist table's ``url`` column has an equivalent URL."""
    pages_df = load_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages_df, load_table(spark, data_dir, blocklist))


def sharded_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    shards: int = SHARDS,
) -> DataFrame:
    """Write the documents partitioned by shard, and read them back with their slot and shard columns."""
    assigned_df = sharding.assign_shards(
        load_table(spark, data_dir, "documents"), shards
    )
    return sharding.write_shards(assigned_df, output or scratch_dir(spark, "shards"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's PII spans flagged ``certain``, plus all its spans as a string."""
    docs = _load_texts(spark, data_dir)
    pii_df = find_personal_data(docs, fit_span_model(generate_synthetic_labels(docs)))
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    count_cols = map(count_spans, ("email", "ip", "card", "phone"))
    digest = F.sha2(format_spans(certain_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id", *count_cols, digest, format_spans("spans").alias("spans")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(_load_texts(spark, data_dir))


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference: documents labelled good and non-toxic vs. the full corpus."""
    target_df = load_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    return cross_entropy_difference(_load_texts(spark, data_dir), target_df)


def document_tokens(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text."""
    return unigram.encode(
        _load_texts(spark, data_dir), load_tokenizer(model_file), verify=True
    ).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_text(load_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents in training order, with large sources downweighted and all sources evenly interleaved."""
    return mixing.mix_with_temperature(load_table(spark, data_dir, "documents"))


def load_tokenizer(model_file: str | None = None) -> unigram.UnigramModel:
    """Load a tokenizer from a SentencePiece model file, by default ``MODEL_FILE`` in ``$TOKENIZER_DIR``."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return unigram.UnigramModel(unigram.read_pieces(path))


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")
