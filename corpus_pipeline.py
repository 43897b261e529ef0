"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, redact, mix and tokenize.

Each stage consumes the full output of the previous one. All stages except the last preserve their input
columns. Null and empty texts, duplicate rows and empty tables are handled as documented by each operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import mixing, quality, unigram
from feedlake.llm.jaccard.join import drop_near_duplicates
from feedlake.llm.pii.redaction import redact
from feedlake.llm.pii.training import fit_span_model, generate_synthetic_labels
from feedlake.llm.queries import load_tokenizer
from feedlake.scratch import materialize
from feedlake.sources.tables import load_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including null and empty ones."""
    return quality.filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No documents are dropped."""
    redacted = redact(docs, fit_span_model(generate_synthetic_labels(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources to their target weights and interleave the rows."""
    return mixing.mix_with_temperature(
        docs.select("doc_id", "source", F.struct("*").alias("row"))
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs, verified by round-trip decoding. Adjacent rows stay adjacent."""
    return unigram.encode(docs, load_tokenizer(), verify=True).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
