"""Train the classifier that identifies which candidate spans are PII."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.llm.pii.boosting import BoostedTrees, fit_calibration, sigmoid
from feedlake.llm.pii.examples import inject_synthetic_examples
from feedlake.llm.pii.features import feature_matrix
from feedlake.llm.pii.spans import KINDS, Span, find_candidate_spans
from feedlake.llm.tasks import prepare_tasks
from feedlake.operators.flat_map import Record, flat_map
from feedlake.operators.frames import repartition_for_parallelism
from feedlake.scratch import materialize

MAX_CANDIDATES = 40_000
EXAMPLE_TEXTS = 500
VALUES_PER_EXAMPLE = 24
PROSE_CHARS = 2000
# One fold of the texts is held out for score calibration and threshold selection.
FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: Mapping[str, float]

    def probabilities(self, text: str, spans: Sequence[Span]) -> np.ndarray:
        return sigmoid(
            self.slope * self.trees.margins(feature_matrix(text, spans)) + self.offset
        )


def fit_span_model(
    labelled_df: DataFrame,
    precision: float = 0.98,
    max_candidates: int = MAX_CANDIDATES,
) -> SpanModel:
    """Train on rows with a ``text`` and all of its PII ``spans``, each a struct of kind, start and end.

    A candidate is positive if it exactly matches a labelled span. At most ``max_candidates``, sampled by
    hash, are collected for training. Each kind's threshold is the lowest calibrated probability, from 0.5 up,
    at which the held-out candidates reach the target precision. Null texts and spans are treated as empty.
    """
    prepare_tasks(labelled_df.sparkSession)
    schema = StructType.fromDDL(
        "lot long, place int, kind string, personal boolean, features array<float>"
    )
    texts_df = _sample_by_hash(labelled_df.select("text", "spans"), max_candidates)
    candidates_df = flat_map(texts_df, _labelled_candidates, schema)
    sample = (
        candidates_df.orderBy(F.xxhash64("lot", "place"), "personal")
        .limit(max_candidates)
        .toArrow()
    )
    y, held_out = sample["personal"].to_numpy(), sample["lot"].to_numpy() % FOLDS == 0
    if len(set(y[~held_out])) < 2:
        raise ValueError("the labelled texts must hold both right and wrong candidates")

    x = np.stack(sample["features"].to_numpy())
    trees = BoostedTrees.fit(x[~held_out], y[~held_out])
    margins, y, kinds = (
        trees.margins(x[held_out]),
        y[held_out],
        sample["kind"].to_numpy()[held_out],
    )
    slope, offset = fit_calibration(margins, y)
    scores = sigmoid(slope * margins + offset)
    thresholds = {
        kind: _threshold_for_precision(
            scores[kinds == kind], y[kinds == kind], precision
        )
        for kind in KINDS
    }
    return SpanModel(trees, slope, offset, thresholds)


def generate_synthetic_labels(
    docs: DataFrame,
    text: str = "text",
    num_examples: int = EXAMPLE_TEXTS,
    prose_chars: int = PROSE_CHARS,
) -> DataFrame:
    """Generate ``num_examples`` labelled rows for ``fit_span_model`` by injecting synthetic values into documents.

    Documents are sampled by hash, and each supplies up to ``prose_chars`` characters of context for one row.
    If there are too few documents, or none, the remaining rows use filler words as context.
    """
    spark = prepare_tasks(docs.sparkSession)
    sampled_df = _sample_by_hash(docs.select(F.col(text).alias("text")), num_examples)
    prose_df = sampled_df.select(
        "lot", F.left("text", F.lit(prose_chars)).alias("prose")
    )
    filler_df = spark.range(num_examples, numPartitions=1).selectExpr("id", "NULL")
    selected_df = (
        prose_df.dropna()
        .distinct()
        .union(filler_df)
        .orderBy(F.isnull("prose"), "lot")
        .limit(num_examples)
    )
    collected_df = selected_df.agg(
        F.sort_array(F.collect_list(F.struct("lot", "prose")))["prose"].alias("all")
    )
    seeded_df = repartition_for_parallelism(
        collected_df.select(F.posexplode("all").alias("seed", "prose")), "seed"
    )
    schema = StructType.fromDDL(
        "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    return materialize(flat_map(seeded_df, _generate_example, schema), "examples")


def _sample_by_hash(df: DataFrame, target_rows: int) -> DataFrame:
    """Downsample to a small multiple of ``target_rows`` by text hash, which is added as the ``lot`` column.

    With a limit alone, every scan task would send that many rows to a single task.
    """
    modulus = df.count() // (4 * target_rows) + 1
    return df.withColumn("lot", F.xxhash64("text")).filter(
        F.pmod(F.xxhash64("lot"), F.lit(modulus)) == 0
    )


def _generate_example(row: Record) -> Iterator[Record]:
    text, spans = inject_synthetic_examples(
        row["prose"] or "", row["seed"], VALUES_PER_EXAMPLE
    )
    yield {"text": text, "spans": [span._asdict() for span in spans]}


def _labelled_candidates(row: Record) -> Iterator[Record]:
    text = row["text"] or ""
    labels = {
        (span["kind"], span["start"], span["end"])
        for span in row["spans"] or ()
        if span
    }
    spans = list(find_candidate_spans(text))
    for index, (span, features) in enumerate(zip(spans, feature_matrix(text, spans))):
        yield {
            "lot": row["lot"],
            "place": index,
            "kind": span.kind,
            "personal": span in labels,
            "features": features,
        }


def _threshold_for_precision(
    scores: np.ndarray, y: np.ndarray, precision: float
) -> float:
    thresholds = np.linspace(0.5, 0.99, 50).tolist()
    return next(
        (
            t
            for t in thresholds
            if y[scores >= t].sum() >= precision * (scores >= t).sum()
        ),
        thresholds[-1],
    )
