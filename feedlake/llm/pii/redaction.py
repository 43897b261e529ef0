"""Detect PII spans in each text and replace them with a placeholder for their kind."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from feedlake.llm.pii.spans import (
    Span,
    find_candidate_spans,
    find_rule_based_spans,
    sort_spans,
)
from feedlake.llm.pii.training import SpanModel
from feedlake.llm.tasks import map_chunks, prepare_tasks

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>"
CANDIDATE_BATCH_SIZE = 4096


def find_personal_data(
    docs: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace a ``spans`` column with the PII found in each full text, sorted by kind and start offset.

    Rule-based matches are flagged ``certain`` and always kept. The model adds candidates that meet the
    threshold for their kind, unless rule-based spans fully cover them. Overlaps between added spans are
    resolved by highest probability, then longest span, then earliest start. Null and empty texts have no
    spans. Rows, including duplicates, are processed independently without a shuffle. Empty input returns no rows.
    """
    prepare_tasks(docs.sparkSession)
    find_spans = functools.partial(
        _find_spans_batch,
        model=model,
        returns=to_arrow_type(DataType.fromDDL(SPANS_SCHEMA)),
    )
    return docs.withColumn("spans", map_chunks(find_spans, text_col, SPANS_SCHEMA))


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Replace the spans that ``find_personal_data`` detects with placeholders like ``[EMAIL]``. Nulls are preserved."""
    prepare_tasks(docs.sparkSession)
    return docs.withColumn(
        text_col,
        map_chunks(functools.partial(_redact_batch, model=model), text_col, "string"),
    )


def select_spans(text: str, model: SpanModel) -> dict[Span, float | None]:
    """Map each PII span in a text to its probability, or to None for a rule-based match."""
    selected: dict[Span, float | None] = dict.fromkeys(find_rule_based_spans(text))
    rule_mask = bytearray(len(text))
    model_mask = bytearray(len(text))
    for span in selected:
        _mark_covered(rule_mask, span)

    above_threshold = []
    candidates = (
        span
        for span in find_candidate_spans(text)
        if rule_mask.find(0, span.start, span.end) >= 0
    )
    while batch := list(itertools.islice(candidates, CANDIDATE_BATCH_SIZE)):
        scored = zip(batch, model.probabilities(text, batch).tolist())
        above_threshold += [
            (span, score)
            for span, score in scored
            if score >= model.thresholds[span.kind]
        ]
    for span, score in sorted(
        above_threshold,
        key=lambda pair: (-pair[1], pair[0].start - pair[0].end, pair[0].start),
    ):
        if model_mask.find(1, span.start, span.end) < 0:
            _mark_covered(model_mask, span)
            selected[span] = score
    return selected


def replace_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace spans with placeholders. Overlapping spans are merged and use the first span's placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _mark_covered(mask: bytearray, span: Span) -> None:
    mask[span.start : span.end] = b"\1" * (span.end - span.start)


def _find_spans_batch(
    texts: pa.Array, model: SpanModel, returns: pa.DataType
) -> pa.Array:
    def to_records(span_scores: dict[Span, float | None]) -> list[tuple]:
        return [
            (*span, span_scores[span] is None, span_scores[span] or 1.0)
            for span in sort_spans(span_scores)
        ]

    return pa.array(
        [to_records(select_spans(text or "", model)) for text in texts.to_pylist()],
        returns,
    )


def _redact_batch(texts: pa.Array, model: SpanModel) -> pa.Array:
    redacted = [
        text and replace_spans(text, select_spans(text, model))
        for text in texts.to_pylist()
    ]
    return pa.array(redacted, pa.string())
