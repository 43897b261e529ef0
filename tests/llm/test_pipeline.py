"""End-to-end tests that every corpus pipeline stage takes effect. The documents and email address are synthetic."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from feedlake.llm import unigram
from feedlake.llm.queries import load_tokenizer
from feedlake.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    prose,
    replace_words,
    add_conflicting_columns,
)
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_consumes_previous_stage_output(spark):
    texts = {i: prose(i + 1) for i in range(200)} | {
        200: EDGE_CASE_TEXTS[-1],
        201: f"{prose(999)} Mail jo@example.com now.",
    }
    rejected_texts = {
        300: None,
        301: "",
        302: "spam " * 99,
        303: texts[0],
        304: replace_words(texts[1], 1, 1),
    }
    sources = ["hot"] * 160 + [None, "a", "b"] * 50
    rows = [
        (i, text, None, sources[i], None)
        for i, text in (texts | rejected_texts).items()
    ]
    docs = add_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, [*rows, rows[5]]),
        "kept",
        "position",
        "row",
        "id",
    )

    stage_outputs, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage_outputs[name] = materialize(stage(spark, docs, ""))
    assert {
        row.doc_id for row in stage_outputs["quality_rules"].select("doc_id").collect()
    } == {*texts, 303, 304}
    assert index_by_id(stage_outputs["near_duplicates"]).keys() == texts.keys()

    texts[201] = texts[201].replace("jo@example.com", "[EMAIL]")
    decoded = index_by_id(unigram.decode(docs, load_tokenizer()))
    assert Counter(row["source"] for row in decoded.values()) == {
        "hot": 96,
        "a": 14,
        "b": 14,
        None: 14,
    }
    assert all(
        (row["text"], row["n_chars"]) == (texts[i], len(texts[i]))
        for i, row in decoded.items()
    )
    assert {(row["kept"], row["position"]) for row in decoded.values()} == {
        ("kept", "position")
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_df(spark, DOCUMENT_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
