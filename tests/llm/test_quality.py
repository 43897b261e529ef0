"""Tests for text signals against reference counts, and the label model against known accuracies and held-out labels."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from feedlake.llm import quality
from feedlake.llm.queries import document_quality
from feedlake.llm.text_signals import measure
from feedlake.sources.tables import load_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    prose,
    add_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, final_plan, make_df, to_tuples

# Synthetic low-quality documents.
LOW_QUALITY_TEXTS = [
    " ".join(f"{word}###" for word in prose(1).split()),
    " ".join(f"{word}!!" for word in prose(2).upper().split()),
    " | ".join(word for word in prose(3).split() if len(word) > 3),
    "spam " * 200,
    (prose(4, 24) + "\n") * 8,
]


def reference_counts(text: str | None) -> dict[str, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum((text or "").count(symbol) for symbol in "#*$%&|<>"),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(5)
            }
        ),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_echo_words": sum(a == b for a, b in zip(words, words[1:])),
    }


def classify_documents(docs):
    signals_df = measure(docs)
    return index_by_id(
        quality.score_quality(signals_df, quality.fit_label_model(signals_df))
    )


def test_signals_match_reference_counts(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "é\t"], k=rng.randrange(60)))
        for _ in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS, *random_texts]
    for i, row in index_by_id(
        measure(make_documents(spark, texts)).drop("text")
    ).items():
        assert reference_counts(texts[i]).items() <= row.items()


def test_label_model_recovers_accuracies_from_unlabelled_votes(spark):
    rng = random.Random(2)
    accuracies = [(0.99, 0.9), (0.95, 0.6), (0.92, 0.8), (0.97, 0.4), (0.93, 0.7)]

    def sample_votes(is_good: bool) -> tuple:
        correct = [
            rng.random() < (on_good if is_good else on_bad)
            for on_good, on_bad in accuracies
        ]
        return tuple(
            None if rng.random() < 0.2 else is_correct == is_good
            for is_correct in correct
        )

    votes_df = make_df(
        spark,
        ", ".join(f"v{i} boolean" for i in range(5)),
        [sample_votes(i % 10 < 7) for i in range(30_000)],
    )
    model = quality.fit_label_model(
        votes_df, [quality.Rule(f"rule {i}", f"v{i}", f"NOT v{i}") for i in range(5)]
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        sum(zip(*accuracies), ()), abs=0.03
    )


def test_rejects_low_quality_documents_but_tolerates_one_failed_rule(spark):
    unpunctuated = [prose(seed).replace(".", "") for seed in range(100, 110)]
    scored = classify_documents(
        make_documents(
            spark, [*LOW_QUALITY_TEXTS * 4, *map(prose, range(80)), *unpunctuated]
        )
    )
    assert [i for i, row in sorted(scored.items()) if not row["kept"]] == list(
        range(20)
    )
    assert (
        scored[105]["n_sentence_lines"] == 0
        and scored[105]["quality"] < scored[50]["quality"]
    )


@pytest.mark.parametrize(
    "texts, kept",
    [
        ([prose(i, 12 + 7 * i) for i in range(60)], True),
        (LOW_QUALITY_TEXTS * 12, False),
    ],
)
def test_single_class_corpus_gets_a_single_label(spark, texts, kept):
    assert {
        row["kept"] for row in classify_documents(make_documents(spark, texts)).values()
    } == {kept}


def test_predictions_match_held_out_labels(spark, sample_dir):
    predictions_df = document_quality(spark, sample_dir("sf0.01")).drop("quality")
    assert predictions_df.filter(
        "base_failed <> (n_words < 10 OR 100 * n_repeat_words > 20 * n_words)"
    ).isEmpty()
    labelled_df = predictions_df.join(
        load_table(spark, sample_dir("sf0.01"), "labels"), "doc_id"
    )
    outcomes = to_multiset(
        labelled_df.selectExpr("kept = (quality = 1 AND NOT base_failed)")
    )
    assert outcomes[True,] >= 0.99 * outcomes.total() > 300


def test_filters_edge_case_rows_without_shuffle_and_preserves_columns(spark):
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (None, prose(2)),
        (3, None),
        (4, ""),
        (5, EDGE_CASE_TEXTS[-1]),
    ]
    docs = add_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows),
        "kept",
        "n_words",
        "row",
        "record",
        "a.b",
    )
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns and "Exchange" not in final_plan(
        filtered_df
    )
    assert to_multiset(filtered_df) == to_multiset(
        row for row in to_tuples(docs) if row[1]
    )
    assert measure(docs).columns.count("n_words") == 1
    assert quality.filter_by_quality(docs.limit(0)).count() == 0
