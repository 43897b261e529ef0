"""Test cross-entropy difference scores against leave-one-out reference models rebuilt for each document."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.llm import packing
from feedlake.llm.lm_scoring import cross_entropy_difference, assign_blocks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    prose,
    add_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, make_df


def token_ngrams(text: str | None, order: int) -> list[list[tuple]]:
    """Return the n-grams ending at each token, shortest first. 0 and 1 are the start and end markers."""
    tokens = [0] * (order - 1) + words_of(text) + [1]
    return [
        [tuple(tokens[end - n : end]) for n in range(1, order + 1)]
        for end in range(order, len(tokens) + 1)
    ]


def reference_loss(
    text: str | None, training_texts: list[str | None], order: int, vocab_size: int
) -> float:
    training_ngrams = [
        ngram
        for training_text in training_texts
        for ngrams in token_ngrams(training_text, order)
        for ngram in ngrams
    ]
    ngram_counts = Counter(training_ngrams)
    context_counts = Counter(ngram[:-1] for ngram in training_ngrams)
    token_losses = []
    for ngrams in token_ngrams(text, order):
        probability = 1 / vocab_size
        for ngram in ngrams:
            if context_counts[ngram[:-1]]:
                probability = (
                    0.7 * ngram_counts[ngram] / context_counts[ngram[:-1]]
                    + 0.3 * probability
                )
        token_losses.append(-math.log2(probability))
    return sum(token_losses) / len(token_losses)


def ids(spark, values):
    return make_df(spark, "doc_id long", zip(values))


@pytest.mark.parametrize("order, block_bytes", [(1, 10**6), (2, 150), (4, 900)])
def test_losses_match_leave_one_out_reference(spark, order, block_bytes):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(" ".join(rng.choices("aaabbcdé", k=rng.randrange(200))) for _ in range(25)),
    ]
    target_ids = {i for i in range(len(texts)) if i % 3 == 0}
    vocab_size = len({word for text in texts for word in words_of(text)}) + 1
    target_df = ids(spark, [*target_ids, *target_ids, None, *range(900, 960)])
    actual = index_by_id(
        cross_entropy_difference(
            make_documents(spark, texts), target_df, order, block_bytes=block_bytes
        )
    )
    for i, text in enumerate(texts):
        corpora = [
            [texts[j] for j in doc_ids if j != i]
            for doc_ids in (target_ids, range(len(texts)))
        ]
        target_loss, background_loss = (
            reference_loss(text, corpus, order, vocab_size) for corpus in corpora
        )
        expected = [
            i,
            i in target_ids,
            len(words_of(text)) + 1,
            target_loss,
            background_loss,
            target_loss - background_loss,
        ]
        assert list(actual.pop(i).values()) == pytest.approx(expected, abs=1e-9)
    assert not actual


def test_unlabelled_in_domain_documents_score_lowest(spark):
    texts = [
        prose(seed, 300) if seed % 2 else prose(seed, 300).upper()
        for seed in range(120)
    ]
    scores = index_by_id(
        cross_entropy_difference(
            make_documents(spark, texts), ids(spark, range(1, 60, 2))
        )
    )
    assert max(scores[i]["score"] for i in range(61, 120, 2)) < min(
        scores[i]["score"] for i in range(0, 120, 2)
    )


def test_skewed_ids_and_duplicate_rows_are_spread_across_blocks_and_scored_correctly(
    spark,
):
    rows = [(1, f"a b c{i % 40} {'d ' * (i % 40)}") for i in range(400)] + [
        (3, "a b"),
        (4, None),
    ]
    rows += [(2, "a b a")] * 2100 + [(None, "b c1")] * 1000 + [(None, None)] * 1001
    docs = make_df(spark, "doc_id long, text string", rows)
    target_df = ids(spark, [1, 3])
    blocks, _ = assign_blocks(docs, target_df, block_bytes=2000)
    assert (
        max(
            row["count"]
            for row in blocks.filter("NOT is_mark").groupBy("block").count().collect()
        )
        < 10
    )

    scored = cross_entropy_difference(docs, target_df, block_bytes=2000).collect()
    vocab_size = len({word for _, text in rows for word in words_of(text)}) + 1
    expected = Counter()
    for (doc_id, text), count in Counter(rows).items():
        training_rows = list(rows)
        training_rows.remove((doc_id, text))
        corpora = [
            training_text for i, training_text in training_rows if i in (1, 3)
        ], [training_text for _, training_text in training_rows]
        expected[
            doc_id,
            doc_id in (1, 3),
            *(
                round(reference_loss(text, corpus, 2, vocab_size), 6)
                for corpus in corpora
            ),
        ] += count
    assert (
        Counter(
            (*row[:2], round(row.target_loss, 6), round(row.background_loss, 6))
            for row in scored
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, EDGE_CASE_TEXTS[-1])]
    docs = add_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "block", "is_mark", "score"
    )
    scored = cross_entropy_difference(
        docs, ids(spark, []), block_bytes=100_000
    ).collect()
    assert to_multiset((row.doc_id, row.n_tokens) for row in scored) == to_multiset(
        [(None, 3), (1, 3), (1, 3), (2, 180_001)]
    )
    assert (
        len({round(row.target_loss, 6) for row in scored}) == 1
        and len({row.score for row in scored}) == 2
    )
    assert cross_entropy_difference(docs.limit(0), ids(spark, [1])).count() == 0


@settings(max_examples=50, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1)))
def test_integer_packing_round_trips(numbers):
    values = np.array(numbers, np.int64)
    input_offsets = np.array([0, len(numbers) // 2, len(numbers)])
    assert (
        packing.unpack_varints(packing.pack_varints(values, input_offsets)[1:]).tolist()
        == numbers[input_offsets[1] :]
    )
    unpacked, offsets = packing.unpack_fixed(
        packing.pack_fixed(values, input_offsets, 6), 6
    )
    assert (unpacked.tolist(), offsets.tolist()) == (
        [number % 2**48 for number in numbers],
        input_offsets.tolist(),
    )
