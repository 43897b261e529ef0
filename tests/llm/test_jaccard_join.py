"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import re

import pytest

from feedlake.llm.jaccard import exact
from feedlake.llm.jaccard.chosen_paths import RecallEstimator, candidate_edges
from feedlake.llm.jaccard.exact import count_links
from feedlake.llm.jaccard.forests import find_components
from feedlake.llm.jaccard.join import drop_near_duplicates, jaccard_join
from feedlake.llm.jaccard.shingles import shingle_signature
from feedlake.llm.queries import similar_documents
from feedlake.llm.tasks import prepare_tasks
from feedlake.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    replace_words,
    add_conflicting_columns,
    words_of,
)
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_df,
    to_tuples,
    written_plans,
)


def brute_force_jaccard_join(
    texts: list[str | None], threshold: float = 0.8, width: int = 5
) -> list[tuple]:
    """Return (doc_id, class_id, n_links, copy_of) for each text by comparing all pairs."""
    tokenized_texts = map(words_of, texts)
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        for words in tokenized_texts
    ]
    class_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if len(a & b) / (len(a) + len(b) - len(a & b)) >= threshold:
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            min_id, max_id = sorted([class_ids[i], class_ids[j]])
            class_ids = (
                [min_id if class_id == max_id else class_id for class_id in class_ids]
                if min_id != max_id
                else class_ids
            )
    return [
        (i, class_ids[i], link_counts[i], shingle_sets.index(shingle_sets[i]))
        for i in range(len(texts))
    ]


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_clusters_and_link_counts_match_brute_force(spark):
    near_duplicates = [
        replace_words(prose(seed), num_edits, seed)
        for seed in range(1, 40)
        for num_edits in (0, 1, 2, 3, 4)
    ]
    chain = [numbered_words(start, start + 104) for start in range(0, 200, 10)]
    boundary_cases = [
        numbered_words(1000, 1000 + num_words) for num_words in (104, 84, 67)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1][:-5000],
        *near_duplicates,
        *chain,
        *boundary_cases,
        near_duplicates[0].replace(" ", "\t "),
    ]
    assert to_multiset(jaccard_join(make_documents(spark, texts))) == to_multiset(
        brute_force_jaccard_join(texts)
    )


def test_sample_corpus_matches_exact_sql_join(spark, sample_dir):
    assert_matches_sql(
        similar_documents(spark, sample_dir("sf0.01")),
        similar_documents,
        sample_dir("sf0.01"),
    )


def test_splits_skewed_groups_and_shared_passages_without_losing_matches(spark):
    duplicates = [prose(1)] * 100
    near_duplicates = [
        replace_words(prose(1), 1 + seed % 3, seed) for seed in range(150)
    ]
    templated = [f"{prose(2, 60)} {prose(seed, 60)}" for seed in range(100, 200)]
    texts = [
        *duplicates,
        *near_duplicates,
        *templated,
        *(replace_words(text, 1, 7) for text in templated[:30]),
    ]
    assert to_multiset(
        jaccard_join(make_documents(spark, texts), small_bucket=30, block_sets=25)
    ) == to_multiset(brute_force_jaccard_join(texts))


@pytest.mark.parametrize("outliers", [0, 12])
def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark, outliers):
    texts = [
        replace_words(prose(1, 400), 6 if seed < outliers else 1 + seed % 3, seed)
        for seed in range(200)
    ]
    docs = make_documents(prepare_tasks(spark), texts)
    members = docs.selectExpr("doc_id id", "0L group", "396L size", "1L copies", "text")
    link_counts = materialize(count_links(members, 0.8, 5, block_sets=20))
    assert to_multiset(link_counts.groupBy("id").sum("links")) == to_multiset(
        (i, num_links) for i, _, num_links, _ in brute_force_jaccard_join(texts)
    )
    assert link_counts.count() <= len(texts) * (1 + bool(outliers)) + 10 * outliers


@pytest.fixture
def texts_in_tiles(spark, monkeypatch):
    """Return a function that checks the join against brute force and counts the rows replicated into its tiles."""
    compare_tiles = exact._compare_tiles
    captured_dfs = []
    monkeypatch.setattr(
        exact,
        "_compare_tiles",
        lambda df, *args: captured_dfs.append(df) or compare_tiles(df, *args),
    )

    def count_tile_rows(texts: list[str], block_sets: int) -> int:
        assert to_multiset(
            jaccard_join(make_documents(spark, texts), block_sets=block_sets)
        ) == to_multiset(brute_force_jaccard_join(texts))
        return captured_dfs.pop().count()

    return count_tile_rows


def make_revisions(count: int) -> list[str]:
    return [numbered_words(2 * i, 2 * i + 64) for i in range(count)]


def test_revision_chain_cost_scales_linearly(texts_in_tiles):
    assert texts_in_tiles(make_revisions(1200), block_sets=10) < 2.3 * texts_in_tiles(
        make_revisions(600), block_sets=10
    )


def test_chain_attached_to_dense_cluster_compares_only_nearby_sets(texts_in_tiles):
    chain = make_revisions(600)
    dense_cluster = [f"{chain[0]} end{i}" for i in range(900)]
    texts = [*chain, *chain[:5], *dense_cluster]
    unpruned_tile_rows = (len(texts) ** 2 - len(dense_cluster) ** 2) / 20
    assert texts_in_tiles(texts, block_sets=20) < 0.6 * unpruned_tile_rows


def test_custom_threshold_and_shingle_width(spark):
    texts = [
        replace_words(prose(seed, 40), num_edits, seed)
        for seed in range(15)
        for num_edits in (0, 4, 8, 16)
    ]
    assert to_multiset(
        jaccard_join(make_documents(spark, texts), 0.45, 2)
    ) == to_multiset(brute_force_jaccard_join(texts, 0.45, 2))


@pytest.mark.parametrize("recall", [0.5, 0.95])
def test_pairs_at_threshold_meet_target_recall(spark, recall):
    texts = [
        numbered_words(100 * pair, 100 * pair + num_words)
        for pair in range(500)
        for num_words in (54, 44)
    ]
    signatures = make_documents(prepare_tasks(spark), texts).select(
        "doc_id", shingle_signature("text", 5).alias("set")
    )
    candidates = candidate_edges(
        materialize(signatures.selectExpr("doc_id AS id", "set.*")), 0.8, recall
    )
    edges = set(to_tuples(candidates.select("a", "b")))
    assert (
        edges <= {(i, i + 1) for i in range(0, 1000, 2)} and len(edges) >= recall * 500
    )


def count_oversized_bucket_splits(spark, texts: list[str]) -> list[int]:
    """Count how many times each candidate generation step explodes sets and their sketches into new buckets."""
    signatures = make_documents(prepare_tasks(spark), texts).select(
        "doc_id", shingle_signature("text", 5).alias("set")
    )
    with written_plans() as plans:
        candidate_edges(
            materialize(signatures.selectExpr("doc_id AS id", "set.*")),
            0.8,
            0.9,
            small_bucket=30,
        )
    return [
        len(re.findall(r"Generate explode.*sketch#.*\[draw#", plan)) for plan in plans
    ]


def test_buckets_skewed_by_shared_passage_are_split_once_per_level(spark):
    templated = [f"{prose(2, 60)} {prose(seed, 60)}" for seed in range(100, 300)]
    assert max(count_oversized_bucket_splits(spark, templated)) == 1


@pytest.mark.parametrize("last_edges", [25, 1000])
def test_connected_components_are_independent_of_stopping_threshold(spark, last_edges):
    edges = make_df(
        prepare_tasks(spark), "a long, b long", [(node + 3, node) for node in range(90)]
    )
    assert to_multiset(find_components(edges, last_edges)) == to_multiset(
        (node, node % 3) for node in range(93)
    )


def test_deeper_recursion_requires_more_runs():
    estimator = RecallEstimator(0.8, 0.99)
    estimator.record(estimator.runs_needed(3), depth=12)
    assert estimator.runs_needed(12) > 0
    estimator.record(estimator.runs_needed(12), depth=12)
    assert (
        estimator.runs_needed(12) == 0
        and RecallEstimator(1.0, 0.99).runs_needed(12) == 1
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    a, b = prose(1), prose(2)
    rows = [
        (7, a),
        (-3, replace_words(a, 1, 1)),
        (2**62, b),
        (2**62, b),
        (None, prose(3)),
        (4, None),
        (5, ""),
    ]
    docs = add_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows),
        "id",
        "rank",
        "lot",
        "class_id",
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        to_tuples(docs)[i] for i in (1, 2, 4, 5)
    )
    assert drop_near_duplicates(docs.limit(0)).count() == 0
