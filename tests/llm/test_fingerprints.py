"""Test Merkle tree fingerprints against a pure-Python reference implementation."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlake.llm.fingerprints import (
    changed_paragraphs,
    add_fingerprints,
    paragraph_similarity,
    merkle_tree,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import final_plan, make_df


def root_of(text: str | None) -> str:
    def digest(content: str) -> str:
        return hashlib.sha256(content.encode()).hexdigest()[:32]

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += (leaf_hash := digest("P" + paragraph))
        if not paragraph or leaf_hash[0] in "01":
            sections.append("")
    return digest(
        "D" + "".join(digest("S" + section) for section in sections if section)
    )


def compare_pairs(spark, pairs) -> dict[int, dict]:
    pairs_df = make_df(
        spark,
        "doc_id long, a string, b string",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    trees_df = pairs_df.withColumns({side: merkle_tree(F.col(side)) for side in "ab"})
    a, b = F.col("a"), F.col("b")
    num_changed_sections = F.size(
        F.array_except("a.sections.hash", "b.sections.hash")
    ).alias("sections")
    changed_indices = changed_paragraphs(a, b)["number"].alias("changed")
    return index_by_id(
        trees_df.select(
            "doc_id",
            paragraph_similarity(a, b).alias("likeness"),
            changed_indices,
            num_changed_sections,
        )
    )


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [*EDGE_CASE_TEXTS, "a\nb", "b\na", "a\nb\n", "a\n\nb", "ab"]
    df = add_fingerprints(
        add_conflicting_columns(
            make_documents(spark, texts), "tree", "Fingerprint", "hash"
        )
    ).drop("text", "tree")
    assert df.columns == [
        "doc_id",
        "hash",
        "fingerprint",
    ] and "Python" not in final_plan(df)
    root_hashes = {i: row["fingerprint"] for i, row in index_by_id(df).items()}
    assert root_hashes == dict(enumerate(map(root_of, texts)))
    assert len(set(root_hashes.values())) == len({text or "" for text in texts})
    assert add_fingerprints(make_documents(spark, [])).count() == 0


def test_detects_changed_paragraphs_and_preserves_other_section_hashes(spark):
    lines = prose(1, 48_000).split("\n")
    edits = [
        [*lines[:700], "new", *lines[700:]],
        [*lines[:5], "new", *lines[6:]],
        lines[::-1],
        [*lines, lines[3]],
    ]
    actual = compare_pairs(
        spark, [("\n".join(edited), "\n".join(lines)) for edited in edits]
    )
    assert [actual[i]["changed"] for i in range(4)] == [[700], [5], [], [2000]]
    assert max(actual[i]["sections"] for i in (0, 1, 3)) <= 2


def test_similarity_is_length_weighted_paragraph_overlap(spark):
    rng = random.Random(3)
    paragraphs = ["", "a", "bb", "😀😀😀", "dddd", "e e"]
    texts = [
        "\n".join(rng.choices(paragraphs, k=rng.randrange(25))) for _ in range(150)
    ]
    pairs = [
        *zip(texts, texts[1:]),
        (None, ""),
        (None, "a"),
        (EDGE_CASE_TEXTS[-1], EDGE_CASE_TEXTS[-1][:500_000]),
    ]
    for i, row in compare_pairs(spark, pairs).items():
        a, b = (Counter((text or "").split("\n")) for text in pairs[i])
        shared_weight, total_weight = (
            sum((len(line) + 1) * n for line, n in line_counts.items())
            for line_counts in (a & b, a + b)
        )
        assert row["likeness"] == pytest.approx(2 * shared_weight / total_weight)
