"""Merkle trees over a text's paragraphs and sections, made of built-in functions only.

A paragraph is a line. A section ends with an empty line, or with a paragraph whose hash says so.
Such boundaries depend on content and not on position, so an inserted paragraph changes only its own
section. A tree is::

    struct<root, n_chars, sections: array<struct<hash, paragraphs: array<struct<hash, number, n_chars>>>>>

Roots are equal exactly if the texts are. A null text counts as empty, which is one empty paragraph.
All work is within the row, and takes n log n steps for n paragraphs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.columns import restore_columns, stash_columns

# Hashes are the first 128 bits of SHA-256, in hexadecimal.
HASH_DIGITS = 32
# One hash in eight sorts below this, which gives sections eight paragraphs on average.
SECTION_BOUNDARY_THRESHOLD = "2"


def add_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add each text's ``tree`` and its root as ``fingerprint``, replacing input columns of those names.

    Null and empty texts share one tree. Every row comes back, repeated or not, and an empty table stays empty.
    """
    trees = stash_columns(docs, tree=merkle_tree(F.col(text)))
    return restore_columns(
        trees.withColumn("fingerprint", F.col("tree.root")), docs, "fingerprint", "tree"
    )


def merkle_tree(text: Column) -> Column:
    """The tree of a whole text. Paragraphs are numbered from 0."""
    text = F.coalesce(text, F.lit(""))

    def leaf(paragraph: Column, number: Column) -> Column:
        hashed = _hash("P", paragraph)
        length = F.length(paragraph)
        return F.struct(
            hashed.alias("hash"), number.alias("number"), length.alias("n_chars")
        )

    def ends_section(paragraph: Column, _following: Column) -> Column:
        return (paragraph["n_chars"] == 0) | (
            paragraph["hash"] < SECTION_BOUNDARY_THRESHOLD
        )

    def branch(paragraphs: Column) -> Column:
        return F.struct(
            _hash("S", F.array_join(paragraphs["hash"], "")).alias("hash"),
            paragraphs.alias("paragraphs"),
        )

    def top(sections: Column) -> Column:
        root = _hash("D", F.array_join(sections["hash"], ""))
        return F.struct(
            root.alias("root"),
            F.length(text).cast("long").alias("n_chars"),
            sections.alias("sections"),
        )

    return _evaluate_once(
        F.transform(
            _split_array(F.transform(F.split(text, "\n"), leaf), ends_section), branch
        ),
        top,
    )


def changed_paragraphs(tree: Column, other: Column) -> Column:
    """The paragraphs of one tree that the other lacks, in order. Only sections whose hashes differ are opened.

    A paragraph that only moved hasn't changed. One that is there more often than in the other tree
    is listed for each surplus.
    """

    def opened(this: Column, that: Column) -> Column:
        return F.flatten(
            _unmatched_nodes(this["sections"], that["sections"])["paragraphs"]
        )

    differing = _unmatched_nodes(opened(tree, other), opened(other, tree))
    return F.when(tree["root"] == other["root"], F.array()).otherwise(differing)


def paragraph_similarity(tree: Column, other: Column) -> Column:
    """The share of both texts that lies in paragraphs they have in common, from 0 to 1.

    A paragraph weighs its code points and one more for its end, so two empty texts are alike too.
    """
    lost = F.aggregate(
        changed_paragraphs(tree, other),
        F.lit(0).cast("long"),
        lambda n, leaf: n + leaf["n_chars"] + 1,
    )
    return 2 * (tree["n_chars"] + 1 - lost) / (tree["n_chars"] + other["n_chars"] + 2)


def _hash(level: str, content: Column) -> Column:
    """Each level has its own prefix, so that no text can pose as the hashes of another."""
    return F.substring(F.sha2(F.concat(F.lit(level), content), 256), 1, HASH_DIGITS)


def _unmatched_nodes(nodes: Column, others: Column) -> Column:
    """The nodes that are left once each of the others has cancelled one with its hash."""

    def tagged(side: Column, own: bool) -> Column:
        return F.transform(
            side,
            lambda node, i: F.struct(
                node["hash"].alias("hash"), F.lit(own).alias("own"), i.alias("place")
            ),
        )

    def surplus(run: Column) -> Column:
        # The others sort first within a run of one hash.
        return F.slice(
            run["place"],
            2 * F.size(F.filter(run, lambda node: ~node["own"])) + 1,
            F.size(run),
        )

    def left_over(own: Column) -> Column:
        merged = F.sort_array(F.concat(tagged(own, True), tagged(others, False)))
        places = F.flatten(
            F.transform(
                _split_array(merged, lambda a, b: a["hash"] != b["hash"]), surplus
            )
        )
        return F.transform(F.sort_array(places), lambda place: own[place])

    return _evaluate_once(nodes, left_over)


def _split_array(items: Column, parts: Callable[[Column, Column], Column]) -> Column:
    """Cut an array between every two neighbours for which ``parts`` holds."""

    def cut(array: Column) -> Column:
        marks = F.transform(
            array,
            lambda item, i: F.when((i == 0) | parts(F.get(array, i - 1), item), i),
        )

        def slices(starts: Column) -> Column:
            ends = F.transform(
                starts, lambda _, i: F.coalesce(F.get(starts, i + 1), F.size(array))
            )
            return F.zip_with(
                starts, ends, lambda start, end: F.slice(array, start + 1, end - start)
            )

        return _evaluate_once(F.filter(marks, lambda mark: mark.isNotNull()), slices)

    return _evaluate_once(items, cut)


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a value once. Named inside an array function, it would be evaluated again for every element."""
    return F.transform(F.array(value), body)[0]
