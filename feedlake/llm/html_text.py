"""Extract a web page's main content using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalised by its proportion of link text. The article
is the element whose children have the highest total density. The minimum density on the path from the
body to that element is the threshold: adjacent sections must reach it to be included, and link lists
inside the article are dropped if they fall below it.

Density alone can't distinguish adverts or user comments from an article, so elements identified as
boilerplate by their markup, caption or controls are counted as link text and never selected.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.columns import restore_columns, stash_columns
from feedlake.llm.html_tree import BLOCK_TAGS, Element, parse_html
from feedlake.llm.tasks import map_chunks, prepare_tasks

# Tags that belong to the surrounding prose and are not standalone articles.
FRAGMENT_TAGS = frozenset("dl figure ol table tbody tfoot thead ul".split())
# Without a class, these tags are used for page layout, so adjacent siblings may be unrelated.
LAYOUT_CELLS = frozenset((tag, "") for tag in ("div", "td", "tr"))
# Score multiplier that lets an element containing the headline outrank a denser one, such as a long thread.
HEADLINE_WEIGHT = 3
# Score multiplier, applied once for being in a titled article and once for being in the page's main region.
SEMANTIC_MARKUP_WEIGHT = 2
# Maximum headline length in characters, including the subtitle and byline.
HEADLINE_CHARS = 300


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add or replace ``text``, each page's article text, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null pages and pages without an article yield an empty string.
    Each page is parsed independently and in full, regardless of size, nesting depth, malformed markup
    or duplicates. No shuffle is required. Empty input returns an empty DataFrame.
    """
    prepare_tasks(pages.sparkSession)
    texts = stash_columns(
        pages, text=map_chunks(_extract_main_text_batch, html, "string")
    )
    return restore_columns(
        texts.withColumn("n_chars", F.length("text").cast("long")),
        pages,
        "text",
        "n_chars",
    )


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_main_text(page or "") for page in pages.to_pylist()], pa.string()
    )


def extract_main_text(html: str) -> str:
    """Return the article text of a single page. Ties between elements are broken by document order."""
    elements = parse_html(html)
    _compute_densities(elements)
    candidates = [
        e
        for e in elements
        if (e.is_container or e.has_paragraphs) and e.chars > e.furniture_chars
    ]
    if not any(
        element.chars > element.link_chars or element.article for element in candidates
    ):
        return ""
    top_candidate = max(candidates, key=_content_score)
    threshold = min(element.density for element in top_candidate.lineage())
    return "\n".join(
        _iter_text_blocks(_expand_to_article(top_candidate, threshold), threshold)
    )


def _content_score(element: Element) -> float:
    """Return the density sum weighted by semantic markup. Markup never excludes other candidates outright."""
    has_headline = element.tag == "article" or any(
        e.tag == "h1" and not e.link_chars for e in element.elements()
    )
    weight = HEADLINE_WEIGHT if has_headline and element.parent else 1
    if article := element.article:
        # A single-paragraph article may just be a teaser for another page.
        weight = (
            1
            if article.paragraphs == 1
            else weight * (SEMANTIC_MARKUP_WEIGHT if article.has_title else 1)
        )
    return (
        element.density_sum
        * weight
        * (SEMANTIC_MARKUP_WEIGHT if element.in_main else 1)
    )


def _compute_densities(elements: list[Element]) -> None:
    """Aggregate character and tag counts bottom-up, then compute each element's density and density sum."""
    for element in reversed(elements):
        element.link_chars += element.own_chars * (element.in_link or element.furniture)
        element.furniture_chars += element.own_chars * element.furniture
        if parent := element.parent:
            parent.link_chars += element.link_chars
            parent.furniture_chars += element.furniture_chars
            parent.tags += element.tags + 1
            parent.paragraphs += element.paragraphs + (
                element.tag == "p" and _has_prose(element)
            )
            parent.link_tags += element.link_tags + element.is_link
    body = elements[0]
    link_ratio = body.link_chars / max(body.chars, 1)
    for element in elements:
        counts = element.chars, element.tags, element.link_chars, element.link_tags
        element.density = composite_density(*counts, link_ratio)
        if not (element.in_link or element.furniture):
            # Treat the element's direct text as an additional child.
            element.density_sum += composite_density(
                element.own_chars, 0, 0, 0, link_ratio
            )
        if element.parent:
            element.parent.density_sum += element.density


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that penalises links. Zero divisors are treated as one."""
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    expected_link_chars = (
        chars / (chars - link_chars) * link_chars + page_link_ratio * chars
    )
    # Assume at least one link character, otherwise the log base would be 1 on a page without links.
    base = math.log(max(expected_link_chars, 1) + math.e)
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


def _expand_to_article(top_candidate: Element, threshold: float) -> list[Element | str]:
    """Expand the top-scoring element to the full article that contains it."""
    if top_candidate.article:
        return _with_headline(top_candidate.article)
    selected = _with_headline(top_candidate)
    for section, parent in itertools.pairwise(top_candidate.lineage()):
        if section.tag == "main":
            break
        indices = [
            i
            for i, child in enumerate(parent.children)
            if child is section or _has_prose(child)
        ]
        runs = itertools.groupby(
            indices,
            lambda i: _is_article_continuation(section, parent.children[i], threshold),
        )
        section_index = parent.children.index(section)
        section_run = next(
            run
            for run in (list(members) for _, members in runs)
            if section_index in run
        )
        if len(section_run) > 1:
            selected = parent.children[section_run[0] : section_run[-1] + 1]
        if section_run != indices:
            break
    return selected


def _with_headline(section: Element) -> list[Element | str]:
    """Return an element's children, prepending the headline if it immediately precedes the element."""
    for child, parent in itertools.pairwise(section.lineage()):
        preceding = [
            e
            for e in itertools.takewhile(lambda e: e is not child, parent.elements())
            if e.chars
        ]
        if preceding:
            sibling = preceding[-1]
            is_headline = (
                sibling.heads_prose
                and sibling.chars <= HEADLINE_CHARS
                and _has_prose(sibling)
            )
            return [sibling] * is_headline + section.children
    return section.children


def _has_prose(node: Element | str) -> bool:
    """Return whether links make up less than half of the text, excluding boilerplate."""
    if isinstance(node, str):
        return bool(node.strip())
    return (
        2 * (node.link_chars - node.furniture_chars) < node.chars - node.furniture_chars
    )


def _is_article_continuation(
    section: Element, node: Element | str, threshold: float
) -> bool:
    """Return whether a sibling of an article section is its headline, more prose, or a similar section."""
    if node is section:
        return True
    if (
        isinstance(node, str)
        or not node.is_container
        or node.tag in FRAGMENT_TAGS
        or node.tag == "header"
    ):
        return section.parent.tag != "body" or section.tag in FRAGMENT_TAGS
    return (
        node.kind == section.kind
        and section.kind not in LAYOUT_CELLS
        and node.density >= threshold
    )


def _iter_text_blocks(article: list[Element | str], threshold: float) -> Iterator[str]:
    stack: list[Element | str | None] = [None, *reversed(article)]
    parts: list[str] = []
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            parts.append(node)
        elif node is None:
            if block := " ".join("".join(parts).split()):
                yield block
            parts.clear()
        else:
            is_link_list = (
                node.tag in ("div", "section", "ul", "ol")
                and not _has_prose(node)
                and node.density < threshold
            )
            children = [] if node.furniture or is_link_list else reversed(node.children)
            stack.extend(
                [None, *children, None] if node.tag in BLOCK_TAGS else children
            )
