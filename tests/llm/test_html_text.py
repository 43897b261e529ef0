"""Test article extraction on synthetic HTML pages."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.llm.html_text import composite_density, extract_text, extract_main_text
from tests.llm.corpus import prose, add_conflicting_columns
from tests.support import to_multiset, make_df

A, B, C, D, E = (prose(seed, 22) for seed in range(5))
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8)) + "</ul>"
)
BODY = f"<h1>Title</h1><p>{A}</p><p>Short.</p><p>{B}</p><p>{C}</p>"
TEXT = f"Title\n{A}\nShort.\n{B}\n{C}"
COMMENT_HTML = f'<div><a href="/u">reader</a> <i>today</i><p>{D}</p></div>'
COMMENT_WITH_REPLY_LINK = f'<div><b>reader</b><p>{D}</p><a href="#r">Reply</a></div>'
PROSE = BODY.removeprefix("<h1>Title</h1>")


@pytest.mark.parametrize(
    "page",
    [
        BODY,
        f"<title>T</title><header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><footer>{D}",
        f"<div><div>{LINKS}</div><div>{D}</div><div><div>{BODY}</div><div>{COMMENT_HTML * 12}</div></div><p>{E}</p></div>",
        f"<div>{LINKS}<div><font>{BODY}</font></div><div>{COMMENT_HTML * 3}</div><p>{E}</p></div>",
        f"<main><article>{BODY}<article>{D}</article></article><div>{COMMENT_HTML * 30}</div></main>",
        f"<div>{BODY}</div><div><article><a href=/>More</a><p>{D}</article></div>",
        f"{LINKS}<div><header><h1>Title</h1></header><p>{A}<p>Short.<ul><li>{B}<li>{C}</ul></div>",
        f"<div>{LINKS}</div><div>We use cookies.</div><div>{BODY}</div><div>{COMMENT_HTML * 2}</div><div>{LINKS}</div>",
        f"<table><tr><td>{LINKS}<td>{BODY}<td>Buy now!</table>",
        f'<form><div class="with-sidebar"><div>{BODY}</div><div id="sideBar">{D} {E}</div></div></form>',
        f'<main><article>{BODY}<section id="comments">{COMMENT_HTML * 30}</section></article></main>',
        f'<div class="post">{BODY}<div class="ad">{D}</div><div>{LINKS}</div><form>Mail <input></form></div>',
        f"<article><header><h1>Title</h1></header><section><p>{A}<p>Short.</section><section><p>{B}<p>{C}</section>",
        f'{LINKS}<div><h1>Title</h1><div class="part"><p>{A}<p>Short.</div><div class="part"><p>{B}<p>{C}</div></div>',
        f"{LINKS}<div>Title<br>{A}<br><br>Short.<br>{B}<br>{C}</div><div>{D}</div>",
        f'<div>{BODY}<script>"</p>"</script><style>p{{}}</style><!-- {D} --><p hidden>{D}<p style="display: none">{E}',
        f'{LINKS}<div class="content no-sidebar">{BODY}</div><div id="comments">{COMMENT_HTML * 20}</div>',
        f'<article><h1>Title</h1><div class="entry has-ads">{PROSE}</div></article>',
        f'{LINKS}<article class="post category-social"><h2>Title</h2>{PROSE}</article>',
        f'<form>{LINKS}<div><h2>Title</h2>{PROSE}</div><div class="footer">{D}</div></form>',
        f'<div>{BODY}<ol class="commentlist"><li>{COMMENT_HTML}<li>{COMMENT_HTML}</ol></div>',
        f"<article>{BODY}<div><h3>3 comments</h3>{COMMENT_HTML * 3}</div></article>",
        f"{LINKS}<div>{BODY}</div><div>{COMMENT_WITH_REPLY_LINK * 60}</div>",
        f'<article>{BODY}<div><small>Advertisement</small> {D}</div><span class="ad">{E}</span></article>',
        f"<div>{BODY}<div>{D} <button>Accept all</button></div></div>",
        f'{LINKS}<div><div class="top"><h1>Title</h1></div><div class="text">{PROSE}</div></div><div>{D}</div>',
        f"{LINKS}<div><header><h1>Title</h1></header><div>{PROSE}</div></div><div>{D}</div>",
        f"{LINKS}<main><h1>Title</h1><article>{PROSE}</article></main>",
        f'<div><div id="header"><h1>Site</h1></div><div><h2>Title</h2>{PROSE}</div></div><footer>{D}</footer>',
    ],
)
def test_extracts_full_article_without_boilerplate(page):
    assert extract_main_text(page) == TEXT


@pytest.mark.parametrize(
    "markup, text",
    [
        (f"<section><h2>Comments</h2><p>{D}</section>", f"Comments\n{D}"),
        ('<pre>x <span class="comment"># why</span></pre>', "x # why"),
        (
            '<div><p>Read their <a href="/r">reply</a> first.</div>',
            "Read their reply first.",
        ),
        ("<table><tr><th>Responses<td>12</table>", "Responses\n12"),
        ("<div><pre>run it</pre><button>Copy</button></div>", "run it"),
    ],
)
def test_keeps_content_that_resembles_boilerplate(markup, text):
    assert extract_main_text(f"<article>{BODY}{markup}</article>") == f"{TEXT}\n{text}"


@pytest.mark.parametrize(
    "page",
    [
        f"{LINKS}<div>{BODY}</div><article><h1>Teaser</h1><p>{D}</p></article>",
        f"{LINKS}<article><h1>Teaser</h1><p>{D}</p></article><div>{BODY}</div>",
        f"{LINKS}<main><div>{BODY}</div><article><h1>Teaser</h1><p>{D}</p></article></main>",
        f"{LINKS}<div><h2>Title</h2>{PROSE}</div><article><h1>Teaser</h1><p>{D}</p></article>",
        f"{LINKS}<main><p>{D}</p></main><div>{BODY}</div>",
    ],
)
def test_prefers_denser_article_over_teaser_in_semantic_tag(page):
    assert extract_main_text(page) == TEXT


def test_boilerplate_only_page_returns_empty_text():
    assert extract_main_text(f"<div>{LINKS}</div><footer>{D}</footer>") == ""


def test_handles_inline_markup_lists_and_html_entities():
    page = """<article><p><b>Bold <a href="/x">link</a>ed,\n\t&lt;i&gt; &amp;amp; caf&eacute;&#x1F600;&nbsp;!<br>
        <p>Next</b> one<ul><li>one<li>two</ul><table><tr><td>x<td>y</table><pre> a\n b </pre><p>Same<p>Same"""
    assert (
        extract_main_text(page)
        == "Bold linked, <i> &amp; café😀 !\nNext one\none\ntwo\nx\ny\na b\nSame\nSame"
    )


def test_density_tie_selects_first_element():
    assert extract_main_text(f"<div>{BODY}</div><div>{BODY.upper()}</div>") == TEXT


def test_links_reduce_text_density():
    base = math.log(200 / 150 * 50 + 0.1 * 200 + math.e)
    assert composite_density(200, 4, 50, 2, 0.1) == pytest.approx(
        50 * math.log(4 * 2, base)
    )
    assert composite_density(200, 4, 0, 0, 0.1) > composite_density(200, 4, 50, 2, 0.1)
    assert composite_density(200, 4, 200, 4, 0.1) == 0


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>&;'= apx9",
                *"</ /> <! <![ <!-- --> <? &# li td nav script href".split(),
            ]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_main_text("".join(fragments)).splitlines()
    )


def test_handles_edge_case_pages(spark):
    expected = [
        *[(None, "")] * 2,
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        ("no markup 😀", "no markup 😀"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>cut off " + "<a " * 50_000, "cut off"),
        ("<p>cut off " + "<!-- >" * 50_000, "cut off"),
        (f"<p>{A}" * 10_000, "\n".join([A] * 10_000)),
    ]
    pages = add_conflicting_columns(
        make_df(
            spark, "page_id long, html string", [(None, html) for html, _ in expected]
        ),
        "text",
    )
    assert to_multiset(extract_text(pages).drop("html")) == to_multiset(
        (None, text, len(text)) for _, text in expected
    )
    assert extract_text(pages.limit(0)).count() == 0
