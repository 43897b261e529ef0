"""Parse HTML into a tree of visible elements and flag boilerplate."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from html.parser import HTMLParser

# Element categories, based on the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
PARAGRAPH_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary th".split()
)
CONTAINER_TAGS = frozenset(
    """address article aside body center details dialog div dl fieldset figure footer form header hgroup main menu nav
    ol section table tbody td tfoot thead tr ul""".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS | {"br", "hr"}
# Maps a start tag to (tags it implicitly closes, tags that bound the search scope).
IMPLIED_END_TAGS = {
    "a": (("a",), ("td",)),
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}

# Tags, ARIA roles and class or id tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
ADVERT_WORDS = frozenset(
    "ad adbox ads adsbygoogle adslot advert advertisement adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookiebar cookies copyright disclaimer
    disqus foot footer gdpr mainmenu mainnav masthead menu modal nav navbar navigation newsletter notice pagination
    popup related replies reply share sharing side sidebar signup social submenu subnav subscribe toolbar topbar
    topnav""".split()
)
# Tokens that mark modifier classes, such as "no-sidebar" or "category-social", which don't identify an element's role.
QUALIFIERS = frozenset(
    "category disabled enabled free has no tag topic with without".split()
)
# Headers are boilerplate unless they contain the article title.
HEADER_WORDS = frozenset({"head", "header"})
# Captions and control labels that identify otherwise unmarked boilerplate, in English, German, French and Spanish.
BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"[\W\d]*(comments|responses|replies|kommentare|commentaires|comentarios|related (articles|posts|stories)"
    r"|advertisement|sponsored|anzeige|publicité|publicidad)[\W\d]*",
    re.IGNORECASE,
)
CONTROL_LABEL_PATTERN = re.compile(
    r"reply|antworten|répondre|responder|ok|got it|i agree|accept( all| cookies)?|akzeptieren|accepter|aceptar",
    re.IGNORECASE,
)
LABEL_CHARS, NOTICE_CHARS = 30, 400

NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects decimal strings with thousands of digits. Eight digits already exceed the Unicode range.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element with child elements and text nodes. Counts cover its entire subtree."""

    def __init__(
        self, tag: str, attributes: Mapping[str, str | None], parent: Element | None
    ):
        self.tag, self.parent = tag, parent
        self.children: list[Element | str] = []
        self.kind = tag, attributes.get("class") or ""
        self.is_container = tag in CONTAINER_TAGS or "-" in tag
        self.is_link = tag == "a" and "href" in attributes
        self.in_link = self.is_link or bool(parent and parent.in_link)
        self.article = parent and parent.article or (self if tag == "article" else None)
        self.in_main = "main" in (tag, attributes.get("role")) or bool(
            parent and parent.in_main
        )
        self.hidden = _is_hidden(tag, attributes) or bool(parent and parent.hidden)
        tokens = _name_tokens(tag, attributes)
        self.is_header = bool(tokens & HEADER_WORDS)
        # Nested articles are boilerplate because the HTML standard uses them for user comments.
        self.furniture = (
            bool(tokens & BOILERPLATE_WORDS)
            or tag == "article"
            and self.article is not self
        )
        self.furniture |= (
            tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES
        )
        self.has_title = tag in ("h1", "main")
        self.has_paragraphs = False
        self.has_caption = self.has_control = self.heads_prose = False
        self.own_chars = self.chars = self.link_chars = self.furniture_chars = (
            self.tags
        ) = self.link_tags = 0
        self.paragraphs = 0
        self.density = self.density_sum = 0.0

    def elements(self) -> Iterator[Element]:
        return (child for child in self.children if not isinstance(child, str))

    def lineage(self) -> Iterator[Element]:
        """Yield this element, then its ancestors up to the body."""
        element = self
        while element:
            yield element
            element = element.parent


def parse_html(html: str) -> list[Element]:
    """Return the body and all visible elements in document order, with ``chars`` populated."""
    builder = _TreeBuilder()
    # The extra tag flushes trailing text. As in browsers, an unterminated tag or comment consumes the remaining input.
    builder.feed(LONG_CHAR_REF_PATTERN.sub(r"&#\1", html) + "</html>")
    body, *descendants = elements = builder.elements
    for element in reversed(elements):
        element.chars += element.own_chars
        if element.parent:
            element.parent.chars += element.chars
            element.parent.has_title |= element.has_title
            element.parent.has_paragraphs |= element.tag == "p"
    control_counts = Counter(
        (element.parent, element.kind) for element in descendants if element.has_control
    )
    for element in descendants:
        is_repeated = (
            control_counts[element.parent, element.kind] > 1
            if element.has_control
            else False
        )
        element.furniture = (
            element.parent.furniture
            or _is_boilerplate(element, body)
            or _has_boilerplate_label(element, is_repeated)
        )
        if element.has_title and element.chars < body.chars:
            for current, following in itertools.pairwise(
                child for child in element.elements() if child.chars
            ):
                current.heads_prose = (
                    current.has_title
                    and not following.has_title
                    and _opens_with_paragraph(following)
                )
    return elements


def _is_hidden(tag: str, attributes: Mapping[str, str | None]) -> bool:
    return (
        tag in INVISIBLE_TAGS
        or "hidden" in attributes
        or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )


def _name_tokens(tag: str, attributes: Mapping[str, str | None]) -> set[str]:
    """Tokenize an element's tag, classes and id. Heading ids are skipped because they repeat the heading text.

    Inline elements keep only advert tokens, since an inline "comment" class is usually syntax highlighting.
    """
    if not attributes:
        return {tag}
    names = f"{tag} {attributes.get('class') or ''} {tag in CONTAINER_TAGS and attributes.get('id') or ''}"
    token_sets = (
        {token.lower() for token in NAME_TOKEN_PATTERN.findall(name)}
        for name in names.split()
    )
    tokens = set().union(
        *(token_set for token_set in token_sets if not token_set & QUALIFIERS)
    )
    return tokens if tag in BLOCK_TAGS else tokens & ADVERT_WORDS


def _is_boilerplate(element: Element, body: Element) -> bool:
    if element.furniture:
        # A form wrapping the whole page, or a class like "sidebar-left", must not flag the article as boilerplate.
        if (
            element.tag == "form"
            and element.chars == body.chars
            and any(e.is_container for e in element.elements())
        ):
            return False
        return not (
            element.has_title
            and (element.tag in ("article", "main") or 2 * element.chars > body.chars)
        )
    is_prose_title = (
        element.has_title
        and element.parent is not body
        and element.parent.has_paragraphs
    )
    is_article_header = (
        element.article
        or element.in_main
        and element.has_title
        or is_prose_title
        or element.heads_prose
    )
    return element.is_header and not is_article_header


def _has_boilerplate_label(element: Element, is_repeated: bool) -> bool:
    """Return whether the element has a thread or advert caption, or is a repeated or short block with a control."""
    if element.has_title or element.tag == "article":
        return False
    is_captioned = element.has_caption and not element.has_paragraphs
    return (
        is_captioned
        or element.has_control
        and (is_repeated or element.chars <= NOTICE_CHARS)
    )


def _opens_with_paragraph(element: Element | None) -> bool:
    while element and element.is_container:
        element = next((child for child in element.elements() if child.chars), None)
    return bool(element) and element.tag == "p"


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("body", {}, None)]
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        # Number of open elements that already contain text.
        self._filled = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and tag != "br":
            self._end(("p",), ("button", "noscript", "template"))
        if tag in IMPLIED_END_TAGS:
            self._end(*IMPLIED_END_TAGS[tag])
        element = Element(tag, dict(attrs), self._open[-1])
        if not element.hidden:
            element.parent.children.append(element)
            self.elements.append(element)
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        # The end tag of an inline element left open in an earlier block must not close the current block.
        if (
            tag in BLOCK_TAGS
            or tag in INVISIBLE_TAGS
            or tag == "a"
            or self._open[-1].tag not in BLOCK_TAGS
        ):
            self._end((tag,))

    def handle_data(self, data: str) -> None:
        element, text = self._open[-1], data.strip()
        element.children.append(data)
        element.own_chars += len(text)
        if text and not element.hidden:
            if len(text) <= LABEL_CHARS:
                self._note_label(element, text)
            self._filled = len(self._open)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def _note_label(self, element: Element, text: str) -> None:
        if (
            element.in_link or element.tag == "button"
        ) and CONTROL_LABEL_PATTERN.fullmatch(text):
            # Inside a paragraph, a matching link is ordinary prose rather than a control.
            if (depth := self._innermost([*CONTAINER_TAGS, "li"])) > self._innermost(
                ["p"]
            ):
                self._open[depth].has_control = True
        elif not element.in_link and BOILERPLATE_CAPTION_PATTERN.fullmatch(text):
            # Inside a table, matching text is a row or column header rather than a caption.
            if (
                depth := self._innermost(CONTAINER_TAGS)
            ) >= self._filled and self._open[depth].tag in ("div", "section"):
                self._open[depth].has_caption = True

    def _end(self, tags: Iterable[str], scope_tags: Iterable[str] = ()) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()
            self._filled = min(self._filled, depth)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=0
        )
