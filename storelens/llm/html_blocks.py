"""Parse an HTML page into text blocks annotated with metadata from the markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from html.parser import HTMLParser
from typing import NamedTuple

# Page zones declared by the markup. FURNITURE is boilerplate such as navigation, ads and footers.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(-1, 3)

# Tag categories: inline, void (no end tag), skipped (no readable content) and boilerplate.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture"
    " q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea"
    " title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body div main section td".split())
# Elements that are implicitly closed by the next start tag of the same type.
_OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())

# Class, id and role keywords that indicate boilerplate, and patterns for article container names.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo related"
    " replies reply share sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_NAME = re.compile(r"(article|entry|post|story)([-_]*(body|content|text))?")
_MAIN_NAME = re.compile(r"main|content|main[-_]?content")
# A name such as "has-sidebar" describes the layout, not the element.
_LAYOUT_NAME = re.compile(r"(^|[-_])(has|no|with|without|and)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Character references far outside the Unicode range, which can exceed Python's int parsing limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """A run of text between block-level tags.

    ``region`` is the id of the element that declared the block's ``zone``, and ``container`` is the
    id of its nearest enclosing container. ``heading`` is the heading level (1-6), or 0 for other
    text. ``named_by`` is the id of the outermost element, if any, that marked the block as
    boilerplate through its attributes alone.
    """

    text: str
    link_chars: int
    zone: int
    region: int
    container: int
    heading: int
    named_by: int


class Page(NamedTuple):
    """A page's blocks and container-to-parent map, ordered ancestors first. The root has id 0."""

    blocks: list[Block]
    parents: dict[int, int]


class _OpenElement(NamedTuple):
    """Parser state for an open element. ``headline_zone`` is the zone for any ``h1`` inside it."""

    tag: str
    zone: int = UNMARKED
    headline_zone: int = UNMARKED
    region: int = 0
    container: int = 0
    heading: int = 0
    unread: bool = False
    only_in_form: bool = False
    named_by: int = 0


def _get_declared_zone(
    tag: str, attributes: dict[str, str | None], is_wrapper: bool
) -> int:
    if tag in ("html", "body"):
        return UNMARKED
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
    )
    names = [name for name in names.split() if not _LAYOUT_NAME.search(name)]
    words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}
    has_boilerplate_attr = (
        words & _BOILERPLATE_WORDS or attributes.get("aria-hidden") == "true"
    )
    if (
        tag != "main"
        and not is_wrapper
        and (tag in _BOILERPLATE_TAGS or has_boilerplate_attr)
    ):
        return FURNITURE
    if tag == "article" or any(_ARTICLE_NAME.fullmatch(name.lower()) for name in names):
        return ARTICLE
    if tag == "main" or any(_MAIN_NAME.fullmatch(name.lower()) for name in names):
        return MAIN
    return UNMARKED


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


class _BlockParser(HTMLParser):
    """HTML parser that tolerates missing and unmatched end tags.

    An end tag also closes any open descendants. Elements get sequential ids as they open, and
    those in ``wrapper_ids`` are never classified as boilerplate, regardless of their names.
    """

    def __init__(self, wrapper_ids: Collection[int] = ()) -> None:
        super().__init__(convert_charrefs=True)
        self._page = Page([], {})
        self._wrappers = wrapper_ids
        self._scopes = [_OpenElement("")]
        self._open = Counter()
        self._n_elements = 0
        self._texts = []
        self._link_chars = 0
        self._in_link = False

    def split(self, html: str) -> Page:
        """Parse a complete HTML document into blocks."""
        self.feed(html)
        self.close()
        self._end_block()
        return self._page

    def _end_block(self) -> None:
        if self._texts:
            scope = self._scopes[-1]
            if text := " ".join("".join(self._texts).split()):
                zone = scope.headline_zone if scope.heading == 1 else scope.zone
                metadata = (
                    zone,
                    scope.region,
                    scope.container,
                    scope.heading,
                    scope.named_by,
                )
                self._page.blocks.append(Block(text, self._link_chars, *metadata))
            self._texts, self._link_chars = [], 0

    def _entered(self, tag: str, attributes: dict[str, str | None]) -> _OpenElement:
        self._n_elements += 1
        parent = self._scopes[-1]
        element_id = self._n_elements
        overrides = {"tag": tag}
        zone = _get_declared_zone(tag, attributes, element_id in self._wrappers)
        # Some sites wrap the whole page in a form.
        can_contain_article = (
            parent.zone != FURNITURE or parent.only_in_form or tag == "main"
        )
        if tag in _SKIPPED_TAGS or _is_hidden(attributes):
            overrides["unread"] = True
        elif tag in _INLINE_TAGS:
            overrides["unread"] = parent.unread or (
                zone == FURNITURE and not self._open["pre"]
            )
        elif zone == FURNITURE:
            is_article_header = (
                parent.zone == ARTICLE
                and "header" in f"{tag} {attributes.get('class')}"
            )
            overrides |= {
                "zone": FURNITURE,
                "headline_zone": ARTICLE if is_article_header else FURNITURE,
            }
            overrides["only_in_form"] = tag == "form" and parent.zone != FURNITURE
            if parent.zone != FURNITURE and tag not in _BOILERPLATE_TAGS:
                overrides["named_by"] = element_id
        elif zone > max(parent.zone, UNMARKED) and can_contain_article:
            overrides |= {"zone": zone, "headline_zone": zone, "region": element_id}
        if tag in _CONTAINER_TAGS:
            overrides["container"], self._page.parents[element_id] = (
                element_id,
                parent.container,
            )
        elif tag in _HEADING_TAGS:
            overrides["heading"] = int(tag[1])
        return parent._replace(**overrides)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _OPTIONAL_END_TAGS and self._scopes[-1].tag == tag:
            self.handle_endtag(tag)
        if tag == "br":
            self.handle_data(" ")
        elif self._parts_blocks(tag):
            self.handle_endtag("p")
        if tag not in _VOID_TAGS:
            self._scopes.append(self._entered(tag, dict(attrs)))
            self._open[tag] += 1
            if tag == "a":
                self._in_link = "href" in dict(attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._parts_blocks(tag):
            self._end_block()
        if self._open[tag]:
            while (innermost_tag := self._scopes[-1].tag) != tag:
                self.handle_endtag(innermost_tag)
            self._scopes.pop()
            self._open[tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._scopes[-1].unread:
            self._texts.append(data)
            if self._in_link and self._open["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do. The base implementation fails on most of them."""
        return self.parse_bogus_comment(i, report)

    def _parts_blocks(self, tag: str) -> bool:
        return not (tag in _INLINE_TAGS or tag in _SKIPPED_TAGS or self._open["svg"])


def split_blocks(html: str) -> Page:
    """Split a page into ordered blocks, decoding character references and collapsing whitespace.

    An element containing the headline and most of the page's text is treated as a wrapper, even
    with a boilerplate name like ``content-sidebar``. In that case the page is parsed again.
    """
    html = _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
    page = _BlockParser().split(html)
    text_lengths = Counter()
    for block in page.blocks:
        if not block.heading:
            text_lengths[block.named_by] += len(block.text) - block.link_chars
    ids_with_headline = {block.named_by for block in page.blocks if block.heading == 1}
    wrapper_ids = {
        element_id
        for element_id in ids_with_headline
        if 2 * text_lengths[element_id] > text_lengths.total()
    }
    return (
        _BlockParser(wrapper_ids).split(html)
        if wrapper_ids and 0 not in ids_with_headline
        else page
    )
