"""Tests for main-text extraction on synthetic pages and the sample crawl."""

from __future__ import annotations

import html
import random
import re

import pytest

from storelens.llm.corpus import read_corpus_table
from storelens.llm.html_text import extract_main_blocks
from storelens.llm.queries import query_main_text
from tests.llm.samples import PROSE

LONG = f"{PROSE['en']}. {PROSE['en']}."
OTHER = f"{PROSE['de']}. {PROSE['de']}."
MEDIUM_TEXT = PROSE["fr"]
NAV_LINKS_HTML = '<div><a href="/">Home</a> | <a href="/news">All the news</a></div>'
KEYWORD_SPAM = "cheap flights hotels casino loans insurance crypto " * 5

PAGES = {
    "short blocks between good ones inherit": (
        f"{NAV_LINKS_HTML}<div><h2>Title</h2></div><div><p>{LONG}<p>Yes.</div><div>No.</div><p>{OTHER}</p>",
        ["Title", LONG, "Yes.", "No.", OTHER],
    ),
    "short blocks beside bad ones go": (
        f"<div>My site</div>{NAV_LINKS_HTML}<div><p>{LONG}<p>The end.</div><div>© 2020</div>{NAV_LINKS_HTML}",
        [LONG, "The end."],
    ),
    "prose needs one good neighbour and keywords two": (
        f"<div>{KEYWORD_SPAM}</div><div>{LONG}</div><div>{MEDIUM_TEXT}</div>{NAV_LINKS_HTML}<div>{MEDIUM_TEXT}</div>",
        [LONG, MEDIUM_TEXT],
    ),
    "declared furniture goes however well it reads": (
        f"<header>{LONG}</header><div class='cookieNotice'>{LONG}</div><p>{OTHER}</p>"
        f"<aside>{LONG}</aside><section id=comments><article>{LONG}</article></section>"
        f"<form>{LONG}<input></form><div hidden>{LONG}</div><footer>{LONG}",
        [OTHER],
    ),
    "an article keeps its odd blocks but not its adverts": (
        f"<main><div>{OTHER}</div><article><header><h1><a href=/>Title</a></h1>By me</header>"
        f"<div class=ad>Buy</div><p>1 2 3</p><div class=ad>Buy</div><p>{LONG}</p>"
        "<ul><li>a<li>b</ul></article></main>",
        ["Title", "1 2 3", LONG, "a", "b"],
    ),
    "links inside an article cost it no short paragraph": (
        f"<article><h1>Title</h1>{NAV_LINKS_HTML}<p>Short.</p>{NAV_LINKS_HTML}<p>{LONG}</p></article>",
        ["Title", "Short.", LONG],
    ),
    "teasers are not the article": (
        f"<div><p>{LONG}</p></div>{NAV_LINKS_HTML}<article>Read this too</article>",
        [LONG],
    ),
    "layout wrappers are no furniture": (
        f"<body class=sidebar><form><div class=has-sidebar><article>{LONG}</article></div></form>",
        [LONG],
    ),
    "a wrapper with the headline and most text is no furniture whatever its name": (
        f"<div class=content-sidebar><article><h1>Title</h1>{LONG}</article>"
        f"<div class=sidebar>{MEDIUM_TEXT}</div></div><div class=footer>{MEDIUM_TEXT}</div>",
        ["Title", LONG],
    ),
    "nameless notices, sidebars and footers lie outside the headline's box": (
        f"<div><p>{OTHER}</p><button>OK</button></div><div><div><h1>Title</h1><p>{LONG}</div>"
        f"<div><h3>About us</h3><p>{OTHER}</p>{NAV_LINKS_HTML}</div></div><div>{MEDIUM_TEXT}</div>",
        ["Title", LONG],
    ),
    "a box with only the headline and a lead does not end the article": (
        f"{NAV_LINKS_HTML}<div><div><h1>Title</h1><p>{MEDIUM_TEXT}</div><div><p>{LONG}<p>{OTHER}</div></div>",
        ["Title", MEDIUM_TEXT, LONG, OTHER],
    ),
    "nor does it where many small sections follow": (
        f"<div><h1>Title</h1><p>{LONG}</div>"
        + f"<section><h2>Part</h2><p>{OTHER}</section>" * 6,
        ["Title", LONG, *["Part", OTHER] * 6],
    ),
    "sections beside the headline's box carry the article on": (
        f"<div><h1>Title</h1><p>{LONG}</div><section><h2>Part</h2><p>{OTHER}</section>"
        f"<div><h2>About us</h2><p>{LONG}</p>{NAV_LINKS_HTML}</div>",
        ["Title", LONG, "Part", OTHER],
    ),
    "a wrapped headline leaves a list among wrapped paragraphs in": (
        f"{NAV_LINKS_HTML}<div><div><h1>Title</h1></div><div>{LONG}</div><div><li>a<li>b</div>"
        f"<div>{OTHER}</div></div>",
        ["Title", LONG, "a", "b", OTHER],
    ),
    "paragraphs that are wrapped alike are neighbours": (
        f"{NAV_LINKS_HTML}<div><h1>Title</h1><div><div>{LONG}</div></div><div><div>The end.</div></div>"
        "<div>© 2020</div></div>",
        ["Title", LONG, "The end."],
    ),
    "a heading gives reader comments away": (
        f"<article><p>{LONG}</p><h2>2 Comments</h2><div><h4>Ann</h4>{OTHER}</div><p>{OTHER}</p>"
        f"<h2>Update</h2><div><h3>Kommentare (1)</h3>{OTHER}</div><p>{MEDIUM_TEXT}</p></article>",
        [LONG, "Update", MEDIUM_TEXT],
    ),
    "signatures and reply links give reader comments away": (
        f"<article><p>{LONG}</p><div><div>Ann says:</div><p>{OTHER}</div>"
        f"<div><p>Bo, 2 days ago<p>{OTHER}</div><p>{MEDIUM_TEXT}</p>"
        f"<div><p>Cy schrieb am 3. Mai:<p>{OTHER}</p><a href=#>Antworten</a></div></article>",
        [LONG, MEDIUM_TEXT],
    ),
    "a quotation and a dated article are no comments": (
        f"<article><p>Posted 2 days ago<h1>Title</h1><p>{LONG}</p><div><p>Ann says:<p>{OTHER}</div>"
        f"<p>Bo wrote:<p>{MEDIUM_TEXT}</p><a href=#>Reply</a></article>",
        [
            "Posted 2 days ago",
            "Title",
            LONG,
            "Ann says:",
            OTHER,
            "Bo wrote:",
            MEDIUM_TEXT,
        ],
    ),
    "what is hidden from screen readers goes, unless it is the whole page": (
        f"<div aria-hidden=true><h1>Title</h1><p><i aria-hidden=true>star</i>{LONG}<p>{LONG}"
        f"<p aria-hidden=true>{OTHER}<p aria-hidden=false>{LONG}</div>",
        ["Title", LONG, LONG, LONG],
    ),
    "an article may be about comments": (
        f"<article><h1>Comments</h1><h3>2 comments</h3><p>{LONG}<h2>Comments in C</h2><p>{OTHER}",
        ["Comments", "2 comments", LONG, "Comments in C", OTHER],
    ),
    "the site's name and well-written teasers are not the article": (
        f"<div><h1>My site</h1></div><article><h1>Title</h1><p>{LONG}<p>{LONG}</article>"
        f"<article><h3><a href=/next>Read on</a></h3><p>{OTHER}</article>",
        ["Title", LONG, LONG],
    ),
    "absurd references and declarations": (
        f"<![x]><?y?>a&#{'9' * 5000};b",
        ["a\ufffdb"],
    ),
    "references are decoded and inline tags add no space": (
        "<article><p>a&amp;b &lt;i&gt; &#x1F600;&eacute;\n un<b>believ</b>able<br>next",
        ["a&b <i> 😀é unbelievable next"],
    ),
    "scripts, styles and comments are no text": (
        '<title>T</title><style>p{}</style><article>a<script>"</p>x"</script><!-- <p>c -->b',
        ["ab"],
    ),
    "stray and deeply nested tags": (
        "</div></p>" + "<div><b>" * 20_000 + "deep",
        ["deep"],
    ),
    "plain text": ("1 < 2", ["1 < 2"]),
    "only furniture": (f"<nav>{NAV_LINKS_HTML}</nav><footer>{LONG}</footer>", []),
    "nothing": ("", []),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_expected_blocks(name):
    page, expected = PAGES[name]
    assert extract_main_blocks(page) == expected


def test_handles_fuzzed_malformed_html():
    fragments = "<|</|<!|<![|<?|<!--|-->|>|/>|]]>|&|&#|&#x|;|=|'|\"| |\x00|a|p|h1|div|svg|script|id|ad"
    rng = random.Random(15)
    for _ in range(3000):
        assert all(
            extract_main_blocks("".join(rng.choices(fragments.split("|"), k=40)))
        )


def test_long_article_is_not_truncated():
    assert (
        extract_main_blocks(f"<p>{LONG}</p><p>So.</p>" * 5000) == [LONG, "So."] * 5000
    )
    assert extract_main_blocks("<div><h1>Title</h1>" + f"<div>{LONG}" * 5000) == [
        "Title",
        *[LONG] * 5000,
    ]


def test_extracts_articles_from_sample_crawl(spark, sample_dir):
    pages = sorted(read_corpus_table(spark, sample_dir, "pages").collect())
    for page, row in zip(
        pages, sorted(query_main_text(spark, sample_dir).collect()), strict=True
    ):
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert row == (page.page_id, page.url, text, len(text))
