"""Main text of web pages on small made-up pages."""

from __future__ import annotations

import time

import pytest

from callsift.llm.html_text import extract_main_text, main_text

LONG = "A first paragraph of the story, with a good deal of text; it goes on for a while."
STORY = f"Big title\n{LONG}\none\ntwo\nAnother paragraph of a fair length, with bold text & more."
BODY = f"""<h1><a href="/x">Big   title</a></h1><p>{LONG}<ul><li>one<li>two</ul>
<p>Another paragraph\nof a fair length,<br>with <b>bo</b>ld text &amp; more."""


@pytest.mark.parametrize(
    "page",
    [
        f"<html><body><article>{BODY}</article></body></html>",
        f"<nav><a href=/>Home</a><article>{BODY}",  # menu and article left open
        f'<body class="no-sidebar"><form><div class="story">{BODY}</div><input value="go"></form>',  # form around the page
        f'<div class="cookie-notice">We use cookies, and many of them. Accept all?</div><div>{BODY}</div>',
        f'<main>{BODY}</main><div class="comments"><article><p>A long remark by a reader, who liked it. Truly.</p></article></div>',
        f"<header><h2>The Daily</h2></header><div>{BODY}</div><aside><p>Elsewhere, a story of some length. Read it.</p></aside><footer>&copy; me</footer>",
        f'<script>var t = "</p><p>no";</script><style>p {{}}</style><!-- <p>no --><div>{BODY}</div><form><label>Name, please:</label><button>Send</button></form>',
    ],
)
def test_keeps_the_story_alone(page):
    assert main_text(page) == STORY


def test_unmarked_link_lists_are_left_out():
    links = "".join(f"<li><a href=/{i}>Topic {i}</a>" for i in range(30))
    assert main_text(f"<div><ul>{links}</ul></div><div>{BODY}</div><div><span>Top</span></div>").startswith("Big title\n")
    assert "Topic" not in main_text(f"<div><ul>{links}</ul></div><div>{BODY}</div>")


@pytest.mark.parametrize("piece", ["<div>", "</div>", "<", "<a '", "<!--", "<div>x</p>", "<p class=", "&amp;", "word "])
def test_long_broken_pages_take_linear_time(piece):
    begin = time.monotonic()
    main_text(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - begin < 20


def test_odd_rows(spark):
    rows = [(1, None, "old"), (2, "", "old"), (3, "<nav>x</nav>", "old"), (4, "&lt;b&gt; plain\ttext", "old"), (4, "&lt;b&gt; plain\ttext", "old"), (None, "<p", "old")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).select("page_id", "text").collect()
    assert sorted(map(tuple, got), key=str) == [(1, ""), (2, ""), (3, ""), (4, "<b> plain text"), (4, "<b> plain text"), (None, "")]
    assert extract_main_text(spark.createDataFrame([], "html string")).count() == 0
