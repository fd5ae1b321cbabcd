"""The main text of web pages by tag-path ratios.

Blocks of an article share their path of tags from the root (`body/div.story/p`),
while menus, teasers and notices have paths of their own, with little text on each
block.  So text length and punctuation are added up for every path of a page and
divided by its number of blocks.  These ratios are smoothed over neighbouring blocks,
which lifts headings and short lists between paragraphs, and fused into one score.
Paths whose score reaches a share of the best one hold the article, and all their
blocks are kept, short ones included.

What the markup says of itself weighs in the score: blocks in elements such as `nav` or
`form`, or in those named after furniture (`class="cookie-notice"`), count nothing, and
where a page marks its `article` or `main` part, blocks in it count more than others.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.sources.tables import read_table

LEAST_SHARE = 0.1
MAIN_WEIGHT = 50
# How much a block counts for the smoothed value of itself and of the blocks up to two places away.
SMOOTHING = (0.4, 0.24, 0.06)

_TOKENS = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|template|svg|textarea|iframe|title|noscript|object|canvas|select|button)\b(?:"[^"]*"|'[^']*'|[^"'>])*+>.*?(?:</\1\s*>|\Z)
      | <(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^"'>])*+)>
      | <[!?/a-z][^>]*(?:>|\Z)
      | (?P<text>[^<]+|<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？]")

# Elements that run within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr label".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where another of their kind, or for `p` any block, begins.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
MAIN = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FURNITURE = frozenset("head nav header footer dialog menu fieldset".split())
# Words in a class, id or role that name something other than the article, and words that make them describe a page layout.
FURNITURE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies dialog discussion disqus footer gdpr hidden login masthead menu modal nav navbar navigation newsletter notice notification
    pager pagination paywall popup promo promotion related replies reply respond search share sharing sidebar signup social sponsor sponsored
    subscribe subscription toolbar widget""".split()
)
LAYOUT_NAMES = frozenset("has with no layout".split())
# Parts of a page.  Nothing within a closed part can be the main one.
MAIN_PART, OTHER_PART, FORM_PART, FURNITURE_PART, CLOSED_PART = "main", "other", "form", "furniture", "closed"


class Block(NamedTuple):
    """A stretch of text between block tags: the number of its tag path, and how many characters lie within links."""

    path: int
    part: str
    text: str
    linked: int


def _named(attributes: str) -> tuple[str, set[str]]:
    """The class as written, and the words of class, id and role; `hidden` counts as one of them."""
    label, words = "", set()
    for name, *values in _NAMES.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            words.add("hidden")
        elif name != "aria-hidden":
            label = value if name == "class" else label
            words.update(w.lower() for w in _WORDS.findall(value))
    return label, words


def _part(tag: str, attributes: str, outer: str) -> tuple[str, str]:
    """(class, part) of an element that opens within the part `outer`."""
    label, words = _named(attributes) if attributes else ("", set())
    named = not words.isdisjoint(FURNITURE_NAMES) and words.isdisjoint(LAYOUT_NAMES)
    if outer == CLOSED_PART or tag in ("html", "body"):
        return label, outer
    if named or tag == "aside":
        return label, CLOSED_PART
    if tag in MAIN:  # no menu or form holds the main part: it was left open, or it wraps the whole page
        return label, MAIN_PART
    if tag in FURNITURE and (tag, outer) != ("header", MAIN_PART):
        return label, FURNITURE_PART
    if tag == "form" and outer == OTHER_PART:
        return label, FORM_PART
    return label, outer


def page_blocks(html: str) -> list[Block]:
    """Every block of a page that has text, in page order."""
    blocks, parts, linked, in_link = [], [], 0, False
    paths: dict[tuple[int, str, str], int] = {}  # path, tag and class to the longer path
    stack, is_open = [("", 0, OTHER_PART)], Counter()  # tag, path, part

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        tag, path, part = stack[-1]
        if text:
            blocks.append(Block(path, part, text, 0 if tag in HEADINGS else min(linked, len(text))))
        parts.clear()
        linked = 0

    for token in _TOKENS.finditer(html):
        text, tag = token["text"], (token["tag"] or "").lower()
        if text:
            parts.append(text)
            linked += len(text) if in_link else 0
        elif tag == "br":
            parts.append(" ")
        elif tag in INLINE:
            in_link = not token["close"] if tag == "a" else in_link
        elif tag and token["close"]:
            close_block()
            while is_open[tag]:
                is_open[stack[-1][0]] -= 1
                if stack.pop()[0] == tag:
                    break
        elif tag:
            close_block()
            if stack[-1][0] == "p" or stack[-1][0] in CLOSED_BY.get(tag, ()):
                is_open[stack.pop()[0]] -= 1
            if tag not in VOID:
                _, path, outer = stack[-1]
                label, part = _part(tag, token["attributes"], outer)
                stack.append((tag, paths.setdefault((path, tag, label), len(paths) + 1), part))
                is_open[tag] += 1
    close_block()
    return blocks


def content_blocks(blocks: list[Block]) -> list[str]:
    """Texts of the blocks whose tag path holds the article, in page order."""
    if not blocks:
        return []
    paths, index = np.unique([b.path for b in blocks], return_inverse=True)
    count = np.bincount(index)
    own_text = np.bincount(index, weights=[len(b.text) - b.linked for b in blocks])
    marks = np.bincount(index, weights=[len(_PUNCTUATION.findall(b.text)) for b in blocks])
    ratios = np.stack([own_text / count, marks / count])[:, index]
    reach = len(SMOOTHING) - 1
    padded = np.pad(ratios, ((0, 0), (reach, reach)), mode="edge")
    text, punctuation = sum(SMOOTHING[abs(k)] * padded[:, reach + k : reach + k + len(blocks)] for k in range(-reach, reach + 1))
    length = Counter()
    for b in blocks:
        length[b.part] += len(b.text)
    weight = {MAIN_PART: MAIN_WEIGHT, OTHER_PART: 1 / MAIN_WEIGHT if length[MAIN_PART] else 1}
    if length[FORM_PART] > length[OTHER_PART] + length[MAIN_PART]:  # a form around the whole page
        weight[FORM_PART] = 1
    weights = np.array([weight.get(b.part, 0) for b in blocks])
    fused = text * (1 + punctuation)
    score = np.bincount(index, weights=fused * weights) / count
    best = (np.bincount(index, weights=fused * (weights > 0)) / count).max()
    chosen = (score >= LEAST_SHARE * best) & (score > 0) & (own_text > 0)
    return [b.text for b, path in zip(blocks, index) if chosen[path]]


def main_text(html: str | None) -> str:
    """The article of one page, a block a line; empty where there is none."""
    return "\n".join(content_blocks(page_blocks(html or "")))


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """The pages with their main text in `text_col`, which replaces a column of that name.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by line breaks.  A null or empty page has an empty text.  Every page
    is judged by itself, so repeated rows and null keys do no harm.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in html], dtype=object)

    return pages.withColumn(text_col, extract(F.col(html_col)))


def run_extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all `pages`, with its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
