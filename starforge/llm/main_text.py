"""The main text of web pages, found by tag-path ratios.

Each block of text on a page lies under a path of block-level tags, with their
class, from the root.  Length and punctuation are summed per path and divided by its blocks:
running text has long, punctuated blocks, lists of links don't.  A path's ratio
is smoothed over the paths of the same container, weighted by their text, so that
short paragraphs and headings go with the text around them; all articles of a
page are one container.  Lying in an article or the main element raises a ratio,
links lower it, and the text around a list of links doesn't raise it.  Paths whose
fused ratio is well below the page's best are dropped.

Menus, footers and the like never count.  Nor do forms and parts with names such as
"sidebar", "comments" or "ad", unless they hold most of the page's running text: pages are
often named after what they have.
"""

from __future__ import annotations

import html
import re
import sys
from collections import defaultdict
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import read_table
from starforge.session import ship_code

# Elements that may stand within a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text.
ASIDE = frozenset("head nav footer aside button select option dialog menu iframe object audio video canvas map".split())
CONTENT = frozenset(["article", "main"])
PAGE = frozenset(["html", "body"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Starting one of these ends an open element of the same kind in the same container.
ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())
CONTAINERS = frozenset("html body div section article main ul ol dl table td th blockquote aside nav header footer form".split())
# Containers whose parts are compared with one another; lists and quotations go with the text around them.
SECTIONS = CONTAINERS - {"ul", "ol", "dl", "blockquote"}

# Words in class, id and role of parts that are seldom main text.
OTHER_PARTS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer"
    " disqus dialog footer masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted"
    " promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)

# The rest of a tag.  Quoted values may hold a few other tags; a quote that is still open
# after these was never closed, and looking further for its end would take forever.
_ATTRIBUTES = r"(?:\"[^\"<]*+(?:<[^\"<]*+){0,20}\"|'[^'<]*+(?:<[^'<]*+){0,20}'|[^'\"<>])*+"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|template|noscript|textarea|title|svg|math)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*)(?:(?P<attributes>{_ATTRIBUTES})>|(?P<broken>[^<>]*+)(?:>|(?=<)|\Z))"
    r"|<[!?/][^<>]*+(?:>|(?=<)|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
CLASS = re.compile(r"""\bclass\s*=\s*["']?([^\s"'>]+)""", re.IGNORECASE)
WORDS_OF_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，；：！？]")

# Elements nested deeper than this stand side by side, as in browsers.
DEEPEST = 512
# A path is kept if its fused ratio is at least this share of the page's best.
KEPT_SHARE = 0.2
# Blocks of this length and with so many marks are running text; more adds nothing to a ratio.
FULL_LENGTH = 400
FULL_MARKS = 6
# How much lying in an article or the main element raises a ratio.
CONTENT_WEIGHT = 2
# A part with a name like "comments" stays only if it holds this share of the page's running text.
NAMED_SHARE = 0.5


class Open(NamedTuple):
    tag: str
    path: str
    container: str
    content: bool
    other: bool
    named: tuple[int, ...]  # the numbers of the elements around it, itself included, that a name or form marks


class Block(NamedTuple):
    place: Open
    text: str
    linked: int  # characters within links


def _is_other_part(tag: str, attributes: str, in_content: bool) -> bool:
    return tag in ASIDE or tag == "header" and not in_content or bool(attributes and tag not in PAGE and HIDDEN.search(attributes))


def _is_named(tag: str, attributes: str, in_content: bool) -> bool:
    if tag in PAGE:
        return False
    if tag == "form":
        return True
    names = {w.lower() for m in NAMES.finditer(attributes) for w in WORDS_OF_NAME.findall(m[1] or m[2] or m[3] or "")}
    return bool(names & OTHER_PARTS) or "header" in names and not in_content


def page_blocks(source: str) -> tuple[list[Block], set[int]]:
    """The blocks of text in page order, each with the place where it lies, and
    the numbers of the marked elements that are or hold an article or the main element."""
    blocks: list[Block] = []
    holders: set[int] = set()
    stack = [Open("", "", "", False, False, ())]
    pieces: list[str] = []
    marked = linked = lists = 0
    in_link = False

    def end_block() -> None:
        nonlocal linked
        if pieces and (text := " ".join(html.unescape("".join(pieces)).split())):
            blocks.append(Block(stack[-1], text, linked))
        pieces.clear()
        linked = 0

    at = 0
    for token in TOKEN.finditer(source):
        if token.start() > at:
            pieces.append(source[at : token.start()])
            if in_link:
                linked += len(pieces[-1].strip())
        at = token.end()
        if not token["tag"]:
            continue
        tag, attributes = token["tag"].lower(), token["attributes"] or token["broken"] or ""
        if tag == "br":
            pieces.append(" ")
            continue
        if tag == "a":
            in_link = not token["end"] and "href" in attributes.lower()
        inline = tag in INLINE
        above = stack[-1]
        if inline and (
            token["end"]
            or not attributes
            or not (_is_other_part(tag, attributes, above.content) or _is_named(tag, attributes, above.content))
        ):
            continue
        end_block()
        if tag in VOID or inline:
            continue
        if token["end"]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if depth:
                del stack[depth:]
                in_link = False
            continue
        if tag in ENDS_ITSELF:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    in_link = False
                    break
                if stack[k].tag in CONTAINERS:
                    break
        above = stack[-1]
        other = above.other or _is_other_part(tag, attributes, above.content)
        named = above.named
        if _is_named(tag, attributes, above.content):
            marked += 1
            named = (*named, marked)
        kind = CLASS.search(attributes)
        path = f"{above.path}/{tag}.{kind[1]}" if kind else f"{above.path}/{tag}"
        if tag in ("ul", "ol"):
            lists += 1  # a path of its own tells a list of links from other lists
            path = f"{path}#{lists}"
        if tag in CONTENT:
            holders.update(named)
            container = "article" if "article" in (tag, above.container) else "main"
        else:
            container = path if tag in SECTIONS and not above.content else above.container
        if len(stack) > DEEPEST:
            stack.pop()
        stack.append(Open(tag, path, container, above.content or tag in CONTENT, other, named))
    pieces.append(source[at:])
    end_block()
    return blocks, holders


def path_ratios(blocks: list[Block]) -> tuple[dict[str, float], set[str]]:
    """The fused ratio of each path, and the paths whose text is mostly links.

    The ratio is the mean length and punctuation of the path's blocks, less the
    share of links.  Headings are often links to their own page, so theirs don't count.
    """
    length: dict[str, int] = defaultdict(int)
    marks: dict[str, int] = defaultdict(int)
    count: dict[str, int] = defaultdict(int)
    linked: dict[str, int] = defaultdict(int)
    weight: dict[str, int] = {}
    for place, text, links in blocks:
        length[place.path] += len(text)
        marks[place.path] += len(PUNCTUATION.findall(text))
        count[place.path] += 1
        linked[place.path] += 0 if place.tag in HEADINGS else min(links, len(text))
        weight[place.path] = CONTENT_WEIGHT if place.content else 1
    ratios = {
        path: weight[path]
        * min(length[path] / n, FULL_LENGTH)
        * (1 + min(marks[path] / n, FULL_MARKS))
        * (1 - linked[path] / length[path])
        for path, n in count.items()
    }
    return ratios, {path for path in count if 2 * linked[path] > length[path]}


def _text_weighted(parts: list[tuple[str, int, float]]) -> dict[str, float]:
    """The mean ratio of each key's text, from (key, length, ratio)."""
    length: dict[str, int] = defaultdict(int)
    total: dict[str, float] = defaultdict(float)
    for key, size, ratio in parts:
        length[key] += size
        total[key] += size * ratio
    return {key: total[key] / length[key] for key in length}


def _without_named_parts(blocks: list[Block], holders: set[int]) -> list[Block]:
    """Leaves out the parts with a name like "sidebar", but for those that hold most of
    the running text: pages are often named after what they have.  On a page with
    articles or a main element such a part must hold one of them, too."""
    if not any(b.place.named for b in blocks):
        return blocks
    _, of_links = path_ratios(blocks)
    size: dict[int, int] = defaultdict(int)
    whole = 0
    for b in blocks:
        if b.place.path not in of_links:
            whole += len(b.text)
            for k in b.place.named:
                size[k] += len(b.text)
    anywhere = not any(b.place.content for b in blocks)
    page = {k for k, n in size.items() if n >= NAMED_SHARE * whole and (anywhere or k in holders)}
    return [b for b in blocks if page.issuperset(b.place.named)]


def main_text(source: str | None) -> str:
    """The page's main blocks, joined by spaces."""
    blocks, holders = page_blocks(source or "")
    blocks = _without_named_parts([b for b in blocks if not b.place.other], holders)
    ratio, of_links = path_ratios(blocks)
    running = [b for b in blocks if b.place.path not in of_links]
    parts = [(b.place.container, len(b.text), ratio[b.place.path]) for b in running]
    # The main element holds the articles too.
    parts += [("main", len(b.text), ratio[b.place.path]) for b in running if b.place.container == "article"]
    around = _text_weighted(parts)
    least = KEPT_SHARE * max(around.values(), default=0)

    def smoothed(place: Open) -> float:
        return ratio[place.path] if place.path in of_links else max(ratio[place.path], around[place.container])

    return " ".join(b.text for b in blocks if smoothed(b.place) >= least)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` taken from ``html``, and its length ``n_chars``.

    Headings, lists and tables within the main part belong to the text.  A null or
    empty page, or one without main text, gives an empty text.  Unclosed tags and
    pages that break off are read as browsers read them.  A column named text or
    n_chars is replaced; other columns stay.
    """
    ship_code(sys.modules[__name__])

    @F.pandas_udf("string")
    def extract(sources: pd.Series) -> pd.Series:
        return sources.map(main_text)

    return pages.withColumn("text", extract("html")).withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages: page_id, url, text, n_chars."""
    return with_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html")).drop("html")
