"""Main text of web pages, after removing what a site's pages have in common.

Pages are parsed twice. The first pass hashes every element subtree, and Spark
counts on how many different pages of its host each one stands. Subtrees on many
pages are the site's template. The second pass deletes them, together with elements whose
tag or class says that they are no content, and joins the remaining blocks.
"""

from __future__ import annotations

import functools
import hashlib
import html
import re
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.session import cut_lineage

#: A subtree on at least this many pages of a host is part of the site's template.
TEMPLATE_PAGES = 10
#: Template hashes broadcast at once, 8 bytes each. With more, the hosts are worked off in turns.
BROADCAST_HASHES = 8_000_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|iframe|svg|select|button)\b[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
# A start tag that ends an open paragraph, and the elements that hold the article.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu "
    "nav ol p pre section table ul".split()
)
_CONTENT = frozenset(("article", "main"))
# Running text of an article: many pages may quote the same passage.
_RUNNING = frozenset("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
_FURNITURE = frozenset("aside dialog footer form head header menu nav title".split())
_FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|menu|nav|navbar|newsletter|"
    r"notice|pagination|popup|promo|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe)(?=$|[\s_-])"
)
# Class names that say what an article is about or how it is laid out, not what it is.
_TOPICS = re.compile(r"(?:^|(?<=\s))(?:category|format|has|no|tag|with|without)-\S+")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# White space of HTML; other spaces belong to the text.
_SPACE = re.compile(r"[ \t\n\r\f\v]+")


# The low bits of a template hash are those of its host, so that hashes can be split by host.
_TURNS = 1023


def turn_of(host: str) -> int:
    """A number from 0 to 1023 for a host."""
    return zlib.crc32(host.encode(errors="replace")) & _TURNS


class Element:
    """An element of a page: its tag, its children and texts in order, and whether it is content."""

    __slots__ = ("tag", "parts", "furniture")

    def __init__(self, tag: str, furniture: bool = False):
        self.tag, self.parts, self.furniture = tag, [], furniture


def parse(source: str) -> Element:
    """The element tree of a page. Malformed markup never fails: open elements end with their parent."""
    root = Element("html")
    stack = [root]
    end = 0
    for token in _TOKEN.finditer(source):
        if token.start() > end:
            stack[-1].parts.append(source[end : token.start()])
        end = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if stack[depth].tag in _CONTENT:  # a stray end tag does not close the article
                    break
            continue
        if tag in _ENDS_PARAGRAPH:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == "p":
                    del stack[depth:]
                    break
                if stack[depth].tag not in _INLINE:
                    break
        names = " ".join(" ".join(filter(None, n)) for n in _NAMES.findall(token[4])).lower()
        if tag == "article":
            names = _TOPICS.sub("", names)
        named = tag not in ("main", "body") and bool(names and _FURNITURE_NAMES.search(names))
        child = Element(tag, tag in _FURNITURE or named)
        stack[-1].parts.append(child)
        if tag not in _VOID and not token[4].endswith("/"):
            stack.append(child)
    if end < len(source):
        stack[-1].parts.append(source[end:])
    return root


def _is_article(element: Element) -> bool:
    return element.tag in _CONTENT and not element.furniture


def _walk(root: Element) -> list[tuple[Element, Element | None, bool]]:
    """All elements, parents first, each with its nearest article and whether it is running text of one.

    No recursion, as pages nest deeply.
    """
    found, waiting = [], [(root, None, False)]
    while waiting:
        element, article, running = waiting.pop()
        if _is_article(element):
            article, running = element, False
        elif article is not None and (element.tag in _RUNNING or element.tag in _INLINE):
            running = True
        found.append((element, article, running))
        waiting.extend((part, article, running) for part in reversed(element.parts) if isinstance(part, Element))
    return found


def subtree_hashes(root: Element, host: str) -> tuple[int, dict[int, int]]:
    """A 64-bit hash of the page, and one of every subtree that may be template, by the element's ``id()``.

    Left out are articles and every element around one: many pages may be copies of one
    another, and that does not make their article template. Within an article only boxes
    without running text may be, if they hold less than half of its letters.
    """
    digests: dict[int, bytes] = {}
    letters: dict[int, int] = {}
    kept: set[int] = set()  # articles, their running text, and the elements that hold either
    boxes: list[tuple[Element, Element | None]] = []
    for element, article, running in reversed(_walk(root)):
        digest = hashlib.blake2b(f"{element.tag}\n".encode(), digest_size=8)
        holds = element is article or (running and element.tag in _RUNNING)
        size = 0
        for part in element.parts:
            if isinstance(part, Element):
                digest.update(digests[id(part)])
                size += letters[id(part)]
                holds = holds or id(part) in kept
            else:
                text = part.strip()
                digest.update(b"\0" + text.encode(errors="replace"))
                size += len(text)
        digests[id(element)], letters[id(element)] = digest.digest(), size
        if holds:
            kept.add(id(element))
        elif not running and element.parts and element is not root:
            boxes.append((element, article))
    hashes: dict[int, int] = {}
    for element, article in boxes:
        if article is None or 2 * letters[id(element)] < letters[id(article)]:
            keyed = hashlib.blake2b(digests[id(element)], digest_size=8, key=host.encode(errors="replace")[:64])
            hashes[id(element)] = int.from_bytes(keyed.digest(), "little", signed=True) & ~_TURNS | turn_of(host)
    return int.from_bytes(digests[id(root)], "little", signed=True), hashes


def main_text(root: Element, template: set[int]) -> str:
    """The blocks of the page that are neither template nor furniture, joined by line breaks.

    ``template`` holds the ``id()`` of elements to delete. White space within a block
    becomes one space, and character references are decoded.
    """
    blocks: list[list[str]] = [[]]
    waiting: list = [root]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            blocks[-1].append(part)
        elif part is None:
            blocks.append([])
        elif part.furniture or id(part) in template:
            waiting.append(None)
        elif part.tag == "br":
            waiting.append(" ")
        else:
            edge = [] if part.tag in _INLINE else [None]
            waiting.extend([*edge, *reversed(part.parts), *edge])
    texts = (_SPACE.sub(" ", html.unescape("".join(block))).strip(" ") for block in blocks)
    return "\n".join(text for text in texts if text)


def host_of(url: str | None) -> str:
    """The host a page belongs to; pages without a readable URL share the empty host."""
    try:
        return (urlsplit(url or "").hostname or "").removeprefix("www.")
    except ValueError:
        return ""


def template_hashes(pages: DataFrame) -> DataFrame:
    """``hash``: subtrees that stand on at least ``TEMPLATE_PAGES`` different pages of one host.

    ``pages`` has ``url`` and ``html``. Copies of a page count once, so a page that is
    repeated often does not become template itself.
    """

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found, copies = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for url, source in zip(frame["url"], frame["html"]):
                page, hashes = subtree_hashes(parse(source or ""), host_of(url))
                found.append(np.unique(np.fromiter(hashes.values(), np.int64, len(hashes))))
                copies.append(np.full(len(found[-1]), page, np.int64))
            yield pd.DataFrame({"hash": np.concatenate(found), "page": np.concatenate(copies)})

    different = pages.select("url", "html").mapInPandas(hashed, "hash long, page long").distinct()
    return different.groupBy("hash").count().where(F.col("count") >= TEMPLATE_PAGES).select("hash")


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page; needs ``page_id``, ``url`` and ``html``.

    A NULL, empty or contentless page has an empty text. Repeated pages are extracted alike.
    """
    pages = pages.select("page_id", "url", "html")
    known = cut_lineage(template_hashes(pages))
    turns = min(_TURNS + 1, max(1, -(-known.count() // BROADCAST_HASHES)))
    parts = [_one_turn(pages, known, turn, turns) for turn in range(turns)]
    return functools.reduce(DataFrame.union, parts)


def _one_turn(pages: DataFrame, known: DataFrame, turn: int, turns: int) -> DataFrame:
    """The texts of the pages whose host has its turn; every page has exactly one."""
    own = known.where((F.col("hash").bitwiseAND(F.lit(_TURNS)) % turns) == turn).toPandas()["hash"]
    shared = pages.sparkSession.sparkContext.broadcast(np.sort(own.to_numpy(np.int64)))

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        template = shared.value
        for frame in frames:
            hosts = [host_of(url) for url in frame["url"]]
            frame = frame[[turn_of(host) % turns == turn for host in hosts]]
            texts = [_text(source or "", host_of(url), template) for url, source in zip(frame["url"], frame["html"])]
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": pd.Series(texts, frame.index, str)})

    return pages.mapInPandas(extract, "page_id long, url string, text string")


def _text(source: str, host: str, template: np.ndarray) -> str:
    root = parse(source)
    _, hashes = subtree_hashes(root, host)
    wanted = np.fromiter(hashes.values(), np.int64, len(hashes))
    places = np.searchsorted(template, wanted)
    found = np.take(template, places, mode="clip") == wanted if len(template) else np.zeros(len(wanted), bool)
    return main_text(root, {element for element, known in zip(hashes, found) if known})


def corpus_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page and its length."""
    return extracted(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
