"""The main text of web pages.

Pages that mark their article (``article`` or ``main``) say themselves what is content: their text is that element, less
the menus, forms, notices and comments inside it. Other pages are compared with each other. Of each host, the words of
all pages are laid end to end and their suffixes sorted; stretches of words that recur on another page of the host are
boilerplate and removed, and what is unique to a page is kept. Hosts too large for one task are compared to the same result
by hashes of their stretches, which are spread over all tasks.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from basketry.llm.common import bound_batches, read_table
from basketry.sources.sinks import write_table

# Repeated stretches of fewer words are left alone.
LEAST_REPEATED = 8
# Up to so many words of a host are compared in one task.
WORDS_PER_TASK = 2_000_000

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|svg|iframe|textarea)\b.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'"<>])*+)>""", re.S | re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("head nav footer aside form button select dialog menu".split())
# Articles inside these are comments or teasers; other furniture may just wrap the page.
ASIDE = frozenset("head nav footer aside dialog menu comment comments respond related".split())
ROLES = frozenset("ad ads advert advertisement adverts banner sponsored promo cookie cookies consent notice sidebar comment comments respond "
                  "nav navbar navigation menu breadcrumb breadcrumbs footer masthead related share social newsletter subscribe popup "
                  "modal navigation contentinfo complementary search".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
EXTRACT = StructType([StructField("marked", BooleanType()), StructField("blocks", ArrayType(StringType()))])


def text_blocks(page: str) -> tuple[bool, list[str]]:
    """Whether the page marks its main content, and the text blocks of that content or else of the page, in order."""
    blocks, parts, opened = [], [], []  # opened: (tag, whether main content, whether page furniture, whether in ASIDE)

    def flush():
        if text := " ".join(html.unescape("".join(parts)).split()):
            _, main, furniture, _ = opened[-1] if opened else ("", False, False, False)
            if not furniture:
                blocks.append((main, text))
        parts.clear()

    at = 0
    for m in MARKUP.finditer(page):
        parts.append(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        flush()
        if tag in VOID:
            continue
        names = [x[0] for x in opened]
        if m["end"]:
            if tag in names:
                del opened[len(names) - 1 - names[::-1].index(tag):]
            continue
        if "p" in names[-1:]:  # a new block ends an open paragraph
            opened.pop()
        _, main, furniture, aside = opened[-1] if opened else ("", False, False, False)
        named = {w for x in NAMED.findall(m["attributes"]) for w in "".join(x).lower().split()} if m["attributes"] else set()
        marks = tag in ("article", "main")
        aside = aside or tag in ASIDE or not marks and not named.isdisjoint(ASIDE)
        # A wrapper's name says nothing about an article in it.
        furniture = furniture and not (marks and not aside)
        own = tag in ("article", "main", "body", "html")
        furniture = furniture or not own and (tag in FURNITURE or not named.isdisjoint(ROLES) or tag == "header" and not main)
        opened.append((tag, main or marks, furniture, aside))
    parts.append(page[at:])
    flush()
    marked = any(main for main, _ in blocks)
    return marked, [text for main, text in blocks if main or not marked]


def repeated(words: np.ndarray, pages: np.ndarray, least: int) -> np.ndarray:
    """Which ``words`` (as numbers) stand in a stretch of at least ``least`` words that also occurs on another page.

    Suffixes are sorted by prefix doubling as far as their first ``least`` words need; equal neighbours then share a
    stretch. Stretches don't run across pages.
    """
    n = len(words)
    if n < least:
        return np.zeros(n, bool)
    rank, length = np.unique(words, return_inverse=True)[1], 1
    while length < least:
        # The last doubling overlaps, so that exactly ``least`` words are compared.
        step = min(length, least - length)
        after = np.full(n, -1)
        after[:n - step] = rank[step:]
        rank = np.unique(rank.astype(np.int64) * (n + 1) + after + 1, return_inverse=True)[1]
        length += step
    starts = np.flatnonzero(pages[:n - least + 1] == pages[least - 1:])
    suffixes = starts[np.argsort(rank[starts], kind="stable")]
    groups = np.flatnonzero(np.r_[True, np.diff(rank[suffixes]) != 0])
    low, high = np.minimum.reduceat(pages[suffixes], groups), np.maximum.reduceat(pages[suffixes], groups)
    found = suffixes[np.repeat(low != high, np.diff(np.r_[groups, len(suffixes)]))] if len(suffixes) else suffixes
    return covered(found, n, least)


def covered(starts: np.ndarray, n: int, least: int) -> np.ndarray:
    """Which of ``n`` words stand in one of the stretches of ``least`` words that begin at ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + least, -1)
    return np.cumsum(change[:-1]) > 0


def without(blocks: list[list[str]], gone: np.ndarray) -> str:
    """The words of ``blocks`` that aren't ``gone``, one line a block."""
    kept, at = [], 0
    for block in blocks:
        kept.append(" ".join(w for w, x in zip(block, gone[at:at + len(block)], strict=True) if not x))
        at += len(block)
    return "\n".join(x for x in kept if x)


def unique_text(pages: list[list[str]], least: int = LEAST_REPEATED) -> list[str]:
    """Each page's blocks without the stretches that recur on other pages, joined by newlines."""
    numbers: dict[str, int] = {}
    split = [[block.split(" ") for block in blocks] for blocks in pages]
    words = np.array([numbers.setdefault(w, len(numbers)) for blocks in split for block in blocks for w in block], np.int64)
    owner = np.repeat(np.arange(len(split)), [sum(map(len, blocks)) for blocks in split])
    gone, at, out = (repeated(words, owner, least) if len(words) else words), 0, []
    for blocks in split:
        size = sum(map(len, blocks))
        out.append(without(blocks, gone[at:at + size]))
        at += size
    return out


@F.pandas_udf(ArrayType(LongType()))
def stretch_keys(hosts: pd.Series, pages: pd.Series) -> pd.Series:
    """A hash of the host and the LEAST_REPEATED words from each word of a page on, as far as the page has so many."""

    def keys(host, blocks):
        words = np.array([host, *(w for block in blocks for w in block.split(" "))], object)
        hashes, n = pd.util.hash_array(words), len(words) - LEAST_REPEATED
        total = np.full(max(n, 0), hashes[0])
        for k in range(LEAST_REPEATED if n > 0 else 0):
            total = (total ^ total >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + hashes[k + 1:k + 1 + n]
        return total.view(np.int64)

    return pd.Series([keys(*x) for x in zip(hosts, pages, strict=True)], dtype=object)


@F.pandas_udf(StringType())
def text_without(pages: pd.Series, starts: pd.Series) -> pd.Series:
    """The text of each page without the repeated stretches that begin at ``starts`` (null: none)."""

    def text(blocks, found):
        split = [block.split(" ") for block in blocks]
        return without(split, covered(np.array([] if found is None else found, np.int64), sum(map(len, split)), LEAST_REPEATED))

    return pd.Series([text(*x) for x in zip(pages, starts, strict=True)], dtype=object)


def compared_by_keys(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of ``pages`` (also ``row``, ``host``, ``blocks``) without what recurs on their host."""
    stretches = pages.select("row", F.posexplode(stretch_keys("host", "blocks")).alias("at", "key"))
    shared = stretches.groupBy("key").agg(F.min("row").alias("low"), F.max("row").alias("high")).where("low < high").select("key")
    starts = stretches.join(shared, "key", "left_semi").groupBy("row").agg(F.collect_list("at").alias("starts"))
    return pages.join(starts, "row", "left").select("page_id", "url", text_without("blocks", "starts").alias("text"))


@F.pandas_udf(EXTRACT)
def extracted(pages: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_blocks(p or "") for p in pages], columns=["marked", "blocks"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``; null and textless pages have an empty text."""
    bound_batches(pages)
    found = write_table(pages.select("page_id", "url", extracted.asNondeterministic()("html").alias("x"))
                        .select("page_id", "url", "x.marked", "x.blocks", F.monotonically_increasing_id().alias("row")), "page_blocks")
    plain = found.where("marked or size(blocks) = 0").select("page_id", "url", F.array_join("blocks", "\n").alias("text"))
    open_pages = found.where("not marked and size(blocks) > 0").withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1)), F.lit("")))
    words = F.aggregate("blocks", F.lit(0).cast("long"), lambda n, b: n + F.length(b) - F.length(F.replace(b, F.lit(" "))) + 1)
    open_pages = open_pages.join(open_pages.groupBy("host").agg((F.sum(words) > WORDS_PER_TASK).alias("large")), "host")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.reset_index(drop=True)
        return frame[["page_id", "url"]].assign(text=unique_text([list(b) for b in frame["blocks"]]))

    compared = open_pages.where("not large").groupBy("host").applyInPandas(compare, plain.schema)
    return plain.union(compared).union(compared_by_keys(open_pages.where("large"))).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(read_table(spark, data_dir, "pages"))
