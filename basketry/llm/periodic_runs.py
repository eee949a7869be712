"""Runs of words that repeat with a fixed period, and texts without their repetitions.

A run is a stretch of words in which every word equals the one ``period`` places before it, that is long enough and can't
be extended. Two positions start a run if the text from the first one on agrees with that from the second one on for long
enough, compared with their distance. To find all such pairs without comparing positions pairwise, the suffixes of a text
are united into classes by decreasing length of their longest common prefix (LCP), as Kruskal's algorithm unites trees.
Each class keeps its positions in order; only positions that become neighbours when two classes are united can start a run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import bound_batches, scratch_name

LEAST_WORDS = 6
LEAST_REPEATS = 4
RUN_FIELDS = ("start", "length", "period")
BLOCK = 10  # positions are kept in blocks of 2 ** BLOCK bits


def shortest_prefix(least_words: int, least_repeats: int) -> int:
    """The shortest common prefix of two positions that can start a run."""
    return min(max(least_words - p, (least_repeats - 1) * p) for p in range(1, least_words + 1))


def repeated_stretches(words: np.ndarray, width: int) -> np.ndarray:
    """Places of all words in windows of ``width`` words that may occur twice; a few others may be among them."""
    if len(words) < width:
        return np.zeros(0, np.int64)
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        mixed = (mixed ^ words[k:len(mixed) + k].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    cells = (mixed >> np.uint64(62 - len(words).bit_length())).view(np.int64)
    found = np.bincount(cells)[cells] > 1
    edges = np.zeros(len(words) + 1, np.int8)
    edges[:len(found)] += found
    edges[width:] -= found
    return np.flatnonzero(np.cumsum(edges[:-1], dtype=np.int32) > 0)


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``words`` in order, and the LCP of each with the next.

    Ranks by the first 1, 2, 4, ... words follow from one another; only suffixes that still tie are ranked again.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    first = np.r_[True, words[order[1:]] != words[order[:-1]]]
    rank = np.zeros(n + 1, np.int64)  # of a suffix: how many have a smaller beginning; the empty one comes first
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0)) + 1
    ranks, width = [rank.astype(np.int32)], 1
    while True:
        last = np.r_[first[1:], True]
        tied = np.flatnonzero(~(first & last))
        if not len(tied):
            break
        at = order[tied]
        key = rank[at] * (n + 2) + rank[np.minimum(at + width, n)]
        moved = np.argsort(key, kind="stable")
        order[tied], key = at[moved], key[moved]
        first[tied] = np.r_[True, key[1:] != key[:-1]]
        # A class begins where its first suffix stands in the whole order.
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(first[tied], np.arange(len(tied)), 0))] + 1
        ranks.append(rank.astype(np.int32))
        width *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(max(n - 1, 0), np.int64)
    for known in reversed(ranks):
        width = 1 << (len(ranks) - 1)
        same = (known[a] == known[b]) & (a < n) & (b < n)
        step = np.where(same, width, 0)
        common, a, b = common + step, np.minimum(a + step, n), np.minimum(b + step, n)
        ranks.pop()
    return order, common


class Positions:
    """An ordered set of positions, as bits of integers, that finds the neighbours of any position."""

    __slots__ = ("blocks", "filled", "members")

    def __init__(self, position: int):
        self.members = [position]
        self.blocks = {position >> BLOCK: 1 << (position & (1 << BLOCK) - 1)}
        self.filled = 1 << (position >> BLOCK)

    def neighbours(self, position: int) -> tuple[int, int]:
        """The members next to ``position`` before and after it; -1 where there is none."""
        block, bit = position >> BLOCK, position & (1 << BLOCK) - 1
        bits = self.blocks.get(block, 0)
        low, high = bits & (1 << bit) - 1, bits >> bit + 1
        if low:
            before = (block << BLOCK) + low.bit_length() - 1
        else:
            below = self.filled & (1 << block) - 1
            at = below.bit_length() - 1
            before = (at << BLOCK) + self.blocks[at].bit_length() - 1 if below else -1
        if high:
            after = position + (high & -high).bit_length()
        else:
            above = self.filled >> block + 1
            at = block + (above & -above).bit_length()
            after = (at << BLOCK) + (self.blocks[at] & -self.blocks[at]).bit_length() - 1 if above else -1
        return before, after

    def add(self, other: Positions) -> None:
        self.members += other.members
        for block, bits in other.blocks.items():
            self.blocks[block] = self.blocks.get(block, 0) | bits
        self.filled |= other.filled


def new_neighbours(order: np.ndarray, common: np.ndarray, shortest: int) -> Iterator[tuple[int, int, int]]:
    """``(i, j, lcp)`` of all positions i < j that become neighbours when their classes are united."""
    edges = np.flatnonzero(common >= shortest)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    nodes = np.union1d(edges, edges + 1)
    at = order[nodes].tolist()
    parent, classes = list(range(len(nodes))), [None] * len(nodes)
    for u, lcp in zip(np.searchsorted(nodes, edges).tolist(), common[edges].tolist(), strict=True):
        v = u + 1
        while parent[u] != u:
            parent[u] = u = parent[parent[u]]
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        large, small = classes[u] or Positions(at[u]), classes[v] or Positions(at[v])
        if len(large.members) < len(small.members):
            large, small, u, v = small, large, v, u
        for x in small.members:
            before, after = large.neighbours(x)
            if len(small.members) > 1:
                own_before, own_after = small.neighbours(x)
                before = before if before > own_before else -1
                after = after if own_after < 0 or after < own_after else -1
            if before >= 0:
                yield before, x, lcp
            if after >= 0:
                yield x, after, lcp
        large.add(small)
        parent[v], classes[u], classes[v] = u, large, None


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """``start, length, period`` of every run in ``words`` (numbers from 0), by start, then period.

    A run has at least ``least_words`` words and ``least_repeats`` times its period, which is its smallest one.
    """
    shortest = shortest_prefix(least_words, least_repeats)
    places = repeated_stretches(words, shortest)
    if not len(places):
        return np.zeros((0, 3), np.int64)
    # What lies between the stretches becomes one word that occurs nowhere else. No run reaches across it.
    gaps = np.flatnonzero(np.diff(places) > 1) + 1
    text = np.insert(words[places], gaps, -1 - np.arange(len(gaps)))
    origin = np.insert(places, gaps, places[gaps] - 1)
    runs = []
    for i, j, lcp in new_neighbours(*suffix_order(text), shortest):
        period = j - i
        if lcp >= (least_repeats - 1) * period and lcp + period >= least_words and (i == 0 or text[i - 1] != text[j - 1]):
            runs.append((origin[i], lcp + period, period))
    found = np.array(runs, np.int64).reshape(-1, 3)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def numbered_words(texts: Iterable[list[bytes]]) -> np.ndarray:
    """The words of all ``texts`` in one row, as numbers that are equal for equal words of one text only."""
    parts, at = [np.zeros(0, np.int64)], 0
    for words in texts:
        parts.append(np.fromiter(map({}.setdefault, words, range(at, at + len(words))), np.int64, len(words)))
        at += len(words)
    return np.concatenate(parts)


def repetitions(texts: pd.Series, least_words: int, least_repeats: int) -> pd.DataFrame:
    """``runs`` and ``collapsed`` of each of ``texts``, as ``with_runs`` describes them."""
    # On bytes, split() cuts at exactly the six ASCII white-space characters.
    split = [(text or "").encode("utf-8", "surrogatepass").split() for text in texts]
    ends = np.cumsum([0, *map(len, split)])
    runs = find_runs(numbered_words(split), least_words, least_repeats)
    bounds = np.searchsorted(runs[:, 0], ends)
    rows = []
    for k, words in enumerate(split):
        own = runs[bounds[k]:bounds[k + 1]] - [ends[k], 0, 0]
        if len(own):
            repeats = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeats, own[:, 0] + own[:, 2], 1)
            np.add.at(repeats, own[:, 0] + own[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(repeats[:-1]) == 0)]
        rows.append(([dict(zip(RUN_FIELDS, run, strict=True)) for run in own.tolist()], b" ".join(words).decode("utf-8", "replace")))
    return pd.DataFrame(rows, columns=["runs", "collapsed"])


def with_runs(documents: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """``documents`` (``text``, ...) with the columns ``runs`` and ``collapsed``, which replace others of these names.

    ``runs`` lists ``start`` (the number of a word, from 0), ``length`` and ``period`` of all runs, by start, then period.
    ``collapsed`` is the text with one period of each run, its words joined by single spaces: a word goes if any run holds
    it beyond that run's first period. Texts without words, null included, have no runs and collapse to an empty text.
    """
    bound_batches(documents)

    @F.pandas_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def report(texts: pd.Series) -> pd.DataFrame:
        return repetitions(texts, least_words, least_repeats)

    found = scratch_name("found")
    return documents.withColumn(found, report("text")).withColumns(
        {"runs": F.col(found)["runs"], "collapsed": F.col(found)["collapsed"]}).drop(found)


def run_summary(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (``doc_id``, ``text``): its number of runs, the longest run, and two digests.

    Of equally long runs, the first with the smallest period is shown; without runs its columns are null.
    ``runs_sha256`` covers all runs, a line each, and ``collapsed_sha256`` the text without repetitions.
    """
    longest = F.expr("array_sort(runs, (x, y) -> case when x.length != y.length then int(sign(y.length - x.length)) "
                     "when x.start != y.start then int(sign(x.start - y.start)) else int(sign(x.period - y.period)) end)")
    lines = F.expr("array_join(transform(runs, x -> concat(x.start, ',', x.length, ',', x.period, '\n')), '')")
    return (with_runs(documents.select("doc_id", "text")).withColumn("longest", F.get(longest, F.lit(0)))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                    F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
