"""Exact Jaccard similarity join of documents on word shingles, and the groups its links form.

The join is size-aware. Every set is sorted by one global order that puts frequent shingles last. Two sets that are
similar enough must then share a shingle among the first few of both, and two shingles among one more. Small sets are
therefore indexed under every pair of their first shingles, which few unrelated sets share, and large ones under single
shingles, whose inverted lists are scanned; the boundary is the size at which the two together cost least.

Groups of thousands of similar texts are never expanded into all pairs. Equal sets are represented by one document. Of
each list, all members are first compared with one leader, or with several where many stay apart; after that, only pairs
that are still in different groups are. Every link between different groups is thus found, and every link that would join what is joined already is not
needed.
"""

from __future__ import annotations

import zlib
from math import comb, exp, log

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from basketry.llm.common import bound_batches, read_table
from basketry.llm.components import connected_components
from basketry.llm.shingles import WordHashes, shingle_hashes
from basketry.sources.sinks import write_table

SIMILARITY = (3, 4)  # as a fraction: at least 75 of 100
CELLS = 1 << 22
SLICES = 64
TOKEN_BYTES = 6
LEAST_PARITY_BITS = 512
# Sets count as similar without being compared if that is wrong less often than two 64-bit hashes agree by chance.
CERTAINTY = 64 * log(2)
# How many further leaders crowded lists get at a time.
LEADERS = 8
# Pairs of a set's first shingles grow with the square of its size: beyond this size they always cost more than lists.
LARGEST_SMALL_SET = 256


def common_least(size: int | np.ndarray) -> int | np.ndarray:
    """How many shingles a set of ``size`` shares with any set similar to it, at least."""
    return -(-SIMILARITY[0] * size // SIMILARITY[1])


def frequency_levels(documents: DataFrame) -> np.ndarray:
    """For each of CELLS hash cells, 0 for ordinary shingles and more for frequent ones, over all documents.

    Shingles are counted in a table of fixed size. A cell stands out when it holds more than chance explains; its level
    is the logarithm of the excess. The result orders shingles; a wrong level costs time, never a link.
    """

    def count(frames):
        hashes, cells = WordHashes(), np.zeros(CELLS, np.int32)
        for frame in frames:
            for text in frame["text"]:
                # Shingles of one text are distinct, but two may share a cell; counting such a cell once is close enough.
                cells[shingle_hashes(text, hashes) & np.uint64(CELLS - 1)] += 1
        for k, part in enumerate(np.split(cells, SLICES)):
            if part.any():
                yield pd.DataFrame({"slice": [k], "cells": [zlib.compress(part.astype(np.int64).tobytes(), 1)]})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zlib.decompress(x), np.int64) for x in frame["cells"])
        return pd.DataFrame({"slice": frame["slice"][:1], "cells": [zlib.compress(total.tobytes(), 1)]})

    parts = documents.select("text").mapInPandas(count, "slice int, cells binary")
    # Sums of sums: no task adds up more than about a thousand tables.
    spread = parts.withColumn("g", F.pmod(F.spark_partition_id(), F.lit(1 + parts.rdd.getNumPartitions() // 1000)))
    sums = spread.groupBy("slice", "g").applyInPandas(lambda f: add(f), "slice int, cells binary")
    totals = np.zeros((SLICES, CELLS // SLICES), np.int64)
    for row in sums.toLocalIterator():
        totals[row["slice"]] += np.frombuffer(zlib.decompress(row["cells"]), np.int64)
    cells = totals.ravel()
    usual = np.median(cells)
    excess = cells - usual
    return np.where(excess > 6 * np.sqrt(usual) + 3, np.log2(np.maximum(excess, 1)).astype(np.int64) + 1, 0).astype(np.uint8)


def shingle_sets(documents: DataFrame, levels: np.ndarray) -> DataFrame:
    """``(doc_id, n, k1, k2, common, parity, head)``: what the search needs of each document's shingle set.

    ``k1, k2`` identify the set. ``head`` packs the hashes of its first shingles, rare ones first, and ``common``
    estimates how long their inverted lists are. ``parity`` has a bit for each hash cell, about as many as shingles, set
    if an odd number of shingles fell there: where two sets' bits differ, so do the sets. Whole sets aren't stored, as few
    are ever compared.
    """
    shared = documents.sparkSession.sparkContext.broadcast(levels)

    def sets(frames):
        hashes, level = WordHashes(), shared.value
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"].array, frame["text"], strict=True):
                found = shingle_hashes(text, hashes)
                n, of = len(found), level[found & np.uint64(CELLS - 1)].astype(np.uint64)
                ordered = np.sort(of << np.uint64(48) | found >> np.uint64(16))
                head = ordered[:n - common_least(n) + 2]
                first = head[:n - common_least(n) + 1] >> np.uint64(48)
                bits = max(LEAST_PARITY_BITS, 1 << n.bit_length())
                key = xxhash.xxh3_128_digest(found.tobytes())
                rows.append((doc_id, n, int.from_bytes(key[:8], "little", signed=True),
                             int.from_bytes(key[8:], "little", signed=True), float(np.exp2(first[first > 0]).sum()),
                             np.packbits(np.bincount(found & np.uint64(bits - 1), minlength=bits) & 1).tobytes(),
                             head.view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes()))
            out = pd.DataFrame(rows, columns=["doc_id", "n", "k1", "k2", "common", "parity", "head"])
            yield out.astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        sets, "doc_id long, n long, k1 long, k2 long, common double, parity binary, head binary")


def unpacked(tokens: bytes) -> np.ndarray:
    wide = np.zeros((len(tokens) // TOKEN_BYTES, 8), np.uint8)
    wide[:, :TOKEN_BYTES] = np.frombuffer(tokens, np.uint8).reshape(-1, TOKEN_BYTES)
    return wide.view(np.uint64).ravel()


def small_set_boundary(sets: DataFrame) -> int:
    """The set size up to which indexing pairs of shingles costs less than scanning lists; 0 if it never does."""
    sizes = {r["n"]: (r["sets"], r["common"]) for r in sets.where(F.col("n").between(1, LARGEST_SMALL_SET)).groupBy("n")
             .agg(F.count("*").alias("sets"), F.sum("common").alias("common")).collect()}

    def cost(boundary: int) -> float:
        total = 0.0
        for n, (count, common) in sizes.items():
            first = n - common_least(n) + 1
            total += count * comb(first + 1, 2) * (n <= boundary)
            total += (count * first + common) * (n > boundary * SIMILARITY[0] / SIMILARITY[1])
        return total

    return min([0, *sorted(sizes)], key=cost)


def index_keys(sets: DataFrame, boundary: int) -> DataFrame:
    """``(key, doc_id, n, rest)``: what each set is indexed under.

    ``rest`` is how many shingles it can share with a set if those of the key are the first that both have.
    """
    spread = np.uint64(0xC2B2AE3D27D4EB4F)

    def keys(frames):
        for frame in frames:
            ids, found, rest = [], [], []
            for n, tokens in zip(frame["n"], frame["head"], strict=True):
                first = n - common_least(n) + 1
                head = unpacked(tokens)
                own, left = [], []
                if n <= boundary:
                    i, j = np.triu_indices(len(head), 1)
                    own.append((head[i] * spread ^ head[j]) * spread | np.uint64(1))
                    left.append(n - j + 1)
                if n > boundary * SIMILARITY[0] / SIMILARITY[1]:
                    own.append(head[:first] << np.uint64(1))
                    left.append(n - np.arange(first))
                found.append(np.concatenate(own))
                rest.append(np.concatenate(left))
                ids.append(len(found[-1]))
            if found:
                yield pd.DataFrame({"key": np.concatenate(found).view(np.int64), "doc_id": np.repeat(frame["doc_id"].to_numpy(np.int64), ids),
                                    "n": np.repeat(frame["n"].to_numpy(), ids), "rest": np.concatenate(rest)})

    return sets.where("n > 0 and doc_id is not null").select("doc_id", "n", "head").mapInPandas(
        keys, "key long, doc_id long, n int, rest int")


def may_link(a: str, b: str) -> str:
    """SQL: sets ``a`` and ``b`` are close enough in size, and can share enough shingles from their key on."""
    both = f"({a}.n + {b}.n)"
    return (f"{a}.n * {SIMILARITY[1]} >= {b}.n * {SIMILARITY[0]} and {b}.n * {SIMILARITY[1]} >= {a}.n * {SIMILARITY[0]} and "
            f"least({a}.rest, {b}.rest) * {sum(SIMILARITY)} >= {SIMILARITY[0]} * {both}")


def divided(table: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``table`` whose ``doc_id`` may be among ``ids`` (``doc_id``), and those where it surely isn't.

    A bitmap of fixed size tells them apart without moving ``table``. It lets a few more rows into the first part.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 24))
    word, bit = F.floor(place / 63).cast("int"), F.pmod(place, F.lit(63)).cast("int")
    words = ids.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    marked = table.withColumns({"word": word, "bit": bit}).join(F.broadcast(words), "word", "left")
    found = F.expr("coalesce(shiftright(bits, bit) & 1 = 1, false)")
    return marked.where(found).select(table.columns), marked.where(~found).select(table.columns)


def rows_of(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """The rows of ``table`` (``doc_id``, ...) that ``pairs`` (a, b) need, and perhaps a few more."""
    return divided(table, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")))[0]


def whole_sets(documents: DataFrame) -> DataFrame:
    """``(doc_id, n, hashes)``: the whole shingle set of each of ``documents``."""

    def sets(frames):
        known = WordHashes()
        for frame in frames:
            found = [shingle_hashes(text, known) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n": [len(x) for x in found], "hashes": [x.tobytes() for x in found]})

    return documents.mapInPandas(sets, "doc_id long, n long, hashes binary")


def judge(x: bytes, y: bytes, total: int) -> bool | None:
    """What the parities of two sets with ``total`` shingles tell: similar, not similar, or None for neither.

    Differing bits prove as many differing shingles. The other way round, too few of them are next to impossible if the sets
    differ by more than they may: the bits are then close to independent, with a known share that differs.
    """
    a, b = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    bits, differing = 8 * len(a), int(np.bitwise_count(a ^ b).sum())
    allowed = total * (SIMILARITY[1] - SIMILARITY[0]) // sum(SIMILARITY)
    if differing > allowed:
        return False
    share, usual = differing / bits, (1 - exp(-2 * (allowed + 1) / bits)) / 2
    if share >= usual:
        return None
    surprise = (share * log(share / usual) if share else 0) + (1 - share) * log((1 - share) / (1 - usual))
    return True if bits * surprise > CERTAINTY + 1 + log(allowed + 1) / 2 else None


@F.pandas_udf(BooleanType())
def judged(x: pd.Series, y: pd.Series, total: pd.Series) -> pd.Series:
    return pd.Series([judge(*row) for row in zip(x, y, total, strict=True)], dtype=object)


@F.pandas_udf(BooleanType())
def similar(x: pd.Series, y: pd.Series) -> pd.Series:
    def test(p, q):
        p, q = np.frombuffer(p, np.uint64), np.frombuffer(q, np.uint64)
        common = len(np.intersect1d(p, q, assume_unique=True))
        return SIMILARITY[1] * common >= SIMILARITY[0] * (len(p) + len(q) - common)

    return pd.Series([test(p, q) for p, q in zip(x, y, strict=True)], dtype=bool)


def verified(pairs: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle sets are similar enough.

    The parities decide most pairs. Only the texts of the others are read again and compared as whole sets.
    """
    def joined(pairs: DataFrame, near: DataFrame, column: str) -> DataFrame:
        return (pairs.join(near.select(F.col("doc_id").alias("a"), F.col("n").alias("m"), F.col(column).alias("x")), "a")
                .join(near.select(F.col("doc_id").alias("b"), "n", F.col(column).alias("y")), "b"))

    pairs = write_table(pairs.distinct(), "candidate_pairs")
    close = joined(pairs, rows_of(pairs, sets), "parity").withColumn("similar", judged("x", "y", F.col("m") + F.col("n")))
    close = write_table(close.where("similar is not false").select("a", "b", "similar").distinct(), "close_pairs")
    doubtful = close.where("similar is null")
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    whole = write_table(whole_sets(rows_of(doubtful, texts)), "compared_sets")
    return close.where("similar").select("a", "b").union(joined(doubtful, whole, "hashes").where(similar("x", "y")).select("a", "b"))


def drawn_leader(seed: int) -> Column:
    """Aggregate: the member of a list whose hash, which follows from ``seed``, is smallest."""
    return F.min(F.struct(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "n", "rest"))


def linkable(pairs: DataFrame) -> DataFrame:
    """``(a, b)`` of those ``pairs`` (structs ``m`` and ``l`` with ``doc_id``, ``n``, ``rest``) that may link."""
    return pairs.where("m.doc_id != l.doc_id").where(may_link("m", "l")).select(
        F.least("m.doc_id", "l.doc_id").alias("a"), F.greatest("m.doc_id", "l.doc_id").alias("b"))


def pairs_with_leaders(members: DataFrame, lists: DataFrame, seed: int, leaders: int) -> DataFrame:
    """Pairs (a, b) of each of ``members`` with ``leaders`` members of one list, drawn by hashes that follow from ``seed``.

    Similar documents meet in very many lists, which would all give the same pairs. So each goes by the list in which most
    members are ``outside`` the largest group.
    """
    once = members.groupBy("doc_id", "n").agg(F.max(F.struct("outside", "key", "rest")).alias("in")).select(
        "in.key", F.struct("doc_id", "n", "in.rest").alias("m"))
    chosen = lists.join(once.select("key").distinct(), "key", "left_semi").groupBy("key").agg(
        F.array(*[drawn_leader(seed + k) for k in range(leaders)]).alias("l"))
    return linkable(once.join(chosen, "key").select("m", F.explode("l").alias("l")))


def group_lists(lists: DataFrame, links: DataFrame) -> DataFrame:
    """The ``lists`` whose members are in several groups.

    Adds each member's ``component`` by ``links``, the list's largest one, ``main``, the number of ``members`` and how
    many are ``outside`` the largest.
    """
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    grouped = write_table(lists.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "grouped_lists")
    sizes = grouped.groupBy("key", "component").count().groupBy("key").agg(
        F.max(F.struct("count", "component")).alias("most"), F.sum("count").alias("members")).where("members > most.count")
    return write_table(grouped.join(sizes.select("key", F.col("most.component").alias("main"), "members",
                                                 (F.col("members") - F.col("most.count")).alias("outside")), "key"), "open_lists")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``documents`` (``doc_id``, ``text``).

    Documents link when their sets of five-word shingles have a Jaccard similarity of 0.75 or more; ``component_id`` is
    the smallest id that links lead to. Texts without words have no shingles and link with nothing. Rows that repeat an
    id are treated like any others; a null id gets a null group unless an equal text has an id.
    """
    bound_batches(documents)
    sets = write_table(shingle_sets(documents, frequency_levels(documents)), "shingle_sets")
    equal = sets.where("n > 0").groupBy("k1", "k2").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"))
    members = sets.select("doc_id", "n", "k1", "k2").join(equal.where("copies > 1"), ["k1", "k2"], "left").select(
        "doc_id", "n", "k1", "k2", F.coalesce("rep", "doc_id").alias("rep"))
    members = write_table(members, "set_members")
    # Of equal sets only one is indexed.
    copies = members.where("doc_id != rep").select("doc_id", "k1", "k2")
    doubtful, single = divided(sets, copies)
    single = single.union(doubtful.join(copies, ["doc_id", "k1", "k2"], "left_anti").select(sets.columns))

    # The first leader of each list needs the same columns as the list itself, so both come from one shuffle.
    keys = index_keys(single, small_set_boundary(single)).repartition("key")
    first = keys.groupBy("key").agg(F.count("*").alias("members"), drawn_leader(0).alias("l")).where("members > 1")
    led = write_table(keys.join(first.select("key", F.struct("l.doc_id", "l.n", "l.rest").alias("l")), "key"), "inverted_lists")
    lists = led.select(keys.columns)

    # First every member of a list with its leader.
    pairs = linkable(led.select(F.struct("doc_id", "n", "rest").alias("m"), "l"))
    links = write_table(verified(pairs, sets, documents), "links")
    # Near copies of one text may be too far from that leader, but close to others: crowded lists get more leaders, as
    # long as these at least halve what is left to compare.
    left, before, seed = group_lists(lists, links), None, 1
    while True:
        crowded = left.where(F.col("outside") > LEADERS)
        work = crowded.where("component != main").agg(F.sum("members")).first()[0] or 0
        if not work or before is not None and work * 2 > before:
            break
        more = verified(pairs_with_leaders(crowded.where("component != main"), crowded, seed, LEADERS), sets, documents)
        links = write_table(links.union(more), "links")
        left, before, seed = group_lists(lists, links), work, seed + LEADERS

    # Then what is not in the largest group of its list, with all of the list that is in another group.
    rest = (left.where("component != main").alias("m").join(left.alias("l"), "key").where("m.component != l.component")
            .where(may_link("m", "l")).select(F.least("m.doc_id", "l.doc_id").alias("a"), F.greatest("m.doc_id", "l.doc_id").alias("b")))
    more = write_table(verified(rest, sets, documents), "links")
    groups = connected_components(links.union(more)).withColumnRenamed("node", "rep")
    return members.join(groups, "rep", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "rep").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
