"""Spelling variants: which words of a corpus differ by one letter, and which of them are likely misspellings.

Words are compared many at a time. A vocabulary is held as one bitset for each position and letter, with a bit for every
word that has this letter there. Reading a word letter by letter, ``exact`` keeps the words that agree so far, and two more
sets those with one error so far: ``replaced`` for a differing letter, ``longer`` for a letter too many, which shifts all
later positions by one.

A vocabulary of any size is cut into groups, each with an index of its own. Two words that one edit connects agree in the
first or in the second half of their letters, so every word goes into a group for either half. Where too many words agree
in a half, the other half is halved again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import bound_batches
from basketry.sources.sinks import write_table

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_LETTERS = 7
LEAST_COUNT = 2
# How many times a form must be as frequent as its variant.
LEAST_RATIO = 10
# Words compared with one another at a time, on average, and how many times as many make a group too large.
WORDS_PER_GROUP = 2000
GROUP_EXCESS = 5


def vocabulary(texts: DataFrame) -> DataFrame:
    """``(word, n)``: the words of the column ``text`` with LEAST_LETTERS or more letters, found LEAST_COUNT times or more.

    A word is a maximal run of LETTERS with A-Z in lower case.
    """
    runs = texts.select(F.explode(F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{LEAST_LETTERS},}})"), F.lit(1))).alias("run"))
    written = runs.groupBy("run").count()
    return (written.groupBy(F.translate("run", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.sum("count").alias("n"))
            .where(F.col("n") >= LEAST_COUNT))


def near_in_group(words: list[str], compared: list[str]) -> Iterator[tuple[str, str]]:
    """Pairs of one of ``compared`` and one of ``words`` that replacing a letter of the first, or adding one, connects."""
    places: dict[tuple[int, str], list[int]] = defaultdict(list)
    sizes: dict[int, list[int]] = defaultdict(list)
    for number, word in enumerate(words):
        sizes[len(word)].append(number)
        for place in enumerate(word):
            places[place].append(number)

    def bitset(numbers: list[int]) -> int:
        flags = np.zeros(len(words), np.uint8)
        flags[numbers] = 1
        return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")

    index = {place: bitset(numbers) for place, numbers in places.items()}
    of_size = defaultdict(int, {size: bitset(numbers) for size, numbers in sizes.items()})
    for word in compared:
        exact, replaced, longer = of_size[len(word)] | of_size[len(word) + 1], 0, 0
        for i, letter in enumerate(word):
            here, shifted = index.get((i, letter), 0), index.get((i + 1, letter), 0)
            longer = (longer | exact) & shifted
            replaced = replaced & here | exact & ~here
            exact &= here
        found = replaced & of_size[len(word)] | (longer | exact) & of_size[len(word) + 1]
        while found:
            last = found.bit_length() - 1
            found ^= 1 << last
            yield word, words[last]


def halves(words: DataFrame) -> DataFrame:
    """Two rows for each row of ``words`` (``word``, ``size``, ``low``, ``high``): the edit is in its first or second half.

    ``size`` is the length of the shorter word of a pair; only its letters from ``low`` to ``high`` may differ.
    """
    middle = F.expr("(low + high) div 2")
    return words.select("word", "size", F.explode(F.array(
        F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))).alias("half")).select("word", "size", "half.*")


def in_groups(words: DataFrame, words_per_group: int) -> DataFrame:
    """``words`` with their ``group``: two words agree outside ``low`` to ``high`` only if they are in the same one."""
    groups = 1 + words.count() // words_per_group
    agreed = F.xxhash64("size", "low", "high", F.expr("left(word, low)"), F.expr("right(word, size - high)"))
    return write_table(words.withColumn("group", F.pmod(agreed, F.lit(groups))), "spelling_groups")


def near_words(words: DataFrame, words_per_group: int = WORDS_PER_GROUP) -> DataFrame:
    """``(word, near)`` in both directions for all of ``words`` (distinct, in ``word``) that differ by one edit.

    An edit inserts, deletes or replaces one code point.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        shorter = group["word"][group["word"].str.len() == group["size"]]
        pairs = list(near_in_group(group["word"].unique().tolist(), shorter.unique().tolist()))
        return pd.DataFrame(pairs, columns=["word", "near"], dtype=object)

    length = F.length("word")
    left = halves(words.select("word", F.explode(F.array(length, length - 1)).alias("size")).select(
        "word", "size", F.lit(0).alias("low"), F.col("size").alias("high")))
    pairs = None
    while True:
        grouped = in_groups(left, words_per_group)
        # Words that may differ in one letter only can't be told apart further; the alphabet bounds their number.
        large = grouped.groupBy("group").agg(F.count("*").alias("words"), F.max(F.expr("high - low")).alias("open")).where(
            (F.col("words") > GROUP_EXCESS * words_per_group) & (F.col("open") > 1)).select("group")
        found = grouped.join(large, "group", "left_anti").groupBy("group").applyInPandas(compare, "word string, near string")
        pairs = found if pairs is None else pairs.union(found)
        if large.isEmpty():
            break
        left = halves(grouped.join(large, "group", "left_semi"))
    return pairs.union(pairs.select("near", "word")).where("word != near").distinct()


def spelling_variants(texts: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of the ``vocabulary`` of ``texts`` (``text``).

    ``n`` counts the word's occurrences and ``n_near`` the words that one edit makes of it. ``form`` is its most frequent
    near word (of several, the first in code-point order) if that is LEAST_RATIO times as frequent, and ``form_n`` that
    word's count; both are null otherwise. ``root`` is where forms of forms end, the word itself if it has none. Null texts
    have no words.
    """
    bound_batches(texts)
    words = write_table(vocabulary(texts), "vocabulary")
    near = near_words(words.select("word"))
    best = near.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    wins = -F.col("best.less") >= LEAST_RATIO * F.col("n")
    forms = write_table(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(wins, F.col("best.near")).alias("form"),
        F.when(wins, -F.col("best.less")).alias("form_n")), "word_forms")

    # Every step doubles how far a root looks ahead. Counts grow tenfold from form to form, so chains are short.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = write_table(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
