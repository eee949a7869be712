"""Runs of repeated words. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np
import pytest

from basketry.llm.periodic_runs import find_runs, run_summary, with_runs


def runs_by_scanning(words, least_words=6, least_repeats=4):
    found = set()
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(least_words, least_repeats * period) and not smaller:
                found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least_words, least_repeats", [(6, 4), (2, 2), (9, 3)])
def test_runs_match_scanning(least_words, least_repeats):
    rng = random.Random(1)
    for _ in range(600):
        letters, size = rng.choice((1, 2, 3)), rng.randrange(60)
        words = [rng.randrange(letters) for _ in range(size)]
        period, start = rng.randrange(1, 6), rng.randrange(61)
        for i in range(start + period, size):
            words[i] = words[i - period]
        got = find_runs(np.array(words, np.int64), least_words, least_repeats)
        assert list(map(tuple, got.tolist())) == runs_by_scanning(words, least_words, least_repeats)


def test_one_repeated_word_takes_linear_time():
    began = time.process_time()
    words = np.ones(400_000, np.int64)
    words[200_000] = 0
    assert find_runs(words).tolist() == [[0, 200_000, 1], [200_001, 199_999, 1]]
    assert time.process_time() - began < 60


def test_texts_keep_one_period(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one two three"), (5, "x a b  a b a b\na b y"), (5, "x a b  a b a b\na b y"),
            (6, "no " * 6 + "yes"), (None, "É " * 5 + "é"), (7, "so it goes " * 100_000)]
    # A second column called runs is replaced; others stay.
    documents = spark.createDataFrame([(*row, "old", 1.5) for row in rows], "doc_id long, text string, runs string, extra double")
    got = sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed, r.extra) for r in with_runs(documents).collect())
    assert got == sorted([("1", [], "", 1.5), ("2", [], "", 1.5), ("3", [], "", 1.5), ("4", [], "one two three", 1.5),
                          *[("5", [(1, 8, 2)], "x a b y", 1.5)] * 2, ("6", [(0, 6, 1)], "no yes", 1.5),
                          ("None", [], "É É É É É é", 1.5), ("7", [(0, 300_000, 3)], "so it goes", 1.5)])
    summary = {r.doc_id: r for r in run_summary(documents).collect()}
    assert summary[5][1:6] == (1, 1, 8, 2, 4000) and summary[4][1:6] == (0, None, None, None, None)
    assert summary[5].runs_sha256 == hashlib.sha256(b"1,8,2\n").hexdigest()
    assert summary[1].collapsed_sha256 == summary[1].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_summary(documents.limit(0)).count() == 0


def test_the_longest_run_wins_then_the_first(spark):
    text = "a a a a a a b c c c c c c c d d d d d d d"
    row = run_summary(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row[1:5] == (3, 7, 7, 1)
