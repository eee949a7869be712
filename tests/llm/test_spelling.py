"""Spelling variants, compared with a plain search. All words here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from basketry.llm.spelling import near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:])


@pytest.fixture(scope="module")
def words():
    rng = random.Random(1)
    found = {"".join(rng.choices("abé", k=rng.choice((7, 8, 9)))) for _ in range(150)}
    found |= {"a" * k for k in range(7, 12)} | {"a" * k + "b" + "a" * (8 - k) for k in range(9)}
    for word in sorted(found)[:60]:
        at = rng.randrange(len(word))
        found |= {word[:at] + "x" + word[at:], word[:at] + "y" + word[at + 1:]}
    return sorted(found)


@pytest.mark.parametrize("words_per_group", [5, 1000])
def test_near_words_match_a_plain_search(spark, words, words_per_group):
    got = near_words(spark.createDataFrame([(w,) for w in words], "word string"), words_per_group).collect()
    assert sorted(map(tuple, got)) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_variants_match_a_plain_search(spark, words):
    rng = random.Random(2)
    text = [w for w in words for _ in range(rng.choice((1, 2, 3, 25, 400)))]
    rng.shuffle(text)
    texts = [" ".join(text[k::7]) for k in range(7)] + [None, "", "short one", "ABCDEFGH abcdefgh, abcdefgh-ÀBCDEFGHI àbcdefghi", "q" * 100_000]
    got = {r.word: r for r in spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, word long")).collect()}
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = {w: n for w, n in Counter(lowered).items() if n > 1 and len(w) > 6}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: x for w, x in best.items() if counts[x] >= 10 * counts[w]}
    assert set(got) == set(counts) and counts["abcdefgh"] == 3
    assert any(form.get(x) for x in form.values())
    for word, row in got.items():
        root = word
        while root in form:
            root = form[root]
        assert row[1:] == (form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word)))


def test_no_texts(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
