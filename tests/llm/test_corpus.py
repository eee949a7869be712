"""Operators that compare, pack or archive texts. All texts here are made up for the tests."""

from __future__ import annotations

import gzip
import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from basketry.llm.components import connected_components
from basketry.llm.decontamination import leaked_items, without_leaks
from basketry.llm.jaccard_join import LEAST_PARITY_BITS, judge, near_duplicate_groups
from basketry.llm import main_text
from basketry.llm.main_text import main_texts, repeated, text_blocks
from basketry.llm.packing import TOKENIZER_FILE, BestFit, load_encoder, packed_documents
from basketry.llm.warc import archive_pages, read_archives, record, salvage

SCHEMA = "doc_id long, text string"
ODD = [(900, None), (901, ""), (902, " \n"), (903, "two words"), (904, "Two WORDS"), (905, "É b"), (906, "é b"), (None, "no id"), (907, "long " * 60_000)]


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_links(sets: dict) -> dict:
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and group[a] < group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    return group


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(3)
    rows, passage = [], [f"p{i}" for i in range(60)]
    for size in (5, 6, 8, 12, 40, 200):
        base = [f"s{size}w{i}" for i in range(size)]
        rows += [" ".join(base)] * 2 + [edited(rng, base, k % 4) for k in range(12)] + [" ".join(base[:-1])]
    rows += [" ".join(passage + [f"u{k}x{i}" for i in range(rng.choice((3, 12, 18, 60)))]) for k in range(30)]
    return [*enumerate(rows), *ODD]


def test_groups_match_brute_force(spark, documents):
    got = near_duplicate_groups(spark.createDataFrame(documents, SCHEMA)).collect()
    sets = {i: shingles(t) for i, t in documents if i is not None}
    want = smallest_links(sets)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {(i, len(s), want[i]) for i, s in sets.items()}
    assert len(got) == len(documents)


def test_parities_never_contradict_the_sets():
    rng, said = np.random.default_rng(3), set()
    for size in (8, 60, 400, 3000, 20_000):
        for share in np.linspace(0, 0.5, 26):
            a = rng.integers(0, 1 << 62, size)
            b = np.concatenate([a[int(share * size):], rng.integers(0, 1 << 62, int(share * size * rng.random() * 1.2))])
            similar = 4 * len(np.intersect1d(a, b)) >= 3 * len(np.union1d(a, b))
            parities = []
            for x in (a, b):
                bits = max(LEAST_PARITY_BITS, 1 << len(x).bit_length())
                parities.append(np.packbits(np.bincount(x & (bits - 1), minlength=bits) & 1).tobytes())
            told = judge(*parities, len(a) + len(b))
            assert told is None or told == similar
            said.add((size, told))
    assert {(3000, True), (3000, False), (20_000, True), (8, None)} <= said


def test_groups_of_nothing(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_chains_connect(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b")
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_leaks_match_brute_force(spark):
    rng = random.Random(5)
    items = [(k, " ".join(f"q{k}w{i}" for i in range(size))) for k, size in enumerate((3, 5, 9, 30, 40))]
    documents = [(k, " ".join([f"d{k}x{i}" for i in range(rng.randrange(300))] + edited(rng, items[k % 5][1].split(), k % 3).split() + ["end"])) for k in range(60)]
    documents += [(100, items[0][1]), *ODD]
    got = leaked_items(spark.createDataFrame(documents, SCHEMA), spark.createDataFrame([*items, (None, "x"), (9, None)], "item_id long, text string"))
    want = {(d, i) for d, t in documents if d is not None for i, q in items if 4 * len(shingles(t) & shingles(q)) >= 3 * len(shingles(q))}
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want
    kept = without_leaks(spark.createDataFrame(documents, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert kept.count() == len(documents) - len({d for d, _ in want})


def test_encoder_agrees_with_the_tokenizers_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    whole = Tokenizer.from_file(path)
    rng, encode = random.Random(1), load_encoder(path)
    alphabet = "aAéßñ .,'\n\t\r ’ 012²½$%ªº-_s't語и\U0001f600"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(3000)] + ["<|endoftext|> it's", "x" * 5000, " " * 999]
    assert all(encode(t) == whole.encode(t, add_special_tokens=False).ids for t in texts)


def test_packing_round_trip(spark, documents):
    rows = packed_documents(spark.createDataFrame([d for d in documents if d[0] is not None], SCHEMA)).collect()
    encode = load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in documents:
        if doc_id is not None:
            ids, at = np.array([*encode(text or ""), 0], "<u4"), 0
            for k, r in enumerate(sorted(pieces[doc_id], key=lambda r: r.piece)):
                assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(ids[at:at + r.length].tobytes()))
                at += r.length
            assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


def test_best_fit_bounds_open_sequences():
    rng, bins = random.Random(2), BestFit(100, 5)
    lengths = [rng.randrange(1, 101) for _ in range(3000)]
    for n in lengths:
        bins.place(n)
        assert bins.n_open <= 5 and bins.n_open == sum(map(len, bins.open))
    assert bins.made < 1.15 * sum(lengths) / 100


def test_salvage_skips_only_damaged_records():
    records = [record(str(i), f"http://x/{i}", random.Random(i).randbytes(2000 * i), None) for i in range(1, 7)]
    ends = np.cumsum([len(r) for r in records]).tolist()
    data = bytearray(b"".join(records))
    data[ends[1] + 700] ^= 255
    data = bytes(data[:ends[4] - 50]) + bytes(data[ends[4]:]) + b"tail"
    found = list(salvage(pa.BufferReader(data), len(data)))
    assert [r["record_id"] for _, _, r, _ in found if r] == ["1", "2", "4", "6"]
    assert [(a, b) for a, b, r, _ in found if not r] == [(ends[1], ends[2]), (ends[3], ends[4] - 50), (ends[5] - 50, len(data))]
    assert [a for a, *_ in found] == [0, *[b for _, b, *_ in found[:-1]]]


def test_members_with_several_records():
    plain = [gzip.decompress(record(str(i), f"http://x/{i}", random.Random(i).randbytes(300_000 * (i % 3) + 9), None)) for i in range(1, 10)]

    def read(data):
        found = list(salvage(pa.BufferReader(data), len(data)))
        return [r["record_id"] for _, _, r, _ in found if r], [why for *_, why in found if why], found

    whole, last = gzip.compress(b"".join(plain)), record("last", "http://x/last", b"end", None)
    ids, gaps, found = read(whole + last)
    assert ids == [*"123456789", "last"] and not gaps
    assert found[8][:2] == (0, len(whole)) and found[9][:2] == (len(whole), len(whole) + len(last))
    # Deliberately damaged: one record before packing, then the packed data.
    spoilt = [*plain[:3], plain[3][:-9] + b"?" + plain[3][-8:], *plain[4:]]
    assert read(gzip.compress(b"".join(spoilt)) + last)[:2] == ([*"12356789", "last"], ["wrong digest"])
    ids, gaps, _ = read(whole[:len(whole) // 2] + last)
    assert ids[:4] == [*"1234"] and ids[-1] == "last" and len(ids) < 9 and len(gaps) == 1


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/1", "same"), (2, "http://a/2\n", "same"), (3, None, None), (4, "", ""), (5, "u", "é" * 100_000), (None, "u", "x")]
    archived = archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "warc"))
    rows = {r.record_id: r for r in archived.collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in rows.items()} == {
        "1": ("response", None, 4), "2": ("revisit", "1", 4), "3": ("response", None, 0), "4": ("revisit", "3", 0),
        "5": ("response", None, 200_000), "": ("response", None, 1)}
    again = read_archives(archived.select("path").distinct()).where("record_id = '5'").first()
    assert bytes(again.payload).decode() == "é" * 100_000


def test_marked_articles_are_kept_whole():
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><div class='ad'>buy</div><article><h1>Head &amp; more</h1><p><b>one\n two<br>"
            "<p>three<form>ask</form><div class='comments'>first!</div></article><footer>(c)</footer><script>var t='</p>'</script>")
    assert text_blocks(page) == (True, ["Head & more", "one two", "three"])


@pytest.mark.parametrize("wrapper", ["div class='site has-sidebar'", "form id='aspnetForm'", "div class='social-issues'", "div class='sidebar'"])
def test_articles_survive_any_wrapper(wrapper):
    page = f"<body><{wrapper}><nav>menu</nav><article><p>text</p></article><aside><article>teaser</article></aside></{wrapper.split()[0]}>"
    assert text_blocks(page) == (True, ["text"])


def test_unclosed_tags_take_linear_time():
    began = time.process_time()
    assert text_blocks("<div class='page no-sidebar'><p>text</p>" + "<a " * 30_000)[1][0] == "text"
    assert time.process_time() - began < 5


def test_repeats_by_brute_force():
    rng = random.Random(4)
    words, pages = np.array([rng.randrange(3) for _ in range(300)]), np.repeat(np.arange(6), 50)
    runs = {i: tuple(words[i:i + 7]) for i in range(294) if pages[i] == pages[i + 6]}
    want = {j for i in runs for k in runs if pages[i] != pages[k] and runs[i] == runs[k] for j in range(i, i + 7)}
    assert set(np.flatnonzero(repeated(words, pages, 7))) == want


def test_unmarked_pages_lose_what_they_share(spark):
    shared = "This notice stands on every page of the whole site today."
    pages = [(i, f"http://h/{i}", f"<div>{shared}</div><p>text{i} of{i} page{i}") for i in range(3)] + [(7, None, None), (8, "http://h/8", "")]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"text{i} of{i} page{i}" for i in range(3)}, 7: "", 8: ""}


def test_large_hosts_lose_what_small_ones_lose(spark, monkeypatch):
    rng = random.Random(6)
    notices = [" ".join(f"n{k}x{i}" for i in range(rng.randrange(6, 30))) for k in range(30)]
    # Each notice stands on two pages or so, in the midst of words of their own.
    pages = [(k // 2 if k < 6 else k, f"http://h{k % 7 // 6}/{k}", "".join(f"<p>own{k} {rng.choice(notices)} of{k}</p>" for _ in range(2))) for k in range(60)]
    pages = spark.createDataFrame([*pages, pages[9], (None, None, "<p>few words</p>")], "page_id long, url string, html string")

    def texts():
        return sorted(map(str, main_texts(pages).collect()))

    whole = texts()
    monkeypatch.setattr(main_text, "WORDS_PER_TASK", 100)
    assert texts() == whole and len(whole) == 62
    monkeypatch.setattr(main_text, "WORDS_PER_TASK", 0)
    assert texts() == whole
