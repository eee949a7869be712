"""Operators that judge or change single texts. All texts, credentials and names here are made up for the tests."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import re
import time
import urllib.parse
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm.language import document_languages, identify_languages, train_language_model
from basketry.llm.line_quality import clean_lines, review
from basketry.llm.secret_scan import document_secrets, find_secrets, redact_secrets
from basketry.llm.surrogates import distinct_surrogates, replace_personal_data
from basketry.llm.toxicity import document_toxicity, fit_sentences, toxicity_of, train_toxicity_model

ODD = [(1, None), (2, ""), (None, "no id here"), (3, "same"), (3, "same"), (4, "wort " * 50_000), (5, "\n\n"), (6, "1234 !!")]
SCHEMA = "doc_id long, text string"


def wrapped(text: str, layers: int) -> str:
    for k in range(layers):
        text = [lambda t: base64.b64encode(gzip.compress(t.encode(), mtime=0)).decode(), lambda t: urllib.parse.quote(t, safe=""),
                lambda t: base64.b64encode(t.encode()).decode(), lambda t: "".join(f"\\u{ord(c):04x}" for c in t)][k % 4](text)
    return text


@pytest.mark.parametrize("layers", range(5))
def test_secrets_are_found_below_layers(layers):
    inner = wrapped("token: a1b2c3d4e5f6", layers)
    found = find_secrets(f"é before {inner} after")
    assert any(kind == "assign" and depth == layers and 9 <= start and end <= 9 + len(inner) for kind, start, end, depth in found)


def test_escaped_secret_maps_to_its_characters():
    text = "x%20token%3Dabcdefgh1 y"
    assert find_secrets(text) == [("assign", 4, 21, 1)]
    assert text[4:21] == "token%3Dabcdefgh1"


@pytest.mark.parametrize("width, packed", [(76, False), (64, False), (76, True), (64, True), (75, True)])
def test_secrets_are_found_in_wrapped_base64(width, packed):
    # A made-up credential among made-up words; the lines cut it at some place or other.
    for shift in range(0, 60, 7):
        plain = " ".join(f"w{i * i}" for i in range(40)) + "x" * shift + " token: a1b2c3d4e5f6g7h8i9 " + "tail " * 9
        code = base64.b64encode(gzip.compress(plain.encode(), mtime=0) if packed else plain.encode()).decode()
        block = "\r\n".join(code[i:i + width] for i in range(0, len(code), width))
        assert find_secrets(f"-----BEGIN DATA-----\n{block}\n-----END DATA-----") == [("assign", 21, 21 + len(block), 1)]


def test_wrapped_runs_leave_other_lines_alone():
    # Made-up credentials, each encoded on a line of its own.
    one, two = (base64.b64encode(gzip.compress(f"token: {x * 12}".encode(), mtime=0)).decode().rstrip("=") for x in "ab")
    assert find_secrets(f"{one}\n{two}\nand more") == [("assign", 0, len(one), 1), ("assign", len(one) + 1, len(one) + 1 + len(two), 1)]


@pytest.mark.parametrize("mark", ["\u00a0", "\ufeff", "\u200b", "\f", "\0"])
def test_secrets_beside_unprintable_characters(mark):
    code = base64.b64encode(f"{mark}token: a1b2c3d4e5f6".encode()).decode()  # made up
    assert find_secrets(code) == [("assign", 0, len(code), 1)]


def nested(data: bytes, levels: int) -> bytes:
    for _ in range(levels):
        data = gzip.compress(data, mtime=0)
    return data


SECRET = b"token: a1b2c3d4e5f6"  # made up, as are the texts around it


@pytest.mark.parametrize("data", [
    nested(SECRET, 2), nested(SECRET, 250), zlib.compress(zlib.compress(SECRET)), nested(b"nothing here", 1) + nested(SECRET, 1),
    nested(b"nothing here", 1) + nested(SECRET, 2), "café ".encode("latin-1") + SECRET, SECRET.decode().encode("utf-16"),
    "ключ ".encode("utf-16") + SECRET.decode().encode("utf-16-le"), nested("é".encode("latin-1") + SECRET, 1),
    nested(b"w1 " * 3_000_000 + SECRET, 1)],
    ids=["gzip twice", "gzip 250 times", "zlib twice", "second stream", "nested second stream", "latin-1", "utf-16", "utf-16 cyrillic",
         "latin-1 in gzip", "long"])
def test_secrets_are_found_in_bytes(data):
    code = base64.b64encode(data).decode()
    assert find_secrets(f"see {code} there") == [("assign", 4, 4 + len(code), 1)]


@pytest.mark.parametrize("pack", [lambda d: nested(d, 1), zlib.compress, bz2.compress])
def test_secrets_are_found_in_percent_encoded_bytes(pack):
    code = urllib.parse.quote(pack(SECRET))
    assert ("assign", 4, 4 + len(code), 1) in find_secrets(f"see {code} there")


def test_secret_in_wrapped_latin_1():
    # The secret crosses a line end behind a letter that isn't UTF-8.
    code = base64.b64encode(b"some plain words " * 9 + "é".encode("latin-1") + b" more words " * 4 + SECRET + b" tail" * 20).decode()
    cut = [code[i:i + 76] for i in range(0, len(code), 76)]
    assert any(kind == "assign" for kind, *_ in find_secrets("\n".join(cut)))


def test_cycles_end():
    assert find_secrets("%25" * 2000 + "%2525" + "A" * 5000) == []


@pytest.mark.parametrize("chain", ["%" + "25" * 100_000 + "3D", "%" + "5cu0025" * 50_000 + "3D", "\\" + "u005c" * 50_000 + "u003d"])
def test_long_chains_of_escapes_open_at_once(chain):
    began = time.monotonic()
    assert ("assign", 0, 5 + len(chain) + 12, 2) in find_secrets(f"token{chain}a1b2c3d4e5f6")
    assert time.monotonic() - began < 5


def test_plain_secrets_match_a_plain_scan(spark, small_dir):
    patterns = {"assign": r"""(?i:password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
                "access": "(?P<value>AKIA[A-Z0-9]+)", "hex": "(?P<value>[0-9a-f]+)"}
    least = {"assign": 8, "access": 16, "hex": 32}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in document_secrets(spark, small_dir).collect():
        spans = [(m.start(), list(least).index(kind), f"{kind}:{m.start()}:{m.end()}") for kind, pattern in patterns.items()
                 for m in re.finditer(pattern, texts[r.doc_id], re.ASCII) if len(m["value"]) >= least[kind]]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))
        assert r.base_sha256 == hashlib.sha256(",".join(s[2] for s in sorted(spans)).encode()).hexdigest()


def test_secret_rules():
    assert find_secrets("PassWord = 'short' AKIA1234 abcdef0123456789") == []
    assert find_secrets("api_key='12345678'") == [("assign", 0, 17, 0)]
    assert find_secrets("ſecret=12345678") == []  # only A-Z count as letters in either case
    assert [x[0] for x in find_secrets("AKIA" + "B" * 12 + " " + "0f" * 16)] == ["access", "hex"]


def test_redaction_keeps_other_columns(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in [*ODD, (9, "a token=abcdefghi b")]], SCHEMA + ", found string")
    rows = redact_secrets(docs).where("doc_id = 9").collect()
    assert [(r.text, r.found) for r in rows] == [("a [SECRET] b", "x")]
    assert redact_secrets(docs).count() == len(ODD) + 1


def test_language_on_held_out_documents(spark, small_dir):
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, small_dir).join(truth, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert got > 0.95


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    known = spark.createDataFrame([(i, f"der die das und nicht {i}", "de") for i in range(40)] + [(i + 40, f"the of and to in it {i}", "en") for i in range(40)], SCHEMA + ", lang string")
    rows = identify_languages(docs, train_language_model(known)).collect()
    assert len(rows) == len(ODD) and all((r.lang_pred == "und") == (not re.search("[a-z]", r.text or "")) for r in rows)
    empty = train_language_model(known.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, empty).collect()} == {"und"}


def test_toxicity_finds_the_offending_sentence(spark):
    rng = np.random.default_rng(1)
    calm = lambda: " ".join(rng.choice([f"w{i}" for i in range(60)], 8)) + "."
    texts = [f"{calm()} {calm()} {'rotter ' + calm() if i % 4 == 0 else calm()} {calm()}" for i in range(400)]
    model = fit_sentences(texts, np.array([int(i % 4 == 0) for i in range(400)]))
    docs = spark.createDataFrame([(1, "w1 w2. What a rotter w3. w4 w5."), *ODD], SCHEMA)
    rows = docs.select("doc_id", "text", toxicity_of(model)("text").alias("t")).collect()
    assert rows[0].t.score > 0.7 and [rows[0].text[s.start:s.end] for s in rows[0].t.sentences] == [" What a rotter w3"]
    assert all(r.t.score < 0.5 and not r.t.sentences for r in rows[1:] if r.doc_id != 4)


def test_toxicity_on_held_out_documents(spark, sf_dir):
    rows = document_toxicity(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id").where("held_out").collect()
    toxic, clean = [r.score for r in rows if r.toxic], [r.score for r in rows if not r.toxic]
    assert np.mean([np.mean([(a > b) + (a == b) / 2 for b in clean]) for a in toxic]) > 0.8
    assert sum(r.predicted for r in rows if not r.toxic) <= 0.03 * len(clean)


def test_toxicity_without_labels(spark):
    none = spark.createDataFrame([], SCHEMA + ", toxic int")
    assert train_toxicity_model(none).weights == {}


def test_line_review():
    text = "".join(" ".join(f"word{i}x{k}" for k in range(9)) + ".\n" for i in range(12))
    assert review(text)[6:8] == (False, True)
    menu = "Home | News | Sport | Travel | Food | Money | Contact\n"
    assert review(text + menu)[8] == text.rstrip("\n") + "\n"
    furniture = "".join(f"Home{i} | News{i} | Sport{i} | Travel{i} | Food{i} | Money{i}\n" for i in range(40))
    assert review(text + furniture)[6:8] == (False, False)
    assert review(None)[:7] == (0, 0, 0, 0, 0, 0, True)


@pytest.mark.parametrize("text", ["a b c a b c", "a a a a a", "a b c d", "x y z q x y z x y z", "a b c a b c", "a b\n a b\n c"])
def test_repeated_words_by_brute_force(text):
    words = re.split("[ \t-\r]+", text.strip(" "))
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    assert review(text)[4] == len(covered)


def test_clean_lines_on_odd_rows(spark):
    assert clean_lines(spark.createDataFrame(ODD, SCHEMA)).count() == 0


def test_surrogates(spark):
    rows = [(10, "Mrs. Anna Smith, +1 (248) 555-6359, A.b1@x.org"), (11, "+1 248 555 6359 or a.B1@X.org; 10.20.30.40"),
            (12, "card 4710 1864 1000 6621"), (13, "Госпожа Иванова"), *ODD]
    got = replace_personal_data(spark.createDataFrame(rows, SCHEMA), "key")
    text = {r.doc_id: r.text for r in got.collect()}
    assert got.count() == len(rows) and text[4] == dict(ODD)[4] and text[1] is None
    name, phone, mail = re.fullmatch(r"Mrs\. (\w+ \w+), (\+1 \(\d{3}\) \d{3}-\d{4}), (\S+@\S+)", text[10]).groups()
    assert name != "Anna Smith" and phone != "+1 (248) 555-6359"
    other_phone, other_mail, ip = re.fullmatch(r"(\+1 \d{3} \d{3} \d{4}) or (\S+@\S+); (\d+\.\d+\.\d+\.\d+)", text[11]).groups()
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", other_phone) and mail == other_mail and ip != "10.20.30.40"
    assert re.fullmatch(r"card 4\d{3}( \d{4}){3}", text[12]) and re.fullmatch(r"Госпожа [А-Я][а-я]+", text[13])


def test_national_phone_numbers(spark):
    # Made-up numbers; the texts after them hold none.
    phones = ["555-123-4567", "0171 1234567", "020 7946 0958", "01 23 45 67 89", "030/1234567", "(0171) 1234567", "1-555-123-4567"]
    others = ["on 01.02.2020 12:30", "2020-01-15 10", "pages 100-200", "0.5 0.25 0.125", "10 200 3000"]
    got = replace_personal_data(spark.createDataFrame([*enumerate(f"call {x}, now" for x in phones), *enumerate(others, 100)], SCHEMA), "key")
    text = {r.doc_id: r.text for r in got.collect()}
    for k, phone in enumerate(phones):
        assert text[k] != f"call {phone}, now" and re.sub(r"\d", "0", text[k]) == re.sub(r"\d", "0", f"call {phone}, now")
    assert [text[k] for k in range(100, 100 + len(others))] == others


def test_one_person_has_one_surrogate(spark):
    # Made-up people and numbers.
    rows = [(1, "Mrs. Anna Miller met Mrs. Miller and Mrs. MILLER. Yesterday Anna Miller left."), (2, "Dr. Miller; Mr. Jean-Pierre O'Neil"),
            (3, "Mr. John Fitzgerald Kennedy"), (4, "+49 30 1234567"), (5, "(248) 555-6359"), (6, "+1 248 555 6359"), (7, "4539 1488 0343 6467")]
    text = {r.doc_id: r.text for r in replace_personal_data(spark.createDataFrame(rows, SCHEMA), "key").collect()}
    given, family = re.match(r"Mrs\. (\S+) (\w+) met", text[1]).groups()
    assert text[1] == f"Mrs. {given} {family} met Mrs. {family} and Mrs. {family.upper()}. Yesterday {given} {family} left."
    assert text[2].startswith(f"Dr. {family}; Mr. ") and not re.search("Miller|Anna M|Jean|Neil", text[1] + text[2])
    assert not re.search("John|Fitzgerald|Kennedy", text[3])
    assert re.fullmatch(r"\+49 \d\d \d{7}", text[4]) and text[4] != rows[3][1]
    assert re.sub(r"\D", "", text[6]) == "1" + re.sub(r"\D", "", text[5]) and text[5] != rows[4][1]
    digits = [int(c) for c in text[7] if c.isdigit()][::-1]
    assert sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) in range(0, 200, 10) and text[7] != rows[6][1]


def test_surrogates_stay_distinct(spark):
    # 5,000 three-syllable surnames out of 4,096 must clash and be drawn again.
    names = spark.range(5000).select(F.lit("name").alias("kind"), F.concat(F.lit("fX"), "id").alias("identity"))
    got = distinct_surrogates(names, "key")
    assert got.count() == got.select("surrogate").distinct().count() == 5000


def test_id_fold_matches_crc32(spark):
    from basketry.llm.common import id_fold
    got = spark.range(50).select("id", id_fold(F.col("id"), 4).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.id).encode()) % 4 for r in got)
