"""Finding secrets in texts, also below layers of encoding.

A text is scanned as it stands. Then a worklist unwraps what is encoded in it: percent-encoding and ``\\uXXXX`` escapes
(the whole text with the escapes replaced), base64 runs, wrapped ones too, and gzip, zlib or bzip2 data inside either. Every new layer is
scanned and unwrapped in turn until nothing new appears; a layer seen before is not opened again, which ends cycles.
Each layer carries the span of the original text that every one of its characters came from, so a secret found five
layers down is reported at the characters to remove.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
from array import array
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from basketry.llm.common import bound_batches, read_table
from basketry.llm.packed_bytes import as_text, texts_in, unpacked, unpacker_of

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# Escapes of escape signs, each hiding the next: such a chain stands for one sign, however long it is.
CHAIN = re.compile(r"%(?:25|5[cC](?:u005[cC])*+u0025){2,}+|\\(?:u005[cC]|u0025(?:25)*+5[cC]){2,}+")
ESCAPES = re.compile(rf"{CHAIN.pattern}|(?:%[0-9A-Fa-f]{{2}})+|\\u[0-9A-Fa-f]{{4}}(?:\\u[0-9A-Fa-f]{{4}})*")
# A base64 run starts with at least so many characters.
LEAST_RUN = 16
BASE64 = re.compile(rf"([A-Za-z0-9+/_-]{{{LEAST_RUN},}})={{0,2}}")
# A further line of a wrapped run, indented or quoted perhaps. Words with others behind them are no such line.
NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t>]*([A-Za-z0-9+/_-]++)={0,2}+(?![ \t]+[^\s])")
# gzip, zlib or bzip2 data in percent-encoding, which leaves letters, digits and a few marks as they are.
PACKED_ESCAPES = re.compile(r"(?:%1[fF]%8[bB]|(?:x|%78)(?:%01|%5[eE]|%9[cC]|%[dD][aA])|BZh[1-9]1AY%26SY)(?:[\w.~/+!'()*-]|%[0-9A-Fa-f]{2})*+", re.ASCII)
SPAN_TYPE = ArrayType(StructType([StructField("kind", StringType()), *[StructField(x, IntegerType()) for x in ("start", "end", "depth")]]))


def scan(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the secrets standing in ``text``, leftmost and non-overlapping within each kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def unescape(text: str) -> tuple[str, array, array] | None:
    """``text`` with its escapes replaced, and for each character where its source starts and ends; None without escapes."""
    parts, starts, ends, at = [], array("q"), array("q"), 0
    for m in ESCAPES.finditer(text):
        parts.append(text[at:m.start()])
        starts.extend(range(at, m.start()))
        ends.extend(range(at + 1, m.start() + 1))
        run = m[0]
        if CHAIN.fullmatch(run):
            plain, width, sizes = run[0], 1, [len(run)]
        elif run[0] == "%":
            # One byte at a time keeps each character with the bytes that spell it.
            plain, width = unquote_to_bytes(run).decode("utf-8", "surrogateescape"), 3
            sizes = [1 if 0xDC80 <= ord(c) <= 0xDCFF else len(c.encode()) for c in plain]
        else:
            units = b"".join(int(run[i + 2:i + 6], 16).to_bytes(2, "little") for i in range(0, len(run), 6))
            plain, width = units.decode("utf-16-le", "surrogatepass"), 6
            sizes = [2 if ord(c) > 0xFFFF else 1 for c in plain]
        parts.append(plain)
        here = m.start()
        for size in sizes:
            starts.append(here)
            here += size * width
            ends.append(here)
        at = m.end()
    if not parts:
        return None
    parts.append(text[at:])
    starts.extend(range(at, len(text)))
    ends.extend(range(at + 1, len(text) + 1))
    return "".join(parts), starts, ends


def line_bytes(lines: list[str], first: int, end: int) -> Iterator[bytes]:
    """The bytes that each of ``lines[first:end]`` adds to one base64 run; groups of four characters may cross line ends."""
    rest = ""
    for k in range(first, end):
        rest += lines[k].replace("-", "+").replace("_", "/")
        whole = len(rest) if k == end - 1 and len(rest) % 4 != 1 else len(rest) & ~3
        yield base64.b64decode(rest[:whole] + "=" * (-whole % 4))
        rest = rest[whole:]


def packed_end(lines: list[str], first: int) -> int:
    """The line after the compressed streams that start with line ``first``; ``first`` if none does."""
    end = first

    def read() -> Iterator[bytes]:
        nonlocal end
        for data in line_bytes(lines, first, len(lines)):
            end += 1
            yield data

    pieces, head = read(), next(line_bytes(lines, first, first + 1))
    while unpacker := unpacker_of(head):
        rest = []
        for _ in unpacked(unpacker, pieces if end == first else chain([head], pieces), rest):
            pass
        head = b"".join(rest)
    # Without padding, the last bytes of one stream may only come with the next line, which can be a stream of its own.
    if end - first > 1 and unpacker_of(next(line_bytes(lines, end - 1, end))):
        end -= 1
    return end


def content_end(lines: list[str], first: int) -> int:
    """The line after the compressed data or UTF-8 text that starts with line ``first``; ``first`` if neither does."""
    if (end := packed_end(lines, first)) > first:
        return end
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        for data in line_bytes(lines, first, len(lines)):
            decoder.decode(data)
            end += 1
        decoder.decode(b"", True)
    except UnicodeDecodeError:
        end = min(end, len(lines) - 1)  # from here on it is something else
    if sum(len(lines[k]) for k in range(first, end)) % 4 == 1:
        end -= 1
    return max(end, first)


def base64_texts(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, content) of the base64 runs in ``text`` that hold text; a run may be wrapped into lines.

    Wrapped lines are equally long, but for the last one and for a first one that follows something else on its line.
    """
    at = 0
    while m := BASE64.search(text, at):
        spans, ends, width = [m.span(1)], [m.end()], len(m[1])
        while ends[-1] == spans[-1][1] and (line := NEXT_LINE.match(text, ends[-1])):
            size = len(line[1])
            if size > width and len(spans) > 1:
                break
            spans.append(line.span(1))
            ends.append(line.end())
            if size < width:
                break
            width = size
        at, first, known, strange = ends[-1], 0, 0, False
        lines = [text[a:b] for a, b in spans]
        while first < len(lines):
            end = content_end(lines, first) if len(lines[first]) >= LEAST_RUN else first
            strange |= end == first and len(lines[first]) >= LEAST_RUN
            for plain in texts_in(b"".join(line_bytes(lines, first, end))):
                if len(plain) >= 8:
                    known += len(scan(plain))
                    yield spans[first][0], ends[end - 1], plain
            first = max(end, first + 1)
        if strange:
            # Text in another encoding: its lines can't be told from what follows them, so the run is read as a whole.
            plain = as_text(b"".join(line_bytes(lines, 0, len(lines))))
            if not known or len(scan(plain)) > known:
                yield spans[0][0], ends[-1], plain


def escaped_texts(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, content) of the percent-encoded compressed data in ``text``."""
    for m in PACKED_ESCAPES.finditer(text):
        data = unquote_to_bytes(m[0].replace("+", " "))
        if unpacker_of(data):
            yield from ((*m.span(), plain) for plain in texts_in(data))


class Layer(NamedTuple):
    """A text, and where in the original each character starts and ends; a number if that is the same for all of them."""

    text: str
    starts: Sequence[int] | int
    ends: Sequence[int] | int
    depth: int

    def span(self, start: int, end: int) -> tuple[int, int]:
        """What ``start:end`` of this layer is in the original."""
        return (self.starts, self.ends) if isinstance(self.starts, int) else (self.starts[start], self.ends[end - 1])


def inner_layers(layer: Layer) -> Iterator[Layer]:
    """What one step of decoding finds in ``layer``."""
    text, starts, ends, depth = layer
    if ("%" in text or "\\u" in text) and (plain := unescape(text)):
        new, froms, tos = plain
        if isinstance(starts, int):
            froms, tos = starts, ends
        elif depth:
            froms, tos = array("q", (starts[i] for i in froms)), array("q", (ends[i - 1] for i in tos))
        yield Layer(new, froms, tos, depth + 1)
    for start, end, new in chain(base64_texts(text), escaped_texts(text) if "%" in text else ()):
        yield Layer(new, *layer.span(start, end), depth + 1)


def find_secrets(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, depth) of every secret in ``text``, by start, then kind, then end; depth 0 stands unencoded.

    A span found again in another layer is reported once, at its smallest depth. Long contents of compressed data pass
    window by window, so memory stays bounded; time grows with what a text unpacks to.
    """
    found, seen = {}, set()
    # One open iterator per depth: a layer's own contents come before its neighbours, which aren't unpacked until then.
    work = [iter([Layer(text, range(len(text)), range(1, len(text) + 1), 0)])]
    while work:
        if (layer := next(work[-1], None)) is None:
            work.pop()
            continue
        if not layer.text:
            continue
        # The same content elsewhere in the text is another secret to remove, so the place belongs to the key.
        place = layer.span(0, len(layer.text))
        key = hashlib.sha256(f"{place}{layer.text}".encode("utf-8", "surrogatepass")).digest()
        if key in seen:
            continue
        seen.add(key)
        for start, kind, end in scan(layer.text):
            start, end = layer.span(start, end)
            found[start, kind, end] = min(layer.depth, found.get((start, kind, end), layer.depth))
        work.append(inner_layers(layer))
    return [(KINDS[kind], start, end, depth) for (start, kind, end), depth in sorted(found.items())]


@F.pandas_udf(SPAN_TYPE)
def secret_spans(texts: pd.Series) -> pd.Series:
    """The secrets of each text as (kind, start, end, depth), in code points; none for null texts."""
    return texts.map(lambda t: [dict(zip(("kind", "start", "end", "depth"), x, strict=True)) for x in find_secrets(t)] if t else [])


@F.pandas_udf(StringType())
def redacted(texts: pd.Series) -> pd.Series:
    """Each text with its secrets replaced by ``[SECRET]``; overlapping ones become one mark."""

    def redact(text):
        if not text or not (spans := find_secrets(text)):
            return text
        parts, done = [], 0
        for _, start, end, _ in spans:
            if start >= done:
                parts += [text[done:start], "[SECRET]"]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    return texts.map(redact)


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with secrets replaced in ``text`` and ``n_chars`` brought up to date; other columns stay."""
    bound_batches(documents)
    changed = documents.withColumn("text", redacted.asNondeterministic()("text"))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else changed


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the unencoded ones, and all spans."""
    spans = read_table(spark, data_dir, "documents").select("doc_id", secret_spans.asNondeterministic()("text").alias("found"))
    plain = F.filter("found", lambda s: s["depth"] == 0)

    def count_of(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return spans.select(
        "doc_id",
        *[count_of(kind) for kind in KINDS],
        F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["depth"] > 0)).cast("long").alias("n_encoded"))
