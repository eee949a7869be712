"""Web archives: writing pages as WARC records and reading archives back, damaged ones included.

The writer stores each distinct payload once; pages with the same payload become revisit records that refer to it. The
reader checks every record. Where a check fails it searches on for the next place at which a sound record starts, goes on
from there, and reports the bytes in between as a gap, so that damage costs the records it touches and no others.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import bound_batches, read_table
from basketry.session import output_path
from basketry.sources.sinks import write_table

ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 20
MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
DATE = "2000-01-01T00:00:00Z"
RECORDS = ("path string, start long, end long, gap string, record_id string, record_type string, refers_to string, "
           "url string, payload_bytes long, payload_digest string, payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One gzip member with a response record, or a revisit record if it ``refers_to`` another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<urn:page:{record_id}>", "WARC-Date": DATE,
        "WARC-Target-URI": re.sub(r"[\s\x00-\x1f]", lambda m: "%%%02X" % (ord(m[0]) & 255), url) if url else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + packer.flush()


def parse(data: bytes) -> tuple[dict, int]:
    """The record at the start of ``data`` and its length; ValueError names the check that failed."""
    if not data.startswith(VERSION):
        raise ValueError("no version line")
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found:
        raise ValueError("header not ended")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no length")
    size = int(fields["content-length"])
    block = rest[:size]
    if len(block) < size:
        raise ValueError("cut short")
    if rest[size:size + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    if (said := fields.get("warc-block-digest", "")).startswith("sha1:") and said[5:] != digest(block):
        raise ValueError("wrong digest")
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", block)
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    revisit = fields.get("warc-type") == "revisit"
    bare = {k: re.sub(r"^<(?:urn:page:)?|>$", "", fields[k]) for k in ("warc-record-id", "warc-refers-to") if k in fields}
    return {"record_id": bare.get("warc-record-id"), "record_type": fields.get("warc-type"), "refers_to": bare.get("warc-refers-to"),
            "url": fields.get("warc-target-uri"), "payload_bytes": int(length[1]) if revisit and length else len(payload),
            "payload_digest": fields.get("warc-payload-digest", f"sha1:{digest(payload)}").removeprefix("sha1:"),
            "payload": None if revisit else payload}, len(head) + 4 + size + 4


def sound_part(unpacker, chunk: bytes) -> bytes:
    """What ``chunk`` unpacks to before the place where it is damaged."""
    parts = []
    try:
        for k in range(len(chunk)):
            parts.append(unpacker.decompress(chunk[k:k + 1]))
    except zlib.error:
        pass
    return b"".join(parts)


def bytes_needed(data: bytearray) -> int:
    """How long ``data`` must be to hold the record at its start, as far as its header tells."""
    head = data.find(b"\r\n\r\n", 0, CHUNK)
    if head < 0:
        return min(len(data) + 1, CHUNK)
    length = re.search(rb"(?im)^content-length:\s*(\d{1,12})\s*$", data[:head])
    return head + 8 + int(length[1]) if length else head + 4


def member_records(archive, at: int, size: int):
    """Yield ``(end, record, None)`` for every sound record of the gzip member at ``at``, ``(end, None, reason)`` for others.

    The last one ends where the member does, those before it no later than the next one starts. ValueError if nothing in
    the member is sound, or from its damaged place on.
    """
    unpacker, data, here, low, fault = zlib.decompressobj(31), bytearray(), at, at, ""
    held, sound, skipping = None, False, False

    def fill(need: int) -> None:
        nonlocal here, low, fault, unpacker
        while len(data) < need and not unpacker.eof and not fault:
            chunk = archive.read_at(min(CHUNK, size - here), here) if here < size else b""
            if not chunk:
                fault = "cut short"
                break
            low, here, before = here, here + len(chunk), unpacker.copy()
            try:
                data.extend(unpacker.decompress(chunk))
            except zlib.error:
                fault = "damaged member"
                data.extend(sound_part(before, chunk))

    while True:
        fill(len(VERSION))
        if not data:
            break
        if held and not skipping:  # more follows, so the member's end isn't this one's
            yield held
            sound, held = sound or held[1] is not None, None
        if not skipping:
            while data.startswith(VERSION) and len(data) < (need := bytes_needed(data)) and not unpacker.eof and not fault:
                fill(need)
            try:
                found, used = parse(bytes(data[:bytes_needed(data)]))
                held = low, found, None
                del data[:used]
                continue
            except ValueError as wrong:
                if fault and data.find(VERSION, 1) < 0:
                    break
                if not sound and (not data.startswith(VERSION) or unpacker.eof and data.find(VERSION, 1) < 0):
                    raise
                held, skipping = (low, None, str(wrong)), True
        # On to the next version line, which may be split between two chunks.
        there = data.find(VERSION, 1)
        skipping = there < 0
        del data[:there if there > 0 else max(1, len(data) - len(VERSION) + 1)]
    if fault:
        raise ValueError(fault)
    if held:
        yield here - len(unpacker.unused_data), *held[1:]
    elif not sound and not skipping:
        raise ValueError("no version line")


def records_at(archive, at: int, size: int):
    """Yield ``(end, record, None)`` or ``(end, None, reason)`` for what starts at byte ``at``, packed or plain."""
    start = archive.read_at(min(len(VERSION), size - at), at)
    if start.startswith(MEMBER):
        yield from member_records(archive, at, size)
        return
    if not start.startswith(VERSION):
        raise ValueError("no record starts here")
    head = archive.read_at(min(CHUNK, size - at), at)
    length = re.search(rb"(?im)^content-length:\s*(\d{1,12})\s*$", head.partition(b"\r\n\r\n")[0])
    need = head.find(b"\r\n\r\n") + 8 + int(length[1]) if length else len(head)
    found, used = parse(head if need <= len(head) else archive.read_at(min(need, size - at), at))
    yield at + used, found, None


def next_start(archive, at: int, size: int) -> int:
    """The first byte from ``at`` on where a member or a version line may start; ``size`` if there is none."""
    while at < size:
        chunk = archive.read_at(min(CHUNK, size - at), at)
        if m := re.search(re.escape(MEMBER) + b"|" + re.escape(VERSION), chunk):
            return at + m.start()
        if at + len(chunk) >= size:
            break
        at += max(1, len(chunk) - len(VERSION) + 1)
    return size


def salvage(archive, size: int):
    """Yield ``(start, end, record, None)`` for every sound record and ``(start, end, None, reason)`` for every gap.

    Records that share a gzip member all start where it does, as reading has to.
    """
    at, gap, reason = 0, None, ""
    while at < size:
        reached = at
        try:
            for end, found, wrong in records_at(archive, at, size):
                if gap is not None:
                    yield gap, at, None, reason
                    gap = None
                yield at, end, found, wrong
                reached = end
        except ValueError as fault:
            if gap is None:
                gap, reason = reached, str(fault)
            at = next_start(archive, max(at + 1, reached), size)
            continue
        at = reached
    if gap is not None:
        yield gap, size, None, reason


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path within it; paths without a scheme, and ``file:/...``, are local."""
    local = re.match(r"(?:file:(?://)?)?(/.*)", path)
    return (fs.LocalFileSystem(), local[1]) if local else fs.FileSystem.from_uri(path)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``, ``refers_to``) to WARC files in ``folder``; return their paths.

    Every task writes files of its own, of up to about ARCHIVE_BYTES. A repeated task writes the same names again; each
    file is moved into place when it is complete.
    """

    def write(frames):
        store, base = store_of(folder)
        store.create_dir(base, recursive=True)
        context = TaskContext.get()
        part, n, out, path = context.partitionId(), 0, None, ""

        def close():
            out.close()
            store.move(f"{path}.{context.taskAttemptId()}", path)
            return pd.DataFrame({"path": [f"{folder}/{path.rpartition('/')[2]}"]})

        for frame in frames:
            for page_id, url, html, refers_to in zip(*[frame[c].array for c in ("page_id", "url", "html", "refers_to")], strict=True):
                if out is None:
                    path = f"{base}/pages-{part:06d}-{n:04d}.warc.gz"
                    out, n = store.open_output_stream(f"{path}.{context.taskAttemptId()}", compression=None), n + 1
                out.write(record(page_id or "", url, (html or "").encode("utf-8", "surrogatepass"), refers_to))
                if out.tell() >= ARCHIVE_BYTES:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    columns = [F.col(c).cast("string") for c in ("page_id", "url", "html", "refers_to")]
    return write_table(pages.select(*columns).mapInPandas(write, "path string"), "archive_paths")


def read_archives(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record and gap (see RECORDS) of the archives named in ``paths.path``; ``payloads=False`` leaves those null."""

    def read(frames):
        for frame in frames:
            for path in frame["path"]:
                store, name = store_of(path)
                rows, held = [], 0
                with store.open_input_file(name) as archive:
                    for start, end, found, gap in salvage(archive, archive.size()):
                        found = found or {}
                        if not payloads:
                            found["payload"] = None
                        rows.append({"path": path, "start": start, "end": end, "gap": gap} | found)
                        held += len(found.get("payload") or b"")
                        if held > 4 << 20 or len(rows) >= 5000:
                            yield table(rows)
                            rows, held = [], 0
                if rows:
                    yield table(rows)

    names = [x.split()[0] for x in RECORDS.split(", ")]

    def table(rows):
        return pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    return paths.select("path").repartition(max(1, paths.count()), "path").mapInPandas(read, RECORDS)


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive ``pages`` and return the records that the archives hold.

    Of pages with the same payload, those with the smallest ``page_id`` are responses and the others revisit them; null
    ids come after all others. Null texts are empty payloads.
    """
    bound_batches(pages)
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("key"))
    first = keyed.groupBy("key").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("key", "first")
    marked = keyed.join(first, "key", "left").withColumn("refers_to", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")))
    return read_archives(write_archives(marked, folder or output_path(pages.sparkSession, "archives")), payloads=False)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages, archived and read back."""
    records = archive_pages(read_table(spark, data_dir, "pages")).where("gap is null")
    return records.select(F.expr("try_cast(record_id as long)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"), "path", "start")
