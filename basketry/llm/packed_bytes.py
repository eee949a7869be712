"""Texts inside compressed data: gzip, zlib and bzip2 streams, one behind another or one within another."""

from __future__ import annotations

import bz2
import zlib
from collections.abc import Iterator
from itertools import chain

# Bytes fed to a decompressor at a time; damage costs no more than what one such piece unpacks to.
FED = 4096
# Longer contents are handed on in windows of this many bytes, which overlap by that many.
WINDOW = 4 << 20
OVERLAP = 1 << 16
# Streams nested deeper than this are read in stages, as each level holds a few Python frames.
LEVELS = 100


def unpacker_of(data: bytes):
    """A decompressor if ``data`` starts as gzip, zlib or bzip2 data do."""
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    if data[:2] != b"\x1f\x8b" and (data[:1] != b"\x78" or int.from_bytes(data[:2], "big") % 31):
        return None
    try:  # ordinary text may start with the two bytes of a zlib header
        zlib.decompressobj(47).decompress(data[:FED], 1)
    except zlib.error:
        return None
    return zlib.decompressobj(47)


def unpacked(unpacker, pieces: Iterator[bytes], rest: list[bytes]) -> Iterator[bytes]:
    """What one stream unpacks to, as far as it is sound, in pieces; ``rest`` receives the bytes behind its end."""
    try:
        for piece in pieces:
            while True:
                out = unpacker.decompress(piece, WINDOW)
                if out:
                    yield out
                if unpacker.eof:
                    rest.append(unpacker.unused_data)
                    return
                piece = getattr(unpacker, "unconsumed_tail", b"")
                if not piece and len(out) < WINDOW:
                    break
    except (zlib.error, OSError):
        return


def as_text(data: bytes) -> str:
    """``data`` as UTF-8, or else as Latin-1. Where zero bytes show UTF-16 or UTF-32, they go, which leaves ASCII readable."""
    if data.count(0) * 4 >= len(data):
        data = data.replace(b"\0", b"")
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return data.decode("latin-1")


def windows(pieces: Iterator[bytes]) -> Iterator[str]:
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += len(piece)
        if size >= WINDOW:
            whole = b"".join(held)
            yield as_text(whole)
            held, size = [whole[-OVERLAP:]], OVERLAP
    if size:
        yield as_text(b"".join(held))


def level_texts(pieces: Iterator[bytes], level: int, later: list[bytes]) -> Iterator[str]:
    if level == LEVELS:
        later.append(b"".join(pieces))
        return
    while head := next(pieces, b""):
        while len(head) < FED and (more := next(pieces, b"")):
            head += more
        pieces = chain([head], pieces)
        if not (unpacker := unpacker_of(head)):
            yield from windows(pieces)
            return
        rest = []
        yield from level_texts(unpacked(unpacker, pieces, rest), level + 1, later)
        pieces = chain(filter(None, rest), pieces)


def texts_in(data: bytes) -> Iterator[str]:
    """The texts that ``data`` holds below all compression; data that isn't compressed is one text."""
    work = [data]
    while work:
        data = work.pop()
        yield from level_texts((data[i:i + FED] for i in range(0, len(data), FED)), 0, work)
