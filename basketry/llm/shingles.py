"""Word shingles of texts as hashed sets."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of words, remembered; a full memory is emptied, so it stays small on any vocabulary."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 50_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(text: str | None, hashes: WordHashes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct ``words``-word shingles of ``text`` as sorted 64-bit hashes.

    Only A-Z are lower-cased. A text with fewer words is one shingle; without words there is none.
    """
    # On bytes, lower() changes A-Z only and split() cuts at exactly the six ASCII white-space characters.
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    width = min(words, len(ids))
    mixed = np.full(len(ids) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ ids[k:len(ids) - width + 1 + k]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)
