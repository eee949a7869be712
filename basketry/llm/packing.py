"""Packing tokenised documents into training sequences of fixed length.

Documents longer than a sequence are cut; everything shorter is placed whole by bounded-space online best-fit: a fixed
number of sequences is open at a time, found by their free space in a bitset, and when there are too many, the fullest
closes. Tasks pack disjoint, hash-chosen parts of tens of thousands of sequences each, so nothing but the last open
sequences of a part is lost to the division.
"""

from __future__ import annotations

import json
import math
import os
import re
import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from basketry.llm.common import bound_batches, read_table
from basketry.sources.sinks import write_table

SEQUENCE = 2048
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Outside these blocks, regular-expression engines may disagree on what is a letter.
UNUSUAL = "[^\x00-ɏ‐-‧]"


def load_encoder(path: str):
    """A function from texts to token ids for the byte-level BPE vocabulary in the tokenizers file ``path``.

    tiktoken encodes with the same vocabulary several times faster, so it takes the texts in Latin script if the file's
    ids follow its merges; the tokenizers library takes all others.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    # Byte-level vocabularies write bytes that don't print as the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))}
    ranks = {bytes(of[c] for c in word): i for word, i in model["vocab"].items() if all(c in of for c in word) and not word.startswith("<|")}
    pairs = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    at = [model["vocab"][x] for x in pairs]
    whole = Tokenizer.from_file(path)
    # Only the tokenizers library knows what else belongs to tokens that are written out in a text.
    added = [re.escape(token.content) for token in whole.get_added_tokens_decoder().values()]
    unusual = re.compile("|".join([UNUSUAL, *added]))
    fast = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}) if at == sorted(at) else None

    def encode(text: str) -> list[int]:
        if fast is None or unusual.search(text):
            return whole.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def token_pieces(documents: DataFrame, tokenizer: str, length: int = SEQUENCE) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's tokens and end mark, cut if longer than ``length``.

    Of a cut document, the first piece is the one that may be shorter. Null texts are empty: an end mark alone.
    """

    def pieces(frames):
        encode = load_encoder(tokenizer)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"].array, frame["text"], strict=True):
                ids = np.array([*encode(text or ""), END_ID], "<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


class BestFit:
    """Places lengths online into sequences of ``size``, with at most ``most_open`` of them open."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.free = 0  # bit f is set if some open sequence has f tokens free
        self.open: list[list[int]] = [[] for _ in range(size + 1)]
        self.n_open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for ``length`` tokens: in the fullest open sequence with room, else in a new one."""
        fits = self.free >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.size, self.made
            self.made += 1
        if left := room - length:
            self.open[left].append(sequence)
            self.free |= 1 << left
            self.n_open += 1
            if self.n_open > self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.size - room

    def _take(self, room: int) -> int:
        sequence = self.open[room].pop()
        self.n_open -= 1
        if not self.open[room]:
            self.free &= ~(1 << room)
        return sequence


def pack(pieces: DataFrame, size: int = SEQUENCE, most_open: int = 1024, sequences_per_task: int = 50_000) -> DataFrame:
    """``pieces`` (any columns, with ``length`` from 1 to ``size``) with ``sequence_id`` and ``offset``.

    Offsets leave no gaps. A part of the data is one task's work; its expected size is ``sequences_per_task``.
    """
    total = pieces.agg(F.sum("length")).first()[0] or 0
    parts = math.ceil(total / size / sequences_per_task) or 1

    def place(frames):
        bins, base = BestFit(size, most_open), TaskContext.get().partitionId() << 40
        for frame in frames:
            placed = [bins.place(n) for n in frame["length"].tolist()]
            yield frame.assign(sequence_id=[base + s for s, _ in placed], offset=[o for _, o in placed])

    kept = pieces.drop("sequence_id", "offset")
    schema = StructType([*kept.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    # In a fixed order, a task that runs again places everything as before.
    return kept.repartition(parts, F.xxhash64(*kept.columns)).sortWithinPartitions(*kept.columns).mapInPandas(place, schema)


def packed_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document goes; ``tokenizer`` defaults to the vocabulary in ``$TOKENIZER_DIR``."""
    bound_batches(documents)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = write_table(token_pieces(documents, path), "token_pieces")
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"))
