"""Packing of documents into training sequences with a bounded number of open ones.

Each task keeps a fixed number of open sequences. A document goes where it
leaves the least room; where none has room, the fullest is closed. What is
still open at the end is merged. Documents are cut only where they are longer
than a sequence, or where closing one would leave too much padding, so a task's
memory does not grow with its input and nothing is shuffled.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.sources.tables import read_table

#: How byte-level vocabularies of this kind cut texts into words.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Id that ends every document.
END_ID = 1
#: Pieces are handed on in groups of about this many tokens.
_FLUSH_TOKENS = 1 << 20

Piece = tuple[int, int, np.ndarray, int]  # key, start, ids, tokens of the document


class Encoding:
    """Encodes texts by a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

    The ids are those of ``tokenizers``; tiktoken finds them several times faster.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # Such files write each byte as a printable character: itself where it has one, else the next free from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.path = path
        self.fast = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def plain(self) -> tokenizers.Tokenizer:
        """The library that the format comes from."""
        out = tokenizers.Tokenizer.from_file(self.path)
        out.encode_special_tokens = True
        return out

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; names of special tokens in it are text like any other."""
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # hundreds of thousands of white space characters in a row
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.uint32)


class Packer:
    """Open sequences of one task; closed ones collect in ``closed``."""

    def __init__(self, size: int, open_sequences: int, max_gap: int):
        self.size, self.most, self.max_gap = size, open_sequences, max_gap
        self.gaps: list[tuple[int, int]] = []  # room left and number of each open sequence, least room first
        self.open: dict[int, list[Piece]] = {}
        self.closed: list[list[Piece]] = []
        self.count = 0

    def close(self, number: int) -> None:
        """Hand on a sequence."""
        self.closed.append(self.open.pop(number))

    def put(self, piece: Piece) -> None:
        """Place a piece where it fits best, or make room for it."""
        key, start, ids, total = piece
        while len(ids) >= self.size:
            self.closed.append([(key, start, ids[: self.size], total)])
            start, ids = start + self.size, ids[self.size :]
        while len(ids):
            at = bisect_left(self.gaps, (len(ids), -1))
            if at < len(self.gaps):
                gap, number = self.gaps.pop(at)
            elif len(self.gaps) < self.most:
                gap, number, self.count = self.size, self.count, self.count + 1
                self.open[number] = []
            else:
                gap, number = self.gaps.pop(0)
                if gap <= self.max_gap:
                    self.close(number)
                    continue
            self.open[number].append((key, start, ids[:gap], total))
            if gap > len(ids):
                insort(self.gaps, (gap - len(ids), number))
            else:
                self.close(number)
            start, ids = start + gap, ids[gap:]

    def merge(self) -> None:
        """Join what is still open: the largest pieces first, each sequence filled to its end."""
        rest = sorted((p for pieces in self.open.values() for p in pieces), key=lambda p: -len(p[2]))
        self.gaps, self.open, self.most, self.max_gap = [], {}, 1, 0
        for piece in rest:
            self.put(piece)
        for number in list(self.open):
            self.close(number)


def pack_texts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", size: int = 2048,
               open_sequences: int = 64, max_gap: int = 32) -> DataFrame:
    """Pack every document's tokens, and an end id each, into sequences of at most ``size`` tokens.

    ``vocabulary`` names a byte-level BPE file in the ``tokenizers`` JSON format
    that the tasks' machines can read. Returns a row per piece of a document: the key; ``start``, the number of
    its tokens before the piece; ``length``; ``ids``, the tokens as
    little-endian 32-bit numbers; ``doc_tokens``; ``sequence_id``; and
    ``offset`` in that sequence. Only the last sequence of a task, and gaps of
    up to ``max_gap`` tokens, need padding. Null and empty texts have the end
    id only; repeated keys are packed each for itself.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer = Encoding(vocabulary), Packer(size, open_sequences, max_gap)
        first_id, done = TaskContext.get().partitionId() << 33, 0

        def flush() -> pa.RecordBatch:
            nonlocal done
            rows = []
            for pieces in packer.closed:
                offset = 0
                for own, start, ids, total in pieces:
                    rows.append((own, start, len(ids), ids.astype("<u4").tobytes(), total, first_id + done, offset))
                    offset += len(ids)
                done += 1
            packer.closed = []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            for own, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encoding.encode(value.as_py() or ""), END_ID)
                packer.put((own, 0, ids, len(ids)))
                if len(packer.closed) * size >= _FLUSH_TOKENS:
                    yield flush()
        packer.merge()
        if packer.closed:
            yield flush()

    names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        pack, f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all ``documents`` in sequences of 2048 tokens, each with a checksum of its ids."""
    vocabulary = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return pack_texts(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
