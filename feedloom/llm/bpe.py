"""Byte-level BPE encoding and decoding as DuckDB queries inside Spark tasks.

Each task cuts its documents into words by the vocabulary's split pattern and
encodes the words it has not met yet in one recursive query: a row per token
and position joins the merge table, and the leftmost pair of the lowest rank is
contracted in every word until no pair is left. Decoding joins ids with the
vocabulary and puts their bytes in order again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.words import text_blocks
from feedloom.sources.tables import read_table

#: How the vocabulary's texts are cut into words before any merge.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words and longer pieces whose tokens a task remembers; beyond it the memory is emptied.
REMEMBERED_WORDS, REMEMBERED_PIECES = 700_000, 400_000
#: Bytes of text, and tokens, that one query handles at most, but for a single longer document.
QUERY_BYTES, QUERY_TOKENS = 1 << 22, 1_000_000

# A token's place is its word's number, shifted by PLACE_BITS, plus the offset of its first byte. A pair's
# key orders the pairs of a word by rank, then from left to right, and ends in the offset of its second token.
# Long words have more bits for the offset, and no such key.
PLACE_BITS, LONG_PLACE_BITS = 23, 40
ENCODE_SQL = """
WITH RECURSIVE steps(place, token, live) AS (
    SELECT place, token, true FROM word_bytes
    UNION ALL (
    WITH now AS (
        SELECT place, token, lead(token) OVER w AS next_token, lead(place) OVER w AS next_place
        FROM steps WHERE live WINDOW w AS (ORDER BY place)),
    lowest AS (
        SELECT place >> 23 AS word,
               min((merged::BIGINT << 46) | ((place & 8388607) << 23) | (next_place & 8388607)) AS pair
        FROM now JOIN merges ON couple = (token::BIGINT << 32) | next_token AND next_place >> 23 = place >> 23
        GROUP BY ALL)
    SELECT place, CASE WHEN place & 8388607 = (pair >> 23) & 8388607 THEN pair >> 46 ELSE token END::INTEGER,
           pair IS NOT NULL
    FROM now LEFT JOIN lowest ON word = place >> 23
    WHERE pair IS NULL OR place & 8388607 <> pair & 8388607)
)
SELECT list(token ORDER BY place) AS tokens FROM steps WHERE NOT live GROUP BY place >> 23 ORDER BY place >> 23
"""

# The same for long words. A merge is calm if its token takes part in no pair of a lower rank: then all equal
# pairs can be contracted in one step, every second one where they overlap, with the same outcome.
ENCODE_LONG_SQL = """
WITH RECURSIVE steps(place, token, done) AS (
    SELECT place, token, false FROM word_bytes
    UNION ALL
    SELECT place, CASE WHEN taken THEN merged ELSE token END::INTEGER, lowest IS NULL
    FROM (SELECT *, coalesce(lag(taken) OVER (ORDER BY place), false) AS gone
          FROM (SELECT *, coalesce(merged = lowest AND CASE WHEN calm
                    THEN (nth - coalesce(max(CASE WHEN merged IS DISTINCT FROM lowest THEN nth END) OVER w, 0)) % 2 = 1
                    ELSE nth = min(CASE WHEN merged = lowest THEN nth END) OVER (PARTITION BY word) END, false) AS taken
                FROM (SELECT *, min(merged) OVER (PARTITION BY word) AS lowest
                      FROM (SELECT place, place >> 40 AS word, token, row_number() OVER w AS nth, lead(token) OVER w AS next_token
                            FROM steps WHERE NOT done WINDOW w AS (PARTITION BY place >> 40 ORDER BY place))
                      LEFT JOIN merges ON couple = (token::BIGINT << 32) | next_token)
                WINDOW w AS (PARTITION BY word ORDER BY place)))
    WHERE NOT gone
)
SELECT list(token ORDER BY place) AS tokens FROM steps WHERE done GROUP BY place >> 40 ORDER BY place >> 40
"""
LONG_WORD = 100

# Token bytes are kept as text of one character a byte (Latin-1), which an ordered aggregation can join.
DECODE_SQL = """
SELECT string_agg(bytes, '') AS bytes
FROM (SELECT document, bytes FROM tokens JOIN vocabulary USING (token) ORDER BY place)
GROUP BY document ORDER BY document
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file with a base64 token and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens that makes a token: couple (ids in one number), merged, calm."""
    rows = [(ranks[token[:cut]], ranks[token[cut:]], rank) for token, rank in ranks.items()
            for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
    first, second, merged = np.array(rows).T
    lowest = np.full(max(ranks.values()) + 1, np.iinfo(np.int32).max)
    np.minimum.at(lowest, first, merged)
    np.minimum.at(lowest, second, merged)
    return pa.table({"couple": (first << 32) | second, "merged": merged.astype(np.int32), "calm": lowest[merged] > merged})


class Encoder:
    """Encodes texts within one task, by recursive queries for pieces it does not remember."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.cut = ranks, regex.compile(SPLIT_PATTERN).findall
        self.byte_tokens = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        # A single space between other characters always begins a word, so texts are first cut there; where
        # a space meets other white space, the split pattern has to see the whole text.
        self.uneven = regex.compile(r"\s | \s").search
        # Tokens are remembered as the bytes of an int32 array, which are small and quick to join.
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        self.db.register("given", merge_table(ranks))
        self.db.execute("CREATE TABLE merges AS SELECT * FROM given")

    def encode_words(self, words: list[bytes], long: bool) -> Iterator[bytes]:
        """Contract each word's bytes to tokens."""
        if not words:
            return iter(())
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        pos = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = (np.repeat(np.arange(len(words)), sizes) << (LONG_PLACE_BITS if long else PLACE_BITS)) | pos
        self.db.register("word_bytes", pa.table(
            {"place": place, "token": self.byte_tokens[np.frombuffer(b"".join(words), np.uint8)]}))
        found = self.db.sql(ENCODE_LONG_SQL if long else ENCODE_SQL).to_arrow_table()["tokens"].combine_chunks()
        data, bounds = np.asarray(found.flatten(), np.int32).tobytes(), np.cumsum([0, *pc.list_value_length(found).to_pylist()]) * 4
        return (data[start:end] for start, end in pairwise(bounds.tolist()))

    def learn(self, pieces: list[str]) -> None:
        """Remember the tokens of new pieces of text."""
        cut, tokens = [self.cut(piece) for piece in pieces], self.words
        fresh = {word: word.encode() for word in set(chain.from_iterable(cut)).difference(tokens)}
        tokens.update((word, self.ranks[data].to_bytes(4, "little")) for word, data in fresh.items() if data in self.ranks)
        for long in (False, True):
            rest = [word for word, data in fresh.items() if word not in tokens and (len(data) > LONG_WORD) == long]
            tokens.update(zip(rest, self.encode_words([fresh[word] for word in rest], long), strict=True))
        self.known.update((piece, b"".join(map(tokens.__getitem__, own))) for piece, own in zip(pieces, cut, strict=True))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts after one another, and the number of each text's."""
        pieces = [[text] if "\0" in text or self.uneven(text) else text.replace(" ", "\0 ").split("\0") for text in texts]
        for memory, most in ((self.words, REMEMBERED_WORDS), (self.known, REMEMBERED_PIECES)):
            if len(memory) > most:
                memory.clear()
        if new := list(set(chain.from_iterable(pieces)).difference(self.known)):
            self.learn(new)
        found = [b"".join(map(self.known.__getitem__, own)) for own in pieces]
        return np.frombuffer(b"".join(found), np.int32), np.fromiter(map(len, found), np.int64, len(found)) // 4


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Replace the column ``text`` by ``ids``, an array<int> of token ids; other columns stay.

    ``ranks_path`` names a rank file that the tasks' machines can read. No
    special tokens are used: their names in a text are encoded as plain text.
    A null text is an empty one and has an empty array.
    """
    at = docs.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(read_ranks(ranks_path))
            for block in text_blocks(batch.column(at), QUERY_BYTES):
                part = batch.slice(block.first, len(block))
                tokens, sizes = encoder.encode(part.column(at).fill_null("").to_pylist())
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                yield part.set_column(at, ids, pa.ListArray.from_arrays(offsets, pa.array(tokens)))

    fields = [f"`{ids}` array<int>" if c == text else f"`{c}` {kind}" for c, kind in docs.dtypes]
    return docs.mapInArrow(encode, ", ".join(fields))


def decode_ids(encoded: DataFrame, ranks_path: str, ids: str = "token_ids", data: str = "data") -> DataFrame:
    """Add the column ``data``, the bytes that the token ids stand for; a null or empty array has none."""
    at = encoded.columns.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        db = None
        for batch in batches:
            if db is None:
                ranks = read_ranks(ranks_path)
                db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
                db.register("given", pa.table({"token": pa.array(ranks.values(), pa.int32()),
                                               "bytes": [token.decode("latin-1") for token in ranks]}))
                db.execute("CREATE TABLE vocabulary AS SELECT * FROM given")
            sizes = np.asarray(pc.list_value_length(batch.column(at)).fill_null(0)).astype(np.int64)
            ends, row = np.cumsum(sizes), 0
            while row < len(batch):
                to = max(row + 1, int(np.searchsorted(ends, ends[row] - sizes[row] + QUERY_TOKENS, "right")))
                part, own = batch.slice(row, to - row), sizes[row:to]
                tokens = part.column(at).flatten()
                db.register("tokens", pa.table({"document": np.repeat(np.arange(to - row), own), "token": tokens,
                                                "place": np.arange(len(tokens))}))
                texts = iter(db.sql(DECODE_SQL).to_arrow_table()["bytes"].to_pylist())
                yield part.append_column(data, pa.array([next(texts).encode("latin-1") if n else b"" for n in own], pa.binary()))
                row = to

    fields = [f"`{c}` {kind}" for c, kind in encoded.dtypes]
    return encoded.mapInArrow(decode, ", ".join([*fields, f"`{data}` binary"]))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for each row of ``documents``."""
    ranks = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    encoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))
