"""Removal of phrases that recur across documents, located by Aho-Corasick automata.

Phrases found more than once around a shared anchor are compiled into an
automaton, one for each shard of anchors. The documents' surroundings of these
anchors run through it, which locates every occurrence on the text itself; all
but the first go.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.passages import Surroundings, Units, with_repeats, not_first, window_cover
from feedloom.llm.words import Texts, word_spans
from feedloom.sources.tables import read_table

#: Length in words of the phrases that may stay only once.
SIZE = 20


def _as_letters(passages: list[bytes]) -> str:
    """All passages as one string with a character for each different word, and NUL, which stands for no word, after each passage."""
    words = b"  ".join(passages).split(b" ") + [b""]
    numbers = {b"": 0}
    codes = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.uint32, len(words))
    codes[codes >= 0xD800] += 0x800  # there are no characters from U+D800 to U+DFFF
    return codes.tobytes().decode("utf-32-le")


def recurring_phrases(found: Surroundings, size: int = SIZE) -> np.ndarray:
    """Which windows of ``size`` words also start earlier."""
    text = _as_letters(found.passages)
    lengths = found.windows + size
    first = np.cumsum(lengths) - lengths
    ahead = np.cumsum(found.windows) - found.windows
    total = int(found.windows.sum())
    starts = np.arange(total) + np.repeat(first - ahead, found.windows)
    nth = np.full(len(text), -1)
    nth[starts] = np.arange(total)

    phrases = Counter(text[at : at + size] for at in starts.tolist())
    automaton = ahocorasick.Automaton()
    for number, (phrase, count) in enumerate(phrases.items()):
        if count > 1:
            automaton.add_word(phrase, number)
    if not len(automaton):
        return np.zeros(total, bool)
    automaton.make_automaton()
    places = np.array(list(automaton.iter(text)))
    return not_first(found, nth[places[:, 0] - size + 1], places[:, 1])


def _cut(data: bytes, cover: np.ndarray) -> bytes:
    """A text without its covered words; lines stay as they are, and so does the white space between the words that are left."""
    starts, ends, _ = word_spans(Texts(0, np.frombuffer(data, np.uint8), np.array([0, len(data)])))
    heads, tails = np.flatnonzero(cover & ~np.append(False, cover[:-1])), np.flatnonzero(cover & ~np.append(cover[1:], False))
    out, at = [], 0
    for start, end in zip(starts[heads].tolist(), ends[tails].tolist(), strict=True):
        out.append(data[at:start])
        while end < len(data) and data[end : end + 1] in (b" ", b"\t"):
            end += 1
        at = end
    return b"".join([*out, data[at:]])


def remove_recurring_phrases(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SIZE, layout: bool = False) -> DataFrame:
    """Remove every word that lies in a phrase of ``size`` words which also starts earlier.

    Earlier means in a document with a smaller key, or further ahead in the
    same one. Phrases are judged on the texts as given, and may overlap; white
    space plays no part. Adds ``kept``, the words that are left with one space
    between them, or with ``layout`` the text around the removed words as it was,
    line breaks included; ``n_words`` and ``n_removed``. A null text has no words. Rows
    that share a key count as one document; those without a key lose nothing.
    Columns of these names are replaced.
    """
    added = {"kept": "string", "n_words": "long", "n_removed": "long"}
    docs = docs.drop(*added)
    names, at = [*docs.columns, *added], docs.columns.index(text)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, own in zip(batch.column(at), batch.column("_spans"), strict=True):
                words = (value.as_py() or "").encode().split()
                cover = window_cover(np.asarray(own.values), size, len(words)) if own.is_valid else np.zeros(len(words), bool)
                if layout:
                    kept = _cut((value.as_py() or "").encode(), cover)
                else:
                    kept = b" ".join([words[i] for i in np.flatnonzero(~cover).tolist()] if own.is_valid else words)
                rows.append((kept.decode(), len(words), int(cover.sum())))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), pa.int64(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names)

    fields = [f"`{c}` {kind}" for c, kind in (docs.dtypes + list(added.items()))]
    found = with_repeats(docs, Units(size, 5, words=True), lambda found: recurring_phrases(found, size), key, text)
    return found.mapInArrow(remove, ", ".join(fields))


def documents_without_recurring_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What recurring phrases of 20 words leave of each row of ``documents``, as counts and a digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_recurring_phrases(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
