"""Passages that documents share, found by sampled anchors and confirmed on their text.

A text is a sequence of units, bytes or words. A window of ``size`` units is a
repeat if the same units also start earlier: in a document with a smaller key,
or further ahead in the same one. Comparing every window would move many times
the corpus, so the search goes in steps:

1. Each window names an anchor, the run of ``gram`` units in it with the
   smallest hash. Equal windows name equal anchors, neighbouring windows mostly
   the same one, so there are few.
2. Only anchors that occur more than once can lie in a repeat. Their
   surroundings are cut out of the documents and brought together.
3. A resolver, different for each operator, finds the repeats among them.

Anchors and surroundings that a batch of documents has several times are
settled there, except for the first. What one much-copied passage sends to a
task therefore grows with the number of batches, not of its copies.

A line that many otherwise different documents share has as many different
surroundings. These are resolved in parts of bounded size, in different tasks if
the line is frequent enough. Each part reports digests of the windows that it
did not find repeated, and equal digests bring the parts together again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.words import Texts, mix, repeats, span_hashes, text_blocks, window_hashes, word_spans

#: Surroundings are resolved together up to about this many bytes: several whole anchors, or a part of a frequent one.
RESOLVE_BYTES = 1 << 20
#: An anchor with different surroundings in over this share of a batch's documents, and in over 64, is spread over tasks.
FREQUENT = 0.125

_LOW = np.uint64(0xFFFFFFFF)
#: A place is the number of a text's first window in question, shifted by _BITS, plus how many follow in a row.
_BITS, _MOST = 28, (1 << 28) - 1
_NO_KEY = -(1 << 63)
#: Shift of a row's number in its batch, above the first windows of its text.
_ROW = 40


@dataclass
class Surroundings:
    """Passages around anchors: passage i has ``windows[i]`` windows, the first at unit ``starts[i]`` of ``keys[i]``."""

    keys: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    passages: list[bytes]


#: Takes surroundings, returns for each window (passage after passage) whether it is a repeat.
Resolver = Callable[[Surroundings], np.ndarray]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


@dataclass
class Units:
    """What a text is a sequence of, and how long windows and anchors are."""

    size: int
    gram: int
    words: bool

    def sequence(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``gram`` units of a block, and the text of each unit."""
        if self.words:
            starts, ends, owners = word_spans(texts)
            hashes = span_hashes(texts.data, starts, ends)
            return window_hashes(hashes, np.zeros(len(hashes), np.int8), self.gram)[0], owners
        owners = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(texts.bounds))
        n = len(texts.data) - self.gram + 1
        padded = np.concatenate([texts.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(texts.data) + 1, "<u8", padded, strides=(1,))
        out = np.zeros(max(n, 0), np.uint64)
        for at in (*range(0, self.gram - 8, 8), self.gram - 8) if n > 0 else ():
            out = mix(out + eights[at : at + n])
        return out, owners

    def anchors(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchors of a block: hash, text, first window that names it, and number of windows in a row that do."""
        grams, owners = self.sequence(texts)
        n = len(owners) - self.size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
        least = _sliding_min((grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64), self.size - self.gram + 1)
        windows = np.flatnonzero(owners[:n] == owners[self.size - 1 :])
        at = (least[windows] & _LOW).astype(np.int64)
        new = np.ones(len(windows), bool)
        new[1:] = (at[1:] != at[:-1]) | (windows[1:] != windows[:-1] + 1)
        heads = np.flatnonzero(new)
        first = windows[heads]
        base = np.searchsorted(owners, np.arange(len(texts)))
        return grams[at[heads]], owners[first], first - base[owners[first]], np.diff(np.append(heads, len(windows)))

    def cut(self, text: bytes, starts: list[int], windows: list[int]) -> list[bytes]:
        """The units under given numbers of windows, words parted by one space."""
        if not self.words:
            return [text[a : a + n + self.size - 1] for a, n in zip(starts, windows, strict=True)]
        words = text.split()
        return [b" ".join(words[a : a + n + self.size - 1]) for a, n in zip(starts, windows, strict=True)]

    def digests(self, passage: bytes, windows: list[int]) -> list[bytes]:
        """128-bit digests of some windows of a passage, given by their numbers."""
        units, glue = (passage.split(b" "), b" ".join) if self.words else (passage, bytes)
        return [xxhash.xxh3_128_digest(glue(units[i : i + self.size])) for i in windows]


def _salted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once, and salts that leave the first of equal values at 0 and spread the others."""
    shared, later = repeats(hashes)
    return shared, np.where(later, 1 + np.arange(len(hashes)), 0)


def with_repeats(docs: DataFrame, units: Units, resolve: Resolver, key: str = "doc_id", text: str = "text",
                 resolve_bytes: int = RESOLVE_BYTES) -> DataFrame:
    """Add ``_spans`` to each row: first windows of its repeats, and how many repeated windows follow in a row.

    The key must be a whole number. Rows without a key or text have no part.
    Rows that share a key count as one document and are no repeats of each other.
    """
    # Both joins below take the same rows in the same order of partitions, so Spark moves the texts once.
    docs = docs.withColumn("_key", F.coalesce(F.col(key).cast("long"), F.lit(_NO_KEY)))
    at = docs.columns.index(text)

    def name_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column(0))
            for block in text_blocks(batch.column(1)):
                hashes, owners, starts, windows = units.anchors(block)
                whose = keys[block.first + owners]
                if (real := whose != _NO_KEY).sum() < len(real):
                    hashes, whose, starts, windows = hashes[real], whose[real], starts[real], windows[real]
                shared, salt = _salted(hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(2 * salt + shared), pa.array(whose), pa.array(starts << _BITS | windows)],
                    ["anchor", "salt", "_key", "place"])

    anchors = docs.select("_key", text).mapInArrow(name_anchors, "anchor long, salt long, _key long, place long")
    # An odd salt says that the anchor is shared within its block; salts from 2 on spread all but the first there.
    several = F.count("*").over(Window.partitionBy("anchor", F.expr("salt DIV 2"))) > 1
    places = (anchors.withColumn("several", several).where("salt % 2 = 1 OR several")
              .groupBy("_key").agg(F.collect_list("place").alias("_places")))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            places, sizes = np.asarray(batch.column("_places").flatten()), pc.list_value_length(batch.column("_places")).to_numpy()
            shared = np.repeat(np.arange(len(batch)), sizes) << _ROW | places >> _BITS
            # The anchors are found again, which takes less than moving their hashes.
            named = [(hashes, block.first + owners.astype(np.int64), starts, windows) for block in text_blocks(batch.column(at))
                     for hashes, owners, starts, windows in [units.anchors(block)]]
            hashes, rows, starts, windows = (np.concatenate(c) for c in zip(*named, strict=True))
            use = np.isin(rows << _ROW | starts, shared)
            hashes, rows, starts, windows = hashes[use].view(np.int64), rows[use], starts[use], windows[use]
            bounds, keys, texts = np.searchsorted(rows, np.arange(len(batch) + 1)), np.asarray(batch.column("_key")), batch.column(at)
            seen: set[bytes] = set()
            passages, order = [], []
            first = np.argsort(keys, kind="stable")
            for row in first[np.append(True, keys[first][1:] != keys[first][:-1])].tolist():
                own = slice(bounds[row], bounds[row + 1])
                order.append(np.arange(own.start, own.stop))
                for passage in units.cut(texts[row].as_py().encode(), starts[own].tolist(), windows[own].tolist()):
                    passages.append(None if passage in seen else passage)
                    seen.add(passage)
            if order:
                own = np.concatenate(order)
                known = np.fromiter((p is None for p in passages), bool, len(passages))
                whose, starts, windows = keys[rows[own]], starts[own], windows[own]
                # Known repeats that follow on each other go on as one.
                joined = known[1:] & known[:-1] & (whose[1:] == whose[:-1]) & (starts[1:] == starts[:-1] + windows[:-1])
                heads = np.flatnonzero(~np.append(False, joined))
                windows, known = np.add.reduceat(windows, heads), known[heads]
                anchors = np.where(known, 0, hashes[own[heads]])
                names, counts = np.unique(anchors[~known], return_counts=True)
                frequent = names[counts > max(64, FREQUENT * len(batch))]
                salts = np.where(known, heads + 1, np.where(np.isin(anchors, frequent), 1 + (whose[0] & _MOST), 0))
                # An empty passage tells the task with an anchor's other surroundings that some are elsewhere.
                notes = np.zeros(len(frequent), np.int64)
                columns = zip((anchors, salts, whose[heads], starts[heads] << _BITS | windows), (frequent, notes, notes, notes), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.concatenate(c)) for c in columns),
                     pa.array([*(passages[i] for i in heads.tolist()), *[b""] * len(frequent)], pa.binary())],
                    ["anchor", "salt", "_key", "place", "passage"])

    around = docs.join(places, "_key").select(*docs.columns, "_places").mapInArrow(
        cut_out, "anchor long, salt long, _key long, place long, passage binary")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, parted = [], 0, None
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size < resolve_bytes:
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            anchors = np.asarray(rows["anchor"])
            whole = int(np.searchsorted(anchors, anchors[-1]))
            if not whole:
                whole, parted = len(rows), anchors[-1]
            yield _judged(rows.slice(0, whole), units, resolve, parted)
            held = rows.take(pa.array(np.arange(whole, len(rows)))).to_batches()
            size = sum(b.nbytes for b in held)
        if held:
            yield _judged(pa.Table.from_batches(held).combine_chunks(), units, resolve, parted)

    # Only windows with a digest still wait for others like them; the rest are repeats, spread by their documents.
    alike = Window.partitionBy("digest", F.expr("IF(digest IS NULL, _key, NULL)")).orderBy("_key", "place")
    spans = (around.repartition("anchor", "salt").sortWithinPartitions("anchor")
             .mapInArrow(judge, "_key long, place long, digest binary")
             .withColumn("rank", F.rank().over(alike)).where("digest IS NULL OR rank > 1")
             .groupBy("_key").agg(F.collect_list("place").alias("_spans")))
    return docs.join(spans, "_key", "left").select(*docs.columns, "_spans").drop("_key")


def _judged(rows: pa.Table, units: Units, resolve: Resolver, parted: int | None) -> pa.RecordBatch:
    """Runs of repeated windows among surroundings, and digests of windows that may have their like in another part.

    Surroundings without their passage are repeats as a whole. ``parted`` is an anchor whose surroundings did not fit in
    one part; others are known by their salts, or by an empty passage.
    """
    known, noted = np.asarray(rows["passage"].is_null()), np.asarray(pc.equal(pc.binary_length(rows["passage"]), 0).fill_null(False))
    anchors, keys, places = (np.asarray(rows[c]) for c in ("anchor", "_key", "place"))
    spread = np.unique(anchors[~known & (noted | (np.asarray(rows["salt"]) != 0) | (anchors == parted))])
    open_ = np.flatnonzero(~known & ~noted)
    out, digests = [(keys[known], places[known])], []
    waiting = np.isin(anchors[open_], spread)
    if len(open_) > 1 or waiting.any():
        found = Surroundings(keys[open_], places[open_] >> _BITS, places[open_] & _MOST, rows["passage"].take(pa.array(open_)).to_pylist())
        repeat = resolve(found)
        owner = np.repeat(np.arange(len(open_)), found.windows)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(found.windows) - found.windows, found.windows)
        joined = repeat[1:] & repeat[:-1] & (owner[1:] == owner[:-1])
        first = np.flatnonzero(repeat & ~np.append(False, joined))
        last = np.flatnonzero(repeat & ~np.append(joined, False))
        out.append((found.keys[owner[first]], found.starts[owner[first]] + nth[first] << _BITS | last - first + 1))
        single = np.flatnonzero(~repeat & waiting[owner])
        if len(single):
            out.append((found.keys[owner[single]], found.starts[owner[single]] + nth[single] << _BITS | 1))
            for own in np.split(single, np.flatnonzero(np.diff(owner[single])) + 1):
                digests += units.digests(found.passages[owner[own[0]]], nth[own].tolist())
    keys, places = (np.concatenate(c) for c in zip(*out, strict=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(keys), pa.array(places), pa.array([None] * (len(keys) - len(digests)) + digests, pa.binary())], ["_key", "place", "digest"])


def not_first(found: Surroundings, windows: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Among all windows of the surroundings, mark those of ``windows`` that another of their group precedes.

    ``groups`` numbers the groups of equal windows, in any order.
    """
    owner = np.repeat(np.arange(len(found.keys)), found.windows)
    starts = np.repeat(found.starts - np.cumsum(found.windows) + found.windows, found.windows) + np.arange(len(owner))
    keys = found.keys[owner]
    repeat = np.zeros(len(owner), bool)
    if len(windows):
        order = np.lexsort((starts[windows], keys[windows], groups))
        ranked, own = windows[order], groups[order]
        heads = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        first = np.repeat(ranked[heads], np.diff(np.append(heads, len(ranked))))
        repeat[ranked] = (keys[ranked] != keys[first]) | (starts[ranked] != starts[first])
    return repeat


def window_cover(spans: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` units lie in one of the windows that ``_spans`` of a row lists."""
    starts = spans >> _BITS
    steps = (np.bincount(np.minimum(starts, total), minlength=total + 1)
             - np.bincount(np.minimum(starts + (spans & _MOST) + size - 1, total), minlength=total + 1))
    return np.cumsum(steps[:total]) > 0
