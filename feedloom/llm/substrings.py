"""Removal of repeated strings by suffix sorting.

Surroundings of shared anchors are suffix-sorted in two stages: suffixes
smaller than their successors are sorted directly, and scans over the buckets
of first bytes put the others in place. Equal strings then stand side by side,
which the common prefixes of neighbours show.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.passages import Surroundings, Units, with_repeats, not_first, window_cover
from feedloom.sources.tables import read_table

#: Length in bytes of the strings that may stay only once.
SIZE = 100


def sort_suffixes(data: np.ndarray, depth: int = SIZE) -> np.ndarray:
    """Starts of all suffixes of ``data``, as if zeros followed it, ordered by at least their first ``depth`` bytes."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    # A suffix is smaller than its successor if the next byte that differs from its first is larger.
    changes = np.flatnonzero(data[1:] != data[:-1])
    rising = np.append(data[changes + 1] > data[changes], data[-1] == 0)
    small = rising[np.searchsorted(changes, np.arange(n))]

    direct = np.flatnonzero(small)
    direct = direct[np.argsort(np.ndarray(n, f"S{depth}", padded, strides=(1,))[direct])]
    bounds = np.searchsorted(data[direct], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def place(suffixes: np.ndarray) -> None:
        """Put the larger predecessors of suffixes, given in order, into the buckets of their first bytes."""
        before = suffixes[suffixes > 0] - 1
        before = before[~small[before]]
        if len(before):
            first = data[before]
            by_byte = np.argsort(first, kind="stable")
            before, first = before[by_byte], first[by_byte]
            for part in np.split(before, np.flatnonzero(first[1:] != first[:-1]) + 1):
                waiting[data[part[0]]].append(part)

    place(np.array([n]))
    for byte in range(256):
        while waiting[byte]:
            part = np.concatenate(waiting[byte])
            waiting[byte] = []
            order.append(part)
            place(part)
        part = direct[bounds[byte] : bounds[byte + 1]]
        order.append(part)
        place(part)
    return np.concatenate(order)


def repeated_strings(found: Surroundings, size: int = SIZE) -> np.ndarray:
    """Which windows of ``size`` bytes also start earlier."""
    lengths = np.fromiter(map(len, found.passages), np.int64, len(found.passages)) + 1
    data = np.frombuffer(b"\0".join(found.passages) + b"\0", np.uint8)
    first = np.cumsum(lengths) - lengths
    nth = np.full(len(data), -1)
    total = int(found.windows.sum())
    ahead = np.cumsum(found.windows) - found.windows
    nth[np.arange(total) + np.repeat(first - ahead, found.windows)] = np.arange(total)

    suffixes = sort_suffixes(data, size)
    suffixes = suffixes[nth[suffixes] >= 0]
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    same = np.ones(len(suffixes) - 1, bool)
    for at in (*range(0, size - 8, 8), size - 8):
        part = eights[suffixes + at]
        same &= part[1:] == part[:-1]
    groups = np.cumsum(np.append(True, ~same))
    several = np.append(same, False) | np.append(False, same)
    return not_first(found, nth[suffixes[several]], groups[several])


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SIZE) -> DataFrame:
    """Remove every byte that lies in a string of ``size`` bytes which also starts earlier.

    Earlier means in a document with a smaller key, or further ahead in the
    same one. Strings are judged on the texts as given, and may overlap. Adds
    ``kept``, the bytes that are left (a cut may part a character), ``n_bytes``,
    ``n_removed`` and ``n_spans``, the number of removed runs. A null text is an
    empty one. Rows that share a key count as one document; those without a
    key stay as they are. Columns of these names are replaced.
    """
    added = {"kept": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    docs = docs.drop(*added)
    names, at = [*docs.columns, *added], docs.columns.index(text)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, own in zip(batch.column(at), batch.column("_spans"), strict=True):
                data = (value.as_py() or "").encode()
                kept, gone, runs = data, 0, 0
                if own.is_valid:
                    cover = window_cover(np.asarray(own.values), size, len(data))
                    kept, gone = np.frombuffer(data, np.uint8)[~cover].tobytes(), int(cover.sum())
                    runs = int((np.diff(np.append(False, cover).astype(np.int8)) == 1).sum())
                rows.append((kept, len(data), gone, runs))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.binary(), *[pa.int64()] * 3), strict=True)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names)

    fields = [f"`{c}` {kind}" for c, kind in (docs.dtypes + list(added.items()))]
    found = with_repeats(docs, Units(size, 20, words=False), lambda found: repeated_strings(found, size), key, text)
    return found.mapInArrow(remove, ", ".join(fields))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated 100-byte strings leave of each row of ``documents``, as counts and a digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
