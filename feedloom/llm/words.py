"""Words, lines and their hashes for whole Arrow batches of texts, in numpy.

A word is a maximal run of bytes other than space and the controls 0x09 to
0x0D. All of those are ASCII, so words can be cut in the UTF-8 bytes without
decoding, and a batch of texts is handled as one byte array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

#: Texts are handled together up to about this many bytes, which bounds memory.
BLOCK_BYTES = 1 << 21

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
#: Spans above this length are hashed one by one.
_LONG = 256


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values; different values stay different."""
    x = x * _A
    x ^= x >> _SHIFT
    x *= _B
    x ^= x >> _SHIFT
    return x


@dataclass
class Texts:
    """Consecutive texts of a batch as one byte array; text i is data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a string column into blocks of whole texts; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + block_bytes, "right")) - 1)
        yield Texts(at, data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
        at = to


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in a block, and the text that each belongs to."""
    inside = ~SPACE[texts.data]
    cut = np.zeros(len(texts.data) + 1, bool)
    cut[texts.bounds] = True
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1] | cut[1:-1]
    end[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(texts.bounds, starts, "right") - 1


def line_spans(texts: Texts, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines with a word, without their newlines, and the text that each belongs to."""
    starts = np.unique(np.concatenate([texts.bounds[:-1], np.flatnonzero(texts.data == 0x0A) + 1]))
    starts = starts[starts < len(texts.data)]
    ends = np.append(starts[1:], len(texts.data))
    ends -= texts.data[ends - 1] == 0x0A
    worded = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts = starts[worded]
    return starts, ends[worded], np.searchsorted(texts.bounds, starts, "right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, eight bytes at a time for all spans together."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = ends - starts
    hashes = mix(left.astype(np.uint64) + _B)
    for i in np.flatnonzero(left > _LONG):
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]].data)
    live = None if not len(left) or left.max() <= _LONG else np.flatnonzero(left <= _LONG)
    at, left = (starts, left) if live is None else (starts[live], left[live])
    while at.size:
        got = eights[at] & _MASKS[np.minimum(left, 8)]
        if live is None:
            hashes = mix(hashes ^ got)
            live = np.arange(len(hashes))
        else:
            hashes[live] = mix(hashes[live] ^ got)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return hashes


def window_hashes(hashes: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `size` consecutive words of one text, and the index of each window's first word.

    Doubling builds long windows from short ones: a window of n words is made of two windows of n/2.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    block, width, out, done = hashes, 1, None, 0
    left = size
    while left:
        if left & 1:
            part = block[done : done + n]
            out = mix(part + _B) if out is None else mix(out * _A + part)
            done += width
        left >>= 1
        if left:
            block = mix(block[:-width] * _A + block[width:] + np.uint64(width))
            width *= 2
    first = np.flatnonzero(owners[:n] == owners[size - 1 :])
    return out[first], first


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it also occurs earlier."""
    shared, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    if len(keys) < 2:
        return shared, later
    order = np.argsort(keys)
    ranked = keys[order]
    heads = np.concatenate([[0], np.flatnonzero(ranked[1:] != ranked[:-1]) + 1])
    counts = np.diff(np.append(heads, len(keys)))
    several = counts > 1
    shared[order] = np.repeat(several, counts)
    later |= shared
    later[np.minimum.reduceat(order, heads)[several]] = False
    return shared, later


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of `total` items lie in a window of `size` items that begins at one of the distinct `starts`."""
    steps = np.zeros(total + size, np.int32)
    steps[starts] = 1
    steps[starts + size] -= 1
    return np.cumsum(steps[:total]) > 0
