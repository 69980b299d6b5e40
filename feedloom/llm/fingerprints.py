"""Near duplicates by SimHash fingerprints and BK-trees.

Each document becomes 64 bits that change little when its words do. Two
documents are linked if at most a few bits differ. To find such pairs without
comparing all, the bits are cut into parts: fingerprints that differ in r bits
agree in all but r parts, so they share at least one choice of the remaining
parts, and meet in the shard that this choice names. Each shard builds a
BK-tree, where a child hangs on the edge numbered by its Hamming distance to
the parent, and searches follow only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.components import connected_components
from feedloom.llm.near_duplicates import deal_cells
from feedloom.llm.words import Texts, text_blocks, word_spans
from feedloom.sources.tables import read_table
from feedloom.sources.workspace import ensure_checkpoint_dir

#: Words in a shingle, seed of its hash, and the number of differing bits up to which documents are linked.
SHINGLE, SEED, RADIUS = 4, 42, 4
BITS = 64
#: Shards have about this many fingerprints on average; those above TREE are dealt into several trees.
SHARD, TREE = 64, 4096
# Shingles whose bits are counted together, and pairs of a search and a tree node that are open at once.
_SHINGLES, _OPEN = 1 << 18, 1 << 21


def simhashes(texts: Texts, size: int = SHINGLE) -> np.ndarray:
    """The fingerprint of each text: the bits set in more than half of its shingles' hashes."""
    starts, ends, owners = word_spans(texts)
    data = np.where((texts.data >= 0x41) & (texts.data <= 0x5A), texts.data + 0x20, texts.data).astype(np.uint8)
    # The words again with one space after each, so that a shingle is one run of bytes.
    lengths = ends - starts + 1
    places = np.concatenate([[0], np.cumsum(lengths)])
    joined = np.append(data, np.uint8(0x20))[np.arange(places[-1]) + np.repeat(starts - places[:-1], lengths)]
    joined[places[1:] - 1] = 0x20
    counts = np.bincount(owners, minlength=len(texts))
    heads = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    full = np.flatnonzero(owners[: len(owners) - size + 1] == owners[size - 1 :]) if len(owners) >= size else np.zeros(0, np.int64)
    first, last = np.append(full, heads[short]), np.append(full + size, heads[short] + counts[short])
    order = np.argsort(first, kind="stable")
    first, last = first[order], last[order]
    data = joined.tobytes()
    spans = zip(places[first].tolist(), (places[last] - 1).tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in spans), np.uint64, len(first))

    whose, votes = owners[first], np.zeros((len(texts), BITS), np.int64)
    for at in range(0, len(hashes), _SHINGLES):
        bits = np.unpackbits(hashes[at : at + _SHINGLES].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = whose[at : at + _SHINGLES]
        cuts = np.concatenate([[0], np.flatnonzero(own[1:] != own[:-1]) + 1])
        votes[own[cuts]] += np.add.reduceat(bits, cuts, axis=0, dtype=np.int64)
    majority = 2 * votes > np.bincount(whose, minlength=len(texts))[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel().astype(np.uint64)


def shard_masks(fingerprints: int, radius: int = RADIUS, shard: int = SHARD) -> list[int]:
    """Masks of the bits that name a shard; fingerprints within the radius agree under at least one.

    The more fingerprints there are, the more parts the bits are cut into, and the more bits name a shard.
    """
    parts = radius + 1
    while parts < BITS and fingerprints > shard << (BITS * (parts - radius) // parts):
        parts += 1
    cuts = [BITS * i // parts for i in range(parts + 1)]
    own = [(1 << b) - (1 << a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return [sum(chosen) for chosen in combinations(own, parts - radius)]


class BKTrees:
    """BK-trees over the fingerprints of several groups, built level by level for all of them together."""

    def __init__(self, values: np.ndarray, groups: np.ndarray, members: np.ndarray):
        """``members`` are the positions in ``values`` that become nodes; ``groups`` are numbered from 0."""
        self.values = values
        self.roots = np.full(int(groups.max()) + 1 if len(groups) else 0, -1)
        names, found = [], []
        left, below = members, groups[members].astype(np.int64)
        while len(left):
            order = np.argsort(below, kind="stable")
            left, below = left[order], below[order]
            new = np.append(True, below[1:] != below[:-1])
            nodes = left[new]
            if not names and not (self.roots >= 0).any():
                self.roots[below[new]] = nodes
            else:
                names.append(below[new])
                found.append(nodes)
            parents = nodes[np.cumsum(new) - 1][~new]
            left = left[~new]
            below = parents * (BITS + 1) + np.bitwise_count(values[left] ^ values[parents])
        names = np.concatenate(names) if names else np.zeros(0, np.int64)
        order = np.argsort(names)
        #: Edges by parent and distance, and the child on each.
        self.edges, self.children = names[order], (np.concatenate(found) if found else np.zeros(0, np.int64))[order]

    def search(self, queries: np.ndarray, roots: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a node, as positions, at most ``radius`` bits apart."""
        hits = []
        queries, nodes = queries[roots >= 0], roots[roots >= 0]
        while len(queries):
            apart = np.bitwise_count(self.values[queries] ^ self.values[nodes]).astype(np.int64)
            near = apart <= radius
            hits.append((queries[near], nodes[near]))
            names = nodes * (BITS + 1)
            low = np.searchsorted(self.edges, names + np.maximum(apart - radius, 0))
            n = np.searchsorted(self.edges, names + np.minimum(apart + radius, BITS), "right") - low
            queries = np.repeat(queries, n)
            nodes = self.children[np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)]
        if not hits:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([a for a, _ in hits]), np.concatenate([b for _, b in hits])


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the same label, the smallest position they are connected with."""
    while True:
        own, other = labels[a], labels[b]
        apart = own != other
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(own, other)[apart], np.minimum(own, other)[apart])
        while not np.array_equal(up := labels[labels], labels):
            labels[:] = up


def _link(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the close fingerprints of each cell; rows come ordered by cell."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        cells, keys, values, side = (rows[c].to_numpy() for c in ("cell", "key", "value", "side"))
        groups = np.cumsum(np.append(False, cells[1:] != cells[:-1]))
        # Where two blocks of a shard meet, one is the tree and the other is searched for.
        trees = BKTrees(values.view(np.uint64), groups, np.flatnonzero(side != 2))
        queries, labels = np.flatnonzero(side != 1), np.arange(len(keys))
        work = np.cumsum(np.bincount(groups)[groups[queries]])
        for part in np.split(queries, np.searchsorted(work, np.arange(_OPEN, work[-1], _OPEN)) if len(work) else []):
            unite(labels, *trees.search(part, trees.roots[groups[part]], radius))
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.RecordBatch.from_arrays([pa.array(keys[linked]), pa.array(keys[labels[linked]])], ["a", "b"])

    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        cells = rows["cell"].to_numpy()
        # The last cell may go on in the next batch.
        whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
        if whole:
            yield links(rows.slice(0, whole).combine_chunks())
        held = rows.slice(whole)
    if held is not None and len(held):
        yield links(held.combine_chunks())


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", radius: int = RADIUS, tree: int = TREE) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, directly or through others.

    Returns a row per document: the key; ``fingerprint``, 16 hexadecimal digits;
    and ``component_id``, the smallest key of its group. Capital letters of
    ASCII count as small ones. A text of fewer than four words is one shingle;
    null, empty and blank texts have fingerprint zero and are linked like any
    other. The key must be a whole number; rows without one are left out,
    repeated rows are each returned.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key IS NOT NULL")

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                values = simhashes(block).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), pa.array(values)], ["key", "value"])

    hashed = docs.mapInArrow(fingerprints, "key long, value long").checkpoint()
    # Documents with equal fingerprints are one node, named by the smallest key.
    nodes = hashed.groupBy("value").agg(F.min("key").alias("key")).checkpoint()
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in shard_masks(nodes.count(), radius)]
    shards = nodes.select("key", "value", F.posexplode(F.array(*[F.col("value").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("nth", "bits"))
    shards = shards.select("key", "value", F.xxhash64("nth", "bits").alias("bucket"))
    sizes = shards.groupBy("bucket").count().where("count > 1").select("bucket", F.ceil(F.col("count") / tree).alias("blocks"))
    links = (deal_cells(shards.join(sizes, "bucket")).select("cell", "key", "value", "side")
             .repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(lambda batches: _link(batches, radius), "a long, b long").checkpoint())
    groups = connected_components(links).withColumnRenamed("node", "key")
    found = nodes.join(groups, "key", "left").select("value", F.coalesce("component", "key").alias("component_id"))
    return hashed.join(found, "value").select(F.col("key").alias(key), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group for each row of ``documents``."""
    return simhash_groups(read_table(spark, data_dir, "documents"))
