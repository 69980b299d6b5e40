"""Near duplicates by a chosen-path similarity join.

A document is the set of its runs of five words. In each run of the join, all
sets are split by a sampled member: the one with the smallest hash, which two
similar sets share with a probability equal to their Jaccard similarity.
Buckets that stay large are split again by further members; small ones are
compared set by set. What no split makes small, such as many near copies of one
page, is dealt into blocks, and each pair of blocks is compared by itself. One run may part a similar pair, so there are as many runs
as the wanted recall takes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.components import connected_components
from feedloom.llm.words import Texts, mix, span_hashes, text_blocks, window_hashes, word_spans
from feedloom.sources.tables import read_table
from feedloom.sources.workspace import ensure_checkpoint_dir

#: Words in a shingle, and the smallest Jaccard similarity of near duplicates.
SHINGLE, SIMILARITY = 5, 0.8
#: Share of the pairs at exactly that similarity that the runs are to find.
RECALL = 0.999
#: Buckets above this size are split further, up to DEPTH times in all. Every split can part a similar pair,
#: so more of them take more runs: 7 for two splits, 14 for four.
SMALL_BUCKET, DEPTH = 1000, 2
_COLUMNS = 4096


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL, splits: int = DEPTH) -> int:
    """Runs after which a pair has met at least once, where a run splits its bucket ``splits`` times."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**splits))


def shingle_sets(texts: Texts, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's different runs of ``size`` words, and where each text's begin.

    A text of fewer words has one run of all of them; a text without words has none.
    """
    starts, ends, owners = word_spans(texts)
    hashes = span_hashes(texts.data, starts, ends)
    grams, first = window_hashes(hashes, owners, size)
    whose = owners[first]
    counts = np.bincount(owners, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        begins = np.searchsorted(owners, short)
        nth = np.arange(len(owners)) - np.searchsorted(owners, owners)
        placed = np.append(mix(hashes + nth.astype(np.uint64)), np.uint64(0))
        whole = np.add.reduceat(placed, np.stack([begins, begins + counts[short]], 1).ravel())[::2]
        grams, whose = np.append(grams, mix(whole)), np.append(whose, short)
    order = np.lexsort((grams, whose))
    grams, whose = grams[order], whose[order]
    new = np.append(True, (grams[1:] != grams[:-1]) | (whose[1:] != whose[:-1])) if len(grams) else np.zeros(0, bool)
    return grams[new], np.searchsorted(whose[new], np.arange(len(texts) + 1))


def _paths(sets: np.ndarray, bounds: np.ndarray, runs: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Identity of each set, and its path in every run: a hash for each depth. Empty sets are left out."""
    heads = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(heads), runs, depth), np.uint64)
    for run in range(runs):
        path = np.full(len(heads), run + 1, np.uint64)
        for level in range(depth):
            seed = mix(np.array([1 + run * depth + level], np.uint64))[0]
            path = mix(path * np.uint64(31) + np.minimum.reduceat(mix(sets ^ seed), heads))
            out[:, run, level] = path
    return np.add.reduceat(mix(sets), heads), out


def _links(sets: np.ndarray, bounds: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of sets are similar, as a matrix."""
    n, sizes = len(bounds) - 1, np.diff(bounds)
    _, columns, counts = np.unique(sets, return_inverse=True, return_counts=True)
    shared = counts > 1
    rows, columns = np.repeat(np.arange(n), sizes)[shared[columns]], (np.cumsum(shared) - 1)[columns[shared[columns]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((n, n), np.float32)
    for at in range(0, int(shared.sum()), _COLUMNS):
        part = slice(*np.searchsorted(columns, [at, at + _COLUMNS]))
        member = np.zeros((n, min(_COLUMNS, int(columns[-1]) + 1 - at)), np.float32)
        member[rows[part], columns[part] - at] = 1
        common += member @ member.T
    similar = common >= (similarity - 1e-6) * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(similar, False)
    return similar


def _firsts(similar: np.ndarray) -> np.ndarray:
    """For each set the first one that it is similar to, directly or through others; itself if there is none before."""
    first = np.full(len(similar), -1)
    for i in range(len(similar)):
        new = np.array([i] if first[i] < 0 else [], np.int64)
        while len(new):
            first[new] = i
            new = np.flatnonzero(similar[new].any(axis=0) & (first < 0))
    return first


def _compare(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Compare the documents of each cell, a bucket or two blocks of one; rows come ordered by cell."""

    def bucket(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        rows = rows.take(pa.array(np.unique(np.asarray(rows["key"]), return_index=True)[1])).combine_chunks()
        found = [shingle_sets(block) for block in text_blocks(rows["text"])]
        sizes = np.concatenate([np.diff(bounds) for _, bounds in found])
        similar = _links(np.concatenate([own for own, _ in found]), np.append(0, np.cumsum(sizes)), similarity)
        # Where two blocks meet, pairs within either are left to the block's own cell.
        side = np.asarray(rows["side"])
        similar &= (side[:, None] == 0) | (side[:, None] != side[None, :])
        linked = np.flatnonzero(similar.any(axis=1))
        if not len(linked):
            return None
        keys, similar = np.asarray(rows["key"])[linked], similar[np.ix_(linked, linked)]
        # A pair that meets in several runs counts in the first: not if an earlier bucket has both.
        here, before = rows["bucket"][0].as_py(), {}
        for i, own in enumerate(rows["buckets"].take(pa.array(linked)).to_pylist()):
            for earlier in own[: own.index(here)]:
                before.setdefault(earlier, []).append(i)
        counted = similar.copy()
        for both in before.values():
            if len(both) > 1:
                counted[np.ix_(both, both)] = False
        return keys, keys[_firsts(similar)], counted.sum(axis=1)

    def compared(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        out = [found for rows in tables if len(rows) > 1 and (found := bucket(rows))]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out, strict=True)], ["key", "other", "links"])

    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch]).combine_chunks()
        cells = np.asarray(rows["cell"])
        cuts = np.concatenate([[0], np.flatnonzero(cells[1:] != cells[:-1]) + 1])
        yield from compared([rows.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
        held = rows.slice(cuts[-1]) if len(rows) else None
    if held is not None:
        yield from compared([held.combine_chunks()])


def deal_cells(members: DataFrame) -> DataFrame:
    """Deal the members of each bucket into its ``blocks``, and each block into a cell with every block.

    Adds ``cell`` and ``side``: 0 in the cell of a block with itself, otherwise 1 or 2 for the two blocks that meet.
    """
    own, other = F.col("own"), F.col("other")
    members = members.withColumn("own", F.pmod(F.xxhash64("key"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cell = F.when(F.col("blocks") == 1, F.col("bucket")).otherwise(F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)))
    side = F.when(own == other, 0).when(own < other, 1).otherwise(2)
    return members.withColumns({"cell": cell, "side": side}).drop("own", "other", "blocks")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                    recall: float = RECALL, small_bucket: int = SMALL_BUCKET) -> DataFrame:
    """Group documents whose sets of five-word runs are similar, directly or through others.

    Returns a row per document: the key; ``class_id``, the smallest key of its
    group; and ``n_links``, the number of different sets similar to its own.
    Documents with the same set, such as exact copies, are compared once and
    share both values. The key must be a whole number; rows without one are
    left out, repeated rows are each returned. A document without words is
    alone in its group. Buckets of up to ``small_bucket`` sets are compared
    whole, larger ones in blocks of about that size.
    """
    runs = runs_needed(similarity, recall, DEPTH)
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key IS NOT NULL")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                sets, bounds = shingle_sets(block)
                full = np.diff(bounds) > 0
                same, paths = _paths(sets, bounds, runs, DEPTH) if full.any() else (np.zeros(0, np.uint64), np.zeros((0, runs, DEPTH), np.uint64))
                offsets = pa.array(np.arange(len(paths) + 1) * runs * DEPTH, pa.int32())
                keys = batch.column(0).slice(block.first, len(block)).filter(pa.array(full))
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(same.view(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(paths.ravel().view(np.int64)))],
                    ["key", "same", "paths"])

    sets = docs.mapInArrow(split, "key long, same long, paths array<long>")
    first = sets.groupBy("same").agg(F.min_by("paths", "key").alias("paths"), F.min("key").alias("key"))
    # A node of the recursion: the bucket it makes, and the one that it is split from.
    nodes = first.select("key", F.posexplode("paths").alias("nth", "bucket"), "paths").select(
        "key", "nth", "bucket", F.when(F.col("nth") % DEPTH > 0, F.element_at("paths", F.col("nth"))).alias("parent"))
    sizes = nodes.groupBy("bucket").count().where("count > 1")
    done = sizes.where(F.col("count") <= small_bucket)
    large = sizes.where(F.col("count") > small_bucket).select("bucket", F.ceil(F.col("count") / small_bucket).alias("blocks"))
    last = nodes.where(F.col("nth") % DEPTH == DEPTH - 1).join(large, "bucket")
    nodes = nodes.join(done.select("bucket"), "bucket", "left_semi").withColumn("blocks", F.lit(1).cast("long"))
    split_off = nodes.where("parent IS NOT NULL").join(large.select(F.col("bucket").alias("parent")), "parent", "left_semi")
    chosen = nodes.where("parent IS NULL").unionByName(split_off).unionByName(last)
    places = chosen.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("nth", "bucket", "blocks"))).alias("places"))
    members = docs.join(places, "key").select("key", "text", F.col("places.bucket").alias("buckets"), F.explode("places").alias("place"))

    met = (deal_cells(members.select("key", "text", "buckets", "place.bucket", "place.blocks"))
           .repartition("cell").sortWithinPartitions("cell")
           .mapInArrow(lambda batches: _compare(batches, similarity), "key long, other long, links long"))
    ensure_checkpoint_dir(docs.sparkSession)
    met = met.checkpoint()
    groups = connected_components(met.select(F.col("key").alias("a"), F.col("other").alias("b")))
    links = met.groupBy("key").agg(F.sum("links").alias("n_links"))
    found = (first.select("same", "key").join(groups.withColumnRenamed("node", "key"), "key", "left").join(links, "key", "left")
             .select("same", F.coalesce("component", "key").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    members = sets.select("key", "same").join(found, "same").drop("same")
    return docs.select("key").join(members.distinct(), "key", "left").select(
        F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group and number of links for each row of ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
