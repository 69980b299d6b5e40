"""The trie of conversations that begin alike.

Conversations that share their first turns can share the work spent on them,
such as a model's cached state. A node of the trie is a distinct sequence of first
turns; its members are the conversations that begin with it.

Turns are taken in blocks of fixed length. Conversations with the same turns so
far are grouped by the digest of their next block. Where all of a group have
the same block, one conversation stands for all; only where they part are single
turns compared. A digest covers everything from the first turn on, so a group
needs no look at earlier blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.sources.workspace import ensure_checkpoint_dir

#: Turns in a block.
BLOCK = 4
# Text of conversation numbers that is hashed as one piece.
_PIECE = 1 << 16


def turn_paths(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns and digest all turns up to each.

    Returns ``conv``, ``depth`` from 1, ``bytes`` of the turn's text, ``total`` bytes up to it,
    and ``path``, two 64-bit digests of every turn so far with its place.
    """
    content = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "content")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (turns.select("conv", "turn", "role", content.alias("content"), F.octet_length("text").cast("long").alias("bytes"))
                .withColumn("depth", F.row_number().over(order).cast("long")))
    return numbered.select(
        "conv", "depth", "bytes", F.sum("bytes").over(so_far).alias("total"),
        F.struct(F.bit_xor(F.xxhash64("depth", "content")).over(so_far).alias("a"),
                 F.bit_xor(F.xxhash64("content", "depth")).over(so_far).alias("b")).alias("path"))


def _root() -> Column:
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _blocks(turns: DataFrame, block: int) -> DataFrame:
    """A row per conversation and block: its turns in order, and the path before and at its end."""
    before = F.lag("path").over(Window.partitionBy("conv").orderBy("depth"))
    turns = turn_paths(turns).withColumn("before", F.coalesce(before, _root()))
    own = F.array_sort(F.collect_list(F.struct("depth", "path", "before", "bytes", "total")))
    return (turns.groupBy("conv", F.floor((F.col("depth") - 1) / block).alias("block")).agg(own.alias("turns"))
            .select("conv", "block", "turns", F.col("turns")[0]["before"].alias("start"), F.element_at("turns", -1)["path"].alias("end")))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending conversation numbers, comma-joined, for each ``path``.

    Sorted runs of numbers are joined where they lie, so a path at which
    many conversations end is hashed from few long pieces.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, own, done = None, [], []

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["a", "b", "first", "piece"])

        for batch in batches:
            for a, b, conv in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if path != (a, b) or len(own) == _PIECE:
                    if own:
                        done.append((*path, own[0], ",".join(map(str, own))))
                    path, own = (a, b), []
                own.append(conv)
            if done:
                yield rows()
                done = []
        if own:
            done.append((*path, own[0], ",".join(map(str, own))))
            yield rows()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, digest = None, None
        for batch in batches:
            done = []
            for a, b, _, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if path == (a, b):
                    digest.update(b"," + piece.encode())
                else:
                    if path is not None:
                        done.append((*path, digest.hexdigest()))
                    path, digest = (a, b), hashlib.sha256(piece.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["a", "b", "digest"])
        if path is not None:
            yield pa.RecordBatch.from_pydict({"a": [path[0]], "b": [path[1]], "digest": [digest.hexdigest()]})

    flat = ends.select("path.a", "path.b", "conv").repartitionByRange("a", "b", "conv").sortWithinPartitions("a", "b", "conv")
    found = (flat.mapInArrow(pieces, "a long, b long, first long, piece string")
             .repartition("a", "b").sortWithinPartitions("a", "b", "first")
             .mapInArrow(join, "a long, b long, digest string"))
    return found.select(F.struct("a", "b").alias("path"), "digest")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text", block: int = BLOCK) -> DataFrame:
    """Every distinct sequence of first turns of the conversations, as a node of their trie.

    ``turns`` are put in the order of ``turn``, null first, then by role and
    content. A null role or text counts as empty; repeated rows are turns of their own.
    ``conversations`` may name more conversations, such as those without any
    turn, in a column ``conv``. Numbers of conversations are whole; rows without one
    are left out. Returns per node, the root without turns included:
    the smallest member under the name ``conv``; ``depth``; ``parent_conv_id``, the
    parent's smallest member; ``n_convs`` members; ``n_children``;
    ``n_leaves``, nodes without children in its subtree; ``saved_tokens``, the
    bytes of text that sharing spares in its subtree; and ``ends_sha256``, a digest of the
    members that end there. Without conversations there are no nodes.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    turns = turns.select(F.col(conv).cast("long").alias("conv"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                         F.coalesce(text, F.lit("")).alias("text")).where("conv IS NOT NULL")
    blocks = _blocks(turns, block).checkpoint()
    known = blocks.where("block = 0").select("conv")
    if conversations is not None:
        known = known.union(conversations.select(F.col(conv).cast("long")).where(F.col(conv).isNotNull())).distinct()
    last = blocks.groupBy("conv").agg(F.max_by(F.element_at("turns", -1), "block").alias("t")).select("conv", "t.path", "t.depth", "t.total")
    lasts = (known.join(last, "conv", "left")
             .select("conv", F.coalesce("path", _root()).alias("path"), F.coalesce("depth", F.lit(0).cast("long")).alias("depth"),
                     F.coalesce("total", F.lit(0).cast("long")).alias("total")).checkpoint())

    # Groups of conversations with the same turns so far, by their next block.
    groups = blocks.groupBy("block", "start").agg(F.count("*").alias("n"), F.min("conv").alias("owner"), F.min_by("turns", "conv").alias("turns"),
                                                  (F.min("end") == F.max("end")).alias("alike")).checkpoint()
    parting = groups.where("NOT alike").select("block", "start")
    fields = ["t.path", "t.before", "t.depth", "t.bytes", "t.total"]
    alike = groups.where("alike").select("n", "owner", F.explode("turns").alias("t")).select(*fields, "n", "owner")
    single = blocks.join(parting, ["block", "start"], "left_semi").select("conv", F.explode("turns").alias("t")).select("conv", *fields)
    parted = single.groupBy("path", "before", "depth", "bytes", "total").agg(F.count("*").alias("n"), F.min("conv").alias("owner"))
    zero = F.lit(0).cast("long")
    root = lasts.agg(F.count("*").alias("n"), F.min("conv").alias("owner")).where("n > 0").select(
        _root().alias("path"), F.lit(None).cast("struct<a:long,b:long>").alias("before"), zero.alias("depth"), zero.alias("bytes"), zero.alias("total"), "n", "owner")
    nodes = alike.unionByName(parted).unionByName(root).checkpoint()

    # A node belongs to its smallest member, which then has all nodes on its way from there on.
    children = nodes.where("before IS NOT NULL").groupBy(F.col("before").alias("path")).agg(F.count("*").alias("n_children"))
    begins = nodes.groupBy("owner").agg(F.min_by(F.struct("depth", "before", (F.col("total") - F.col("bytes")).alias("shared")), "depth").alias("b"))
    branches = begins.select(F.col("owner").alias("conv"), "b.depth", "b.before", "b.shared")
    # What a conversation shares with smaller ones, and whether it is the first to end in a node without children.
    ending = lasts.join(branches.select("conv", F.col("depth").alias("begins"), "shared"), "conv", "left").join(children, "path", "left")
    traits = ending.select("conv", F.coalesce("shared", "total").alias("shared"),
                           (F.col("begins").isNotNull() & F.col("n_children").isNull()).cast("long").alias("leaf")).checkpoint()

    # Sums over the members of each node that has several.
    several = groups.where("alike AND n > 1").select("block", "start")
    sums = [F.sum("shared").alias("shared"), F.sum("leaf").alias("leaves")]
    whole = (blocks.join(several, ["block", "start"], "left_semi").select("conv", "end").join(traits, "conv").groupBy("end").agg(*sums)
             .join(groups.where("alike AND n > 1").select(F.element_at("turns", -1)["path"].alias("end"), F.explode("turns.path").alias("path")), "end")
             .select("path", "shared", "leaves"))
    members = (whole.unionByName(single.select("conv", "path").join(traits, "conv").groupBy("path").agg(*sums))
               .unionByName(traits.agg(*sums).select(_root().alias("path"), "shared", "leaves")))
    # A node's owner shares only what lies above the node, or what it shares where it begins.
    own = traits.select(F.col("conv").alias("owner"), F.col("shared").alias("own"))
    parents = (branches.where("before IS NOT NULL").withColumnRenamed("before", "path").join(nodes.select("path", F.col("owner").alias("parent")), "path")
               .select(F.col("conv").alias("owner"), "depth", "parent"))
    above = F.col("total") - F.col("bytes")
    saved = F.when(F.col("n") > 1, F.col("shared") - F.col("own") - (F.col("n") - 1) * above).otherwise(0)
    return (nodes.join(members, "path", "left").join(children, "path", "left").join(_digests(lasts), "path", "left")
            .join(own, "owner").join(parents, ["owner", "depth"], "left")
            .select(F.col("owner").alias(conv), "depth",
                    F.when(F.col("depth") > 0, F.coalesce("parent", "owner")).alias("parent_conv_id"), F.col("n").alias("n_convs"),
                    F.coalesce("n_children", zero).alias("n_children"), F.coalesce("leaves", zero + 1).alias("n_leaves"), saved.cast("long").alias("saved_tokens"),
                    F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
