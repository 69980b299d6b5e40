"""Nearest neighbours through learned partitions.

A neighbour graph of a sample is cut into parts of equal size with few edges
between them, and a small classifier learns which part a vector lies in. All
vectors are stored by their most probable part; a query looks into as many of
its most probable parts as the sample shows it needs, and ranks what it finds
there by exact scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.linear import fit_softmax, softmax, with_bias
from feedloom.llm.sampling import sample_rows
from feedloom.sources.tables import read_table

#: Most vectors that the parts and the classifier are learnt from.
SAMPLE = 8192
#: The most parts that the sample can tell apart.
MOST_PARTS = 256
#: Share of the sample's true neighbours that the parts looked into must hold.
RECALL = 0.95
#: Vectors, and queries, that one task compares at a time.
BLOCK = 16_384


def _neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The k nearest of every vector, by inner product."""
    out = []
    for at in range(0, len(x), 512):
        scores = x[at : at + 512] @ x.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        out.append(np.argpartition(-scores, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, halvings: int) -> np.ndarray:
    """Cut a neighbour graph into 2 ** halvings parts of equal size, by repeated spectral bisection."""
    n, k = graph.shape
    a, b = np.repeat(np.arange(n), k), graph.ravel()
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    part = np.zeros(n, np.int64)
    rng = np.random.default_rng(0)
    for _ in range(halvings):
        inside = part[a] == part[b]
        left, right = a[inside], b[inside]
        degree = np.bincount(left, minlength=n) + 1.0
        total = np.bincount(part, degree)
        x = rng.normal(size=n)
        for _ in range(100):
            x = 0.5 * x + 0.5 * (np.bincount(left, x[right], n) + x) / degree
            x -= (np.bincount(part, x * degree) / total)[part]
            x /= np.sqrt(np.bincount(part, x * x * degree) / total)[part] + 1e-12
        order = np.lexsort((x, part))
        sizes = np.bincount(part)
        nth = np.arange(n) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part[order] = 2 * part[order] + (nth >= np.repeat(sizes // 2, sizes))
    return part


@dataclass
class Router:
    """Tells a vector's most probable parts, and how many of them a query looks into."""

    weights: np.ndarray
    probes: int = 1

    def ranked(self, x: np.ndarray) -> np.ndarray:
        """All parts for each vector, the most probable first."""
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        return np.argsort(-softmax(with_bias(x) @ self.weights), axis=1, kind="stable")

    @classmethod
    def fit(cls, x: np.ndarray, parts: int, recall: float) -> Router:
        """Learn parts from a sample."""
        halvings = max(0, parts - 1).bit_length()
        if not halvings or len(x) < 4 << halvings:
            return cls(np.zeros((x.shape[1] + 1, 1)))
        graph = _neighbour_graph(x, min(20, len(x) - 1))
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        out = cls(fit_softmax(unit, balanced_parts(graph[:, :10], halvings), 1 << halvings, penalty=1e-6))
        ranked = out.ranked(x)
        place = np.argsort(ranked, axis=1)
        depth = np.sort(np.take_along_axis(place, ranked[:, 0][graph], axis=1).ravel())
        out.probes = int(depth[int(recall * (len(depth) - 1))]) + 1
        return out


def usable_vector(vector: Column) -> Column:
    """Whether a vector has components, all finite, and is not zero."""
    fine = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & fine & F.exists(vector, lambda v: v != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _nearest(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The k best of some vectors for each query."""
    rows = []
    if len(queries) and len(vectors):
        q, v = _matrix(queries["vector"].combine_chunks()), _matrix(vectors["vector"].combine_chunks())
        ids = np.asarray(vectors["id"])
        for at in range(0, len(q), 256):
            rough = q[at : at + 256] @ v.T
            least = np.partition(rough, -min(k + 1, len(v)), axis=1)[:, -min(k + 1, len(v))]
            for own, query, scores, bound in zip(queries["id"][at : at + 256].to_pylist(), q[at : at + 256], rough, least, strict=True):
                # Sums in a fixed order, so that equal vectors have equal scores.
                near = np.flatnonzero((scores >= bound - 1e-9 * (1 + abs(bound))) & (ids != own))
                exact = (v[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:k]
                rows.append((np.full(len(best), own), ids[near[best]], exact[best]))
    found = [np.concatenate(c) for c in zip(*rows, strict=True)] if rows else [np.zeros(0)] * 3
    return pa.table({"query_id": pa.array(found[0].astype(np.int64)), "vec_id": pa.array(found[1].astype(np.int64)), "score": pa.array(found[2].astype(np.float64))})


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
                       recall: float = RECALL, parts: int | None = None) -> DataFrame:
    """Find the k vectors with the largest inner product for each row that ``queries`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal
    scores rank by smaller id, and a row is not its own neighbour. The key must
    be a whole number and not repeat. Vectors that are null, empty or zero, hold a null
    or non-finite component, or differ in length from most, have no part. The number of ``parts``
    grows with the square root of the table: 4 for 1000 vectors, 128 for a million.
    """
    usable = vectors.where(F.col(key).isNotNull() & usable_vector(F.col(vector))).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    length, total = lengths[0] if lengths else (1, 0)
    usable = usable.where(F.size("vector") == length)
    sample = sample_rows(usable.select("id", "vector"), SAMPLE, "id", total).select("vector").toArrow()["vector"].combine_chunks()
    parts = min(MOST_PARTS, parts or math.ceil(total**0.5 / 8))
    router = Router.fit(_matrix(sample), parts, recall) if total else Router(np.zeros((2, 1)))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.append_column("part", pa.array(router.ranked(_matrix(batch.column(1)))[:, 0].astype(np.int32)))

    kind = vectors.schema[vector].dataType.simpleString()
    stored = usable.mapInArrow(store, f"id long, vector {kind}, asks boolean, part int")
    held = {row.part: row["count"] for row in stored.groupBy("part").count().collect()}
    counts = np.array([held.get(i, 0) for i in range(router.weights.shape[1])])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ranked = router.ranked(_matrix(batch.column(1)))
                # Go on until there are k others to find.
                enough = (np.cumsum(counts[ranked], axis=1) <= k).sum(axis=1) + 1
                looks = [r[:n].tolist() for r, n in zip(ranked, np.maximum(enough, router.probes), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(looks, pa.list_(pa.int32()))], ["id", "vector", "parts"])

    asked = usable.where("asks").mapInArrow(ask, f"id long, vector {kind}, parts array<int>").select("id", "vector", F.explode("parts").alias("part"))
    asking = {row.part: row["count"] for row in asked.groupBy("part").count().collect()}

    def blocks(of: dict[int, int]) -> Column:
        """Number of blocks of each part."""
        return F.element_at(F.array(*[F.lit(-(-max(of.get(i, 0), 1) // BLOCK)) for i in range(len(counts))]), F.col("part") + 1)

    # Each block of a part's queries meets each block of its vectors in a task of its own.
    def dealt(rows: DataFrame, own: dict[int, int], others: dict[int, int], names: tuple[str, str]) -> DataFrame:
        return rows.select("id", "vector", "part", F.pmod(F.xxhash64("id"), blocks(own)).cast("int").alias(names[0]),
                           F.explode(F.sequence(F.lit(0), blocks(others) - 1)).alias(names[1]))

    left = dealt(asked, asking, held, ("asking", "held")).groupBy("part", "asking", "held")
    right = dealt(stored, held, asking, ("held", "asking")).groupBy("part", "asking", "held")
    found = left.cogroup(right).applyInArrow(lambda q, v: _nearest(q, v, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of every twentieth vector of ``embeddings`` among all others."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
