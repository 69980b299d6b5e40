"""Exact two-sided range counts without emitting pairs.

``count_before_above(points, queries)`` counts, for every query row, the points
of the same group with ``a < a0`` and ``b > b0``.  A self-join would emit every
pair within a group; instead the ``b`` axis is cut into dyadic blocks: every
``b > b0`` lies in exactly one block ``(L, (b0 >> L) + 1)`` where bit L of b0
is 0 (L is the highest bit where b and b0 differ).  Per block, a running count
ordered by ``a`` (queries sorted before points at equal ``a``) gives the points
strictly before the query.  Work is O(rows x bits) rows, all shuffled by
(group, level, block); only odd blocks are ever asked for, so the even half of
the points is left out.  The widest blocks hold half of one group's points,
which the window streams sorted rather than holding them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_before_above(points: DataFrame, queries: DataFrame, group: str, bits: int | None = None) -> DataFrame:
    """Per query: number of points in its group with a < a0 and b > b0.

    ``points``: columns group, a, b (b a non-NULL integral value).
    ``queries``: columns qid, group, a0, b0.  Returns (qid, n) for every
    query, 0 included.  ``b`` values are shifted to start at 0 and the number
    of levels follows their range (one small aggregate), unless ``bits`` is
    given for non-negative values below 2**bits.
    """
    shift = 0
    if bits is None:
        lo_hi = (points.select(F.col("b").cast("long").alias("v"))
                 .unionByName(queries.select(F.col("b0").cast("long").alias("v")))
                 .agg(F.min("v"), F.max("v")).first())
        if lo_hi[0] is None:
            return queries.select("qid", F.lit(0).cast("bigint").alias("n"))
        shift, bits = lo_hi[0], max(1, int(lo_hi[1] - lo_hi[0]).bit_length())
        points = points.withColumn("b", F.col("b").cast("long") - F.lit(shift))
        queries = queries.withColumn("b0", F.col("b0").cast("long") - F.lit(shift))
    levels = F.explode(F.sequence(F.lit(0), F.lit(bits)))
    pts = (points.select(F.col(group).alias("_g"), F.col("a").alias("_a"), F.col("b").cast("long").alias("_b"))
           .select("_g", "_a", levels.alias("_l"), "_b")
           .where(F.expr("((_b >> _l) & 1) = 1"))  # queries only ask for odd blocks
           .select("_g", "_l", F.expr("_b >> _l").alias("_k"), "_a",
                   F.lit(1).alias("_pt"), F.lit(None).cast(queries.schema["qid"].dataType).alias("_q")))
    qs = (queries.select(F.col("qid").alias("_q"), F.col(group).alias("_g"), F.col("a0").alias("_a"),
                         F.col("b0").cast("long").alias("_b"))
          .select("_q", "_g", "_a", levels.alias("_l"), "_b")
          .where(F.expr("((_b >> _l) & 1) = 0"))
          .select("_g", "_l", F.expr("(_b >> _l) + 1").alias("_k"), "_a", F.lit(0).alias("_pt"), "_q"))
    w = (Window.partitionBy("_g", "_l", "_k").orderBy(F.col("_a").asc_nulls_last(), "_pt")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hits = (pts.unionByName(qs).withColumn("_n", F.sum("_pt").over(w))
            .where(F.col("_pt") == 0).groupBy("_q").agg(F.sum("_n").alias("_n")))
    return (queries.select(F.col("qid")).join(hits.withColumnRenamed("_q", "qid"), "qid", "left")
            .select("qid", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n")))
