"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.sources.workspace import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For each node of ``links``, the smallest node of its component: ``node``, ``component``.

    Each round gives a node the smallest label among its neighbours, then the
    label of that label, so long chains shorten quickly. Rounds are cut from
    each other by reliable checkpoints, and end when no label changes.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select(F.explode(F.array(F.struct(F.col(a).alias("node"), F.col(b).alias("other")),
                                          F.struct(F.col(b).alias("node"), F.col(a).alias("other")))).alias("l")).select("l.*")
    both = both.distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("near"))
        step = labels.join(near, "node").select("node", F.least("component", "near").alias("new"), F.col("component").alias("old"))
        ahead = labels.select(F.col("node").alias("new"), F.col("component").alias("next"))
        step = step.join(ahead, "new").select("node", F.least("new", "next").alias("component"), "old").checkpoint()
        labels = step.drop("old")
        if step.where("component < old").isEmpty():
            return labels
