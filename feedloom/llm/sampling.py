"""Bounded samples of large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_rows(rows: DataFrame, most: int, key: str, total: int) -> DataFrame:
    """The ``most`` rows whose keys have the smallest hashes, of a table of about ``total`` rows.

    Each task first drops the rows above a hash that about ``4 * most`` rows of the whole table stay below. So the task
    that brings the sample together gets that many rows, however many tasks read the table. If over three quarters of the
    ``total`` are not among the rows, or most rows share a few keys, the sample can be smaller.
    """
    hashed = F.xxhash64(key)
    if total > 4 * most:
        rows = rows.where(hashed < (4 * most * 2**64) // total - 2**63)
    return rows.orderBy(hashed, key).limit(most)


def sample_groups(rows: DataFrame, most: int, key: str, group: str, sizes: DataFrame) -> DataFrame:
    """For each group, the keys of the ``most`` rows whose keys have the smallest hashes: ``key``.

    ``sizes`` has about how many rows each group has, as ``group`` and ``count``. Each task first drops the rows of large
    groups above a hash that about ``4 * most`` rows of the group stay below, so no more than these meet in a
    task. There must be few groups: those that are large are broadcast.
    """
    hashed = F.xxhash64("key")
    large = sizes.where(F.col("count") > 4 * most).select("group", (4.0 * most / F.col("count") * 2.0**64 - 2.0**63).cast("long").alias("limit"))
    rows = rows.select(F.col(key).alias("key"), F.col(group).alias("group")).join(F.broadcast(large), "group", "left")
    nth = F.row_number().over(Window.partitionBy("group").orderBy(hashed, "key"))
    return rows.where(F.col("limit").isNull() | (hashed < F.col("limit"))).withColumn("nth", nth).where(F.col("nth") <= most).select("key")
