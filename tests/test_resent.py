"""Repeated lines found while files arrive, against looking back line by line."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from feedloom.streaming.resent import ResentLines

SCHEMA = "arrived_at timestamp_ntz, file_id long, line_no long, a string, b string"


@pytest.mark.parametrize("waves", [1, 4])
def test_repeats_do_not_depend_on_waves_restarts_or_replays(spark, scratch, waves):
    rng = random.Random(9)
    start = dt.datetime(2025, 1, 1)
    rows = [(start + dt.timedelta(hours=100 * f), f, n, rng.choice([None, "", "x", ",", "1:x"]), rng.choice(["same", None, "", "y", str(n)]))
            for f in range(16) for n in range(12)]
    want, last = set(), {}
    for at, f, n, *content in rows:
        before = last.get(tuple(content))
        if before and at - before[0] <= dt.timedelta(hours=720):
            want.add((f, n, *before[1:]))
        last[tuple(content)] = (at, f, n)

    landing = f"{scratch}/landing"
    spark.createDataFrame([], SCHEMA).write.parquet(landing)

    def job():
        return ResentLines(spark.readStream.schema(SCHEMA).parquet(landing), ["a", "b"], f"{scratch}/memory", f"{scratch}/report", f"{scratch}/ckpt")

    assert job().report().count() == 0
    for w in range(waves):
        spark.createDataFrame([r for r in rows if r[1] * waves // 16 == w], SCHEMA).repartition(3).write.mode("append").parquet(landing)
        job().run_available()
    commits = f"{scratch}/ckpt/commits"
    last_id = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last_id), f".{last_id}.crc"):
        os.remove(f"{commits}/{name}")
    job().run_available()  # the last micro-batch again
    found = [tuple(r) for r in job().report().collect()]
    assert len(found) == len(want) and set(found) == want
