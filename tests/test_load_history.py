"""Drift between loads, and checks kept up to date load by load."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from feedloom.operators.drift import chi_squared_tail, domain_drift
from feedloom.operators.load_history import validation_history

DAYS = [dt.datetime(2025, 1, d) for d in range(1, 8)]
SCHEMA = "LOAD_TIME timestamp_ntz, GENDER string, PURCHASE_HISTORY date, CUSTOMER_ID long"


@pytest.mark.parametrize("x,degrees,expected", [(3.841458820694124, 1, 0.05), (23.209251158954356, 10, 0.01), (2 * math.log(10), 2, 0.1),
                                                (2 * 40.0, 2, math.exp(-40)), (0.0, 3, 1.0), (1000.0, 1000, 0.494053)])
def test_chi_squared_tail(x, degrees, expected):
    assert chi_squared_tail(x, degrees) == pytest.approx(expected, rel=1e-5)


def test_drift_reports_a_planted_shift_and_nothing_else(spark):
    rng = random.Random(4)
    rows = []
    for day in DAYS:
        for _ in range(400):
            kind = "b" if day == DAYS[5] and rng.random() < 0.3 else rng.choice(["a", "a", "b", None, ""])
            rows.append((day, kind, rng.choice("xyz"), "same"))
    df = spark.createDataFrame([*rows, (None, "q", "q", "q")], "LOAD_TIME timestamp_ntz, A string, B string, C string")
    found = {(r["LOAD_TIME"], r["column_name"]): r for r in domain_drift(df, ["A", "B", "C"]).collect()}
    assert len(found) == 18 and {k for k, r in found.items() if r["drifted"]} == {(DAYS[5], "A")}
    for (day, name), r in found.items():
        at = 1 + "ABC".index(name)
        own, rest = Counter(x[at] for x in rows if x[0] == day), Counter(x[at] for x in rows if x[0] < day)
        both, total = own + rest, own.total() + rest.total()
        g = 2 * sum(n * math.log(n * total / (group.total() * both[v])) for group in (own, rest) for v, n in group.items())
        assert r["statistic"] == pytest.approx(g, abs=1e-8) and r["degrees"] == len(both) - 1


def target(spark, loads):
    return spark.createDataFrame([(day, *row) for day, rows in loads for row in rows], SCHEMA)


def test_history_reads_and_stores_only_new_loads(spark, scratch):
    day = dt.date(2020, 1, 1)
    loads = [(None, [("M", None, 1), ("M", None, 1)]), (DAYS[0], [("F", day, 2)]), (DAYS[1], [("", None, None), (None, day.replace(day=9), 3)])]
    store = f"{scratch}/parts"

    def history(loads):
        return [tuple(r) for r in validation_history(target(spark, loads), store).orderBy("LOAD_TIME").collect()]

    want = [(None, 2, 2, 1, 2, None, None, 1.0), (DAYS[0], 1, 3, 2, 2, day, day, 2.0), (DAYS[1], 2, 5, 4, 3, day, day.replace(day=9), 3.0)]
    assert history(loads[:2]) == want[:2]
    assert spark.read.parquet(store).count() == 2
    for _ in range(2):  # the second run changes nothing
        assert history(loads) == want
        assert spark.read.parquet(store).count() == 3
    # A load that has grown is counted again, and one that is gone is left out.
    grown = [loads[0], (DAYS[1], [*loads[2][1], ("M", None, 1)])]
    assert history(grown) == [want[0], (DAYS[1], 3, 5, 3, 4, day.replace(day=9), day.replace(day=9), 2.0)]


def test_history_of_an_empty_target(spark, scratch):
    assert validation_history(spark.createDataFrame([], SCHEMA), f"{scratch}/parts").collect() == []
