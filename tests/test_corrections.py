"""Replaying quarantined rows, updating by key, and loads that run at the same time."""

from __future__ import annotations

import dataclasses
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedloom.plans.corrections import  upsert_rows
from tests.test_load import AT, CONTRACT, SPEC, _warehouse

LATER = AT + dt.timedelta(days=1)
CORRECTED = dataclasses.replace(SPEC, remove_from_col={**SPEC.remove_from_col, "CUSTOMER_ID": "^C-"})
# Made-up raw rows: two that a corrected config saves, one with another fault, one that is right.
RAW = [(1, "C-7", "Male"), (2, "C-7", "Male"), (3, "C-8", "Other"), (4, "9", "female")]


def held(wh) -> set[tuple]:
    return {(r["FEED_NAME"], r["LINE"], *r["reasons"]) for r in wh.read(f"{CONTRACT.name}__QUARANTINE").collect()}


def batch(spark, rows):
    return spark.createDataFrame(rows, "DAY int, LINE int, CUSTOMER_ID int, GENDER string").withColumn(
        "CUSTOMER_ID", F.col("CUSTOMER_ID").cast("decimal(38,0)"))


def contents(wh) -> list[tuple]:
    return sorted(((r["CUSTOMER_ID"], r["GENDER"]) for r in wh.read(CONTRACT.name).collect()), key=repr)


def test_upsert_replaces_adds_and_repeats_without_change(spark, scratch):
    wh = _warehouse(spark, scratch)
    wh.create(CONTRACT)
    wh.append(batch(spark, [(0, 0, 1, "M"), (0, 0, 1, "M"), (0, 0, 2, "F"), (0, 0, None, "X"), (0, 0, None, "X")]).drop("DAY", "LINE"), CONTRACT, AT)
    ids = {r["CUSTOMER_ID"]: r["ID"] for r in wh.read(CONTRACT.name).collect()}
    new = batch(spark, [(1, 1, 1, "F"), (2, 1, 1, None), (None, 9, 1, "M"), (1, 5, 3, "M"), (1, 6, 3, "F"), (1, 7, None, "M"), (1, 8, None, "M")])
    for _ in range(2):
        upsert_rows(new, SPEC, CONTRACT, wh, "CUSTOMER_ID", ("DAY", "LINE"), ("LINE",), AT)
        assert contents(wh) == sorted([(Decimal(1), None), (Decimal(2), "F"), (Decimal(3), "F"), (None, "X"), (None, "X")], key=repr)
        assert sorted(r["LINE"] for r in wh.read(f"{CONTRACT.name}__QUARANTINE").collect()) == [7, 8]
        now = wh.read(CONTRACT.name).collect()
        assert len({r["ID"] for r in now}) == 5 and {r["ID"] for r in now if r["CUSTOMER_ID"] == 2} == {ids[Decimal(2)]}
    before = {tuple(r) for r in now}
    upsert_rows(new, SPEC, CONTRACT, wh, "CUSTOMER_ID", ("DAY", "LINE"), ("LINE",), AT)
    assert {tuple(r) for r in wh.read(CONTRACT.name).collect()} == before


def test_failed_upsert_leaves_the_table(spark, scratch):
    wh = _warehouse(spark, scratch)
    wh.create(CONTRACT)
    wh.append(batch(spark, [(0, 0, 1, "M")]).drop("DAY", "LINE"), CONTRACT, AT)
    bad = batch(spark, [(1, 1, 1, "F")]).withColumn("GENDER", F.raise_error(F.lit("disk full")).cast("string"))
    with pytest.raises(Exception, match="disk full"):
        upsert_rows(bad, SPEC, CONTRACT, wh, "CUSTOMER_ID", ("DAY", "LINE"), at=AT)
    assert contents(wh) == [(Decimal(1), "M")]
