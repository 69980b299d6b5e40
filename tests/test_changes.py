"""Changing a stored table's declaration, and previewing a changed feed config."""

from __future__ import annotations

import dataclasses
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedloom.operators.contract import ColumnSpec, TableContract
from feedloom.plans.changes import migrate_target, preview_config
from feedloom.sinks.warehouse import RejectedBatch, Warehouse
from tests.test_load import AT, SPEC, _warehouse
from tests.test_load import CONTRACT as LOADED

STORED = TableContract("DB.CRM.PEOPLE", (
    ColumnSpec("ID", 1, "NUMBER(38,0)", False, None, True, True),
    ColumnSpec("AGE", 2, "VARCHAR(3)"),
    ColumnSpec("DATA_POLICY", 3, "VARCHAR(8)"),
    ColumnSpec("LOAD_TIME", 4, "TIMESTAMP_NTZ(9)", True, "CURRENT_TIMESTAMP()"),
))
CHANGED = TableContract(STORED.name, (
    STORED.columns[0], ColumnSpec("AGE", 2, "NUMBER(38,0)"), ColumnSpec("DATA", 3, "VARCHAR(8)"), STORED.columns[3],
    ColumnSpec("TIER", 5, "VARCHAR(8)", False, "'NONE'")))
RENAMED = {"DATA_POLICY": "DATA"}


def stored(spark, scratch, ages=("45", "45", None, " 7")) -> Warehouse:
    wh = _warehouse(spark, scratch)
    wh.create(STORED)
    wh.append(spark.createDataFrame([(a, "x") for a in ages], "AGE string, DATA_POLICY string"), STORED, AT)
    return wh


def rows(wh) -> list[tuple]:
    return sorted(map(tuple, wh.read(STORED.name).collect()))


def test_migration_keeps_rows_keys_and_times(spark, scratch):
    wh = stored(spark, scratch)
    before = rows(wh)
    old = migrate_target(CHANGED, wh, RENAMED, AT)
    numbers = {"45": Decimal(45), " 7": Decimal(7), None: None}
    assert rows(wh) == [(i, numbers[age], data, at, "NONE") for i, age, data, at in before]
    assert wh.column_types(STORED.name) == {
        "ID": "decimal(38,0)", "AGE": "decimal(38,0)", "DATA": "varchar(8)", "LOAD_TIME": "timestamp_ntz", "TIER": "varchar(8)"}
    assert sorted(map(tuple, wh.read(old).collect())) == before
    after = rows(wh)
    assert migrate_target(CHANGED, wh, RENAMED, AT) is None and rows(wh) == after
    # Loads go on with the new declaration, defaults included.
    wh.append(spark.createDataFrame([(Decimal(9),)], "AGE decimal(38,0)"), CHANGED, AT)
    assert len(rows(wh)) == 5 and {r[4] for r in rows(wh)} == {"NONE"}


@pytest.mark.parametrize("column", [
    ColumnSpec("AGE", 2, "NUMBER(1,0)"), ColumnSpec("AGE", 2, "VARCHAR(1)"), ColumnSpec("AGE", 2, "DATE")])
def test_values_that_do_not_fit_leave_the_table(spark, scratch, column):
    wh = stored(spark, scratch)
    before = rows(wh)
    changed = dataclasses.replace(CHANGED, columns=(CHANGED.columns[0], column, *CHANGED.columns[2:]))
    with pytest.raises(RejectedBatch, match="AGE"):
        migrate_target(changed, wh, RENAMED, AT)
    assert rows(wh) == before and wh.is_declared_as(STORED)


def test_no_stored_column_is_dropped_unasked(spark, scratch):
    wh = stored(spark, scratch)
    with pytest.raises(ValueError, match="DATA_POLICY"):
        migrate_target(CHANGED, wh, at=AT)
    assert wh.is_declared_as(STORED)


def test_added_column_needs_a_value_where_null_is_refused(spark, scratch):
    needed = dataclasses.replace(STORED, columns=(*STORED.columns, ColumnSpec("TIER", 5, "VARCHAR(8)", False)))
    wh = stored(spark, scratch)
    with pytest.raises(RejectedBatch, match="TIER"):
        migrate_target(needed, wh, at=AT)
    empty = stored(spark, scratch + "/empty", ())
    migrate_target(needed, empty, at=AT)
    assert empty.is_declared_as(needed) and rows(empty) == []


@pytest.mark.parametrize("step", [0, 1])
def test_stopped_migration_is_completed_by_the_next(spark, scratch, monkeypatch, step):
    wh = stored(spark, scratch)
    before, rename, done = rows(wh), Warehouse._rename, []

    def stopped(self, *names):
        if len(done) == step:
            raise KeyboardInterrupt
        done.append(names)
        rename(self, *names)

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(Warehouse, "_rename", stopped)
        migrate_target(CHANGED, wh, RENAMED, AT)
    migrate_target(CHANGED, wh, RENAMED, AT)
    assert wh.is_declared_as(CHANGED) and [r[0] for r in rows(wh)] == [r[0] for r in before]


def test_preview_counts_changed_rows_and_keeps_their_values(spark, scratch):
    # Made-up lines: the first two are copies; the third is accepted only with the new pattern, the last in no case.
    lines = [(1, "7", "Male", "policy3"), (1, "7", "Male", "policy3"), (2, "8", "Male", "Policy4"), (3, "x", None, "policy"), (4, "9", "Female", None)]
    raw = spark.createDataFrame(lines, "LINE long, `Customer ID` string, Gender string, `Behavioral Data` string")
    proposed = dataclasses.replace(SPEC, remove_from_col={"BEHAVIORAL_DATA_POLICY": "[Pp]olicy|3"})
    path = f"{scratch}/preview"
    got = preview_config(raw, SPEC, proposed, LOADED, ("LINE",), path, AT)
    assert sorted(map(tuple, got.collect())) == [("BEHAVIORAL_DATA_POLICY", False, True, 1), ("BEHAVIORAL_DATA_POLICY", True, True, 2)]
    values = spark.read.parquet(path).select("LINE", "old_value", "new_value")
    assert sorted(map(tuple, values.collect())) == [(1, "3", ""), (1, "3", ""), (2, "Policy4", "4")]


def test_preview_without_a_change_or_rows(spark, scratch):
    raw = spark.createDataFrame([(1, "7")], "LINE long, `Customer ID` string")
    assert preview_config(raw, SPEC, SPEC, LOADED, ("LINE",), f"{scratch}/same").count() == 0
    other = dataclasses.replace(SPEC, time_zone="Asia/Tokyo")
    assert preview_config(raw.where(F.lit(False)), SPEC, other, LOADED, ("LINE",), f"{scratch}/none").count() == 0
    zones = preview_config(raw, SPEC, other, LOADED, ("LINE",), f"{scratch}/zone", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    assert [tuple(r) for r in zones.collect()] == [("LOAD_TIME", True, True, 1)]
