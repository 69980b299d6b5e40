"""The cleaning chain and the table contract on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedloom.operators import clean
from feedloom.operators.contract import (ColumnSpec, TableContract, align_columns, coerce_types, conform,
                                         width_violations, with_defaults, with_surrogate_key)
from feedloom.sources.configs import FeedSpec

AT = dt.datetime(2024, 7, 20, 2, 30, 45, tzinfo=dt.timezone.utc)

CONTRACT = TableContract("DB.S.T", (
    ColumnSpec("ID", 1, "NUMBER(38,0)", False, None, True, True),
    ColumnSpec("CUSTOMER_ID", 2, "NUMBER(38,0)"),
    ColumnSpec("AGE", 3, "VARCHAR(3)"),
    ColumnSpec("GENDER", 4, "VARCHAR(1)"),
    ColumnSpec("OCCUPATION", 5, "VARCHAR(16)"),
    ColumnSpec("INCOME_LEVEL", 6, "NUMBER(38,0)"),
    ColumnSpec("PURCHASE_HISTORY", 7, "DATE"),
    ColumnSpec("LOAD_TIME", 8, "TIMESTAMP_NTZ(9)", True, "CURRENT_TIMESTAMP()"),
))

SPEC = FeedSpec("f", "DB", "S", "T", "W", "R",
                rename_cols={"Behavioral Data": "BEHAVIORAL_DATA_POLICY"},
                remove_from_col={"BEHAVIORAL_DATA_POLICY": "policy"},
                time_zone="America/Argentina/Buenos_Aires")


def test_rename_and_standardize(spark):
    df = spark.createDataFrame([("1", "2")], "a string, b string")
    assert clean.rename_columns(df, {"a": "x", "x": "y"}).columns == ["y", "b"]
    assert clean.rename_columns(df, {"A": "z"}).columns == ["z", "b"]
    assert clean.rename_columns(df, {"q": "r"}).columns == ["a", "b"]
    odd = spark.createDataFrame([("1", "2")], "`Unit  Price` string, ` e-mail.addr` string")
    assert clean.standardize_names(odd).columns == ["UNIT__PRICE", "_E-MAIL.ADDR"]


def test_standardize_collision_names_columns(spark):
    df = spark.createDataFrame([("1", "2")], "`a b` string, a_b string")
    with pytest.raises(ValueError, match="a b"):
        clean.standardize_names(df)


def test_clean_chain_keeps_rows_and_values(spark):
    # Made-up feed lines for the test, with NULLs and a repeated line.
    rows = [("C1", "Male", "policy3", "9/21/2020", "x"), ("C1", "Male", "policy3", "9/21/2020", "x"),
            (None, None, None, None, None), ("C3", " Male", "Policy3", "2020-01-05", "")]
    df = spark.createDataFrame(rows, "`Customer ID` string, Gender string, `Behavioral Data` string, "
                                     "`Purchase History` string, Notes string")
    out = clean.clean_feed(df, SPEC, AT)
    assert out.columns == ["CUSTOMER_ID", "GENDER", "BEHAVIORAL_DATA_POLICY", "PURCHASE_HISTORY", "NOTES", "LOAD_TIME"]
    got = [tuple(r) for r in out.collect()]
    stamp = dt.datetime(2024, 7, 19, 23, 30, 45)
    assert got == [("C1", "M", "3", dt.date(2020, 9, 21), "x", stamp), ("C1", "M", "3", dt.date(2020, 9, 21), "x", stamp),
                   (None, "", None, None, None, stamp), ("C3", " Male", "Policy3", None, "", stamp)]


def test_cleaning_plan_is_one_narrow_codegen_stage(spark):
    df = spark.createDataFrame([("1", "Male", "policy1", "1/5/2020")],
                               "`Customer ID` string, Gender string, `Behavioral Data` string, `Purchase History` string")
    plan = clean.clean_feed(df, SPEC, AT)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_align_reorders_drops_and_fills(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), "F", "7", "extra")],
                               "load_time timestamp_ntz, gender string, customer_id string, NOTES string")
    aligned, report = align_columns(df, CONTRACT)
    assert aligned.columns == [c.name for c in CONTRACT.loaded]
    assert report.dropped == ("NOTES",)
    assert set(report.missing) == {"AGE", "OCCUPATION", "INCOME_LEVEL", "PURCHASE_HISTORY"}
    row = aligned.first()
    assert row["OCCUPATION"] is None and row["CUSTOMER_ID"] == "7"


def test_align_without_common_column_fails(spark):
    with pytest.raises(ValueError):
        align_columns(spark.createDataFrame([("x",)], "nothing string"), CONTRACT)


def test_coerce_and_widths(spark):
    rows = [("1", "12.5", "abc"), ("2", "1e3", "ok"), ("3", "1,000", "Software Developer"), ("4", None, None)]
    df = spark.createDataFrame(rows, "k string, INCOME_LEVEL string, OCCUPATION string")
    conv = {r["k"]: (r["INCOME_LEVEL"], r["cast_violations"]) for r in coerce_types(df, CONTRACT).collect()}
    assert conv == {"1": (Decimal(13), []), "2": (Decimal(1000), []), "3": (None, ["INCOME_LEVEL"]), "4": (None, [])}
    wide = width_violations(df, CONTRACT, ["k"]).collect()
    assert [(r["k"], r["column_name"], r["length"], r["width"]) for r in wide] == [("3", "OCCUPATION", 18, 16)]


def test_width_counts_code_points(spark):
    df = spark.createDataFrame([("1", "São Brío"), ("2", "😀😀😀😀😀😀😀😀😀😀😀😀😀😀😀😀😀")], "k string, OCCUPATION string")
    got = {r["k"]: r["length"] for r in width_violations(df, CONTRACT, ["k"]).collect()}
    assert got == {"2": 17}


def test_conform_splits_every_row_once(spark):
    rows = [(1, "5", "30", "F", "12.5"), (2, "C-5", "300", "Other", "x"), (3, None, None, None, None),
            (4, "5", "1000", "M", "7")]
    df = spark.createDataFrame(rows, "FILE_ID long, CUSTOMER_ID string, AGE string, GENDER string, INCOME_LEVEL string")
    checked = conform(df, CONTRACT, ("FILE_ID",))
    acc = {r["FILE_ID"]: r for r in checked.accepted.collect()}
    rej = {r["FILE_ID"]: r["reasons"] for r in checked.rejected.collect()}
    assert set(acc) == {1, 3} and set(rej) == {2, 4}
    assert acc[1]["INCOME_LEVEL"] == Decimal(13) and acc[1]["CUSTOMER_ID"] == Decimal(5)
    assert rej[2] == ["CUSTOMER_ID:cast", "GENDER:width", "INCOME_LEVEL:cast"]
    assert rej[4] == ["AGE:width"]


def test_conform_converts_each_value_once(spark):
    contract = TableContract("D.S.T", (ColumnSpec("AMOUNT", 1, "NUMBER(38,0)"), ColumnSpec("NAME", 2, "VARCHAR(3)")))
    tagged = conform(spark.createDataFrame([("1", "a"), ("x", "long")], "AMOUNT string, NAME string"), contract, ()).tagged
    assert sorted((r["_ok"], r["reasons"]) for r in tagged.collect()) == [(False, ["AMOUNT:cast", "NAME:width"]), (True, [])]
    # The conversion stands once in the plan, and not again in every check of its result.
    assert tagged._jdf.queryExecution().optimizedPlan().toString().count("trim(") == 1


def test_not_null_is_a_violation(spark):
    strict = TableContract("DB.S.U", (ColumnSpec("A", 1, "VARCHAR(4)", False), ColumnSpec("B", 2, "VARCHAR(4)")))
    df = spark.createDataFrame([(1, None, "x"), (2, "a", None)], "k long, A string, B string")
    rej = {r["k"]: r["reasons"] for r in conform(df, strict, ("k",)).rejected.collect()}
    assert rej == {1: ["A:not_null"]}


def test_defaults_fill_missing_but_keep_explicit_null(spark):
    df = spark.createDataFrame([("a",)], "AGE string")
    filled = with_defaults(df, CONTRACT, AT).first()
    assert filled["LOAD_TIME"] == dt.datetime(2024, 7, 20, 2, 30, 45)
    explicit = spark.createDataFrame([("a", None)], "AGE string, LOAD_TIME timestamp_ntz")
    assert with_defaults(explicit, CONTRACT, AT).first()["LOAD_TIME"] is None


def test_surrogate_keys_unique_and_above_offset(spark):
    df = spark.range(0, 5000, numPartitions=7).select(F.col("id").alias("x"))
    keyed = with_surrogate_key(df, "ID", 100)
    stats = keyed.agg(F.count("*").alias("n"), F.count_distinct("ID").alias("d"), F.min("ID").alias("lo")).first()
    assert stats["n"] == stats["d"] == 5000 and stats["lo"] >= 101


def test_quarantine_summary_counts_each_reason(spark):
    from feedloom.operators.checks import quarantine_summary
    t = dt.datetime(2024, 1, 1)
    q = spark.createDataFrame([("f", t, ["A:cast", "B:width"]), ("f", t, ["A:cast"]), ("g", t, ["B:width"])],
                              "FEED_NAME string, QUARANTINED_AT timestamp_ntz, reasons array<string>")
    got = {(r["FEED_NAME"], r["column_name"], r["kind"]): r["rows"] for r in quarantine_summary(q).collect()}
    assert got == {("f", "A", "cast"): 2, ("f", "B", "width"): 1, ("g", "B", "width"): 1}
