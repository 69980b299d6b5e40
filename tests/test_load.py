"""Loads end to end on small CSV files written by the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedloom.operators.contract import ColumnSpec, TableContract, with_surrogate_key
from feedloom.sinks.warehouse import Warehouse, write_external
from feedloom.sources.configs import FeedSpec

AT = dt.datetime(2024, 7, 20, 2, 30, 45, tzinfo=dt.timezone.utc)
STAMP = dt.datetime(2024, 7, 19, 23, 30, 45)

CONTRACT = TableContract("DB.CRM.SEGMENTS", (
    ColumnSpec("ID", 1, "NUMBER(38,0)", False, None, True, True),
    ColumnSpec("CUSTOMER_ID", 2, "NUMBER(38,0)"),
    ColumnSpec("GENDER", 3, "VARCHAR(1)"),
    ColumnSpec("BEHAVIORAL_DATA_POLICY", 4, "VARCHAR(1)"),
    ColumnSpec("PURCHASE_HISTORY", 5, "DATE"),
    ColumnSpec("LOAD_TIME", 6, "TIMESTAMP_NTZ(9)", True, "CURRENT_TIMESTAMP()"),
))
CONFIG = ('{"snowflake_db": "DB", "snowflake_schema": "CRM", "snowflake_table": "SEGMENTS", '
          '"sfWarehouse": "W", "sfRole": "R", "rename_cols": {"Behavioral Data": "BEHAVIORAL_DATA_POLICY"}, '
          '"remove_from_col": {"BEHAVIORAL_DATA_POLICY": "policy"}}')
SPEC = FeedSpec.from_json(CONFIG, "segments")

# Made-up delivered files: two header orders, an extra Notes column, quoted commas and bad rows.
FILES = {
    "segments/2025/01/01/a.csv": "Customer ID,Gender,Behavioral Data,Purchase History\n"
                                 "7,Male,policy3,9/21/2020\n"
                                 "8,Other,policy1,1/5/2020\n"
                                 "C-9,female,policy2,\n",
    "segments/2025/01/02/b.CSV": "Purchase History,Behavioral Data,Gender,Customer ID,Notes\n"
                                 "12/5/2020,policy4,FEMALE,10,\"a, b\"\n"
                                 ",,,,\n",
    "segments/2025/01/03/c.csv": "Customer ID,Gender\n",
}


def _write_files(root: str, files=FILES) -> None:
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)


def _warehouse(spark, scratch) -> Warehouse:
    return Warehouse(spark, os.path.join(scratch, "wh"), "t" + uuid.uuid4().hex[:8] + "_")


def test_create_replace_only_on_request(spark, scratch):
    wh = _warehouse(spark, scratch)
    name = wh.create(CONTRACT)
    spark.sql(f"INSERT INTO {name} (ID, GENDER) VALUES (1, 'F')")
    wh.create(CONTRACT)
    assert wh.read(CONTRACT.name).count() == 1
    row = wh.read(CONTRACT.name).first()
    assert row["LOAD_TIME"] is not None  # the declared default filled the column
    types = {r["column_name"]: r["data_type"] for r in wh.describe(CONTRACT.name).collect()}
    assert types["GENDER"] == "varchar(1)" and types["ID"] == "decimal(38,0)" and types["LOAD_TIME"] == "timestamp_ntz"
    wh.create(CONTRACT, replace=True)
    assert wh.read(CONTRACT.name).count() == 0


def test_external_sink_round_trip(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    rows = [(Decimal("9" * 38), "São", "", None, dt.date(2020, 1, 1), dt.datetime(2024, 1, 1, 1, 2, 3))]
    df = spark.createDataFrame(rows, "ID decimal(38,0), A string, B string, C string, D date, T timestamp_ntz")
    (df.limit(0).write.format("jdbc").option("url", url).option("dbtable", "T1")
     .option("createTableColumnTypes", "ID VARCHAR(40)").mode("overwrite").save())
    write_external(df.select("T", "D", "C", "B", "A", "ID"), url, "T1", {"sfRole": "R"})
    write_external(with_surrogate_key(df.drop("ID"), "ID", 10), url, "T1")
    back = (spark.read.format("jdbc").option("url", url).option("dbtable", "T1")
            .option("customSchema", "ID DECIMAL(38,0)").option("preferTimestampNTZ", True).load())
    got = sorted((tuple(r) for r in back.collect()), key=lambda r: r[0])
    values = ("São", "", None, dt.date(2020, 1, 1), dt.datetime(2024, 1, 1, 1, 2, 3))
    assert got[0][0] > 10 and got[0][1:] == values
    assert got[1] == (Decimal("9" * 38),) + values


def test_failed_reload_keeps_the_old_rows(spark, scratch):
    wh = _warehouse(spark, scratch)
    wh.create(CONTRACT)
    rows = spark.createDataFrame([(1, "M"), (2, "F")], "CUSTOMER_ID int, GENDER string").withColumn("CUSTOMER_ID", F.col("CUSTOMER_ID").cast("decimal(38,0)"))
    wh.append(rows, CONTRACT, defaults_at=AT)
    breaks = F.when(F.col("GENDER") == "F", F.raise_error(F.lit("disk full")).cast("string")).otherwise(F.col("GENDER"))
    with pytest.raises(Exception, match="disk full"):
        wh.reload(rows.withColumn("GENDER", breaks), CONTRACT, defaults_at=AT)
    assert sorted(r["GENDER"] for r in wh.read(CONTRACT.name).collect()) == ["F", "M"]
    wh.reload(rows.limit(1), CONTRACT, defaults_at=AT)
    wh.append(rows, CONTRACT, defaults_at=AT)
    assert wh.read(CONTRACT.name).count() == 3
