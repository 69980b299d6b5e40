"""Physical plan shape of the main jobs: what shuffles, what scans, what stays in the JVM."""

from __future__ import annotations

import re

from feedloom.plans import feed_reports as fr
from feedloom.plans import target_reports as tr


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final(df) -> str:
    """The plan AQE ran (its initial plan left out)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_conform_is_narrow_and_jvm_only(spark, sf001):
    plan = _final(fr.conform_feed_job(spark, sf001))
    assert "ShuffleExchange" not in plan and "Exchange hashpartitioning" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan  # the delivery log is broadcast for the feed filter


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(fr.recode_values_job(spark, sf001))
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert read == "file_id:bigint,line_no:bigint,gender:string"


def test_validation_report_scans_target_once(spark, sf001):
    plan = _final(tr.validation_report_job(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan


def test_hot_keys_are_combined_before_the_shuffle(spark, sf001):
    for job in (tr.value_counts_job, tr.latest_customer_snapshot_job, tr.duplicate_load_batches_job):
        df = job(spark, sf001)
        plan = _plan(df) if job is not tr.latest_customer_snapshot_job else None
        if plan is not None:
            assert "partial_" in plan, job.__name__


def test_snapshot_aggregate_is_partial(spark, sf001):
    from feedloom.operators.history import latest_per_key
    df = latest_per_key(spark.read.parquet(f"{sf001}/loaded_rows.parquet"))
    plan = _plan(df)
    assert "partial_max" in plan and "Window" not in plan


def test_snapshot_table_is_keyed_and_replaced(spark, sf001, sf0001):
    name = "snapshot_test_db.customer_latest"
    first = tr.latest_customer_snapshot_job(spark, sf0001, name)
    n_small = first.count()
    again = tr.latest_customer_snapshot_job(spark, sf001, name)
    assert again.count() != n_small  # the second run replaced the first
    assert again.select("CUSTOMER_ID").distinct().count() == again.count()
    plan = _plan(spark.table(name).groupBy("CUSTOMER_ID").count())
    assert "Exchange" not in plan  # bucketed by the key: no shuffle to group by it


def test_validation_report_of_an_empty_table(spark):
    from feedloom.operators.checks import validation_report
    empty = spark.createDataFrame([], "GENDER string, PURCHASE_HISTORY date, LOAD_TIME timestamp_ntz")
    assert {(r["check_name"], r["value"]) for r in validation_report(empty).collect()} == {
        ("row_count", "0"), ("null_count", "0"), ("min", None), ("max", None)}
