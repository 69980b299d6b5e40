"""Report jobs compared with SQL stating their expected results, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest

from feedloom.plans import feed_reports as fr
from feedloom.plans import target_reports as tr

CASES = {
    "row_count": (tr.row_count_job, tr.ROW_COUNT_SQL),
    "value_counts": (tr.value_counts_job, tr.VALUE_COUNTS_SQL),
    "null_count": (tr.null_count_job, tr.NULL_COUNT_SQL),
    "value_range": (tr.value_range_job, tr.VALUE_RANGE_SQL),
    "load_batches": (tr.load_batches_job, tr.LOAD_BATCHES_SQL),
    "column_profile": (tr.column_profile_job, tr.COLUMN_PROFILE_SQL),
    "category_distribution": (tr.category_distribution_job, tr.CATEGORY_DISTRIBUTION_SQL),
    "duplicate_load_batches": (tr.duplicate_load_batches_job, tr.DUPLICATE_LOAD_BATCHES_SQL),
    "latest_customer_snapshot": (tr.latest_customer_snapshot_job, tr.LATEST_CUSTOMER_SNAPSHOT_SQL),
    "customer_history": (tr.customer_history_job, tr.CUSTOMER_HISTORY_SQL),
    "segment_movement": (tr.segment_movement_job, tr.SEGMENT_MOVEMENT_SQL),
    "value_counts_by_load": (tr.value_counts_by_load_job, tr.VALUE_COUNTS_BY_LOAD_SQL),
    "key_audit": (tr.key_audit_job, tr.KEY_AUDIT_SQL),
    "not_null_audit": (tr.not_null_audit_job, tr.NOT_NULL_AUDIT_SQL),
    "validation_report": (tr.validation_report_job, tr.VALIDATION_REPORT_SQL),
    "raw_feed_profile": (fr.raw_feed_profile_job, fr.RAW_FEED_PROFILE_SQL),
    "standardize_names": (fr.standardize_names_job, fr.STANDARDIZE_NAMES_SQL),
    "rename_columns": (fr.rename_columns_job, fr.RENAME_COLUMNS_SQL),
    "parse_dates": (fr.parse_dates_job, fr.PARSE_DATES_SQL),
    "parse_dates_strict": (fr.parse_dates_strict_job, fr.PARSE_DATES_STRICT_SQL),
    "recode_values": (fr.recode_values_job, fr.RECODE_VALUES_SQL),
    "strip_patterns": (fr.strip_patterns_job, fr.STRIP_PATTERNS_SQL),
    "stamp_load_time": (fr.stamp_load_time_job, fr.STAMP_LOAD_TIME_SQL),
    "clean_feed": (fr.clean_feed_job, fr.CLEAN_FEED_SQL),
    "align_columns": (fr.align_columns_job, fr.ALIGN_COLUMNS_SQL),
    "coerce_types": (fr.coerce_types_job, fr.COERCE_TYPES_SQL),
    "enforce_widths": (fr.enforce_widths_job, fr.ENFORCE_WIDTHS_SQL),
    "surrogate_key": (fr.surrogate_key_job, fr.SURROGATE_KEY_SQL),
    "conform_feed": (fr.conform_feed_job, fr.CONFORM_FEED_SQL),
    "quarantine_rejects": (fr.quarantine_rejects_job, fr.QUARANTINE_REJECTS_SQL),
    "reject_summary": (fr.reject_summary_job, fr.REJECT_SUMMARY_SQL),
    "file_row_counts": (fr.file_row_counts_job, fr.FILE_ROW_COUNTS_SQL),
    "resent_files": (fr.resent_files_job, fr.RESENT_FILES_SQL),
    "run_concurrency": (fr.run_concurrency_job, fr.RUN_CONCURRENCY_SQL),
    "late_files": (fr.late_files_job, fr.LATE_FILES_SQL),
    "file_load_status": (fr.file_load_status_job, fr.FILE_LOAD_STATUS_SQL),
    "date_parse_failures": (fr.date_parse_failures_job, fr.DATE_PARSE_FAILURES_SQL),
    "recode_report": (fr.recode_report_job, fr.RECODE_REPORT_SQL),
    "load_latency": (fr.load_latency_job, fr.LOAD_LATENCY_SQL),
    "load_history_rollup": (fr.load_history_rollup_job, fr.LOAD_HISTORY_ROLLUP_SQL),
}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, _duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    got = job(spark, folder)
    want = con.execute(sql).fetchall()
    assert _rows(got.collect()) == _rows(want)


def test_approx_profile_within_five_percent(spark, sf001):
    approx = {r["column_name"]: r for r in tr.approx_column_profile_job(spark, sf001).collect()}
    exact = {r["column_name"]: r for r in tr.column_profile_job(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for name, e in exact.items():
        a = approx[name]
        assert (a["rows"], a["null_rows"], a["min_value"], a["max_value"]) == \
               (e["rows"], e["null_rows"], e["min_value"], e["max_value"])
        if e["distinct_values"] == 0:
            assert a["distinct_estimate"] == 0
        else:
            assert abs(a["distinct_estimate"] - e["distinct_values"]) <= 0.05 * e["distinct_values"]
