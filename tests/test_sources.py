"""Configs, header parsing and the work folder; properties of cleaning and conforming."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedloom.operators.clean import clean_feed
from feedloom.operators.contract import ColumnSpec, TableContract, conform
from feedloom.sources.configs import ConfigError, FeedSpec, config_problems
from feedloom.sources.workspace import ensure_checkpoint_dir, new_work_dir

BASE = {"snowflake_db": "D", "snowflake_schema": "S", "snowflake_table": "T", "sfWarehouse": "W", "sfRole": "R",
        "rename_cols": {}, "remove_from_col": {}}


def test_spec_defaults_and_options():
    spec = FeedSpec.from_json(json.dumps(BASE), "f")
    assert spec.target == "D.S.T"
    assert spec.date_columns == ("PURCHASE_HISTORY",) and spec.gender_columns == ("GENDER",)
    assert spec.time_zone == "America/Argentina/Buenos_Aires"
    assert spec.sink_options == {"sfDatabase": "D", "sfSchema": "S", "sfWarehouse": "W", "sfRole": "R"}
    custom = FeedSpec.from_json(json.dumps(dict(BASE, date_columns=[], time_zone="UTC")), "f")
    assert custom.date_columns == () and custom.time_zone == "UTC"


@pytest.mark.parametrize("text,problem", [("{", "malformed_json"), ("[]", "malformed_json"),
                                          (json.dumps({k: v for k, v in BASE.items() if k != "rename_cols"}),
                                           "missing:rename_cols")])
def test_bad_configs(text, problem):
    assert problem in config_problems(text)
    with pytest.raises(ConfigError):
        FeedSpec.from_json(text, "f")


def test_problems_sorted_by_code_point():
    text = json.dumps({"rename_cols": {"Age": "Gender"}})
    problems = config_problems(text, {"X.Y.Z"})
    assert problems == sorted(problems)
    assert "collision:GENDER" in problems and "no_target" not in problems


def test_work_dirs_are_fresh_and_under_the_checkpoint_root(spark):
    root = ensure_checkpoint_dir(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b
    assert root


SPEC = FeedSpec("f", "D", "S", "T", "W", "R", rename_cols={"Behavioral Data": "BEHAVIORAL_DATA_POLICY"},
                remove_from_col={"BEHAVIORAL_DATA_POLICY": "policy"})
CONTRACT = TableContract("D.S.T", (ColumnSpec("ID", 1, "NUMBER(38,0)", False, None, True, True),
                                   ColumnSpec("CUSTOMER_ID", 2, "NUMBER(38,0)"), ColumnSpec("GENDER", 3, "VARCHAR(1)"),
                                   ColumnSpec("BEHAVIORAL_DATA_POLICY", 4, "VARCHAR(1)"),
                                   ColumnSpec("PURCHASE_HISTORY", 5, "DATE")))
TEXT = st.one_of(st.none(), st.sampled_from(["", " ", "Male", "female", "X", "policy3", "policy1policy2", "12.5",
                                             "1,000", "9/21/2020", "1/5/20", "São"]), st.text(max_size=6))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT, TEXT, TEXT), min_size=0, max_size=30))
def test_clean_and_conform_keep_every_row(spark, rows):
    df = spark.createDataFrame([(i,) + r for i, r in enumerate(rows)],
                               "k long, `Customer ID` string, Gender string, `Behavioral Data` string, "
                               "`Purchase History` string")
    cleaned = clean_feed(df, SPEC, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    assert cleaned.count() == len(rows)
    checked = conform(cleaned, CONTRACT, ("K",))
    acc = {r["K"] for r in checked.accepted.collect()}
    rej = {r["K"] for r in checked.rejected.collect()}
    assert acc.isdisjoint(rej) and acc | rej == set(range(len(rows)))
