"""Audits checked against brute-force versions on small rows built here."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from feedloom.operators.dominance import count_before_above
from feedloom.sources.configs import STANDARD_HEADERS


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("gh"), st.integers(0, 30), st.integers(0, 40)), min_size=1, max_size=40))
def test_count_before_above_matches_pairs(spark, pts):
    points = spark.createDataFrame(pts, "g string, a int, b int")
    queries = spark.createDataFrame([(i, g, a, b) for i, (g, a, b) in enumerate(pts)], "qid int, g string, a0 int, b0 int")
    got = {r["qid"]: r["n"] for r in count_before_above(points, queries, "g", bits=8).collect()}
    fitted = {r["qid"]: r["n"] for r in count_before_above(points, queries, "g").collect()}
    want = {i: sum(1 for (g2, a2, b2) in pts if g2 == g and a2 < a and b2 > b) for i, (g, a, b) in enumerate(pts)}
    assert got == want and fitted == want


def test_standard_headers_are_twenty():
    assert len(STANDARD_HEADERS) == 20 and len(set(STANDARD_HEADERS)) == 20
