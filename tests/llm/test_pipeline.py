"""The stages from raw documents to packed sequences."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def texts(frame) -> dict:
    return {r["doc_id"]: r["text"] for r in frame.collect()}


def test_cut_phrases_leave_line_breaks(spark, sf0001):
    phrase = prose(1, 25)
    own = f"  {prose(2, 10)}\n\n\tfirst line\n{phrase}\nlast {phrase} line\n"
    docs = spark.createDataFrame([(1, phrase, None), (2, own, 7), (3, phrase, 7), (4, None, 7), (5, "\0 " * 30, 7)], "doc_id long, text string, n_chars long")
    found = corpus_pipeline.cut_recurring_phrases(spark, docs, sf0001)
    assert found.columns == docs.columns
    left = f"  {prose(2, 10)}\n\n\tfirst line\n\nlast line\n"
    rows = texts(found)
    assert {k: rows[k] for k in (1, 2)} == {1: phrase, 2: left} and set(rows) == {1, 2, 5}
    assert found.where("doc_id = 2").first()["n_chars"] == len(left)


def test_each_stage_keeps_the_columns_and_clean_documents(spark, odd_docs, no_docs, sf0001):
    extra = [f"{prose(30 + i, 200)}\n{prose(90 + i, 100)}" for i in range(4)]
    docs = odd_docs.unionByName(spark.createDataFrame([(50 + i, t, "en", "s", 1) for i, t in enumerate([*extra, extra[0]])], odd_docs.schema))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == odd_docs.columns, name
        assert stage(spark, no_docs, sf0001).count() == 0, name
        kept = texts(docs)
        assert all(kept[50 + i] == extra[i] for i in range(4)), name
    assert 54 not in kept and not {0, 1, 2, 3} & set(kept)
    packed = corpus_pipeline.pack_sequences(spark, docs, sf0001)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(kept)


def test_run_on_tables_with_odd_and_no_rows(spark, odd_docs, no_docs, scratch):
    for name, docs in {"odd": odd_docs, "none": no_docs}.items():
        docs.write.parquet(os.path.join(scratch, name, "documents.parquet"))
        packed = corpus_pipeline.run(spark, os.path.join(scratch, name))
        assert (packed.agg(F.count("*")).first()[0] > 0) == (name == "odd")
