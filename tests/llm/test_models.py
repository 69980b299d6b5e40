"""Trained operators: accuracy on rows they have not seen, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.llm.language import document_languages, identify_languages, train_languages
from feedloom.llm.licences import NOTICES, scan_licences, train_licences
from feedloom.llm.linear import fit_softmax, fit_svm, with_bias
from feedloom.llm.neighbours import embedding_neighbours, nearest_neighbours
from feedloom.llm.toxicity import document_toxicity, score_toxicity, train_toxicity
from feedloom.sources.tables import read_table


def test_samples_are_those_with_the_smallest_hashes(spark):
    from pyspark.sql import functions as F
    from feedloom.llm.sampling import sample_rows
    rows = spark.range(20_000)
    wanted = [r["id"] for r in rows.orderBy(F.xxhash64("id")).limit(50).collect()]
    for total in (20_000, 100):
        assert [r["id"] for r in sample_rows(rows, 50, "id", total).collect()] == wanted
    assert sample_rows(rows.limit(0), 50, "id", 0).count() == 0


def test_samples_of_groups_are_those_with_the_smallest_hashes(spark):
    from pyspark.sql import functions as F
    from feedloom.llm.sampling import sample_groups
    rows = spark.range(20_000).selectExpr("id", "CASE WHEN id % 100 = 0 THEN 'rare' WHEN id % 3 = 0 THEN 'b' ELSE 'a' END AS kind")
    sizes = rows.groupBy(F.col("kind").alias("group")).count()
    wanted = [r["id"] for k in ("a", "b", "rare") for r in rows.where(F.col("kind") == k).orderBy(F.xxhash64("id")).limit(60).collect()]
    assert sorted(r["key"] for r in sample_groups(rows, 60, "id", "kind", sizes).collect()) == sorted(wanted)


def test_linear_models_separate_points():
    rng = np.random.default_rng(0)
    x = np.concatenate([rng.normal(-2, 1, (200, 3)), rng.normal(2, 1, (200, 3))])
    y = np.arange(400) >= 200
    assert ((with_bias(x) @ fit_svm(x, y) > 0) == y).mean() > 0.98
    assert ((with_bias(x) @ fit_softmax(x, y.astype(int), 2)).argmax(axis=1) == y).mean() > 0.98


def test_languages_of_unseen_documents(spark, sf001, odd_docs, no_docs):
    found = document_languages(spark, sf001).join(read_table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = train_languages(read_table(spark, sf001, "documents"))
    rows = {r["doc_id"]: r for r in identify_languages(odd_docs, model).collect()}
    assert {k for k, r in rows.items() if r["lang_pred"] == "und"} == {0, 1, 2}
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert identify_languages(no_docs, train_languages(no_docs)).count() == 0


def test_toxicity_of_unseen_documents(spark, sf001, odd_docs, no_docs):
    found = document_toxicity(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id").where("held_out").collect()
    right = [r["predicted"] == r["toxic"] for r in found]
    assert sum(right) > 0.95 * len(right)
    documents, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    model = train_toxicity(documents, labels)
    rows = score_toxicity(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r["score"] < 0.5 and r["spans"] == [] for r in rows)
    tagged = score_toxicity(documents, model).where("size(spans) > 0").limit(5).collect()
    assert all(0 <= s["start"] < s["end"] <= len(r["text"]) and not r["text"][s["start"] : s["end"]].isspace() for r in tagged for s in r["spans"])
    assert score_toxicity(no_docs, train_toxicity(no_docs, labels.limit(0))).count() == 0


def test_documents_stay_if_none_tells_its_language(spark, odd_docs, sf0001):
    from corpus_pipeline import drop_unknown_languages
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    rows = drop_unknown_languages(spark, unlabelled, sf0001).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted([*range(3, 13), 6])
    assert {r["lang"] for r in rows} == {None}


def test_licence_notices_are_found_among_other_lines(spark, odd_docs, no_docs):
    from tests.llm.conftest import prose
    model = train_licences([prose(i, 40) for i in range(50)])
    texts = {i: (family, f"{prose(i, 50)}\n{notices[0]}.\n{prose(i + 99, 20)}") for i, (family, notices) in enumerate(NOTICES.items())}
    texts[90] = ("unknown", "Licensed under the terms of the Acme house license")
    texts[91] = ("unknown", "This software is distributed under the Boost Software License")
    texts[92] = ("apache-2.0", f"{prose(7, 30)}\n\nLicensed under the Apache License,\nVersion 2.0\n\n{prose(8, 30)}")
    found = scan_licences(spark.createDataFrame([(i, t) for i, (_, t) in texts.items()], "doc_id long, text string"), model)
    assert {r["doc_id"]: r["licence"] for r in found.collect()} == {i: family for i, (family, _) in texts.items()}
    assert {r["licence"] for r in scan_licences(odd_docs, model).collect()} == {"none"}
    assert scan_licences(no_docs, model).count() == 0


def test_neighbours_against_all_pairs(spark, sf001):
    rows = embedding_neighbours(spark, sf001).collect()
    table = read_table(spark, sf001, "embeddings").collect()
    ids, vectors = np.array([r["vec_id"] for r in table]), np.array([r["embedding"] for r in table], float)
    hits = wanted = 0
    for query in ids[ids % 20 == 0]:
        scores = vectors @ vectors[ids == query][0]
        best = [i for i in ids[np.lexsort((ids, -scores))] if i != query][:20]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == query)
        assert [r for r, _, _ in own] == list(range(1, 21))
        assert all(score == pytest.approx(scores[ids == other][0], abs=1e-12) for _, other, score in own)
        hits, wanted = hits + len({other for _, other, _ in own} & set(best)), wanted + 20
    assert hits >= 0.9 * wanted


def test_neighbours_through_several_parts(spark, sf001):
    vectors, asks = read_table(spark, sf001, "embeddings"), F.col("vec_id") % 20 == 0
    assert vectors.count() > 400
    wanted, found = ({(r["query_id"], r["vec_id"]) for r in nearest_neighbours(vectors, asks, parts=n).collect()} for n in (1, 8))
    assert len(found) == len(wanted) and len(found & wanted) >= 0.9 * len(wanted)


def test_neighbours_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, []), (9, [0.5, 1.0]), (10, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, F.col("vec_id") % 2 == 0, k=3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 9, 0.5), (2, 1, 0, 1.0), (2, 2, 1, 1.0), (2, 3, 9, 0.5)]
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_chains_of_any_length_equal_one_pass_over_each():
    from feedloom.llm import toxicity
    rng = np.random.default_rng(2)
    lengths = [1, 2, 63, 64, 65, 128, 129, 700, 5]
    owners, odds, steps = np.repeat(np.arange(len(lengths)), lengths), np.exp(rng.normal(0, 2, sum(lengths))), np.exp(np.array([[1.5, -1.0], [-0.5, 2.0]]))
    found, at = toxicity._forward_backward(toxicity.Chains(owners), odds, steps)[0], 0
    for n in lengths:
        own = np.stack([np.ones(n), odds[at : at + n]])
        ahead, back = own.copy(), np.ones((2, n))
        for t in range(1, n):
            ahead[:, t] = (steps.T @ ahead[:, t - 1]) * own[:, t]
            ahead[:, t] /= ahead[:, t].sum()
        for t in range(n - 2, -1, -1):
            back[:, t] = steps @ (own[:, t + 1] * back[:, t + 1])
            back[:, t] /= back[:, t].sum()
        both = ahead * back
        assert np.allclose(found[at : at + n], both[1] / both.sum(axis=0), atol=1e-12)
        at += n


@pytest.mark.parametrize("text,family", [
    ("Distributed under the terms of the Creative Commons Attribution 4.0 International License", "cc-by"),
    ("SPDX-License-Identifier: MIT", "mit"), ("Licensed under the Apache License, Version 2.0", "apache-2.0"),
    ("You need a driving license to rent a car under the terms of the contract", "none"),
    ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR\nIMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
     "MERCHANTABILITY,\nFITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.", "mit"),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
     "copyright notice and this permission notice appear in all copies.", "isc")])
def test_licences_with_notices_in_the_training_lines(spark, text, family):
    from tests.llm.conftest import prose
    # Every sample text begins with a line without words and holds a notice, as corpora of code do.
    model = train_licences([f"---\n{prose(i, 30)}\nLicensed under the Apache License, Version 2.0\n{prose(i + 50, 20)}" for i in range(50)])
    rows = spark.createDataFrame([(1, f"{prose(3, 30)}\n\n{text}\n\n{prose(4, 30)}")], "doc_id long, text string")
    assert scan_licences(rows, model).first()["licence"] == family
