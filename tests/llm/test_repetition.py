"""Operators on repetition, within a document and across documents, against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from feedloom.llm.near_duplicates import deal_cells, document_groups, near_duplicates, runs_needed
from feedloom.llm.phrases import remove_recurring_phrases
from feedloom.llm.quality import quality_rules, repetition_coverage
from feedloom.llm.substrings import remove_repeated_strings, sort_suffixes
from feedloom.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(frame) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in frame.select("doc_id", "text").collect()}


def without_repeats(docs: dict[int, str], units, size: int) -> dict[int, list]:
    """What stays of each document when every window that also starts earlier goes."""
    seen, out = set(), {}
    for key in sorted(docs):
        own = units(docs[key])
        gone = [False] * len(own)
        for i in range(len(own) - size + 1):
            window = bytes(own[i : i + size]) if isinstance(own, bytes) else tuple(own[i : i + size])
            if window in seen:
                gone[i : i + size] = [True] * size
            seen.add(window)
        out[key] = [u for u, g in zip(own, gone, strict=True) if not g]
    return out


def test_repetition_coverage(odd_docs, no_docs):
    def counts(text: str) -> tuple[int, ...]:
        words = WORD.findall(text)
        grams = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        under = {j for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(under)

    rows = repetition_coverage(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts(r["text"] or "")
    assert repetition_coverage(no_docs).count() == 0


def test_quality_rules_keep_prose_and_reject_repetition(spark, odd_docs):
    kept = {r["doc_id"]: r["kept"] for r in quality_rules(odd_docs).collect()}
    assert kept[5] and kept[6] and kept[7]
    assert not any(kept[i] for i in (0, 1, 2, 3, 9, 11))


def test_suffixes_are_sorted():
    import numpy as np
    for text in (b"mississippi banana aaaa", b"a", b"\0\0b\0a" * 30, bytes(range(256)) * 3):
        data = np.frombuffer(text, np.uint8)
        found = [text[i : i + 100].ljust(100, b"\0") for i in sort_suffixes(data)]
        assert found == sorted(found) and len(found) == len(text)


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_repeated_strings_and_phrases_match_brute_force(spark, odd_docs, sf0001, table):
    frame = odd_docs if table == "odd" else read_table(spark, sf0001, "documents")
    docs = documents(frame)
    strings = without_repeats(docs, str.encode, 100)
    rows = remove_repeated_strings(frame).collect()
    assert len(rows) == frame.count() and set(rows[0].asDict()) == {*frame.columns, "kept", "n_bytes", "n_removed", "n_spans"}
    for r in rows:
        assert bytes(r["kept"]) == bytes(strings[r["doc_id"]])
        assert r["n_removed"] == r["n_bytes"] - len(r["kept"]) and (r["n_spans"] > 0) == (r["n_removed"] > 0)
    phrases = without_repeats(docs, WORD.findall, 20)
    for r in remove_recurring_phrases(frame).collect():
        assert r["kept"] == " ".join(phrases[r["doc_id"]])


@pytest.mark.parametrize("resolve_bytes", [1 << 12, 1 << 20])
@pytest.mark.parametrize("words", [False, True])
def test_a_line_that_many_different_pages_share(spark, words, resolve_bytes):
    import numpy as np
    from feedloom.llm.passages import Units, window_cover, with_repeats
    from feedloom.llm.phrases import recurring_phrases
    from feedloom.llm.substrings import repeated_strings
    from tests.llm.conftest import prose
    line = prose(1, 12)
    # Most pages share the line alone, every fifth also what surrounds it in another; one partition holds few of them.
    pages = [(i, f"{prose(i - i % 5 * (i % 7 == 0), 25)} {line} {prose(i, 25)}") for i in range(1500)]
    frame = spark.createDataFrame([*pages, pages[3], (None, pages[4][1])], "doc_id long, text string").repartition(4)
    units, resolve = (Units(20, 5, words=True), recurring_phrases) if words else (Units(100, 20, words=False), repeated_strings)
    cut = WORD.findall if words else str.encode
    kept = without_repeats(dict(pages), cut, units.size)
    rows = with_repeats(frame, units, resolve, resolve_bytes=resolve_bytes).where("doc_id IS NOT NULL").collect()
    assert len(rows) == 1501 and any(r["_spans"] for r in rows)
    for r in rows:
        own = cut(r["text"])
        cover = window_cover(np.array(r["_spans"] or [], np.int64), units.size, len(own))
        assert [u for u, gone in zip(own, cover, strict=True) if not gone] == kept[r["doc_id"]]


def test_repeats_in_an_empty_table(no_docs):
    assert remove_repeated_strings(no_docs).count() == remove_recurring_phrases(no_docs).count() == 0


def similar_groups(docs: dict[int, str]) -> dict[int, tuple[int, int]]:
    """Group and number of similar different sets for each document, by comparing all pairs."""
    sets = {k: frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if (w := WORD.findall(t)) else frozenset() for k, t in docs.items()}
    group, links = {k: k for k in docs}, Counter()
    different = {s: min(k for k in sets if sets[k] == s) for s in set(sets.values()) if s}
    for a in docs:
        for b in docs:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
                if different[sets[a]] == a and different[sets[b]] == b and sets[a] != sets[b]:
                    links.update((a, b))
    return {k: (group[k], links[different[sets[k]]] if sets[k] else 0) for k in docs}


def test_near_duplicates_match_all_pairs(spark, odd_docs, no_docs, sf0001):
    from tests.llm.conftest import prose
    words = prose(9, 300).split()
    edited = [" ".join(words[:i] + ["new"] * (i // 30 % 3) + words[i:]) for i in range(0, 300, 30)]
    copies = spark.createDataFrame([(100 + i, t) for i, t in enumerate(edited)], "doc_id long, text string")
    for frame in (odd_docs.select("doc_id", "text").unionByName(copies), read_table(spark, sf0001, "documents")):
        wanted = similar_groups(documents(frame))
        rows = near_duplicates(frame).collect()
        assert len(rows) == frame.count()
        assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in rows} == wanted
    assert near_duplicates(no_docs).count() == 0
    assert runs_needed(0.8, 0.999) > runs_needed(0.8, 0.9) >= 1
    assert document_groups(spark, sf0001).columns == ["doc_id", "class_id", "n_links"]


def test_near_duplicates_joined_by_their_last_document(spark):
    from tests.llm.conftest import prose
    rows = []
    for i in range(20):
        words = prose(500 + i, 200).split()
        # The first two are similar to the third, but not to each other.
        rows += [(i, " ".join(words[:176])), (100 + i, " ".join(words[24:])), (200 + i, " ".join(words))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == {k: (k % 100, 2 if k >= 200 else 1) for k, _ in rows}


def test_large_buckets_are_compared_in_bounded_cells(spark, sf0001):
    members = spark.range(3000).selectExpr("id AS key", "7L AS bucket", "30L AS blocks")
    cells = {}
    for r in deal_cells(members).collect():
        cells.setdefault(r["cell"], {}).setdefault(r["side"], set()).add(r["key"])
    assert len(cells) == 30 * 31 // 2 and max(sum(map(len, c.values())) for c in cells.values()) < 300
    # Every pair meets once.
    assert sum(len(c[0]) * (len(c[0]) - 1) // 2 if 0 in c else len(c[1]) * len(c[2]) for c in cells.values()) == 3000 * 2999 // 2

    from tests.llm.conftest import prose
    words = prose(8, 300).split()
    copies = spark.createDataFrame([(10**6 + i, " ".join([*words[:i], "new", *words[i:]])) for i in range(60)], "doc_id long, text string")
    frame = read_table(spark, sf0001, "documents").select("doc_id", "text").unionByName(copies)
    rows = near_duplicates(frame, small_bucket=8).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in rows} == similar_groups(documents(frame))


def test_pairs_in_often_split_buckets_are_found(spark):
    from tests.llm.conftest import prose
    rows = []
    for i in range(1000):
        words = prose(10_000 + i, 44).split()
        # 32 of 40 different runs of five words are common: just similar.
        rows += [(2 * i, " ".join(words[:40])), (2 * i + 1, " ".join(words[4:]))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), small_bucket=1)
    assert found.where("n_links = 1").count() >= 2 * 995


def test_phrases_do_not_reach_over_the_end_of_a_passage():
    import numpy as np
    from feedloom.llm.passages import Surroundings
    from feedloom.llm.phrases import recurring_phrases
    # Three passages of one window each; a word that is a NUL character must not stand for the end of a passage.
    passages = [b"a b", b"b \0", b"\0 a"]
    found = Surroundings(np.arange(3), np.zeros(3, np.int64), np.ones(3, np.int64), passages)
    assert not recurring_phrases(found, 2).any()
    found = Surroundings(np.arange(4), np.zeros(4, np.int64), np.ones(4, np.int64), [*passages, b"b \0"])
    assert recurring_phrases(found, 2).tolist() == [False, False, False, True]
