"""Quality rules by repetition coverage.

Low-quality pages repeat themselves: lists of keywords, menus, templates. For
several lengths n the operator finds every run of n words that a document has
had before, and measures how many of the document's characters such runs
cover; it does the same for lines. Rolling hashes over whole Arrow batches do
this in numpy, so no document is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.words import Texts, covered, line_spans, mix, repeats, span_hashes, text_blocks, window_hashes, word_spans
from feedloom.sources.tables import read_table

#: Largest share of a document's characters that repeated runs of n words may cover. A header line
#: that comes back as a footer stays within it even in a document of fifty words.
MAX_REPEATED = {5: 0.30, 7: 0.30, 10: 0.28}
#: The same for repeated lines.
MAX_REPEATED_LINES = 0.30

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars")


def _per_text(owners: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(owners, weights, n).astype(np.int64)


def _measure(texts: Texts, lengths: tuple[int, ...]) -> dict[str, np.ndarray]:
    """The counts of every text in a block."""
    n, data = len(texts), texts.data
    starts, ends, owners = word_spans(texts)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    sizes = chars[ends] - chars[starts]
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
    out = {"n_words": _per_text(owners, n), "word_chars": _per_text(owners, n, sizes),
           "n_symbols": symbols[texts.bounds[1:]] - symbols[texts.bounds[:-1]]}

    line_starts, line_ends, line_owners = line_spans(texts, starts)
    _, again = repeats(span_hashes(data, line_starts, line_ends) + mix(line_owners.astype(np.uint64)))
    out["n_dup_lines"] = _per_text(line_owners[again], n)
    out["dup_line_chars"] = _per_text(line_owners[again], n, (chars[line_ends] - chars[line_starts])[again])

    hashes, salt = span_hashes(data, starts, ends), mix(owners.astype(np.uint64))
    for size in (3, *lengths):
        grams, first = window_hashes(hashes, owners, size)
        shared, again = repeats(grams + salt[first])
        if size == 3:
            out["n_repeat_words"] = _per_text(owners[covered(first[shared], 3, len(starts))], n)
        if size in lengths:
            under = covered(first[again], size, len(starts))
            out[f"dup_{size}gram_chars"] = _per_text(owners[under], n, sizes[under])
    return out


def repetition_coverage(docs: DataFrame, text: str = "text", lengths: tuple[int, ...] = tuple(MAX_REPEATED)) -> DataFrame:
    """Measure how far each document repeats itself.

    Adds to each row, as long: ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``dup_line_chars``, ``n_repeat_words`` (words in 3-word windows found more
    than once) and for each length n ``dup_<n>gram_chars``, the characters under
    runs of n words that occurred before in the document. Null and empty texts
    have zeros. Columns of these names are replaced.
    """
    names = [*_COUNTS, *(f"dup_{n}gram_chars" for n in lengths)]
    docs = docs.drop(*names)
    at = docs.columns.index(text)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_measure(block, lengths) for block in text_blocks(batch.column(at))]
            if found:
                added = [pa.array(np.concatenate([f[c] for f in found])) for c in names]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *names])

    return docs.mapInArrow(measure, ", ".join([*(f"`{c}` {kind}" for c, kind in docs.dtypes), *(f"{c} long" for c in names)]))


def repeats_little(limits: Mapping[int, float] = MAX_REPEATED, lines: float = MAX_REPEATED_LINES) -> Column:
    """Whether the measures of ``repetition_coverage`` stay within the largest shares allowed."""
    within = F.col("dup_line_chars") <= lines * F.col("word_chars")
    for n, share in limits.items():
        within &= F.col(f"dup_{n}gram_chars") <= share * F.col("word_chars")
    return within


def quality_rules(docs: DataFrame, text: str = "text", min_words: int = 50) -> DataFrame:
    """Judge every document: too short, mostly repeated three-word windows, or too much repetition.

    Adds to ``repetition_coverage`` the columns ``base_failed`` (under
    ``min_words`` words, or over half of them in repeated windows) and ``kept``.
    Null and empty texts fail.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (repetition_coverage(docs, text)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & repeats_little()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict and its measures for each row of ``documents``."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = quality_rules(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    return judged.select(*first, *(c for c in judged.columns if c not in first))
