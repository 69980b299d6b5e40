"""Small documents that the tests of text operators share."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up words in random order, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, very long and repeated texts, shared passages, a repeated row, and nulls in every other column."""
    passage = prose(1, 60)
    texts = [None, "", " \n\t ", "word", "één twee één", prose(2, 30_000), f"{prose(3, 80)} {passage}", f"{passage}\n{prose(4, 90)}",
             f"{prose(5, 40)} {passage} {passage}", "same again " * 60, "same again " * 60, "x" * 5000, "\0 odd \U0001F600 bytes  " * 12]
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "s", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
