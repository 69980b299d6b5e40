"""Licence notices in documents, by family.

A logistic regression over word n-grams judges every line. It is trained on the
notices below, cut and set among other words, and on lines of the corpus. A
family counts only if one of its notices confirms it. Notices may run over
several lines, so lines that none confirms are judged again together, up to a
blank line. What reads like a licence but matches none is ``unknown``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedloom.llm.linear import fit_softmax, softmax
from feedloom.llm.sampling import sample_rows
from feedloom.llm.words import Texts, line_spans, span_hashes, text_blocks, window_hashes, word_spans
from feedloom.sources.tables import read_table

#: Usual notices of each family.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
                   "Released under the Apache 2.0 license", "SPDX-License-Identifier: Apache-2.0"],
    "mit": ["Released under the MIT License", "Licensed under the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "The software is provided as is, without warranty of any kind, express or implied, including but not limited to the "
            "warranties of merchantability, fitness for a particular purpose and noninfringement", "SPDX-License-Identifier: MIT"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies",
            "Licensed under the ISC License", "SPDX-License-Identifier: ISC"],
    "bsd": ["Licensed under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU GPL v2 or later",
            "under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "lgpl": ["Licensed under the GNU Lesser General Public License", "This library is released under the LGPL version 2.1"],
    "agpl": ["Licensed under the GNU Affero General Public License, version 3", "Released under the AGPL version 3"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License", "Licensed under the MPL 2.0"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License",
              "Distributed under the terms of the Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "available under the Creative Commons Attribution-ShareAlike License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 License"],
    "public-domain": ["This work is released into the public domain", "Released under CC0 1.0 Universal"],
    "all-rights-reserved": ["All rights reserved", "No part of this publication may be reproduced without permission"],
}
NONE, UNKNOWN = "none", "unknown"
CLASSES = [NONE, UNKNOWN, *NOTICES]
#: Licence notices of no particular family.
OTHER_NOTICES = ["Licensed under the terms of the license agreement", "Released under a license of its own", "See the license file for the terms of use",
                 "Use of this work is subject to the license", "Distributed under the house license, version 1"]
#: Sentences that speak of licences, terms and rights without being a notice.
NO_NOTICES = ["You need a driving license to rent a car under the terms of the contract", "The city renewed the license of the restaurant last year",
              "He lost his license after the accident", "The terms of the agreement were read to the public", "A fishing license is free of charge for any person under sixteen",
              "All rights of the workers are protected by law", "The software was distributed to the schools in May",
              "She asked for permission to use the hall for any purpose", "The public library is subject to the rules of the city"]
#: Lines of the corpus that show what is no licence; taken from so many documents.
SAMPLE_DOCUMENTS = 300
#: Probability from which a line counts as a licence, and share of a notice's word pairs that confirms a family.
PROBABLE, CONFIRMED = 0.5, 0.6
_SLOTS = 1 << 20

# Letters of either case count as one; digits stay, and other ASCII characters part words.
_FOLD = np.array([b + 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() or b == 0x0A else 0x20 for b in range(256)], np.uint8)


def _grams(texts: Texts, apart: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Lines of a block (start, end, text), the number of their words, and hashed n-grams of one to three words with their lines.

    With ``apart``, lines without a blank one between them count as one, except those it marks.
    """
    folded = Texts(texts.first, _FOLD[texts.data], texts.bounds)
    starts, ends, _ = word_spans(folded)
    first, last, owners = line_spans(folded, starts)
    if apart is not None and len(first):
        new = np.append(True, (first[1:] != last[:-1] + 1) | (owners[1:] != owners[:-1]) | apart[1:] | apart[:-1])
        first, last, owners = first[new], last[np.append(new[1:], True)], owners[new]
    line = np.searchsorted(first, starts, "right") - 1
    hashes = span_hashes(folded.data, starts, ends)
    grams = [(found, line[at]) for found, at in (window_hashes(hashes, line, size) for size in (1, 2, 3))]
    return first, last, owners, np.bincount(line, minlength=len(first)), grams


def _texts(lines: list[str]) -> Texts:
    """Each line as a text of its own."""
    return next(text_blocks(pa.array(lines), 1 << 40))


@dataclass
class LicenceModel:
    """Slots of known n-grams, their weights by class, the word pairs of each notice, and the probability from which no notice is needed."""

    slots: np.ndarray
    weights: np.ndarray
    pairs: list[tuple[str, np.ndarray]]
    unconfirmed: float = PROBABLE

    def features(self, n: int, grams: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Known n-grams of n lines, each once a line: feature and line."""
        feature = np.concatenate([self.slots[(found >> np.uint64(44)).astype(np.int64)] for found, _ in grams])
        line = np.concatenate([own for _, own in grams])
        known = np.unique(line[feature > 0].astype(np.int64) << 20 | feature[feature > 0])
        return known & (_SLOTS - 1), known >> 20

    def confirmed(self, pairs: np.ndarray, family: str) -> bool:
        """Whether word pairs hold enough of a notice of the family."""
        return any(np.isin(notice, pairs).mean() >= CONFIRMED for name, notice in self.pairs if name == family)

    def judge(self, words: np.ndarray, grams: list[tuple[np.ndarray, np.ndarray]]) -> dict[int, tuple[str, float]]:
        """Family and probability of each line that may be a licence; ``unknown`` if no notice confirms its family."""
        if not len(words):
            return {}
        chance = self.probabilities(words, grams)
        lines = np.flatnonzero(chance[:, 0] < 1 - PROBABLE)
        own = np.isin(grams[1][1], lines)
        pairs, line = grams[1][0][own], grams[1][1][own]
        order = np.argsort(line, kind="stable")
        bounds = np.searchsorted(line[order], np.append(lines, len(words)))
        found = {}
        for i, at in enumerate(lines.tolist()):
            family, score = CLASSES[2 + int(np.argmax(chance[at, 2:]))], float(1 - chance[at, 0])
            here = pairs[order[bounds[i] : bounds[i + 1]]]
            if self.confirmed(here, family):
                found[at] = family, score
            # Very long lines hold many words of notices by chance, but not next to each other.
            elif score >= self.unconfirmed and any(np.isin(notice, here).any() for _, notice in self.pairs):
                found[at] = UNKNOWN, score
        return found

    def probabilities(self, words: np.ndarray, grams: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability of each class for each line."""
        feature, line = self.features(len(words), grams)
        scores = np.stack([np.bincount(line, w[feature], len(words)) for w in self.weights[:-1].T], axis=1)
        return softmax(scores + self.weights[-1])


def train_licences(lines: list[str], seed: int = 0) -> LicenceModel:
    """Train on the notices and on lines of the corpus, which count as no licence unless they hold a notice."""
    rng = np.random.default_rng(seed)
    known = [(family, notice) for family, notices in NOTICES.items() for notice in notices] + [(UNKNOWN, n) for n in OTHER_NOTICES]
    pairs = [(family, np.unique(_grams(_texts([notice]))[4][1][0])) for family, notice in known]
    examples, labels = [], []
    filler = [line.split() for line in lines if line.split()] or [["text"]]
    vocabulary = sorted({word for _, notice in known for word in notice.split()})
    for family, notice in known:
        words = notice.split()
        for _ in range(30):
            gone = rng.integers(0, max(1, len(words) // 5) + 1)
            at = rng.integers(0, gone + 1)
            around = filler[rng.integers(len(filler))][: rng.integers(0, 12)]
            part = words[at : len(words) - gone + at]
            examples.append(" ".join([*around, *part] if rng.random() < 0.5 else [*part, *around]))
            labels.append(CLASSES.index(family))
            # The words of notices by themselves, however many, are no notice.
            loose = rng.choice(vocabulary, rng.integers(1, len(vocabulary)) if rng.random() < 0.3 else 1)
            examples.append(" ".join(w for word in loose for w in (word, filler[rng.integers(len(filler))][0])))
            labels.append(CLASSES.index(NONE))
    notices = np.concatenate([own for _, own in pairs])
    corpus = _texts(lines or ["text"])
    first, last, _, _, grams = _grams(corpus)
    suspect = set(grams[1][1][np.isin(grams[1][0], notices)].tolist())
    plain = [corpus.data[a:b].tobytes().decode() for i, (a, b) in enumerate(zip(first, last, strict=True)) if i not in suspect]
    for sentence in NO_NOTICES:
        for cut in range(20):
            around = filler[rng.integers(len(filler))][: rng.integers(0, 12)] if cut else []
            examples.append(" ".join([*around, *sentence.split()]))
            labels.append(CLASSES.index(NONE))
    held_out, plain = plain[::4], [line for i, line in enumerate(plain) if i % 4]
    examples += plain
    labels += [CLASSES.index(NONE)] * (len(examples) - len(labels))

    slots = np.zeros(_SLOTS, np.int32)
    known_grams = np.unique(np.concatenate([found for found, _ in _grams(_texts([n for _, n in known]))[4]]) >> np.uint64(44))
    slots[known_grams.astype(np.int64)] = np.arange(1, len(known_grams) + 1)
    model = LicenceModel(slots, np.zeros((len(known_grams) + 2, len(CLASSES))), pairs)
    found = [_grams(_texts([example]))[3:] for example in examples]
    x = np.zeros((len(examples), len(known_grams) + 1), np.float32)
    for i, (words, grams) in enumerate(found):
        feature, _ = model.features(len(words), grams)
        x[i, feature] = 1
    model.weights = fit_softmax(x, np.array(labels), len(CLASSES), penalty=1e-4, steps=300)
    if held_out:
        # No line that is known to be none may count as a licence.
        model.unconfirmed = max(PROBABLE, float(1 - model.probabilities(*_grams(_texts(held_out))[3:])[:, 0].min()) + 1e-9)
    return model


def scan_licences(docs: DataFrame, model: LicenceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find licence notices in every line of every document, and in lines that follow each other; one row per input row.

    Returns the key; ``licence``, the family of the most probable notice,
    ``unknown`` if none is confirmed, or ``none``; ``score``, its
    probability; and ``notices``, all found: family, score, and byte offsets.
    Null and empty texts have none.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                rows: list[list[dict]] = [[] for _ in range(len(block))]
                first, last, owners, words, grams = _grams(block)
                lines = model.judge(words, grams)
                apart = np.zeros(len(first), bool)
                apart[[at for at, (family, _) in lines.items() if family != UNKNOWN]] = True
                starts, ends, texts, words, grams = _grams(block, apart)
                found = {(int(first[at]), int(last[at]), int(owners[at])): notice for at, notice in lines.items()}
                for at, notice in model.judge(words, grams).items():
                    inside = [n for n in found if starts[at] <= n[0] < ends[at]]
                    if notice[0] != UNKNOWN and not any(found[n][0] != UNKNOWN for n in inside):
                        for n in inside:
                            del found[n]
                        inside = []
                    if not inside:
                        found[int(starts[at]), int(ends[at]), int(texts[at])] = notice
                for (start, end, text_at), (family, score) in sorted(found.items()):
                    base = int(block.bounds[text_at])
                    rows[text_at].append({"family": family, "score": score, "start": start - base, "end": end - base})
                best = [max(found, key=lambda n: (n["family"] != UNKNOWN, n["score"]), default={"family": NONE, "score": 0.0}) for found in rows]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array([b["family"] for b in best]), pa.array([b["score"] for b in best]),
                     pa.array(rows, pa.list_(pa.struct([("family", pa.string()), ("score", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])))],
                    [key, "licence", "score", "notices"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        scan, f"`{key}` {kind}, licence string, score double, notices array<struct<family:string,score:double,start:int,end:int>>")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of each row of ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    sample = sample_rows(docs.where("text IS NOT NULL").select("doc_id", "text"), SAMPLE_DOCUMENTS, "doc_id", docs.count())
    return scan_licences(docs, train_licences(sample.toArrow()["text"].to_pylist()))
