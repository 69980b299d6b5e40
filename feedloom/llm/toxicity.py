"""Toxicity scores from a linear-chain conditional random field over words.

Labels say which documents are toxic, not where. Words, and beginnings of
words, that stand out in toxic documents mark the tokens that the field is
trained on; it then tags toxic words by their own features and their
neighbours' tags. The marginals of all words give a document's score and the
places of the offending passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.linear import fit_softmax
from feedloom.llm.words import Texts, mix, span_hashes, text_blocks, word_spans
from feedloom.sources.tables import read_table

#: Most toxic, and most other, labelled documents that the field is trained on.
SAMPLE_PER_LABEL = 1000
#: Feature weights are kept by hash; bucket 0 is for absent features.
BUCKETS = 1 << 20
#: Word beginnings, in bytes, that are features beside the whole word.
PREFIXES = (4, 5, 6)
#: Chains are laid out in rows of so many words.
STRETCH = 64
#: Log-likelihood ratio above which a feature counts as typical of toxic documents.
TYPICAL = 40.0

# Letters of either case count as one; other ASCII characters only part words.
_FOLD = np.array([b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 0x20 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)], np.uint8)


@dataclass
class Words:
    """Words of a block: byte offsets, text of each, and hashed features (words by features)."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Words:
        data = _FOLD[texts.data]
        accented = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
        data[1:][accented] += 0x20
        folded = Texts(texts.first, data, texts.bounds)
        starts, ends, owners = word_spans(folded)
        columns = [span_hashes(data, starts, ends)]
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        heads = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[starts]
        for size in PREFIXES:
            part = mix((heads & np.uint64((1 << 8 * size) - 1)) + np.uint64(size))
            columns.append(np.where(ends - starts >= size, part, 0))
        return cls(starts, ends, owners, np.stack([(c >> np.uint64(44)).astype(np.int32) for c in columns], axis=1))


class Chains:
    """Words laid out as rows of up to STRETCH words of one text; a text's chain goes on from row to row."""

    def __init__(self, owners: np.ndarray):
        first = np.searchsorted(owners, owners)
        nth = np.arange(len(owners)) - first
        self.column = nth % STRETCH
        self.row = np.cumsum(self.column == 0) - 1
        #: Rows that go on from the one before, by how many rows of their text come first.
        turn = (nth // STRETCH)[self.column == 0]
        later = np.argsort(turn, kind="stable")[np.count_nonzero(turn == 0) :]
        self.later = np.split(later, np.flatnonzero(np.diff(turn[later])) + 1) if len(later) else []
        self.shape = (int(self.row[-1]) + 1 if len(owners) else 0, STRETCH)
        self.real = self.spread(np.ones(len(owners), bool), False)

    def spread(self, values: np.ndarray, fill) -> np.ndarray:
        """One value a word as a table with a row a chain."""
        table = np.full(self.shape, fill, values.dtype)
        table[self.row, self.column] = values
        return table


def _entries(chains: Chains, own: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each row hears from the words before it, and from those after it.

    A full row passes messages on as a matrix, so rows are worked through together, and only these matrices one by one.
    """
    before, after = np.ones((2, own.shape[1])), np.ones((2, own.shape[1]))
    if chains.later:
        rows = np.concatenate(chains.later) - 1
        full = own[:, rows]
        through = np.eye(2)[:, :, None] * full[:, None, :, 0]
        for t in range(1, STRETCH):
            through = np.einsum("ji,jkr->ikr", steps, through) * full[:, None, :, t]
            through /= through.sum(axis=(0, 1))
        place = np.zeros(own.shape[1], np.int64)
        place[rows] = np.arange(len(rows))
        passes = np.zeros(own.shape[1], bool)
        passes[rows] = True
        for later in chains.later:
            passed = steps.T @ np.einsum("ikr,kr->ir", through[:, :, place[later - 1]], before[:, later - 1])
            before[:, later] = passed / passed.sum(axis=0)
        # The last row of a text hears nothing from behind.
        last = np.setdiff1d(np.concatenate(chains.later), rows)
        heard = np.ones((2, len(last)))
        for t in range(STRETCH - 1, 0, -1):
            heard = np.where(chains.real[last, t], steps @ (own[:, last, t] * heard), heard)
            heard /= heard.sum(axis=0)
        said = np.ones_like(after)
        said[:, last] = own[:, last, 0] * heard
        for later in reversed(chains.later):
            on = later[passes[later]]
            said[:, on] = np.einsum("ikr,ir->kr", through[:, :, place[on]], after[:, on])
            passed = steps @ said[:, later]
            after[:, later - 1] = passed / passed.sum(axis=0)
    return before, after


def _forward_backward(chains: Chains, odds: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginal of the toxic tag for each word, and the expected number of each change of tags within rows."""
    own = np.stack([np.ones(chains.shape), chains.spread(odds, 1.0)])
    before, after = _entries(chains, own, steps)
    ahead, back = np.empty_like(own), np.ones_like(own)
    ahead[:, :, 0] = own[:, :, 0] * before
    ahead[:, :, 0] /= ahead[:, :, 0].sum(axis=0)
    for t in range(1, STRETCH):
        new = (steps.T @ ahead[:, :, t - 1]) * own[:, :, t]
        ahead[:, :, t] = new / new.sum(axis=0)
    back[:, :, -1] = after
    for t in range(STRETCH - 2, -1, -1):
        new = steps @ (own[:, :, t + 1] * back[:, :, t + 1])
        back[:, :, t] = np.where(chains.real[:, t + 1], new / new.sum(axis=0), 1.0)
    both = ahead * back
    marginal = (both[1] / both.sum(axis=0))[chains.row, chains.column]
    pairs = ahead[:, None, :, :-1] * steps[:, :, None, None] * (own * back)[None, :, :, 1:]
    pairs = pairs / pairs.sum(axis=(0, 1)) * chains.real[:, 1:]
    return marginal, pairs.sum(axis=(2, 3))


@dataclass
class ToxicityModel:
    """Feature weights, bias, tag changes, and how marginals become a document's score."""

    weights: np.ndarray
    bias: float
    steps: np.ndarray
    calibration: np.ndarray

    def marginals(self, words: Words) -> np.ndarray:
        """Probability that each word is toxic."""
        if not len(words.starts):
            return np.zeros(0)
        odds = np.exp(np.clip(self.weights[words.features].sum(axis=1) + self.bias, -30, 30)).astype(np.float64)
        return _forward_backward(Chains(words.owners), odds, np.exp(self.steps))[0]

    def scores(self, owners: np.ndarray, marginals: np.ndarray, n: int) -> np.ndarray:
        """Score of each of n texts from its words' marginals."""
        return 1 / (1 + np.exp(-np.clip(_evidence(owners, marginals, n) @ self.calibration[:-1] + self.calibration[-1], -50, 50)))


def _evidence(owners: np.ndarray, marginals: np.ndarray, n: int) -> np.ndarray:
    """The most toxic word's log odds, and the expected number of toxic words among the suspicious."""
    most = np.full(n, 1e-6)
    np.maximum.at(most, owners, np.clip(marginals, 1e-6, 1 - 1e-6))
    number = np.bincount(owners, np.where(marginals > 0.1, marginals, 0), n)
    return np.stack([np.log(most / (1 - most)) / 5, np.log1p(number)], axis=1)


def _typical(words: Words, toxic: np.ndarray) -> np.ndarray:
    """Which features clearly prefer toxic texts.

    A feature counts once for each word that follows it, so that words of much-copied texts do not stand out.
    """
    follower = np.append(words.features[1:, 0], 0).astype(np.int64)
    uses = toxic[words.owners].astype(np.int64) << 40 | follower << 20
    uses = np.unique((uses[:, None] | words.features).ravel())
    features, bad = uses & (BUCKETS - 1), uses >> 40 == 1
    a, b = np.bincount(features[bad], minlength=BUCKETS), np.bincount(features[~bad], minlength=BUCKETS)
    share = bad.mean()
    expected = (a + b) * share
    ratio = 2 * (a * np.log(np.maximum(a, 1) / np.maximum(expected, 1e-9)) + b * np.log(np.maximum(b, 1) / np.maximum(a + b - expected, 1e-9)))
    found = (ratio > TYPICAL) & (a * (1 - share) > 3 * b * share)
    found[0] = False
    return found


def fit_field(texts: Texts, toxic: np.ndarray, rounds: int = 40) -> ToxicityModel:
    """Train the field on whole texts, of which ``toxic`` says which are."""
    words = Words.of(texts)
    model = ToxicityModel(np.zeros(BUCKETS, np.float32), -4.0, np.zeros((2, 2)), np.array([1.0, 0.0, 0.0]))
    if not len(words.starts) or toxic.all() or not toxic.any():
        return model
    marked = _typical(words, toxic)[words.features].any(axis=1)
    # Chains without any marked word all say the same; one in eight is enough.
    chain = Chains(words.owners).row
    telling = np.bincount(chain, marked) > 0
    telling[::8] = True
    use = telling[chain]
    features, owners, tagged = words.features[use], chain[use], (marked & toxic[words.owners])[use]
    chains = Chains(owners)
    inner = chains.column > 0
    changes = np.bincount(2 * tagged[:-1][inner[1:]] + tagged[1:][inner[1:]], minlength=4).reshape(2, 2)
    flat, squares = features.ravel(), np.full(BUCKETS, 1e-3)
    for _ in range(rounds):
        odds = np.exp(np.clip(model.weights[features].sum(axis=1) + model.bias, -30, 30)).astype(np.float64)
        marginal, expected = _forward_backward(chains, odds, np.exp(model.steps))
        slope = np.bincount(flat, np.repeat(tagged - marginal, features.shape[1]), BUCKETS) - 0.01 * model.weights
        squares += slope * slope
        model.weights += (0.5 * slope / np.sqrt(squares)).astype(np.float32)
        model.weights[0] = 0
        model.steps += 0.5 * (changes - expected) / (changes + expected + 10)
        model.bias += 0.5 * (tagged.sum() - marginal.sum()) / (tagged.sum() + marginal.sum() + 10)
    evidence = _evidence(words.owners, model.marginals(words), len(texts))
    fitted = fit_softmax(evidence, toxic.astype(int), 2, penalty=1e-3, steps=500)
    model.calibration = fitted[:, 1] - fitted[:, 0]
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                   per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Train on up to ``per_label`` documents of either label, chosen by a hash of the key.

    Only these reach Spark's driver. Null labels are not used.
    """
    usable = labels.select(key, F.col(toxic).cast("boolean").alias("_toxic"))
    halves = [usable.where(F.col("_toxic") == value).orderBy(F.xxhash64(key), key).limit(per_label) for value in (True, False)]
    chosen = halves[0].unionByName(halves[1]).groupBy(key).agg(F.max("_toxic").alias("_toxic"))
    found = docs.select(key, text).join(F.broadcast(chosen), key).select(text, "_toxic").distinct().toArrow()
    order = np.argsort(found[text].fill_null("").to_numpy(zero_copy_only=False).astype(object)) if len(found) else np.zeros(0, int)
    found = found.take(pa.array(order))
    blocks = list(text_blocks(found[text], 1 << 40)) or [Texts(0, np.zeros(0, np.uint8), np.zeros(1, np.int64))]
    return fit_field(blocks[0], np.asarray(found["_toxic"]).astype(bool))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``spans``, the offending passages as character offsets, to each row.

    Columns of these names are replaced. Null and empty texts have the score of a text without any
    toxic word, and no spans.
    """
    docs = docs.drop("score", "spans")
    at = docs.columns.index(text)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(at)):
                words = Words.of(block)
                marginals = model.marginals(words)
                scores = model.scores(words.owners, marginals, len(block))
                bad = marginals >= 0.5
                joined = np.zeros(len(bad), bool)
                joined[1:] = bad[1:] & bad[:-1] & (words.owners[1:] == words.owners[:-1])
                first = np.flatnonzero(bad & ~joined)
                last = np.flatnonzero(bad & ~np.append(joined[1:], False))
                chars = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                whose = words.owners[first]
                base = chars[block.bounds[whose]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(chars[words.starts[first]] - base, pa.int32()), pa.array(chars[words.ends[last]] - base, pa.int32())],
                    ["start", "end"])
                offsets = np.searchsorted(whose, np.arange(len(block) + 1))
                yield (batch.slice(block.first, len(block)).append_column("score", pa.array(scores))
                       .append_column("spans", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans).cast(kind)))

    fields = ", ".join(f"`{c}` {own}" for c, own in docs.dtypes)
    return docs.mapInArrow(score, f"{fields}, score double, spans array<struct<start:int,end:int>>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each row of ``documents``, learnt from four fifths of ``labels``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
