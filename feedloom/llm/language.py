"""Language identification in two steps: the language family, then the language within it.

Letter sequences tell distant languages apart easily, related ones less so. One
set of linear support vector machines therefore separates families, and others
separate the languages of one family pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.linear import fit_svm
from feedloom.llm.sampling import sample_groups
from feedloom.llm.words import Texts, text_blocks
from feedloom.sources.tables import read_table

#: Language families by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es pt it ro ca gl oc la",
    "slavic": "ru uk be pl cs sk bg mk sr hr bs sl",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk",
    "semitic": "ar he mt am",
    "indo-aryan": "hi ur bn mr gu pa ne si",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

#: Hashed features of a text.
DIMENSIONS = 2048
#: Most documents of one language that the machines are fitted on.
SAMPLE_PER_LANGUAGE = 500
UNDETERMINED = "und"

# Letters of either case count as one; every other ASCII character only parts words.
_FOLD = np.array([b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 0x20 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)], np.uint32)


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all 2- and 3-byte sequences, and the text of each."""
    data = _FOLD[texts.data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)
    sizes = np.diff(np.concatenate([[0], np.cumsum(keep)])[texts.bounds])
    data, owners = data[keep], np.repeat(np.arange(len(texts)), sizes)
    found, whose = [], []
    for size in (2, 3):
        code = np.full(max(0, len(data) - size + 1), size, np.uint32)
        for i in range(size):
            code = code << np.uint32(8) | data[i : i + len(code)]
        inside = owners[: len(code)] == owners[size - 1 :] if len(code) else np.zeros(0, bool)
        found.append((code * np.uint32(2654435761) >> np.uint32(21))[inside])
        whose.append(owners[: len(code)][inside])
    return np.concatenate(found), np.concatenate(whose)


@dataclass
class PairwiseMachines:
    """One linear machine for each pair of classes, over mean feature weights."""

    classes: list[str]
    weights: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> PairwiseMachines:
        """Separate the classes found in ``labels``."""
        out = cls(sorted(set(labels)))
        for a, b in combinations(range(len(out.classes)), 2):
            own = np.isin(labels, [out.classes[a], out.classes[b]])
            out.weights[a, b] = fit_svm(x[own], labels[own] == out.classes[a])
        return out

    def predict(self, features: np.ndarray, owners: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Each text's class, by index, and its smallest probability against any other."""
        sizes = np.maximum(np.bincount(owners, minlength=n), 1)
        against = np.ones((n, len(self.classes), len(self.classes)))
        for (a, b), w in self.weights.items():
            margin = np.bincount(owners, w[features], n) / sizes * DIMENSIONS**0.5 + w[-1]
            against[:, a, b] = 1 / (1 + np.exp(np.clip(-3 * margin, -50, 50)))
            against[:, b, a] = 1 - against[:, a, b]
        votes, least = (against > 0.5).sum(axis=2), against.min(axis=2)
        best = np.argmax(votes + least, axis=1)
        return best, least[np.arange(n), best]


@dataclass
class LanguageModel:
    """Machines for the families, and for the languages of each."""

    families: PairwiseMachines
    languages: dict[str, PairwiseMachines]

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text in a block."""
        features, owners = _grams(texts)
        family, score = self.families.predict(features, owners, len(texts))
        names = np.full(len(texts), UNDETERMINED, object)
        for i, name in enumerate(self.families.classes):
            own = family == i
            if own.any():
                taken = own[owners]
                best, least = self.languages[name].predict(features[taken], (np.cumsum(own) - 1)[owners[taken]], int(own.sum()))
                names[own] = np.array(self.languages[name].classes, object)[best]
                score[own] *= least
        return names, score


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Relative frequencies of each text's features."""
    for batch in batches:
        for block in text_blocks(batch.column(1), 1 << 18):
            features, owners = _grams(block)
            counts = np.zeros((len(block), DIMENSIONS), np.float32)
            np.add.at(counts, (owners, features), 1)
            counts *= DIMENSIONS**0.5 / np.maximum(counts.sum(axis=1, keepdims=True), 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block)), pa.array([row.tobytes() for row in counts], pa.binary())],
                ["lang", "profile"])


def train_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit the machines on up to ``per_language`` documents of each language, chosen by a hash of the key.

    Rows without a language, or without a letter in the text, are not used.
    Only the sample's feature frequencies reach Spark's driver.
    """
    usable = docs.where(F.col(lang).isNotNull() & has_letter(F.col(text)))
    sizes = docs.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("group")).count()
    chosen = sample_groups(usable, per_language, key, lang, sizes).distinct().withColumnRenamed("key", key)
    sample = usable.join(F.broadcast(chosen), key, "left_semi").select(lang, text)
    found = sample.mapInArrow(_profiles, "lang string, profile binary").toArrow()
    if not len(found):
        return LanguageModel(PairwiseMachines([]), {})
    x = np.frombuffer(b"".join(found["profile"].to_pylist()), np.float32).reshape(-1, DIMENSIONS)
    labels = np.array(found["lang"].to_pylist(), object)
    families = np.array([_FAMILY_OF.get(code, code) for code in labels], object)
    return LanguageModel(PairwiseMachines.fit(x, families),
                         {name: PairwiseMachines.fit(x[families == name], labels[families == name]) for name in set(families)})


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to each row; columns of these names are replaced.

    Null texts and texts without a letter get ``und`` and score 0.
    """
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index(text)
    known = bool(model.families.classes)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [np.zeros(0, object)], [np.zeros(0)]
            for block in text_blocks(batch.column(at)):
                name, score = model.predict(block) if known else (np.full(len(block), UNDETERMINED, object), np.zeros(len(block)))
                names.append(name)
                scores.append(score)
            yield (batch.append_column("lang_pred", pa.array(np.concatenate(names), pa.string()))
                   .append_column("score", pa.array(np.concatenate(scores))))

    fields = ", ".join(f"`{c}` {kind}" for c, kind in docs.dtypes)
    found = docs.mapInArrow(identify, f"{fields}, lang_pred string, score double")
    return found.withColumns({"lang_pred": F.when(has_letter(F.col(text)), F.col("lang_pred")).otherwise(UNDETERMINED),
                              "score": F.when(has_letter(F.col(text)), F.col("score")).otherwise(0.0)})


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each row of ``documents``, learnt from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_languages(docs.where(~held_out))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
