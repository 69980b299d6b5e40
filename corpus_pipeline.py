"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before left, and the
folder of the input tables, and returns a DataFrame. All but the last return
the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.language import UNDETERMINED, has_letter, identify_languages, train_languages
from feedloom.llm.near_duplicates import near_duplicates
from feedloom.llm.packing import pack_texts
from feedloom.llm.phrases import remove_recurring_phrases
from feedloom.llm.quality import quality_rules
from feedloom.sources.tables import read_table
from feedloom.sources.workspace import new_work_dir, remove_work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much, null and empty texts included."""
    return quality_rules(docs).where("kept").select(*docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no recognizable language, and fill in the language where it is missing.

    If no document tells its language, there is nothing to learn from: all with a letter stay as they are.
    """
    model = train_languages(docs)
    if not model.families.classes:
        return docs.where(has_letter(F.col("text")))
    found = identify_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document, by id, of each group of near duplicates; documents without an id go."""
    first = near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def cut_recurring_phrases(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut phrases that an earlier document has out of the texts, and drop documents of which no word is left.

    Line breaks and the other white space between the remaining words stay.
    """
    found = remove_recurring_phrases(docs, layout=True).where("n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("language ID", drop_unknown_languages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", cut_recurring_phrases),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result but the last is written and read again."""
    docs, written = read_table(spark, data_dir, "documents"), None
    for name, stage in STAGES[:-1]:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if written:
            remove_work_dir(spark, written)
        written = path
    return STAGES[-1][1](spark, docs, data_dir)
