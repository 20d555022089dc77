"""Prepares a text corpus for training in stages, each written before the next one reads it.

Documents whose language can't be told go, one of each group of near copies stays, documents
that hold benchmark passages go, personal data is covered, and the rest is turned into token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import byte_bpe, decontamination, language, near_duplicates, personal_data
from ridelake.llm.common import read, written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language the compression test can tell."""
    judged = language.identify(docs, language.learn_dictionaries(docs))
    return judged.where(~F.col("rejected")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of least id of every near-duplicate class."""
    classes = near_duplicates.near_duplicate_classes(docs)
    copies = classes.where(F.col("doc_id") != F.col("class_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    found = decontamination.find_contamination(docs, read(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    covered = personal_data.redact(docs, personal_data.fit_tagger(docs))
    return covered.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and whether decoding them gives back its text."""
    coded = byte_bpe.encode_exactly(docs, byte_bpe.default_ranks(), ["doc_id", "lang", "source"])
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("bigint").alias("n_tokens"), "exact")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
