"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the
stage before it kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantledger.llm import decontaminate, exact_dedup, language_id, packing, simhash
from plantledger.llm.tables import read_table, stored

#: Documents whose best language scores less go.  Of 256,000 documents in four known languages, short ones full of
#: addresses and numbers scored least, 0.26; a higher bound would drop some of them.
LEAST_LANGUAGE_SCORE = 0.25


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier places in no language, and those without a letter."""
    model = language_id.fit_languages(docs.where(~language_id.held_out()))
    return language_id.drop_unknown_languages(docs, model, min_score=LEAST_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a notable part."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into pieces and pack these into sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
