"""Exact duplicates by progressive refinement: length, then a hash of the start, then the full digest.

Each step only passes on the rows that could still have a twin, and groups form
among those that pass both.  The steps work on a table of lengths and hashes, so
texts are neither shuffled nor compared, and a length or a start that very many
documents share is one row of the table that is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.llm.tables import read_table, stored, unused_name

#: Characters at the start of a text that the second step hashes.
PREFIX_CHARS = 256


def _repeated(rows: DataFrame, *keys: str) -> DataFrame:
    """The key values that several rows share."""
    return stored(rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys), "exact-repeated")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest_all: bool = False) -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, digest``.

    Texts are equal when identical; NULL counts as empty.  Of equal texts the
    row with the largest id stays.  ``digest`` is the SHA-256 of the text, and
    NULL for texts that an earlier step already showed to be unique unless
    ``digest_all`` asks for it.  Rows that repeat an id together with its text
    share one fate and each count in ``group_size``; rows without an id stay
    only if no equal text has one.  Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    full = F.sha2(F.col("text").cast("binary"), 256)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumns(
        {"size": F.octet_length("text"), "start": F.xxhash64(F.substring("text", 1, PREFIX_CHARS))})
    known = stored(rows.select("id", "size", "start", (full if digest_all else F.lit(None).cast("string")).alias("digest")), "exact-sizes")
    same_size = known.join(_repeated(known, "size"), "size", "left_semi")
    twins = _repeated(same_size, "size", "start")
    # The full content counts only for rows that passed both steps.
    content = known if digest_all else rows.withColumn("digest", full)
    survivors = stored(content.join(twins, ["size", "start"], "left_semi").select("id", "digest"), "exact-digests")
    groups = stored(survivors.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")), "exact-groups")
    grouped = survivors.join(groups, "digest").select(
        "id", "keep_id", "group_size", ((F.col("group_size") == 1) | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"), "digest")
    alone = known.join(twins, ["size", "start"], "left_anti").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    return grouped.unionByName(alone)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another document with a larger id repeats."""
    other, digest = unused_name(docs, "dropped_id"), unused_name(docs, "dropped_digest")
    dropped = exact_duplicates(docs, id_col, text_col).where("NOT kept").select(F.col("id").alias(other), F.col("digest").alias(digest))
    text = F.coalesce(docs[text_col].cast("string"), F.lit("")).cast("binary")
    return docs.join(dropped, docs[id_col].eqNullSafe(F.col(other)) & (F.sha2(text, 256) == F.col(digest)), "left_anti")


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the size of its group and its digest."""
    found = exact_duplicates(read_table(spark, data_dir, "documents"), digest_all=True)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.col("digest").alias("text_sha256"))


#: The same result in one aggregation, for comparison in tests.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
