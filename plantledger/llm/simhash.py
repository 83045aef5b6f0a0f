"""Near duplicates by SimHash: fingerprints, blocks that close pairs share, and a bit-distance check.

A fingerprint has 64 bits, cut into :data:`BLOCKS` blocks.  Two fingerprints
that differ in ``d`` bits differ in at most ``d`` blocks, so they agree in all
the others: each fingerprint is keyed by every choice of ``BLOCKS - d`` blocks,
and pairs are sought among equal keys only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.llm.components import connected_components
from plantledger.llm.tables import read_table, stored, unused_name

BLOCKS = 5
#: Members of a block up to which they are compared pair by pair; larger blocks
#: are linked through one-bit neighbours instead, which finds the same links.
PAIRWISE = 256
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
_STEP = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The SimHash of a UTF-8 text over word shingles, as an unsigned 64-bit number.

    A-Z are lower-cased, words are split at ASCII white space, shingles count as
    often as they occur.  A text with fewer words is one shingle; one without
    words has the fingerprint 0.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(width)), strict=False))
    total, ones, digest = len(words) - width + 1, np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    while hashes := [digest(s, 42) for s in islice(shingles, _STEP)]:
        as_bytes = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(as_bytes, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id, fingerprint`` (as a signed long) for every row of ``docs``; NULL texts have the fingerprint 0."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary")).mapInArrow(
        work, "id long, fingerprint long")


def _masks(distance: int) -> list[int]:
    """For every choice of blocks that a close pair can agree in, their bits as a signed long."""
    cuts = [round(64 * k / BLOCKS) for k in range(BLOCKS + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [m - (1 << 64) if (m := sum(chosen)) >> 63 else m for chosen in combinations(block, BLOCKS - distance)]


def close_pairs(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all values of column ``fingerprint`` at most ``distance`` bits apart.

    ``prints`` holds each fingerprint once.  Blocks with up to :data:`PAIRWISE`
    members are compared pairwise.  In a larger block every fingerprint is keyed
    by all values within half the distance, and those that share such a value
    are linked to the least of them: as many rows as members, whatever its size.
    Links always join fingerprints within the distance.
    """
    if distance not in range(0, BLOCKS, 2):
        raise ValueError(f"the distance must be an even number of bits below {BLOCKS}")
    keys = F.explode(F.array(*[F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
                               for k, m in enumerate(_masks(distance))])).alias("key")
    keyed = stored(prints.select("fingerprint", keys).select("fingerprint", "key.*"), "simhash-blocks")
    sizes = stored(keyed.groupBy("choice", "bits").agg(F.count("*").alias("n")).where("n > 1"), "simhash-block-sizes")
    small = keyed.join(sizes.where(F.col("n") <= PAIRWISE), ["choice", "bits"]).drop("n")
    other = small.withColumnRenamed("fingerprint", "other")
    pairs = (small.join(other, ["choice", "bits"])
             .where((F.col("fingerprint") < F.col("other"))
                    & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance))
             .select(F.col("fingerprint").alias("a"), F.col("other").alias("b")))
    crowded = (keyed.join(sizes.where(F.col("n") > PAIRWISE), ["choice", "bits"], "left_semi")
               .select("fingerprint").distinct())
    return pairs.unionByName(_neighbour_links(crowded, distance)).distinct()


def _neighbour_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links from each fingerprint to the least one that shares a value within half the distance of both."""
    bits = [1 << k if k < 63 else -(1 << 63) for k in range(64)]
    flips = [sum(chosen) for k in range(distance // 2 + 1) for chosen in combinations(bits, k)]
    near = prints.select("fingerprint", F.explode(F.array(*[F.lit(m).cast("long") for m in flips])).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    least = stored(near.groupBy("value").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "simhash-neighbours")
    return near.join(least, "value").where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """``id, fingerprint, component_id`` for every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked,
    and ``component_id`` is the smallest id that can be reached over links, the
    document's own included.  Equal fingerprints, those of empty and NULL texts
    among them, meet in one aggregation before anything is compared.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "simhash-fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-distinct")
    links = close_pairs(first.select("fingerprint"), distance)
    ends = (links.join(first.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("id_a")), "a")
            .join(first.select(F.col("fingerprint").alias("b"), F.col("first_id").alias("id_b")), "b"))
    joined = connected_components(ends.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")), "simhash-components")
    groups = stored(first.join(joined, F.col("first_id") == F.col("node"), "left")
                    .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")), "simhash-groups")
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                         distance: int = 2) -> DataFrame:
    """``docs`` with only the document of the smallest id of each group of near duplicates."""
    other = unused_name(docs, "dropped_id")
    dropped = near_duplicates(docs, id_col, text_col, shingle, distance).where("id <> component_id").select(F.col("id").alias(other))
    return docs.join(dropped, docs[id_col] == F.col(other), "left_anti")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
