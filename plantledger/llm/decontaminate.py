"""Benchmark passages in documents, found by Wu-Manber search over words.

The strings sought are windows of consecutive benchmark words.  A table of word
blocks says how far the search may jump: a block that no window holds lets it
skip almost a whole window.  Where a window could end, the block there selects
a bucket of candidates, and comparing their words with the text decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.llm.tables import read_table, stored, unused_name

#: Bytes of benchmark text that one search table is built from; more text is searched for in several passes.
TABLE_BYTES = 4 << 20
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or b"").translate(_WORD_BYTES).split()


class WindowSearch:
    """Finds the windows of ``width`` words of some items in word lists.

    ``items`` are ``(item, words)``; an item of fewer words is not searched for.
    """

    def __init__(self, items: list[tuple[int, list[bytes]]], width: int):
        self.items, self.width, self.block = items, width, min(2, width)
        self.longest_shift = width - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, list[tuple[int, int]]] = {}
        for k, (_, words) in enumerate(items):
            blocks = list(zip(*(words[i:] for i in range(self.block)), strict=False))
            last = len(words) - width
            for at, found in enumerate(blocks if last >= 0 else ()):
                # the latest window that holds the block has it nearest to its end; none reaches past the item
                start = max(0, at + self.block - width)
                to_end = max(0, start + width - self.block - at)
                self.shift[found] = min(self.shift.get(found, self.longest_shift), to_end)
                if at + self.block >= width:
                    self.buckets.setdefault(found, []).append((k, at + self.block - width))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """``(position, item index)`` of every window that occurs in ``words``."""
        width, block, shift, longest = self.width, self.block, self.shift, self.longest_shift
        end = width
        while end <= len(words):
            last = tuple(words[end - block:end])
            jump = shift.get(last, longest)
            if not jump:
                seen = words[end - width:end]
                for k, start in self.buckets[last]:
                    if self.items[k][1][start:start + width] == seen:
                        yield end - width, k
            end += jump or 1


class PassageSearch:
    """Benchmark items as windows of ``window`` words; an item of fewer words is one window."""

    def __init__(self, rows: list[tuple[int | None, bytes | None]], window: int):
        by_width: dict[int, list[tuple[int, list[bytes]]]] = {}
        for item, text in rows:
            if words := words_of(text):
                by_width.setdefault(min(window, len(words)), []).append((item, words))
        self.searches = [WindowSearch(items, width) for width, items in sorted(by_width.items())]

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """The covered stretches of ``words``, merged, and the items that cover them."""
        spans, items = [], set()
        for search in self.searches:
            for start, k in search.find(words):
                spans.append((start, start + search.width))
                items.add(search.items[k][0])
        merged: list[tuple[int, int]] = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return merged, items - {None}


_FOUND = "id long, n_words long, spans array<struct<first: long, last: long>>, items array<long>"


def _search(docs: DataFrame, rows: list, window: int) -> DataFrame:
    table = docs.sparkSession.sparkContext.broadcast(rows)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = PassageSearch(table.value, window)
        spans = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        for batch in batches:
            counts, found, items = [], [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                covered, of = search.hits(words)
                counts.append(len(words))
                found.append([{"first": a, "last": b} for a, b in covered])
                items.append(sorted(of))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, spans), pa.array(items, pa.list_(pa.int64()))],
                ["id", "n_words", "spans", "items"])

    return docs.mapInArrow(work, _FOUND)


def passage_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", window: int = 13, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``id, n_words, n_hit, spans, items`` for every row of ``docs``.

    ``spans`` are the stretches of words (from ``first``, up to but without
    ``last``) inside any occurrence of a window, ``n_hit`` the words in them and
    ``items`` the benchmark items with an occurring window, in order.  NULL
    texts have no words; an item without words occurs nowhere; items without an
    id hit words but are not listed.

    The search table is broadcast.  A benchmark beyond ``table_bytes`` is cut
    into tables of about that size, each document is searched once for each,
    and what was found is put together per document.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item"),
                             F.col("text").cast("string").cast("binary").alias("text")).where("text IS NOT NULL")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = -(-size // table_bytes) or 1
    if parts == 1:
        found = _search(rows, [tuple(r) for r in items.collect()], window)
    else:
        found = _search_in_parts(rows, items, parts, window)
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select("id", "n_words", covered.alias("n_hit"), "spans", "items")


def _search_in_parts(rows: DataFrame, items: DataFrame, parts: int, window: int) -> DataFrame:
    keyed = stored(rows.withColumn("row", F.monotonically_increasing_id()), "passage-documents")
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    found = None
    for k in range(parts):
        table = [tuple(r) for r in items.where(part == k).collect()]
        one = _search(keyed.select("row", "text"), table, window)
        found = one if found is None else found.unionByName(one)
    merge = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))), F.expr("cast(array() AS array<struct<first: long, last: long>>)"),
        lambda done, s: F.when((F.size(done) > 0) & (s["first"] <= F.element_at(done, -1)["last"]), F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(F.element_at(done, -1)["first"].alias("first"),
                             F.greatest(F.element_at(done, -1)["last"], s["last"]).alias("last")))))
        .otherwise(F.concat(done, F.array(s))))
    merged = found.groupBy("id").agg(F.max("n_words").alias("n_words"), merge.alias("spans"),
                                     F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return (keyed.select(F.col("id").alias("doc"), "row").join(merged.withColumnRenamed("id", "row"), "row")
            .select(F.col("doc").alias("id"), "n_words", "spans", "items"))


#: A document is contaminated if at least this share of its words lies in benchmark windows.
CONTAMINATED = "n_hit > 0 AND 20 * n_hit >= n_words"


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that consist of benchmark passages to a twentieth or more."""
    other = unused_name(docs, "dropped_id")
    dropped = passage_hits(docs, benchmark, id_col, text_col).where(CONTAMINATED).select(F.col("id").alias(other)).distinct()
    return docs.join(stored(dropped, "contaminated"), docs[id_col] == F.col(other), "left_anti")


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark passages found in it and whether it is contaminated."""
    found = passage_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    listed = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(listed.cast("binary"), 256).alias("items_sha256"), F.expr(CONTAMINATED).alias("contaminated"))
