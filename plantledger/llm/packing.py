"""Packing tokenized documents into training sequences of a fixed length with little padding.

Documents are cut into pieces of at most one sequence.  Randomised groups of
documents are packed independently by first-fit decreasing: pieces are placed,
longest first, into the first sequence with room, which a tournament tree over
the free room finds in logarithmic time.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantledger.llm.tables import read_table, stored

#: Documents packed together.  Larger groups waste less room and need more memory in a task.
GROUP_DOCUMENTS = 16384
#: Distinct words whose ids a worker keeps before it starts anew, and the longest of them.
CACHED_WORDS, CACHED_LENGTH = 1 << 20, 64
#: Characters of white space in a row from which the slower engine encodes a text, as the faster one fails on very long runs.
LONG_SPACE = 10_000
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class Encoder:
    """Token ids of texts as packed unsigned 32-bit numbers, by a byte-level BPE vocabulary file.

    The file is one of the ``tokenizers`` library, whose ids in such a file are
    the ranks of their merges, so that the faster engine of ``tiktoken`` gives
    the same ids.  Added tokens, such as the one that ends a text, are recognised
    wherever their strings stand and get their own ids.  No other token spans a
    single space that a visible character follows, so texts are cut there and the
    ids of the parts are remembered.  Texts with very long white space are left
    to ``tokenizers`` itself.
    """

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as f:
            spec = json.load(f)
        self.added, byte_of = {t["content"]: array("I", [t["id"]]).tobytes() for t in spec["added_tokens"]}, _byte_of()
        self.marks = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True))) or '(?!)'})")
        ranks = {bytes(byte_of[c] for c in token): k for token, k in spec["model"]["vocab"].items() if token not in self.added}
        self.encode = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known: dict[str, bytes] = {}
        self.irregular, self.cut = re.compile(r" \s"), re.compile(r" (?=\S)")
        self.vocabulary, self.long_space = vocabulary, re.compile(rf"\s{{{LONG_SPACE}}}")

    def ids(self, text: str) -> bytes:
        if len(text) >= LONG_SPACE and self.long_space.search(text):
            return array("I", Tokenizer.from_file(self.vocabulary).encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(self.added[part] if k % 2 else self._plain(part) for k, part in enumerate(self.marks.split(text)))

    def _plain(self, text: str) -> bytes:
        first, *rest = self.cut.split(text) if self.irregular.search(text) else text.split(" ")
        if rest and not rest[-1]:  # a space at the very end has nothing after it
            rest.pop()
            if rest:
                rest[-1] += " "
            else:
                first += " "
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        parts = [self._packed(first)]
        for word in rest:
            ids = known.get(word)
            if ids is None:
                ids = self._packed(" " + word)
                if len(word) <= CACHED_LENGTH:
                    known[word] = ids
            parts.append(ids)
        return b"".join(parts)

    def _packed(self, text: str) -> bytes:
        return array("I", self.encode(text)).tobytes()


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 0) -> DataFrame:
    """``id, start, length, doc_tokens, tokens``: the ids of every document, cut after each ``capacity`` ids.

    A document's ids end with ``end_id``.  ``tokens`` are the piece's ids as
    little-endian unsigned 32-bit numbers, ``start`` counts the ids before it.
    NULL texts count as empty and so give one piece with only the end.
    """
    size, end = 4 * capacity, np.uint32(end_id).astype("<u4").tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).ids
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids, starts, totals, tokens = [], [], [], []
                for doc, text in zip(rows.column(0).to_pylist(), rows.column(1), strict=True):
                    packed = encode(text.as_py() or "") + end
                    for start in range(0, len(packed), size):
                        ids.append(doc)
                        starts.append(start // 4)
                        totals.append(len(packed) // 4)
                        tokens.append(packed[start:start + size])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array([len(t) // 4 for t in tokens], pa.int64()),
                     pa.array(totals, pa.int64()), pa.array(tokens, pa.binary())],
                    ["id", "start", "length", "doc_tokens", "tokens"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        work, "id long, start long, length long, doc_tokens long, tokens binary")


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each length; bins are numbered in the order of their first use."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)  # room[k] is the most free room below node k; bins are the leaves
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for k in np.argsort(-lengths, kind="stable"):
        size, node = int(lengths[k]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[k], offsets[k] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = 1024, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` they are packed into and their ``offset`` there.

    Needs the columns ``id``, ``start`` and ``length`` (1 to ``capacity``); all
    others ride along.  Pieces of a sequence follow each other without gaps from
    offset 0.  A piece as long as a sequence is one, with a negative number, so at
    most one piece of each document is left to pack.  Groups are drawn by a hash
    of the id, so they are equally large whatever the order, source or length of
    the documents.
    """
    pieces = stored(pieces, "pieces")
    whole = pieces.where(F.col("length") == capacity).withColumns(
        {"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    pieces = pieces.where(F.col("length") < capacity)
    groups = -(-pieces.count() // group_documents) or 1
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]

    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), capacity)
        sequence = (table["_group"].to_numpy() << 32) + bins
        return (table.drop_columns(["_group"]).append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offsets)))

    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("long"))
    return grouped.groupBy("_group").applyInArrow(work, ", ".join([*fields, "sequence_id long", "offset long"])).unionByName(whole)


def packed_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 1024) -> DataFrame:
    """Every piece of ``docs`` with its place in a sequence and a checksum of its ids.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(docs, vocabulary, capacity)
    placed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), capacity)
    return placed.select(F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"))
