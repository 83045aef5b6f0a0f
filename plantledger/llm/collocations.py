"""Mining phrases whose words occur together far more often than apart.

Counting works level by level.  Tasks count the phrases of one length exactly,
and only where both shorter phrases inside are frequent themselves, which a bit
filter of bounded size tells them; entries that it lets through by mistake are
sorted out by their counts.

Scoring works on two streams of the frequent phrases.  In prefix order a phrase
comes right after the phrases that it begins with, so running values carry the
counts of its left parts; in suffix order, by the words read backwards, the same
holds for its right parts.  Merging both streams by phrase gives every cut its
two counts, and the counts of phrases that are one word longer tell which
phrases are only parts of others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantledger.llm.tables import read_table, stored

LONGEST = 5
#: Occurrences from which a phrase counts as frequent.
MINIMUM = 100
#: Phrases returned for each language.
TOP = 2000
#: Share of its occurrences, in percent, from which a phrase is only a part of a longer one.
ABSORBED_PERCENT = 100
#: Bits of the filter for each frequent phrase, and at most in all.  A fuller filter lets more through, nothing else.
FILTER_BITS_EACH, FILTER_BITS_MOST = 16, 1 << 29
#: Bytes of text that are counted at once.
_CHUNK = 4 << 20
#: Capital letters to small ones, tabs to spaces, and all marks that end a piece to full stops.
_TABLE = bytes(46 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))


def _extend(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases that are one word longer."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words
    return mixed ^ (mixed >> np.uint64(32))


def _word_hash(lang: str, word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word, xxhash.xxh3_64_intdigest(lang))


def _split(data: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The words of a text, ``.`` between pieces, in lists of bounded size that overlap by ``overlap`` words."""
    at, carried = 0, []
    while at < len(data):
        end = data.find(b" ", at + _CHUNK) if len(data) - at > 2 * _CHUNK else -1
        end = len(data) if end < 0 else end
        words = carried + data[at:end].replace(b".", b" . ").split()
        yield words
        at, carried = end, words[max(0, len(words) - overlap):] if overlap else []


def _chunks(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[tuple[str, list[bytes]]]:
    """The words of the texts of each language, many texts at once."""
    waiting, size = defaultdict(list), 0

    def gathered() -> Iterator[tuple[str, list[bytes]]]:
        for lang, texts in waiting.items():
            for words in _split(b".".join(texts), overlap):
                yield lang, words
        waiting.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if data := (text.as_py() or "").encode():
                waiting[lang].append(data.translate(_TABLE))
                size += len(data)
            if size >= _CHUNK:
                yield from gathered()
                size = 0
    yield from gathered()


def _phrases(lang: str, words: list[bytes], length: int, frequent: np.ndarray | None) -> tuple[list[bytes], np.ndarray]:
    """The distinct phrases of ``length`` words in ``words`` that may be frequent, and how often each occurs."""
    number = defaultdict(count().__next__)
    number[b"."]
    at = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
    known = list(number)
    if length == 1:
        return known[1:], np.bincount(at, minlength=1)[1:]
    hashes = np.array([_word_hash(lang, w) for w in known], dtype=np.uint64)[at]
    shorter, inside = hashes, at != 0
    for k in range(1, length - 1):
        shorter = _extend(shorter[:-1], hashes[k:])
        inside = inside[:-1] & (at[k:] != 0)
    bit = shorter & np.uint64(len(frequent) * 64 - 1)
    inside &= (frequent[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) != 0
    starts = np.flatnonzero(inside[:-1] & inside[1:])
    key = at[starts]
    for k in range(1, length):
        if k > 1:  # phrases so far get small numbers, so that a word more still fits
            key = np.unique(key, return_inverse=True)[1]
        key = key * len(known) + at[starts + k]
    _, first, times = np.unique(key, return_index=True, return_counts=True)
    columns = [at[starts[first] + k].tolist() for k in range(length)]
    return [b" ".join([known[w] for w in row]) for row in zip(*columns, strict=True)], times


def count_phrases(texts: DataFrame, length: int, frequent: np.ndarray | None = None) -> DataFrame:
    """``lang, phrase, f`` for phrases of ``length`` words; with ``length`` 1, the phrase ``''`` counts all words.

    ``texts`` has the columns ``lang`` and ``text``.  ``frequent`` is a filter
    from :func:`phrase_filter` for phrases that are one word shorter.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _chunks(batches, length - 1):
            phrases, times = _phrases(lang, words, length, shared.value)
            if length == 1:
                phrases, times = [*phrases, b""], np.append(times, times.sum())
            for at in range(0, len(phrases), 1 << 16):
                part = pa.array(phrases[at:at + (1 << 16)], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part), pa.string()), part, pa.array(times[at:at + (1 << 16)])],
                                                 ["lang", "phrase", "n"])

    return texts.mapInArrow(work, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("f"))


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A bit set in which every phrase of ``phrases`` (``lang, phrase``, all equally many words) has its bit.

    It has about :data:`FILTER_BITS_EACH` bits for each phrase and never more than :data:`FILTER_BITS_MOST`.
    """
    bits = 1 << max(12, min(FILTER_BITS_MOST, FILTER_BITS_EACH * phrases.count() or 1).bit_length() - 1)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = np.array([[_word_hash(lang, w) for w in phrase.encode().split(b" ")]
                                  for lang, phrase in zip(*(c.to_pylist() for c in batch.columns), strict=True)], dtype=np.uint64)
                hashes = words[:, 0]
                for k in range(1, words.shape[1]):
                    hashes = _extend(hashes, words[:, k])
                yield pa.RecordBatch.from_arrays([pa.array((hashes & np.uint64(bits - 1)).astype(np.int64))], ["bit"])

    words = (phrases.select("lang", "phrase").mapInArrow(work, "bit long").groupBy(F.expr("bit div 64").alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))").alias("bits")).toArrow())
    out = np.zeros(bits // 64, dtype=np.int64)
    out[words["at"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint64)


def frequent_phrases(texts: DataFrame, longest: int = LONGEST, minimum: int = MINIMUM) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with ``minimum`` occurrences (``lang, phrase, f``), and ``lang, n``: all words."""
    level = stored(count_phrases(texts, 1).where((F.col("f") >= minimum) | (F.col("phrase") == "")), "phrases")
    totals = level.where("phrase = ''").select("lang", F.col("f").alias("n"))
    level = level.where("phrase <> ''")
    found = level
    for length in range(2, longest + 1):
        level = stored(count_phrases(texts, length, phrase_filter(level)).where(F.col("f") >= minimum), "phrases")
        found = found.unionByName(level)
    return found, totals


def _part_counts(phrases: DataFrame, single: DataFrame, words: Column, out: str, longest: int) -> DataFrame:
    """``lang, phrase`` and ``out``: the counts of the phrase's first 1, 2, ... ``words``.

    Rows are ordered by ``words``: between the first k words of a phrase and the
    phrase itself only phrases with the same k words stand, so the last count of
    a phrase of k words is the right one.  The window holds the phrases with the
    same two words at the start; the counts of single words are merged in.
    """
    rows = phrases.withColumn("w", words)
    one = single.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_word"), F.col("f").alias("_f"))
    rows = rows.join(one.hint("merge"), (F.col("lang") == F.col("_lang")) & (F.col("w")[0] == F.col("_word")))
    stream = (Window.partitionBy("lang", F.col("w")[0], F.col("w")[1]).orderBy("w")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    parts = [F.last(F.when(F.size("w") == k, F.col("f")), ignorenulls=True).over(stream) for k in range(2, longest)]
    return rows.select("lang", "phrase", "f", F.array("_f", *parts).alias(out))


def weakest_cut() -> Column:
    """The cut of a phrase with the lowest score, the first one among equals: ``score, k, l, r``."""
    return F.expr("""array_min(transform(sequence(1, size(split(phrase, ' ')) - 1), k -> struct(
        (1000 * CAST(f AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(19, 0)))
            div (CAST(lefts[k - 1] AS DECIMAL(19, 0)) * CAST(rights[size(split(phrase, ' ')) - k - 1] AS DECIMAL(19, 0))) AS score,
        k, lefts[k - 1] AS l, rights[size(split(phrase, ' ')) - k - 1] AS r)))""")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, minimum: int = MINIMUM,
                 top: int = TOP, absorbed_percent: int = ABSORBED_PERCENT) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    Texts are lower-cased (A-Z), cut into pieces at ``. , ; : ! ?`` and line
    ends, and into words at spaces and tabs; NULL texts are empty and a NULL
    language is ``und``.  A phrase has two to ``longest`` words of one piece and
    occurs ``a`` times, at least ``minimum``.  Cut in two, with parts that occur
    ``l`` and ``r`` times among ``n`` words, it scores ``1000 a n / (l r)``
    rounded down; its weakest cut counts, the first one among equals.  Phrases
    of which ``absorbed_percent`` or more occur inside one longer phrase are left
    out.  Ties in score go by ``a`` and then by phrase.  Repeated documents count
    each time; texts without a frequent phrase, or an empty table, add no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    found, totals = frequent_phrases(texts, longest, minimum)
    single = found.where(~F.col("phrase").contains(" "))
    phrases = found.where(F.col("phrase").contains(" "))
    words = F.split("phrase", " ")
    lefts = stored(_part_counts(phrases, single, words, "lefts", longest), "phrases-by-prefix")
    rights = stored(_part_counts(phrases, single, F.reverse(words), "rights", longest).drop("f"), "phrases-by-suffix")
    size = F.size(words)
    merged = stored(lefts.hint("merge").join(rights, ["lang", "phrase"]), "phrases-merged")

    def parts(counts: str, part: Column) -> DataFrame:
        """The phrases without the first or last word that lie mostly inside the longer one."""
        mostly = 100 * F.col("f") >= absorbed_percent * F.element_at(counts, size - 1)
        return merged.where((size > 2) & mostly).select("lang", F.array_join(part, " ").alias("phrase"))

    # A phrase inside a much longer one lies in those between them as well, which occur at least as often.
    absorbed = parts("lefts", F.slice(words, F.lit(1), size - 1)).unionByName(parts("rights", F.slice(words, F.lit(2), size - 1)))
    whole = merged.join(absorbed.distinct().hint("merge"), ["lang", "phrase"], "left_anti").join(totals, "lang")
    scored = whole.withColumn("cut", weakest_cut()).select("lang", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", place).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
