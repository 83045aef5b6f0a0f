"""Language-model scores of texts by interpolated modified Kneser-Ney n-grams.

Spark counts the n-grams.  Each shard of the counts becomes a sorted array of
64-bit hashes on shared storage, which workers map into memory and search, so a
worker holds only the pages that its texts touch.

Words are known by their whole 64-bit hash, and get numbers by their place in the
saved arrays.  The key of an n-gram has the number of its last word in the low
bits and a hash of the words before it in the others, so that whatever follows
the same words stands together, and most histories need no entry of their own.
A count takes a byte; the few larger ones have an array of their own.

N-grams travel as packed arrays of word numbers, one for each shard, in which
every n-gram stands once.  Those with the same word before the last one share a
shard, which therefore sees all that follows their history and all that precedes
their ending, and saves them with their shorter forms at once.  Only n-grams with
a *frequent* word there, which may take more than a shard's share, are spread:
by their history, or by the whole n-gram if all of the history is frequent.
Their shorter forms and such histories are summed in further steps.
"""

from __future__ import annotations

import math
import os
import tempfile
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs as files
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.llm.tables import read_table, stored
from plantledger.session import run_dir

ORDER = 3
#: Bytes of training text for each shard.
SHARD_BYTES = 16 << 20
#: Tokens that a task gathers before it passes on what it has counted.
TASK_TOKENS = 1 << 20
#: Histories with more followers than this have their sums saved; those of others are taken from the followers.
FEW = 8
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Numbers, within a task, of the start and the end of a text; and the hash that stands for an end.
START, END, END_CODE = 0, 1, 2
_U = np.uint64


class _Words(dict):
    """Words numbered in order of appearance, after the start and the end of a text, which no word equals."""

    def __init__(self):
        super().__init__({b" ": START, b"": END})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def codes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        codes = np.fromiter(map(xxhash.xxh64_intdigest, self), dtype=_U, count=len(self))
        codes[START], codes[END] = 0, END_CODE
        return codes


def _chunks(batches: Iterator[pa.RecordBatch], lead: int, size: int) -> Iterator[tuple[list, list[int], np.ndarray, np.ndarray]]:
    """Ids, where each one's text starts, the texts as numbers, and the hash of each number, for some ``size`` tokens at a time.

    A-Z are lower-cased, words end at ASCII white space, and each text has
    ``lead`` starts before it and an end after it.
    """
    ids, starts, stream, words = [], [], array("I"), _Words()
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(doc)
            starts.append(len(stream))
            stream.extend([START] * lead)
            stream.extend(map(words.__getitem__, (text.as_py() or b"").translate(_LOWER).split()))
            stream.append(END)
            if len(stream) >= size:
                yield ids, starts, np.frombuffer(stream, dtype=np.uint32), words.codes()
                ids, starts, stream, words = [], [], array("I"), _Words()
    if ids:
        yield ids, starts, np.frombuffer(stream, dtype=np.uint32), words.codes()


def _hash(rows: np.ndarray) -> np.ndarray:
    """One number for each row of numbers."""
    h = np.full(len(rows), 0x51ED270B7A3F1C65, dtype=_U)
    for k in range(rows.shape[1]):
        h = (h ^ rows[:, k]) * _U(0x9E3779B97F4A7C15)
        h ^= h >> _U(32)
    h *= _U(0xD6E8FEB86659FD93)
    return h ^ h >> _U(29)


def _distinct(keys: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once, in order, with its row and its counts summed."""
    if not len(keys):
        return keys, rows, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], rows[order[first]], np.add.reduceat(counts[order], first)


def _packed(rows: np.ndarray) -> bytes:
    """Numbers column by column, and the bytes of a column by their significance, since the highest are mostly equal."""
    planes = np.ascontiguousarray(rows.T).reshape(-1).view(np.uint8).reshape(-1, rows.dtype.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpacked(data: bytes, columns: int, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind).reshape(columns, -1).T


def _numbers(counts: np.ndarray) -> bytes:
    """Counts as bytes where all fit, else as 64-bit numbers; the first byte tells."""
    small = bool(counts.max(initial=0) < 256)
    return bytes([small]) + counts.astype(np.uint8 if small else np.int64).tobytes()


def _counts(data: bytes) -> np.ndarray:
    return np.frombuffer(data[1:], dtype=np.uint8 if data[0] else np.int64).astype(np.int64)


_PARTS = "kind string, shard long, grams binary, counts binary"


def _batch(rows: list[tuple[str, int, bytes, bytes]]) -> pa.RecordBatch:
    kinds, shards, grams, counts = zip(*rows, strict=True) if rows else ([], [], [], [])
    return pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(shards, pa.int64()), pa.array(grams, pa.binary()),
                                       pa.array(counts, pa.binary())], ["kind", "shard", "grams", "counts"])


def _groups(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the places where it stands, in order."""
    order = np.argsort(shard.astype(np.uint16) if shard.max(initial=0) < 1 << 16 else shard, kind="stable")  # short numbers sort fastest
    starts = _runs(shard[order])
    return zip(shard[order[starts]].tolist(), np.split(order, starts[1:]), strict=True) if len(starts) else iter(())


def _split(kind: str, rows: np.ndarray, counts: np.ndarray, shard: np.ndarray) -> list[tuple[str, int, bytes, bytes]]:
    return [(kind, s, _packed(rows[at]), _numbers(counts[at])) for s, at in _groups(shard)]


def _save(folder: str, name: str, arrays: list[np.ndarray]) -> None:
    """Write arrays one after another under a name that appears when the file is complete."""
    store, base = files.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    partial = f"{base}/.{name}-{os.urandom(6).hex()}"
    with store.open_output_stream(partial, compression=None) as out:
        out.write(np.array([len(arrays), *(x for a in arrays for x in (len(a), ord(a.dtype.char)))], dtype=np.int64).tobytes())
        for a in arrays:
            out.write(np.ascontiguousarray(a).view(np.uint8).data)
    store.move(partial, f"{base}/{name}")


@lru_cache(maxsize=4096)
def _mapped(folder: str, name: str) -> list[np.ndarray] | None:
    """The arrays of a saved file, mapped into memory; None if there is no such file.

    A file that isn't on a mounted file system is first copied to a temporary
    one, which is unlinked as soon as it is mapped.
    """
    store, base = files.FileSystem.from_uri(folder)
    path = f"{base}/{name}"
    if store.get_file_info(path).type == files.FileType.NotFound:
        return None
    if isinstance(store, files.LocalFileSystem):
        data = np.memmap(path, dtype=np.uint8, mode="r")
    else:
        with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(path, compression=None) as source:
            while block := source.read(1 << 24):
                copy.write(block)
            copy.flush()
            data = np.memmap(copy.name, dtype=np.uint8, mode="r")
    n = int(data[:8].view(np.int64)[0])
    at, arrays = 8 + 16 * n, []
    for length, kind in data[8:at].view(np.int64).reshape(n, 2).tolist():
        end = at + length * np.dtype(chr(kind)).itemsize
        arrays.append(np.asarray(data[at:end]).view(chr(kind)))
        at = end
    return arrays


def _count_arrays(keys: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Keys with counts from 255 on, these counts, and a byte for each key's count."""
    large = np.flatnonzero(counts >= 255)
    return [keys[large], counts[large].astype(np.int64), np.minimum(counts, 255).astype(np.uint8)]


def _counts_at(keys: np.ndarray, saved: list[np.ndarray], at: np.ndarray) -> np.ndarray:
    large, full, small = saved
    counts = small[at].astype(np.int64)
    if len(big := np.flatnonzero(counts == 255)):
        counts[big] = full[np.searchsorted(large, keys[at[big]])]
    return counts


def _sums(counts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each run of counts: their sum, and how many are one, two and more."""
    if not len(counts):
        return np.zeros((4, 0), dtype=np.int64)
    return np.array([np.add.reduceat(x, first) for x in (counts, *((np.minimum(counts, 3) == k).astype(np.int64) for k in (1, 2, 3)))])


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What to take from counts of one, two and more; fixed values where the counts of counts give none."""
    found = [0.5, 1.0, 1.5]
    if n1 and n2:
        y = n1 / (n1 + 2 * n2)
        for k, (a, b) in enumerate(((n1, n2), (n2, n3), (n3, n4)), 1):
            d = k - (k + 1) * y * b / a if a else 0
            if 0.1 <= d <= k - 0.1:
                found[k - 1] = d
    return np.array([0.0, *found])


class NgramModel:
    """Where the arrays of a model lie, how words are numbered, and the few numbers that go with them.

    A start of a text is 0, frequent words follow, then all others by shard and
    place there; words that the training texts lack share the number after these.
    """

    def __init__(self, folder: str, order: int, shards: int):
        self.folder, self.order, self.shards = folder, order, shards
        self.tokens = self.distinct = 0
        self.frequent = np.zeros(0, dtype=_U)
        self.offsets = np.zeros(shards, dtype=np.int64)
        self.discounts: dict[int, np.ndarray] = {}
        self.lowest_total = 0
        self.lowest_left = 0.0

    def number_words(self, sizes: np.ndarray, tokens: int, frequent: np.ndarray) -> None:
        self.tokens, self.distinct, self.frequent = tokens, int(sizes.sum()), np.sort(frequent)
        self.offsets = np.cumsum(sizes) - sizes + len(frequent) + 1
        self.unknown = self.distinct + len(frequent) + 1
        self.kind = np.uint32 if self.unknown < 1 << 32 else _U
        self.low = _U((1 << self.unknown.bit_length()) - 1)

    def home(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> _U(20)) % _U(self.shards)).astype(np.int64)

    def words(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and the count of each word, given by its hash; the hash 0 is the start of a text."""
        numbers, counts = np.full(len(codes), self.unknown, dtype=self.kind), np.zeros(len(codes), dtype=np.int64)
        for s, rows in _groups(self.home(codes)):
            if mapped := _mapped(self.folder, f"word-{s}"):
                keys, *saved = mapped
                at = np.minimum(np.searchsorted(keys, codes[rows]), len(keys) - 1)
                hit = keys[at] == codes[rows]
                numbers[rows[hit]] = (self.offsets[s] + at[hit]).astype(self.kind)
                counts[rows[hit]] = _counts_at(keys, saved, at[hit])
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, codes), len(self.frequent) - 1)
            numbers = np.where(self.frequent[at] == codes, at + 1, numbers).astype(self.kind)
        numbers[codes == 0] = START
        return numbers, counts

    def keys(self, grams: np.ndarray) -> np.ndarray:
        return (_hash(grams[:, :-1]) & ~self.low) | grams[:, -1].astype(_U)

    def spread(self, grams: np.ndarray) -> np.ndarray:
        """Whether n-grams are spread over shards, since the word before the last is frequent or there is none."""
        return grams[:, -2] <= len(self.frequent) if grams.shape[1] > 1 else np.ones(len(grams), dtype=bool)

    def all_frequent(self, grams: np.ndarray) -> np.ndarray:
        """Whether the history has frequent words only, so that no shard has all that follows it."""
        return (grams[:, :-1] <= len(self.frequent)).all(axis=1)

    def shard(self, grams: np.ndarray) -> np.ndarray:
        if grams.shape[1] == 1:
            return self.home(_hash(grams))
        by, rows = _hash(grams[:, -2:-1]), np.flatnonzero(self.spread(grams))
        part = grams[rows]
        by[rows] = np.where(self.all_frequent(part), _hash(part), _hash(part[:, :-1]))
        return self.home(by)

    def save_grams(self, name: str, keys: np.ndarray, counts: np.ndarray) -> None:
        first = _runs(keys & ~self.low)
        many = np.diff(first, append=len(keys)) > FEW
        sums = _sums(counts, first)[:, many]
        _save(self.folder, name, [keys, keys[first[many]] & ~self.low, sums.ravel(), *_count_arrays(keys, counts)])

    @staticmethod
    def _sums_of(known: np.ndarray, sums: np.ndarray, wanted: np.ndarray, discounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The saved sum of the counts after each history, and what the discounts take from them; 0 for unknown ones."""
        if not len(known):
            return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted))
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        total, *seen = np.where(known[at] == wanted, sums.reshape(4, -1)[:, at], 0)
        return total, discounts[1:] @ np.array(seen)

    def _find(self, grams: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For n-grams in the order of their keys: their counts, the sums of the counts after their histories, and
        what the discounts take from these."""
        words = grams.shape[1]
        d, spread = self.discounts[words], self.spread(grams)
        counts, totals, left = np.zeros(len(grams), dtype=np.int64), np.zeros(len(grams), dtype=np.int64), np.zeros(len(grams))
        for s, rows in _groups(self.shard(grams) * 2 + spread):
            if (mapped := _mapped(self.folder, f"{'spread' if s % 2 else 'own'}{words}-{s // 2}")) is None:
                continue
            known, many, many_sums, *saved = mapped
            wanted = keys[rows]
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            hit = np.flatnonzero(known[at] == wanted)
            counts[rows[hit]] = _counts_at(known, saved, at[hit])
            if words == 1:
                continue
            history = wanted & ~self.low
            first = _runs(history)
            history = history[first]
            start = np.searchsorted(known, history)
            size = np.searchsorted(known, history | self.low, side="right") - start
            total, taken = np.zeros(len(history), dtype=np.int64), np.zeros(len(history))
            large = size > FEW
            total[large], taken[large] = self._sums_of(many, many_sums, history[large], d)
            live = np.flatnonzero(~large & (size > 0))
            for k in range(1, FEW + 1):
                count = _counts_at(known, saved, start[live] + k - 1)
                total[live] += count
                taken[live] += d[np.minimum(count, 3)]
                live = live[size[live] > k]
            repeats = np.diff(first, append=len(rows))
            totals[rows], left[rows] = np.repeat(total, repeats), np.repeat(taken, repeats)
        if words > 1 and len(rows := np.flatnonzero(self.all_frequent(grams))):
            history = keys[rows] & ~self.low
            for s, at in _groups(self.home(history)):
                if mapped := _mapped(self.folder, f"history{words}-{s}"):
                    totals[rows[at]], left[rows[at]] = self._sums_of(*mapped, history[at], d)
        return counts, totals, left

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """:meth:`_find` for n-grams in any order, each looked up once."""
        keys = self.keys(grams)
        order = np.argsort(keys)
        first = _runs(keys[order])
        back = np.empty(len(keys), dtype=np.int64)
        back[order] = np.repeat(np.arange(len(first)), np.diff(first, append=len(keys)))
        return tuple(found[back] for found in self._find(grams[order[first]], keys[order[first]]))

    def lowest(self, words: np.ndarray) -> np.ndarray:
        """The probability of each word, given by its number, after nothing known."""
        counts = self.find(words[:, None])[0]
        kept = counts - self.discounts[1][np.minimum(counts, 3)]
        other = 1 / (self.distinct + 1)
        return (kept + self.lowest_left * other) / self.lowest_total if self.lowest_total else np.full(len(words), other)

    def chances(self, grams: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """The probability of the last word of each row after the others, from the one after nothing known."""
        for words in range(2, self.order + 1):
            counts, total, left = self.find(grams[:, self.order - words:])
            kept = counts - self.discounts[words][np.minimum(counts, 3)]
            chance = np.where(total > 0, (kept + left * chance) / np.maximum(total, 1), chance)
        return chance


def _count_words(rows: DataFrame, model: NgramModel) -> None:
    """Save how often each word occurs, and number the words."""
    shards = model.shards

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, stream, codes in _chunks(batches, 0, TASK_TOKENS):
            counts = np.bincount(stream, minlength=len(codes))
            codes, counts = codes[counts > 0], counts[counts > 0]
            yield _batch(_split("word", codes[:, None], counts, model.home(codes)))

    def merge(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        codes = np.concatenate([_unpacked(g.as_py(), 1, _U)[:, 0] for g in table["grams"]])
        codes, _, counts = _distinct(codes, codes, np.concatenate([_counts(c.as_py()) for c in table["counts"]]))
        _save(model.folder, f"word-{shard}", [codes, *_count_arrays(codes, counts)])
        often = counts * shards > counts.sum()
        return pa.Table.from_batches([_batch([("size", shard, b"", _numbers(np.array([len(codes), counts.sum()]))),
                                              ("frequent", shard, codes[often].tobytes(), _numbers(counts[often]))])])

    merged = stored(rows.mapInArrow(count, _PARTS).groupBy("shard").applyInArrow(merge, _PARTS), "ngram-words")
    sizes, tokens, frequent = np.zeros(shards, dtype=np.int64), 0, [np.zeros(0, dtype=_U)]
    for r in merged.where("kind = 'size'").toLocalIterator():
        sizes[r.shard], n = _counts(r.counts).tolist()
        tokens += n
    for r in merged.where("kind = 'frequent'").toLocalIterator():
        frequent.append(np.frombuffer(r.grams, dtype=_U)[_counts(r.counts) * shards > tokens])
    model.number_words(sizes, tokens, np.concatenate(frequent))


def _count_grams(rows: DataFrame, model: NgramModel) -> DataFrame:
    order = model.order

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, stream, codes in _chunks(batches, order - 1, TASK_TOKENS):
            grams = np.lib.stride_tricks.sliding_window_view(model.words(codes)[0][stream], order)
            grams = grams[grams[:, -1] != START]
            _, grams, counts = _distinct(model.keys(grams), grams, np.ones(len(grams), dtype=np.int64))
            yield _batch(_split(f"gram{order}", grams, counts, model.shard(grams)))

    return rows.mapInArrow(count, _PARTS)


def _shape(words: int, counts: np.ndarray) -> tuple[str, int, bytes, bytes]:
    """The sum of the counts, their number, and how many are one to four."""
    return f"shape{words}", 0, b"", _numbers(np.array([counts.sum(), len(counts), *(np.sum(counts == k) for k in (1, 2, 3, 4))]))


def _merge(parts: DataFrame, words: int, model: NgramModel) -> DataFrame:
    """Sum the n-grams of each shard and save them; returns what later steps have to sum.

    Without its first word, an n-gram counts how many different words stand
    before it, or how often it occurs where it begins a text.
    """
    def shorter(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ends = grams[:, 1:]
        starts = (ends[:, 0] == START) & (ends.shape[1] > 1)
        return _distinct(model.keys(ends), ends, np.where(starts, counts, 1))

    def work(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        grams = np.concatenate([_unpacked(g.as_py(), words, model.kind) for g in table["grams"]])
        keys, grams, counts = _distinct(model.keys(grams), grams, np.concatenate([_counts(c.as_py()) for c in table["counts"]]))
        spread, rows = model.spread(grams), []
        if spread.any():
            part = keys[spread], grams[spread], counts[spread]
            model.save_grams(f"spread{words}-{shard}", part[0], part[2])
            rows.append(_shape(words, part[2]))
            if words > 1:
                _, ends, before = shorter(*part[1:])
                rows += _split(f"gram{words - 1}", ends, before, model.shard(ends))
                often = model.all_frequent(part[1])
                history, of = part[0][often] & ~model.low, part[2][often]
                first = _runs(history)
                rows += [(f"history{words}", s, history[first[at]].tobytes(), _numbers(_sums(of, first)[:, at].ravel()))
                         for s, at in _groups(model.home(history[first]))]
        if not spread.all():
            part = keys[~spread], grams[~spread], counts[~spread]
            for n in range(words, 1, -1):
                model.save_grams(f"own{n}-{shard}", part[0], part[2])
                rows.append(_shape(n, part[2]))
                part = shorter(*part[1:])
            rows += _split("gram1", part[1], part[2], model.shard(part[1]))
        return pa.Table.from_batches([_batch(rows)])

    return stored(parts.groupBy("shard").applyInArrow(work, _PARTS), f"ngram-merged-{words}")


def _merge_histories(parts: DataFrame, words: int, model: NgramModel) -> None:
    """Save the sums of histories that several shards have followers of."""
    def work(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(g.as_py(), dtype=_U) for g in table["grams"]])
        sums = np.concatenate([_counts(c.as_py()).reshape(4, -1) for c in table["counts"]], axis=1)
        order = np.argsort(keys)
        first = _runs(keys[order])
        _save(model.folder, f"history{words}-{table['shard'][0].as_py()}",
              [keys[order[first]], np.add.reduceat(sums[:, order], first, axis=1).ravel()])
        return pa.Table.from_batches([_batch([("done", 0, b"", b"")])])

    parts.groupBy("shard").applyInArrow(work, _PARTS).agg(F.count("*")).collect()


def _texts(docs: DataFrame, id_col: Column, text_col: str) -> DataFrame:
    return docs.select(id_col.cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))


def fit_ngrams(texts: DataFrame, order: int = ORDER, text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> NgramModel:
    """Count the n-grams of up to ``order`` words in all of ``texts`` and save them as a model.

    NULL counts as an empty text, which is only an end.
    """
    rows = _texts(texts, F.lit(0), text_col)
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    model = NgramModel(run_dir(texts.sparkSession, "ngrams"), order, -(-size // shard_bytes) or 1)
    _count_words(rows, model)
    parts, merged = _count_grams(rows, model), []
    for words in range(order, 0, -1):
        merged.append(_merge(parts, words, model))
        if words > 1:
            _merge_histories(merged[-1].where(F.col("kind") == f"history{words}"), words, model)
            parts = reduce(DataFrame.unionAll, merged).where(F.col("kind") == f"gram{words - 1}")
    found = reduce(DataFrame.unionAll, merged)
    for words in range(1, order + 1):
        shapes = found.where(F.col("kind") == f"shape{words}").select("counts").toLocalIterator()
        total, distinct, *few = (int(n) for n in sum((_counts(r.counts) for r in shapes), np.zeros(6, dtype=np.int64)))
        model.discounts[words] = _discounts(*few)
        if words == 1:
            seen = np.array([few[0], few[1], distinct - few[0] - few[1]])
            model.lowest_total, model.lowest_left = total, float(model.discounts[1][1:] @ seen)
    return model


def score_texts(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens, n_known, base_score, score`` for every row of ``docs``.

    ``score`` is the log10 probability of the whole text with its end,
    ``base_score`` the one that single words with one added to each count give,
    and ``n_known`` the tokens that the training texts hold.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for ids, starts, stream, codes in _chunks(batches, model.order - 1, TASK_TOKENS // 4):
            numbers, counts = model.words(codes)
            own = stream != START
            at = np.cumsum(np.concatenate([[0], own]))[starts]
            grams = np.lib.stride_tricks.sliding_window_view(numbers[stream], model.order)[own[model.order - 1:]]
            base = np.log10(counts + 1) - math.log10(model.tokens + model.distinct + 1)
            words = stream[own]
            chances = model.chances(grams, model.lowest(numbers)[words])
            total = lambda values: pa.array(np.add.reduceat(values, at))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), total(np.ones(len(words), dtype=np.int64)), total((counts > 0).astype(np.int64)[words]),
                 total(base[words]), total(np.log10(chances))], ["id", "n_tokens", "n_known", "base_score", "score"])

    return _texts(docs, F.col(id_col), text_col).mapInArrow(
        work, "id long, n_tokens long, n_known long, base_score double, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a seventh of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def run_ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language-model score of every document, by a model of those that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_ngrams(docs.where(~held_out()))
    return score_texts(docs, model).select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
