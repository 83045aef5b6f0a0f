"""Personal data and the terms that give it away.

Mail addresses, IP addresses, card and phone numbers are found by their form.
Other words can reveal them too: a name that occurs in the corpus only beside
one mail address says whose it is.  How strongly a term discloses such an entity
is the pointwise mutual information of the two as a share of the information in
the entity itself.  Terms above one threshold are generalised to their kind,
terms above a higher one are removed.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.llm.tables import read_table, stored

KINDS = ("email", "ip", "card", "phone", "term")
#: Words on each side of an entity that count as its context.
CONTEXT_WORDS = 8
#: Different contexts in which a term must occur with an entity; copies of a passage are one context.
MIN_CONTEXTS = 3
#: Disclosure from which a term is generalised, and from which it is removed.
GENERALISE, REMOVE = 0.8, 0.95
#: Bits of the filter that tells workers which words to count.
_FILTER_BITS = 1 << 22

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W\d_]{2,}")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at + 1)):
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def entities(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the personal data in ``text``, by kind and then place, in code points."""
    found = [("email", a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def _outside(found: list[tuple[str, int, int]]) -> Callable[[int], bool]:
    """Whether a word that starts at a place is in none of the entities; words within one go with it anyway."""
    inside = sorted((a, b) for _, a, b in found)
    begins = [a for a, _ in inside]

    def outside(at: int) -> bool:
        k = bisect_right(begins, at) - 1
        return k < 0 or inside[k][1] <= at

    return outside


def _contexts(text: str, found: list[tuple[str, int, int]]) -> list[dict]:
    """The words around each entity; ``context`` identifies them, so that copies of a passage can be told."""
    if not found:
        return []
    words = [m.span() for m in _WORD.finditer(text)]
    starts, outside, out = [a for a, _ in words], _outside(found), []
    for kind, start, end in found:
        at = bisect_right(starts, start)
        near = [text[a:b].lower() for a, b in words[max(0, at - CONTEXT_WORDS):bisect_right(starts, end) + CONTEXT_WORDS] if outside(a)]
        entity = xxhash.xxh64_intdigest(f"{kind}:{text[start:end].lower()}") >> 1
        context = xxhash.xxh64_intdigest(" ".join(near)) >> 1
        out += [{"entity": entity, "context": context, "term": w} for w in near]
    return out


_SPAN = pa.struct([("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64())])
_NEAR = pa.struct([("entity", pa.int64()), ("context", pa.int64()), ("term", pa.string())])


def _scan(docs: DataFrame) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, near = [], []
            for text in batch.column(1):
                text = text.as_py()
                found = entities(text)
                spans.append([{"kind": k, "first": a, "last": b} for k, a, b in found])
                near.append(_contexts(text, found))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(_SPAN)), pa.array(near, pa.list_(_NEAR)),
                                              batch.column(2)], ["id", "base", "near", "text_hash"])

    return docs.mapInArrow(work, "id long, base array<struct<kind: string, first: long, last: long>>, near array<struct<"
                                 "entity: long, context: long, term: string>>, text_hash long")


def _filter_bit(term: str) -> int:
    return xxhash.xxh64_intdigest(term) % _FILTER_BITS


def _term_filter(terms: DataFrame) -> Broadcast[np.ndarray]:
    """``terms`` as a bit filter of fixed size, which lets some other words through by chance."""
    wanted = np.zeros(_FILTER_BITS, dtype=bool)

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list({_filter_bit(t) for t in batch.column(0).to_pylist()}), pa.int64())], ["bit"])

    for r in terms.select("term").mapInArrow(bits, "bit long").distinct().toLocalIterator():
        wanted[r.bit] = True
    return terms.sparkSession.sparkContext.broadcast(np.packbits(wanted))


def _word_counts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of ``terms`` occurs in ``texts``, and under the NULL term how often any word does.

    Words that the filter lets through by chance fall out in the join with the terms.
    """
    packed = _term_filter(terms)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, total, counts = np.unpackbits(packed.value), 0, Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                seen: Counter[str] = Counter()
                for text in batch.column(0)[at:at + 1000]:
                    seen.update(_WORD.findall(text.as_py().lower()))
                total += seen.total()
                counts.update({t: n for t, n in seen.items() if wanted[_filter_bit(t)]})
        yield pa.RecordBatch.from_arrays([pa.array([None, *counts], pa.string()), pa.array([total, *counts.values()], pa.int64())],
                                         ["term", "n"])

    return texts.mapInArrow(work, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _occurrences(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """``id, text_hash, term, first, last`` for every place in the texts of ``rows`` where one of ``terms`` stands outside entities.

    Some other words are among them, which fall out in the join with the terms.
    """
    packed = _term_filter(terms)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, known, places = batch.slice(at, 1000), {}, []
                for doc, text, text_hash in zip(part.column(0).to_pylist(), part.column(1), part.column(2).to_pylist(), strict=True):
                    text, hits = text.as_py(), []
                    for m in _WORD.finditer(text):
                        term = known.get(m[0])
                        if term is None:
                            lower = m[0].lower()
                            term = known[m[0]] = lower if wanted[_filter_bit(lower)] else ""
                        if term:
                            hits.append((doc, text_hash, term, *m.span()))
                    if hits:
                        outside = _outside(entities(text))
                        places += [h for h in hits if outside(h[3])]
                columns = zip(*places, strict=True) if places else [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                 ["id", "text_hash", "term", "first", "last"])

    return rows.mapInArrow(work, "id long, text_hash long, term string, first long, last long")


def disclosing_terms(near: DataFrame, texts: DataFrame) -> DataFrame:
    """``entity, term, disclosure`` for the terms that reveal an entity beyond :data:`GENERALISE`.

    ``near`` has a row for each word beside an entity, ``texts`` one column with
    the corpus.  Disclosure is PMI(entity, term) / information(entity), which is
    1 for a term that occurs nowhere else.
    """
    once = near.select("entity", "context", "term").distinct()
    pairs = stored(once.groupBy("entity", "term").agg(F.count("*").alias("contexts")).where(F.col("contexts") >= MIN_CONTEXTS),
                   "pii-pairs")
    if pairs.isEmpty():
        return pairs.select("entity", "term", F.lit(0.0).alias("disclosure"))
    counts = stored(_word_counts(texts, pairs), "pii-words")
    words = counts.where("term IS NULL").agg(F.sum("n")).first()[0]
    beside = near.groupBy("entity", "term").agg(F.count("*").alias("both"))
    around = stored(near.groupBy("entity").agg(F.count("*").alias("around")), "pii-entities")
    chance = lambda c: F.col(c) / F.lit(float(words))
    pmi = F.log2(chance("both") / (chance("around") * chance("n")))
    rated = (pairs.join(beside, ["entity", "term"]).join(counts, "term").join(around, "entity")
             .withColumn("disclosure", pmi / -F.log2(chance("around"))))
    return rated.where(F.col("disclosure") >= GENERALISE).select("entity", "term", "disclosure")


def private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text_hash, base, terms`` for every row of ``docs``.

    ``base`` holds the spans (``kind, first, last``, in code points, ``last``
    exclusive) found by form, ``terms`` those of disclosing terms with their
    ``disclosure``.  A term is marked wherever it occurs, also far from the entity
    it discloses and in texts without one.  NULL texts count as empty.  ``text_hash`` tells rows apart that repeat an id.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"),
                       F.xxhash64(text).alias("text_hash"))
    scanned = stored(_scan(rows), "pii-spans")
    near = scanned.select(F.explode("near").alias("near")).select("near.*")
    telling = stored(disclosing_terms(near, rows.select("text")).groupBy("term").agg(F.max("disclosure").alias("disclosure")), "pii-terms")
    none = F.expr("cast(array() AS array<struct<first: long, last: long, disclosure: double>>)")
    if telling.isEmpty():
        return scanned.select("id", "text_hash", "base", none.alias("terms"))
    marked = stored(_occurrences(rows, telling).join(telling, "term").select("id", "text_hash", "first", "last", "disclosure").distinct()
                    .groupBy("id", "text_hash").agg(F.array_sort(F.collect_list(F.struct("first", "last", "disclosure"))).alias("terms"))
                    .withColumnsRenamed({"id": "_id", "text_hash": "_hash"}), "pii-marked")
    return (scanned.join(marked, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
            .select("id", "text_hash", "base", F.coalesce("terms", none).alias("terms")))


def _cleaned(text: str | None, base: list | None, terms: list | None) -> str | None:
    if base is None:
        return text
    parts, at = [], 0
    spans = [(s["first"], -s["last"], f"<{s['kind']}>") for s in base]
    for s in terms:
        word = text[s["first"]:s["last"]]
        general = "<name>" if word[:1].isupper() else "<word>"
        spans.append((s["first"], -s["last"], "" if s["disclosure"] >= REMOVE else general))
    for first, last, put in sorted(spans):
        if first >= at:
            parts += [text[at:first], put]
        at = max(at, -last)
    return "".join([*parts, text[at:]])


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by its kind, and disclosing terms generalised or removed."""
    found = private_spans(docs, id_col, text_col).where("size(base) > 0 OR size(terms) > 0").distinct().select(
        F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("base").alias("_base"), F.col("terms").alias("_terms"))
    clean = F.udf(_cleaned, "string", useArrow=False)
    key = docs[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(docs[text_col]) == F.col("_hash"))
    return docs.join(found, key, "left").withColumn(text_col, clean(docs[text_col], "_base", "_terms")).select(*docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")


def run_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data and the disclosing terms in every document."""
    found = private_spans(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    terms = F.transform("terms", lambda s: F.struct(F.lit("term").alias("kind"), s["first"].alias("first"), s["last"].alias("last")))
    return found.select(F.col("id").alias("doc_id"), *[count(k) for k in KINDS[:4]],
                        F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.concat("base", terms)).alias("spans"))
