"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled documents.  The weights are
fitted on a bounded sample of each language by follow-the-regularised-leader
updates with elastic-net penalties, which leave most of them at zero, and a
temperature fitted on documents kept out of training makes the scores
probabilities.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.llm.tables import read_table

#: Hash buckets for n-grams of one to :data:`ORDERS` letters.
FEATURES = 1 << 15
ORDERS = 3
#: Labelled documents of each language that the weights are fitted on, about.
SAMPLE_PER_LANGUAGE = 2000
#: Distinct labels up to which a model is fitted; each takes a row of weights.
MAX_LANGUAGES = 500
UNKNOWN = "und"
_STEP = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Every code point as itself if it is a letter, else as a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], dtype=np.uint32)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed n-gram of lower-cased letters and word edges occurs; None without a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype="<u4")
    total = np.zeros(FEATURES)
    found = False
    for at in range(0, len(codes), _STEP):
        part = _letters()[codes[max(0, at - ORDERS + 1):at + _STEP]]
        seen = part != 32
        found |= bool(seen.any())
        edge = np.ones(len(part), dtype=bool)
        edge[1:] = seen[1:] | seen[:-1]  # a run of other characters counts as one edge
        part = part[edge].astype(np.uint64)
        key = np.zeros(len(part), dtype=np.uint64)
        for order in range(1, ORDERS + 1):
            if len(part) < order:
                break
            key = (key[:len(part) - order + 1] + part[order - 1:] + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15)
            total += np.bincount((key >> np.uint64(49)).astype(np.int64), minlength=FEATURES)
    return total if found else None


class LanguageModel:
    """Weights for each language, inverse document frequencies and the temperature of the scores."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray, idf: np.ndarray, temperature: float = 1.0):
        self.languages, self.weights, self.bias, self.idf, self.temperature = languages, weights, bias, idf, temperature

    def vector(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(counts)
        values = (1 + np.log(counts[at])) * self.idf[at]
        return at, values / (np.linalg.norm(values) or 1.0)

    def logits(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        return self.weights[at].T @ values + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0
        chances = _softmax(self.logits(*self.vector(counts)) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_weights(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 3, alpha: float = 0.5,
                beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> None:
    """Follow the regularised leader over ``rows`` of (features, values, language)."""
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    seen = np.zeros(len(model.languages))
    for _ in range(epochs):
        for at, values, language in rows:
            zs, ns = z[at], n[at]
            root = np.sqrt(ns)
            w = np.where(np.abs(zs) <= l1, 0.0, (np.sign(zs) * l1 - zs) / ((beta + root) / alpha + l2))
            error = _softmax(values @ w + model.bias)
            error[language] -= 1
            g = values[:, None] * error
            more = ns + g * g
            z[at], n[at] = zs + g - (np.sqrt(more) - root) / alpha * w, more
            seen += error * error
            model.bias -= alpha * error / (beta + np.sqrt(seen))
    model.weights[:] = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))


def fit_temperature(logits: np.ndarray, languages: np.ndarray) -> float:
    """The temperature at which ``logits`` give the true ``languages`` the greatest likelihood."""
    def loss(t: float) -> float:
        return -np.log(np.maximum(_softmax(logits / t)[np.arange(len(languages)), languages], 1e-12)).mean()

    return float(min(np.geomspace(0.05, 20, 121), key=loss)) if len(languages) else 1.0


def _document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    total[:-1] += counts > 0
                    total[-1] += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["feature", "n"])

    counted = texts.mapInArrow(work, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(FEATURES + 1, dtype=np.int64)
    for r in counted:
        found[r.feature] = r.n
    return int(found[-1]), found[:-1]


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                  sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A model of the languages in ``label_col``; rows without a label are left out.

    The sample is drawn by a hash of the id, so the same rows give the same
    model.  One task fits the weights on it; a tenth of it fits the temperature.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                           F.col(label_col).cast("string").alias("lang")).where("lang IS NOT NULL")
    sizes = rows.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in {label_col}")
    languages = [r.lang for r in sizes]
    model = LanguageModel(languages, np.zeros((FEATURES, len(languages))), np.zeros(len(languages)), np.ones(FEATURES))
    if not languages:
        return model
    total, df = _document_frequencies(rows.select("text"))
    model.idf = np.log((1 + total) / (1 + df)) + 1
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)).alias("draw")
    share = F.element_at(F.create_map(*[F.lit(x) for r in sizes for x in (r.lang, sample_per_language / r["count"])]), F.col("lang"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = []
        for batch in batches:
            for at, text, lang in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                if (counts := ngram_counts(text.as_py())) is not None:
                    at_features, values = model.vector(counts)
                    drawn.append((at, len(drawn), at_features.astype(np.int32), values.astype(np.float32), languages.index(lang)))
        drawn.sort(key=lambda r: (r[0], r[4], r[1]))
        out = [r[2:] for k, r in enumerate(drawn) if k % 10 == 9]
        fit_weights(model, [r[2:] for k, r in enumerate(drawn) if k % 10 != 9])
        logits = np.array([model.logits(at, values) for at, values, _ in out])
        model.temperature = fit_temperature(logits, np.array([r[2] for r in out], dtype=np.int64))
        file = io.BytesIO()
        np.savez_compressed(file, weights=model.weights.astype(np.float32), bias=model.bias, temperature=model.temperature)
        yield pa.RecordBatch.from_arrays([pa.array([file.getvalue()], pa.binary())], ["model"])

    sample = rows.withColumn("draw", draw).where(F.col("draw") < share * (1 << 30)).select("draw", "text", "lang")
    fitted = np.load(io.BytesIO(sample.repartition(1).mapInArrow(work, "model binary").first()[0]))
    return LanguageModel(languages, fitted["weights"], fitted["bias"], model.idf, float(fitted["temperature"]))


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, lang, score`` for every row of ``docs``, from the whole text alone.

    ``lang`` is ``und`` with the score 0 if the text is NULL, has no letter, or
    the model knows no language.  Equally likely languages: the first by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = shared.value.predict
        for batch in batches:
            found = [predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                ["id", "lang", "score"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        work, "id long, lang string, score double")


def drop_unknown_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                           min_score: float = 0.0) -> DataFrame:
    """``docs`` without the texts that have no letter or whose best language scores less than ``min_score``.

    By default every text with a letter stays, since scores are low where labels
    are few.  A model that knows no language rejects only texts without a letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        if not shared.value.languages:
            return pd.Series([ngram_counts(text) is not None for text in texts], dtype=bool)
        found = map(shared.value.predict, texts)
        return pd.Series([lang != UNKNOWN and score >= min_score for lang, score in found], dtype=bool)

    return docs.where(known(F.col(text_col).cast("string")))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model of the labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    found = predict_languages(docs, fit_languages(docs.where(~held_out())))
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), F.col("lang").alias("lang_pred"), "score")
