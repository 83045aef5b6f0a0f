"""Scoring texts for toxicity with a linear classifier on character n-grams.

Each n-gram that a text holds is a feature, scaled by its naive Bayes log-count
ratio: how much more often toxic texts hold it than others.  Ratios and weights
are fitted on a bounded sample of each label, and texts kept out of that fit turn
the scores into probabilities.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.llm.tables import read_table
from plantledger.operators.relational import bounded_lookup

#: Hash buckets for n-grams of :data:`SHORTEST` to :data:`LONGEST` characters, word edges included.
FEATURES = 1 << 18
SHORTEST, LONGEST = 3, 6
#: Labelled texts of each label that the classifier is fitted on, about.
SAMPLE_PER_LABEL = 4000
#: Score from which a text is predicted to be toxic.
THRESHOLD = 0.3
_STEP = 1 << 20


@cache
def _word_characters() -> np.ndarray:
    """Every code point as itself if words are made of it, else as a space."""
    return np.array([c if chr(c).isalnum() else 32 for c in range(0x110000)], dtype=np.uint32)


def ngrams(text: str | None) -> np.ndarray:
    """The features of a text: the sorted buckets of its n-grams, which don't span words.  Texts without words have none."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), dtype="<u4")
    found = np.zeros(FEATURES, dtype=bool)
    for at in range(0, len(codes), _STEP):
        part = _word_characters()[codes[max(0, at - LONGEST + 1):at + _STEP]].astype(np.uint64)
        space = part == 32
        key = np.zeros(len(part), dtype=np.uint64)
        inner = np.zeros(len(part), dtype=bool)  # whether a space lies inside, not at an end
        for size in range(1, min(LONGEST, len(part)) + 1):
            ends = len(part) - size + 1
            key = (key[:ends] ^ (key[:ends] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + part[size - 1:] + np.uint64(size)
            if size > 2:
                inner = inner[:ends] | space[size - 2:size - 2 + ends]
            if size >= SHORTEST:
                found[(key[~inner[:ends]] * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(46)).astype(np.int64)] = True
    return np.flatnonzero(found)


class ToxicityModel:
    """A weight for each feature, already scaled by its ratio, and how scores become probabilities."""

    def __init__(self, weights: np.ndarray, slope: float = 1.0, bias: float = 0.0):
        self.weights, self.slope, self.bias = weights, slope, bias

    def predict(self, text: str | None) -> float:
        return float(_chance(self.slope * self.weights[ngrams(text)].sum() + self.bias))


def _chance(logit):
    return 1 / (1 + np.exp(-np.clip(logit, -35, 35)))


def fit_weights(rows: list[tuple[np.ndarray, int]], ratios: np.ndarray, epochs: int = 4, rate: float = 0.05,
                lasso: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic regression over ``rows`` of (features, label), each feature as large as its ratio.

    Steps shrink with the gradients that a feature has seen, and a lasso penalty
    on the average gradient keeps features that tell nothing at zero.  Returns
    the weights times the ratios, and the bias.
    """
    sizes = np.append(ratios, 1.0)  # the last feature is the bias, which every text has
    sums, squares = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8)
    penalty = lasso / np.sqrt(max(len(rows), 1))

    def weights(at, seen: int) -> np.ndarray:
        free = np.abs(sums[at]) - penalty * seen * (np.arange(FEATURES + 1)[at] < FEATURES)
        return -np.sign(sums[at]) * np.maximum(free, 0) * rate / np.sqrt(squares[at])

    seen = 0
    for _ in range(epochs):
        for found, label in rows:
            at = np.append(found, FEATURES)
            g = (_chance(weights(at, seen) @ sizes[at]) - label) * sizes[at]
            sums[at] += g
            squares[at] += g * g
            seen += 1
    fitted = weights(slice(None), seen)
    return fitted[:-1] * ratios, float(fitted[-1])


def fit_scale(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray, shift: float) -> tuple[float, float]:
    """The slope and shift of the logits that make weighted ``labels`` likeliest, held near 1 and ``shift`` by a weak prior."""
    at = start = np.array([1.0, shift])
    x = np.column_stack([logits, np.ones(len(logits))])
    for _ in range(50):
        chance = _chance(x @ at)
        gradient = x.T @ (weights * (chance - labels)) + (at - start)
        curvature = (x.T * (weights * chance * (1 - chance))) @ x + np.eye(2)
        at = at - np.clip(np.linalg.solve(curvature, gradient), -1, 1)
        at[0] = max(at[0], 0.05)
    return float(at[0]), float(at[1])


def naive_bayes_ratios(rows: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """For each feature, the logarithm of how much more often texts with label 1 hold it than those with label 0."""
    counts, totals = np.ones((2, FEATURES)), np.full(2, 2)
    for found, label in rows:
        counts[label, found] += 1
        totals[label] += 1
    return np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 sample_per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """A model of the texts in ``docs`` that ``labels`` marks with 1 in ``label_col``, against those that it marks with 0.

    Other labels, NULL ones and labels without a document are left out.  The
    classifier is fitted on about ``sample_per_label`` texts of each label, drawn
    by a hash of the id, so the same rows give the same model; only their ids
    travel to the documents.  A tenth of the sample, weighted to stand for all
    labels, fits the scale of the scores.  If one of the labels is absent, every
    text scores as the other one, and near 0 without any label.
    """
    marks = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1)").distinct()
    sizes = {r["label"]: r["count"] for r in marks.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(FEATURES), bias=35.0 if 1 in sizes else -35.0)
    shares = np.array([min(1.0, sample_per_label / sizes[label]) for label in (0, 1)])
    draw = F.pmod(F.xxhash64("_id"), F.lit(1 << 30))
    share = F.when(F.col("label") == 1, F.lit(float(shares[1]))).otherwise(F.lit(float(shares[0])))
    drawn = marks.withColumn("draw", draw).where(F.col("draw") < share * (1 << 30))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(
        bounded_lookup(drawn, max_rows=4 * sample_per_label), F.col("id") == F.col("_id")).select("draw", "text", "label")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for at, text, label in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                found.append((at, label, ngrams(text.as_py()).astype(np.int32)))
        found.sort(key=lambda r: (r[0], r[1], r[2].tobytes()))
        rows = [(at, label) for k, (_, label, at) in enumerate(found) if k % 10 != 9]
        weights, bias = fit_weights(rows, naive_bayes_ratios(rows))
        out = [(weights[at].sum() + bias, label) for k, (_, label, at) in enumerate(found) if k % 10 == 9]
        logits, marked = np.array([z for z, _ in out]), np.array([label for _, label in out], dtype=np.int64)
        slope, shift = fit_scale(logits, marked, 1 / shares[marked], float(np.log(shares[0] / shares[1])))
        file = io.BytesIO()
        np.savez_compressed(file, weights=weights.astype(np.float32), slope=slope, bias=slope * bias + shift)
        yield pa.RecordBatch.from_arrays([pa.array([file.getvalue()], pa.binary())], ["model"])

    made = sample.repartition(1).mapInArrow(work, "model binary").first()
    if made is None:  # no label has a document
        return ToxicityModel(np.zeros(FEATURES), bias=-35.0)
    fitted = np.load(io.BytesIO(made[0]))
    return ToxicityModel(fitted["weights"], float(fitted["slope"]), float(fitted["bias"]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` for every row of ``docs``, from the whole text alone; NULL and empty texts get the score of no features."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = shared.value.predict
        for batch in batches:
            scores = pa.array([predict(text.as_py()) for text in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        work, "id long, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model of the labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
