"""The toxicity classifier on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np

from plantledger.llm import toxicity as M


def made_up(n: int) -> tuple[list, list]:
    """Texts of random syllables; every fourth holds a made-up swear word and is labelled toxic."""
    draw, docs, labels = random.Random(5), [], []
    for k in range(n):
        words = ["".join(draw.choices(["ta", "lo", "mi", "re", "su", "ken"], k=draw.randrange(1, 4))) for _ in range(60)]
        if k % 4 == 0:
            words[draw.randrange(60)] = draw.choice(["Grumpfzok", "grumpfzoks"])
        docs.append((k, " ".join(words), "en"))
        labels.append((k, k % 4 == 0 and 1 or 0, 1))
    return docs, labels


def test_held_out_texts_are_told_apart(spark, tmp_path):
    docs, labels = made_up(800)
    docs += [(9000, None, "en"), (9001, "", None), (9002, "\U0001f600 !!", "en"), (9003, "mi lo grumpfzok " + "ta " * 1_200_000, "en"), docs[4]]
    labels += [(9000, None, 1), (9001, 0, 0), (77777, 1, 1), (9002, 7, 1)]
    spark.createDataFrame(docs, "doc_id long, text string, label string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, id int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = M.run_toxicity(spark, str(tmp_path)).collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    out = [r for r in rows if r.held_out and r.doc_id < 800]
    assert len(out) > 100 and np.mean([r.predicted == (r.doc_id % 4 == 0) for r in out]) > 0.97
    found = {r.doc_id: r.predicted for r in rows}
    assert [found[k] for k in range(9000, 9004)] == [0, 0, 0, 1]


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    for labels, score in ((none, 0), (spark.createDataFrame([(1, 0)], none.schema), 0), (spark.createDataFrame([(1, 1)], none.schema), 1)):
        assert round(M.score_toxicity(docs, M.fit_toxicity(docs, labels)).first().score, 6) == score
    assert M.score_toxicity(docs.limit(0), M.fit_toxicity(docs, none)).collect() == []


def test_features_are_the_ngrams_inside_words(monkeypatch):
    text = "Ein  kleines, kurzes Wort: ab"

    def plain(text: str) -> set[str]:
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        return {f" {w} "[k:k + n] for w in words for n in range(M.SHORTEST, M.LONGEST + 1) for k in range(len(w) + 3 - n)}

    found = M.ngrams(text)
    assert len(found) == len(plain(text)) == len(set(found))
    monkeypatch.setattr(M, "_STEP", 7)
    assert (M.ngrams(text) == found).all() and not len(M.ngrams(None))


def test_ratios_and_scale():
    logits = np.concatenate([np.full(50, -1.0), np.full(50, 1.0)])
    labels = (logits > 0).astype(int)
    labels[:5] = 1
    slope, shift = M.fit_scale(logits, labels, np.ones(100), 0.0)
    assert slope > 1 and abs(M._chance(-slope + shift) - 0.1) < 0.05
