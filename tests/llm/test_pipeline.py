"""The corpus pipeline on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    draw = random.Random(8)
    syllables = {"en": ["the", "ing", "wh", "ou", "and"], "de": ["sch", "ung", "ä", "ein", "der"], "fr": ["eau", "é", "que", "les", "oi"]}

    def text(lang: str, n: int = 60) -> str:
        return " ".join("".join(draw.choices(syllables[lang], k=draw.randrange(1, 5))) for _ in range(n))

    docs = [(k, text(lang), lang, "s", 1) for k, lang in enumerate(["en", "de", "fr"] * 60)]
    passage = text("en", 20)
    odd = {900: docs[5][1], 901: docs[6][1].upper(), 902: "12 34 !!", 903: None, 904: passage + " " + text("en", 10), 905: ""}
    docs += [(k, t, None, None, None) for k, t in odd.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    # Of equal texts the largest id stays, of texts that differ in case only the smallest one.
    assert kept == set(range(180)) - {5} | {900}
    assert all(sum(r.length for r in packed if r.doc_id == k) == next(r.doc_tokens for r in packed if r.doc_id == k) for k in (0, 900))
