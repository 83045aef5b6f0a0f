"""Language-model scores, languages, addresses and transcripts on small rows made up for the tests."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from plantledger.llm import kneser_ney, language_id, transcripts, url_filter

TEXTS = ["a b a b c", "A b c d", None, "", "b b b b a", "a b a b d", "c\nd\ta  b", "a b a b c", "é a b"]


def _plain_scores(train, texts, order, discounts):
    """Interpolated Kneser-Ney by its definition, on dictionaries."""
    tokens = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "").split() + ["</s>"]
    plain = {k: Counter() for k in range(1, order + 1)}
    for t in train:
        words = ["<s>"] * (order - 1) + tokens(t)
        for k, grams in plain.items():
            grams.update(tuple(words[i - k + 1:i + 1]) for i in range(order - 1, len(words)))
    level = {order: plain[order]}
    for k in range(order - 1, 0, -1):  # different words before an n-gram count, except where it begins a text
        before = Counter(g[1:] for g in plain[k + 1])
        level[k] = {g: plain[k][g] if g[0] == "<s>" else n for g, n in before.items()}
    distinct = len({w for t in train for w in tokens(t)})

    def chance(gram):
        if not gram:
            return 1 / (distinct + 1)
        seen = {g: n for g, n in level[len(gram)].items() if g[:-1] == gram[:-1]}
        lower = chance(gram[1:])
        if not seen:
            return lower
        d, n = discounts[len(gram)], seen.get(gram, 0)
        left = sum(d[min(c, 3)] for c in seen.values())
        return (n - d[min(n, 3)] + left * lower) / sum(seen.values())

    out = []
    for t in texts:
        words = ["<s>"] * (order - 1) + tokens(t)
        out.append(sum(math.log10(chance(tuple(words[i:i + order]))) for i in range(len(words) - order + 1)))
    return out


@pytest.mark.parametrize(("order", "shard_bytes"), [(1, 1000), (2, 1000), (2, 9), (3, 1000), (3, 20), (3, 5), (4, 9)])
def test_scores_follow_the_definition(spark, order, shard_bytes):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate([*TEXTS, "z y", "a z b"])], "doc_id long, text string, score string")
    model = kneser_ney.fit_ngrams(docs.where(f"doc_id < {len(TEXTS)}"), order, shard_bytes=shard_bytes)
    found = {r.id: r for r in kneser_ney.score_texts(docs, model).collect()}
    texts = [*TEXTS, "z y", "a z b"]
    for k, expected in enumerate(_plain_scores(TEXTS, texts, order, model.discounts)):
        assert found[k].score == pytest.approx(expected)
    counts = Counter(w for t in TEXTS for w in [*(t or "").lower().split(), None])
    own = [*("a", "z", "b"), None]
    assert (found[10].n_tokens, found[10].n_known) == (4, 3)
    assert found[10].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in own))


def test_large_counts_and_an_empty_corpus(spark):
    docs = spark.createDataFrame([(1, "a b " * 400), (2, "a")], "doc_id long, text string")
    model = kneser_ney.fit_ngrams(docs)
    assert model.tokens == 803
    codes = [xxhash.xxh64_intdigest(w) for w in ("a", "b", "q")] + [kneser_ney.END_CODE]
    assert model.words(np.array(codes, dtype=np.uint64))[1].tolist() == [401, 400, 0, 2]
    nothing = kneser_ney.fit_ngrams(docs.limit(0))
    assert [r.score for r in kneser_ney.score_texts(docs.where("doc_id = 2"), nothing).collect()] == [0.0]
    assert kneser_ney.score_texts(docs.limit(0), model).count() == 0


def test_scores_use_two_words_of_context_by_default(spark):
    docs = spark.createDataFrame([(1, "x a b"), (2, "y a c"), (3, "x a c")], "doc_id long, text string")
    model = kneser_ney.fit_ngrams(docs.where("doc_id < 3"))
    score = {r.id: r.score for r in kneser_ney.score_texts(docs, model).collect()}
    assert score[1] > score[3] + 0.1


def test_words_with_similar_hashes_stay_apart(spark):
    # the lower 40 bits of the two words' hashes are equal
    docs = spark.createDataFrame([(1, "w109741"), (2, "w536098")], "doc_id long, text string")
    model = kneser_ney.fit_ngrams(docs.where("doc_id = 1"))
    assert {r.id: r.n_known for r in kneser_ney.score_texts(docs, model).collect()} == {1: 2, 2: 1}
    assert kneser_ney.fit_ngrams(docs).distinct == 3


def test_languages_of_held_out_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = language_id.run_language_id(spark, small_dir).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.95 * len(found) > 20
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_without_letters_and_models_without_labels(spark):
    rows = [(1, "the cat and the dog " * 3, "en"), (2, "le chat et le chien " * 3, "fr"), (3, None, "en"), (4, "12 !? ", None),
            (5, "", "fr"), (6, "le chien", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs)
    found = {r.id: r.lang for r in language_id.predict_languages(docs, model).collect()}
    assert found == {1: "en", 2: "fr", 3: "und", 4: "und", 5: "und", 6: "fr"}
    assert sorted(r.doc_id for r in language_id.drop_unknown_languages(docs, model, min_score=0).collect()) == [1, 2, 6]
    nothing = language_id.fit_languages(docs.where("lang IS NULL"))
    assert {r.lang for r in language_id.predict_languages(docs, nothing).collect()} == {"und"}
    unsure = language_id.LanguageModel(["de", "en", "fr"], np.zeros((language_id.FEATURES, 3)), np.zeros(3), np.ones(language_id.FEATURES))
    for weak in (nothing, unsure):
        assert sorted(r.doc_id for r in language_id.drop_unknown_languages(docs, weak).collect()) == [1, 2, 6]


def test_long_texts_count_the_same_in_steps(monkeypatch):
    text = "Ab, cd é 12 ef; " * 40
    whole = language_id.ngram_counts(text)
    assert whole.sum() > 0
    monkeypatch.setattr(language_id, "_STEP", 1 << 9)
    assert np.abs(language_id.ngram_counts(text) - whole).sum() <= 12  # n-grams at a cut may count twice


def test_longest_rule_decides_on_host_and_path(spark):
    urls = ["http://a.ORG/x?y", "http://example.org/es/1", "https://www.example.org/en/12", "http://notexample.org/es/", "http://a.org",
            "http://b.com/fr/", "x://b.com/de/#a/b", None, "no address", "http://u@b.com:80/fr/", "ftp://É.com/de/é\n?"]
    rows = spark.createDataFrame([(k, u, "old") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: r for r in url_filter.judge_addresses(rows).collect()}
    assert [found[k].rule for k in range(len(urls))] == ["org/", "example.org/es/", "example.org/en/1", "org/", None, "com/fr/", "com/de/",
                                                        None, None, None, "com/de/"]
    assert (found[0].host, found[0].path, found[6].path, found[9].host) == ("a.org", "/x", "/de/", "u@b.com:80")
    assert (found[7].host, found[8].path) == ("", "") and {r.verdict for r in found.values()} == {"allow", "block"}
    assert (found[10].host, found[10].path) == ("É.com", "/de/é\n")


def test_classifier_tells_unlike_addresses_apart(spark):
    good = [f"http://news{k}.com/fr/articles/{k}" for k in range(60)]
    bad = [f"http://casino{k}.com/de/win-{k}" for k in range(60)]
    new = ["http://news7.net/articles/1", "http://casino7.net/win-7"]
    rows = spark.createDataFrame([(u,) for u in good + bad + new], "url string")
    found = {r.url: r for r in url_filter.judge_addresses(rows).collect()}
    assert [found[u].verdict for u in new] == ["allow", "block"] and found[new[0]].score > 0.5 > found[new[1]].score
    alone = url_filter.judge_addresses(spark.createDataFrame([(u,) for u in good + new], "url string"))
    assert {r.verdict for r in alone.collect()} == {"allow"}
    repeated = url_filter.judge_addresses(spark.createDataFrame([(u,) for u in (good + bad) * 200 + new], "url string"), sample_per_verdict=60)
    assert {r.url: r.verdict for r in repeated.where(F.col("url").isin(new)).collect()} == {new[0]: "allow", new[1]: "block"}
    chances = url_filter.CharacterModel(["abab", "abba"])
    assert sum(math.exp(chances.log_likelihood("a" + c) - chances.log_likelihood("a")) for c in "ab") < 1


def test_roles_are_recovered_without_markers(spark):
    # chats made up for the test
    chat = lambda k, last: [("system", "System: Be brief."), ("user", f"User: what is {k}?"), ("assistant", f"Assistant: {k} is a number.\nIt is one."),
                            ("user", "and why?"), ("assistant", last)]
    turns = "array<struct<role: string, text: string>>"
    labelled = spark.createDataFrame([(chat(k, "Assistant: Because.\nNote: it just is."),) for k in range(20)] + [(None,), ([("other", "x")],)],
                                     f"turns {turns}")
    model = transcripts.fit_roles(labelled)
    text = "\n".join(t for _, t in chat(7, "Assistant: So.\nNote: yes."))
    rows = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, " \n", "x")], "conv_id long, text string, chat string")
    found = {r.id: r for r in transcripts.canonical_chats(rows, model).collect()}
    assert found[1].chat == ("<|system|>\nBe brief.\n<|user|>\nwhat is 7?\n<|assistant|>\n7 is a number.\nIt is one.\n"
                             "<|user|>\nand why?\n<|assistant|>\nSo.\nNote: yes.\n")
    assert found[2].turns == found[3].turns == [] and found[2].chat == ""
