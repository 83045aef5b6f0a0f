"""Passage search against a plain scan, and packing against the tokenizer and its own rules."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from plantledger.llm import decontaminate, packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _plain_hits(words, items, window):
    hit, found = set(), set()
    for item, text in items:
        of = decontaminate.words_of(text)
        width = min(window, len(of))
        for i in range(len(of) - width + 1 if width else 0):
            for at in range(len(words) - width + 1):
                if words[at:at + width] == of[i:i + width]:
                    hit |= set(range(at, at + width))
                    found.add(item)
    return hit, found - {None}


def test_search_matches_a_plain_scan():
    pick = random.Random(3)
    text = lambda n: " ".join(pick.choice("abcd") for _ in range(n)).encode()
    for _ in range(200):
        items = [(pick.choice([None, 1, 2, 3]), text(pick.randint(0, 9))) for _ in range(pick.randint(0, 5))]
        words = decontaminate.words_of(text(pick.randint(0, 60)))
        spans, found = decontaminate.PassageSearch(items, 5).hits(words)
        assert ({k for a, b in spans for k in range(a, b)}, found) == _plain_hits(words, items, 5)


def test_words_are_letters_digits_and_other_scripts():
    assert decontaminate.words_of("Don't_STOP 3.5 été, 日本。x".encode()) == [
        b"don", b"t", b"stop", b"3", b"5", "été".encode(), "日本。x".encode()]
    assert decontaminate.words_of(None) == []


def test_a_benchmark_in_parts_gives_the_same(spark):
    pick = random.Random(4)
    text = lambda n: " ".join(pick.choice("abcde") for _ in range(n))
    docs = [(k % 25, text(pick.randint(0, 80)), "x") for k in range(30)] + [(99, None, None), (99, "", None)]
    docs += [docs[0]]
    items = [(k, text(pick.randint(0, 12)), "y") for k in range(12)] + [(5, None, "y"), (None, text(6), "y")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, spans string")
    items = spark.createDataFrame(items, "item_id long, text string, doc_id string")
    whole = decontaminate.passage_hits(docs, items, window=6).collect()
    parts = decontaminate.passage_hits(docs, items, window=6, table_bytes=40).collect()
    assert sorted(whole) == sorted(parts)
    assert any(r.n_hit for r in whole)
    kept = decontaminate.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    none = decontaminate.passage_hits(docs, items.limit(0))
    assert none.where("n_hit > 0").count() == 0 and none.count() == docs.count()


TEXTS = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "a\n \nb  ", "it's I'LL don't", "<|endoftext|> x", "a <|endoftext|><|endoftext|>  b <|endoftext|", "x  y 　z",
         "é日本 ½ ²x_1", "a \x1cb", "word, " * 700, "\r\n\r\nx\t y", "x" * 3000]


def test_ids_are_those_of_the_tokenizer():
    reference = Tokenizer.from_file(VOCABULARY)
    encode = packing.Encoder(VOCABULARY).ids
    pick = random.Random(1)
    made_up = ["".join(pick.choice([" ", " ", "\n", "a", "the", "'s", "7", ".", "é", "_"]) for _ in range(40)) for _ in range(300)]
    for text in [t or "" for t in TEXTS] + made_up:
        assert np.frombuffer(encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids, repr(text)


def test_two_million_spaces_are_encoded():
    text = "a" + " " * 2_000_000 + "b" + "\n " * 6000
    found = np.frombuffer(packing.Encoder(VOCABULARY).ids(text), "<u4").tolist()
    assert found == Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids


def test_first_fit_decreasing_matches_a_plain_search():
    pick = random.Random(2)
    for n in (1, 2, 7, 60):
        lengths = np.array([pick.randint(1, 20) for _ in range(n)])
        free, expected = [], {}
        for k in sorted(range(n), key=lambda k: -lengths[k]):
            at = next((b for b, room in enumerate(free) if room >= lengths[k]), len(free))
            free += [20] * (at == len(free))
            expected[k] = (at, 20 - free[at])
            free[at] -= lengths[k]
        bins, offsets = packing.first_fit_decreasing(lengths, 20)
        assert {k: (bins[k], offsets[k]) for k in range(n)} == expected


@pytest.mark.parametrize("group", [3, 1000])
def test_packed_sequences_hold_every_token_once(spark, group):
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(TEXTS)], "doc_id long, text string, start long")
    rows = packing.pack_pieces(packing.token_pieces(docs, VOCABULARY, 64), 64, group).collect()
    encode = packing.Encoder(VOCABULARY).ids
    for k, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.id == k), key=lambda r: r.start)
        assert b"".join(bytes(r.tokens) for r in own) == encode(text or "") + b"\0\0\0\0"
        assert all(r.length == len(r.tokens) // 4 for r in own) and {r.doc_tokens for r in own} == {sum(r.length for r in own)}
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.packed_documents(docs.limit(0)).count() == 0
