"""Collocations against counting every phrase in one place."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from plantledger.llm import collocations as M

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def expected(rows, minimum: int, top: int, percent: int = 100) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    small = {c: c + 32 for c in range(65, 91)}
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(small)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= minimum}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= percent * found[p[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, k + 1, p.decode(), -a, left, right, total[lang], -score)
                for k, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def made_up_rows(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    words = ["a", "A", "of", "É", "ño", "x y", "\x01", "don't", "-", "New York", "one two  three\tfour five"]
    rows = [(k, draw.choice([" ", "  ", "\t"]).join(draw.choices(words, k=draw.randrange(30))) + draw.choice(["", ".", "\n!"]),
             draw.choice(["en", "de", None, "und"]), "x", 1) for k in range(300)]
    return [*rows, (900, None, "en", "x", 1), (901, "", None, "x", 1), (902, " .. ", "fr", "x", 1), rows[0], rows[0]]


@pytest.mark.parametrize(("minimum", "top", "percent"), [(3, 5000, 100), (8, 10, 60)])
def test_equals_counting_everything(spark, minimum, top, percent):
    rows = made_up_rows(minimum)
    found = M.collocations(spark.createDataFrame(rows, SCHEMA), minimum=minimum, top=top, absorbed_percent=percent)
    assert sorted(map(tuple, found.collect())) == expected(rows, minimum, top, percent)


def test_long_texts_are_counted_in_parts_that_overlap(monkeypatch):
    monkeypatch.setattr(M, "_CHUNK", 40)
    text = "to be or not to be that is the question " * 20
    data = text.encode().translate(M._TABLE)
    for length in (1, 2, 5):
        seen = Counter()
        for part in M._split(data, length - 1):
            seen.update(tuple(part[k:k + length]) for k in range(len(part) - length + 1))
        words = text.encode().split()
        assert seen == Counter(tuple(words[k:k + length]) for k in range(len(words) - length + 1))


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(M, "phrase_filter", lambda phrases: np.full(64, ~np.uint64(0)))
    rows = made_up_rows(1)
    found = M.collocations(spark.createDataFrame(rows, SCHEMA), minimum=4)
    assert sorted(map(tuple, found.collect())) == expected(rows, 4, M.TOP)


def test_empty_table(spark):
    assert M.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_counts_beyond_64_bits_stay_exact(spark):
    big = 3 * 10 ** 12
    rows = spark.createDataFrame([("en", "a b", big, [big + 1], [big + 7], 10 ** 13)],
                                 "lang string, phrase string, f long, lefts array<long>, rights array<long>, n long")
    assert rows.select(M.weakest_cut()).first()[0].score == 1000 * big * 10 ** 13 // ((big + 1) * (big + 7))
