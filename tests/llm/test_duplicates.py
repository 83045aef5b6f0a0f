"""Exact and near duplicates against plain versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

import duckdb
import pytest
import xxhash

from plantledger.llm import components, exact_dedup, simhash

SCHEMA = "doc_id long, text string, id string, bucket int"
ODD = [(1, None, "x", 1), (2, "", "y", 2), (3, "a", None, 3), (4, "a", "x", 4), (5, "A", "x", 4), (7, "é" * 5000, "", 0),
       (8, "é" * 5000, "", 0), (9, "é" * 4999 + "e", "", 0), (10, " \t\n", None, None), (10, " \t\n", None, None)]


def test_exact_duplicates_match_one_aggregation(spark):
    found = exact_dedup.exact_duplicates(spark.createDataFrame(ODD, SCHEMA), digest_all=True)
    expected = {}
    for doc, text, *_ in ODD:
        expected.setdefault(text or "", []).append(doc)
    for r in found.collect():
        (text, group), = [(t, g) for t, g in expected.items() if r.id in g]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.id == max(group))
        assert r.digest == hashlib.sha256(text.encode()).hexdigest()
    assert found.count() == len(ODD)


def test_only_possible_twins_are_digested(spark):
    rows = [(k, "x" * k) for k in range(1, 50)] + [(100, "x" * 7)]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.id for r in found.where("digest IS NOT NULL").collect()} == {7, 100}


def test_exact_duplicates_match_reference_sql(spark, small_dir):
    got = sorted(map(tuple, exact_dedup.run_exact_duplicates(spark, small_dir).collect()))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'")
    assert got == sorted(con.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall())


def test_dropping_keeps_columns_and_one_copy(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 8, 9, 10, 10]


def test_groups_form_among_rows_that_pass_both_steps(spark):
    rows = [(1, "same start" * 40 + "x"), (2, "same start" * 40 + "y"), (3, "same start" * 40 + "x"), (4, "shorter"), (5, "shortel")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), digest_all=True)
    assert sorted((r.id, r.keep_id, r.group_size) for r in found.collect()) == [(1, 3, 2), (2, 2, 1), (3, 3, 2), (4, 4, 1), (5, 5, 1)]
    # Only rows 1 to 3 share their length and start with another one.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "size" in plan and "start" in plan


def test_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "a b", 5, 6, 7), (2, "a b", 5, 6, 7)], "doc_id long, text string, _id int, dropped_id int, dropped_digest int")
    for drop, left in ((exact_dedup.drop_exact_duplicates, 2), (simhash.drop_near_duplicates, 1)):
        assert [tuple(r) for r in drop(docs).collect()] == [(left, "a b", 5, 6, 7)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0


def _plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(monkeypatch):
    monkeypatch.setattr(simhash, "_STEP", 4)
    for text in (None, "", " \n", "One", "one TWO", "a b c", "a b c d a b c d É x", "x " * 40 + "y"):
        assert simhash.fingerprint(text.encode() if text is not None else None) == _plain_fingerprint(text)


@pytest.mark.parametrize("pairwise", [2, 256])
@pytest.mark.parametrize("distance", [0, 2])
def test_links_reach_what_all_pairs_reach(spark, monkeypatch, pairwise, distance):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    pick = random.Random(5)
    prints = {pick.getrandbits(64) for _ in range(40)}
    for p in list(prints)[:20]:
        for flips in (1, 2, 3):
            prints.add(p ^ sum(1 << b for b in pick.sample(range(64), flips)))
    prints = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), distance).collect()
    away = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert all(away(a, b) <= distance for a, b in links)
    close = [(a, b) for a, b in itertools.combinations(prints, 2) if away(a, b) <= distance]
    assert _plain_components(links) == _plain_components(close)


def _plain_components(edges):
    least = {n: n for e in edges for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_stars_and_self_links(spark):
    edges = [(k, k + 1) for k in range(40, 10, -1)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (5, 1), (1, 5)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    plain = [(a, b) for a, b in edges if a is not None and a != b]
    assert sorted(map(tuple, found.collect())) == sorted(_plain_components(plain).items())


def test_near_duplicates_group_by_smallest_id(spark):
    docs = [(9, None, "", 0), (4, "", "", 0), (6, "A b c", "", 0), (2, "a  B\nc", "", 0), (3, "other words here", "", 0)]
    found = {r.id: r.component_id for r in simhash.near_duplicates(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert found == {9: 4, 4: 4, 6: 2, 2: 2, 3: 3}
    kept = simhash.drop_near_duplicates(spark.createDataFrame(docs, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
