"""Archives read back against reference SQL, and personal data against the plain patterns, on rows made up for the tests."""

from __future__ import annotations

import random
import re

import duckdb

from plantledger.llm import pii, warc


def test_roundtrip_matches_reference_sql(spark, small_dir):
    got = sorted(map(tuple, warc.run_archive_roundtrip(spark, small_dir).collect()))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{small_dir}/pages.parquet'")
    assert got == sorted(con.execute(warc.ARCHIVE_ROUNDTRIP_SQL).fetchall())


def test_chunks_carry_whole_payloads(spark, tmp_path):
    rows = [(1, "http://a/\r\nX: y", "é" * 3000, 0), (2, None, None, 1), (3, "u", "WARC/1.1\r\n\r\n" * 9, 2), (4, "v", "é" * 3000, 3), (5, "w", "short", 4),
            (6, "w", "short", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, size int")
    chunks = warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}/archives"), chunk_bytes=1000).collect()
    payload = {}
    for c in sorted(chunks, key=lambda c: (c.record_id, c.chunk)):
        assert len(c.data) <= 1000
        payload[c.record_id] = payload.get(c.record_id, b"") + bytes(c.data)
        assert len(payload[c.record_id]) == c.bytes_so_far
        assert not c.last or c.record_type == "revisit" or c.digest_so_far == c.declared_digest
    expected = {f"urn:record:{k}": b"" if k == 4 else (text or "").encode() for k, _, text, _ in rows}
    assert payload == expected
    assert {(c.record_id, c.refers_to) for c in chunks if c.record_type == "revisit"} == {("urn:record:4", "urn:record:1")}
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"file://{tmp_path}/none")).count() == 0


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _plain_entities(text):
    keep = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
            "card": lambda m: 13 <= len(re.sub(r"\D", "", m)) <= 19 and _luhn(re.sub(r"\D", "", m)),
            "phone": lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15}
    return [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if keep[kind](m[0])]


def test_entities_follow_the_patterns():
    pick = random.Random(6)
    parts = ["a", "b.c", "@", ".", "_", "%", "12", "255", "256", "007", "+1", " ", "-", "(555)", "4111 1111 1111 1111", "10.0.0.1", "x@y.zz", "é", "0" * 14]
    for _ in range(3000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 14)))
        assert pii.entities(text) == _plain_entities(text), text


def test_telling_terms_are_marked_and_cleaned(spark):
    # names and addresses made up for the test
    pick, plain = random.Random(8), ["stone", "river", "cloud", "table", "green", "house", "light", "paper", "music", "glass"]
    some = lambda n: " ".join(pick.choice(plain) for _ in range(n))
    texts = [f"{some(9)} Zebediah wrote zeb@mail.example {some(9)}" for _ in range(12)] + [some(60) for _ in range(40)] + [None, ""]
    docs = spark.createDataFrame([(k % 50, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, terms string")
    found = pii.private_spans(docs).collect()
    assert len(found) == len(texts)
    marked = {texts[r.id][s["first"]:s["last"]] for r in found if r.id < 12 for s in r.terms}
    assert "Zebediah" in marked and not marked & set(plain)
    clean = pii.sanitise(docs).collect()
    assert len(clean) == len(texts) and not any("zeb" in (r.text or "").lower() for r in clean)
    assert sum("<email>" in (r.text or "") for r in clean) == 12 and sum(r.text is None for r in clean) == 1


def test_telling_terms_are_marked_wherever_they_occur(spark):
    # names and addresses made up for the test
    pick, plain = random.Random(9), ["stone", "river", "cloud", "table", "green", "house", "light", "paper", "music", "glass"]
    some = lambda n: " ".join(pick.choice(plain) for _ in range(n))
    texts = [f"{some(9)} Zebediah 王芳 zeb@mail.example {some(9)}" for _ in range(30)] + [some(60) for _ in range(400)]
    texts += [f"{texts[0]} {some(30)} Zebediah", f"{some(20)} zebediah and 王芳 {some(3)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marked = {r.id: [texts[r.id][s["first"]:s["last"]] for s in r.terms] for r in pii.private_spans(docs).collect()}
    assert marked[430] == ["Zebediah", "王芳", "Zebediah"] and marked[431] == ["zebediah", "王芳"] and not marked[100]
    clean = pii.sanitise(docs).where("doc_id >= 430").collect()
    assert len(clean) == 2 and not any("zeb" in r.text.lower() or "王芳" in r.text for r in clean)


def test_copies_of_a_passage_are_no_evidence(spark):
    # an address made up for the test
    docs = spark.createDataFrame([(k, "only here do these words stand beside one@mail.example in a text") for k in range(20)], "doc_id long, text string")
    assert not any(r.terms for r in pii.private_spans(docs).collect())
