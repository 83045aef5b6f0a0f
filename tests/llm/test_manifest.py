"""The manifest against hashing the whole tree in one place."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from plantledger.llm.manifest import DOCUMENT_COLUMNS, fold, merkle_manifest, run_merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, pos int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, **changed) -> str:
    values = [changed.get(c, row[c]) for c in DOCUMENT_COLUMNS]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and, for each leaf, the digests left and right of its path."""
    paths, nodes, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for k, path in enumerate(paths):
            run = nodes[at[k] // 8 * 8:at[k] // 8 * 8 + 8]
            path.append(("".join(run[:at[k] % 8]), "".join(run[at[k] % 8 + 1:])))
            at[k] //= 8
        nodes = [digest(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows) -> dict:
    groups = defaultdict(list)
    for r in rows:
        groups[r["lang"]].append(r)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    for g in groups.values():
        g.sort(key=lambda r: (r["doc_id"], leaf(r)))
    trees = {name: tree([leaf(r) for r in groups[name]]) for name in names}
    root, upper = tree([trees[name][0] for name in names])
    return sorted((r["doc_id"], leaf(r), trees[name][0], root, tuple(path + upper[k]))
                  for k, name in enumerate(names) for r, path in zip(groups[name], trees[name][1]))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 8, "": 1}, {"en": 600, "de": 65, "é": 3, "z": 1, None: 2}])
def test_every_proof_equals_the_whole_tree(spark, sizes):
    rows, k = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            k += 1
            rows.append((k * 7 % 1009, None if k % 5 == 0 else f"Té{k % 3}", lang, None if k % 4 == 0 else "s", k % 3 or None, "x", 1))
    rows.append(rows[-1])  # a repeated row has a place of its own
    docs = spark.createDataFrame(rows, SCHEMA)
    found = merkle_manifest(docs, DOCUMENT_COLUMNS, "doc_id", "lang").collect()
    assert sorted((r.id, r.leaf, r.subroot, r.root, tuple((p.left, p.right) for p in r.path)) for r in found) == expected(
        [r.asDict() for r in docs.collect()])


def test_altered_rows_no_longer_prove_their_place(spark, tmp_path):
    rows = [(k, None if k % 7 == 0 else f"Text {k}" if k % 2 else f"text {k}", "en", "s", 6, "x", 0) for k in range(50)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in run_merkle_manifest(spark, str(tmp_path)).collect()}
    assert len(found) == 50 and len({r.root for r in found.values()}) == 1
    failed = {k for k, r in found.items() if not r.verified}
    assert failed and all(k % 2 and k % 7 for k in failed)
    assert all(r.verified == (r.folded_root == r.root) for r in found.values())


def test_empty_table_and_a_path_without_steps(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle_manifest(docs, DOCUMENT_COLUMNS, "doc_id", "lang").collect() == []
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    assert spark.range(1).select(fold(F.lit("leaf"), nothing)).first()[0] == "leaf"
