"""Properties checked on generated inputs: parsers against plain Python, splits, dense keys, diff and patch."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plantledger.functions import columns as X
from plantledger.operators import changes as C
from plantledger.operators import integrity as I
from plantledger.operators import relational as R
from plantledger.operators.receiving import split_evenly

NUM = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$")
FRAC = re.compile(r"^([+-]?[0-9]+)/([0-9]+)$")


def quantity_in_python(text: str):
    """The quantity rule written out in plain Python, one value at a time."""
    parts = text.strip(" \t").split()
    if not 1 <= len(parts) <= 2:
        return None
    total = 0.0
    for p in parts:
        m = FRAC.match(p)
        if m:
            if float(m.group(2)) == 0:
                return None
            total += float(m.group(1)) / float(m.group(2))
        elif NUM.match(p):
            total += float(p)
        else:
            return None
    return total


token = st.one_of(
    st.integers(-60, 200).map(str),
    st.tuples(st.integers(0, 9), st.integers(0, 12)).map(lambda t: f"{t[0]}/{t[1]}"),
    st.decimals(min_value=-100, max_value=100, places=2, allow_nan=False).map(str),
    st.sampled_from(["TBD", "flats", "12f", ".5", "5.", "-", "1/", "/2", "x1"]),
)
quantity_text = st.lists(token, min_size=0, max_size=3).flatmap(
    lambda toks: st.sampled_from([" ", "  ", "\t"]).map(lambda sep: sep.join(toks))).flatmap(
    lambda s: st.sampled_from(["", " "]).map(lambda pad: pad + s + pad))

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(quantity_text, min_size=1, max_size=60))
def test_quantity_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = {r.i: r.v for r in df.select("i", X.quantity_value("t").alias("v")).collect()}
    for i, t in enumerate(texts):
        want = quantity_in_python(t)
        assert (got[i] is None) == (want is None), t
        if want is not None:
            assert abs(got[i] - want) < 1e-9, t


def test_even_splits_add_up_and_differ_by_at_most_one(spark):
    grid = spark.range(0, 60).select(F.col("id").alias("t"), F.explode(F.sequence(F.lit(1), F.lit(6))).alias("n"))
    shares = grid.select("t", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i")).select(
        "t", "n", split_evenly(F.col("t"), F.col("n"), F.col("i")).alias("s"))
    per = shares.groupBy("t", "n").agg(F.sum("s").alias("total"), (F.max("s") - F.min("s")).alias("spread"))
    bad = per.where((F.col("total") != F.col("t")) | (F.col("spread") > 1)).count()
    assert bad == 0


@SLOW
@given(st.integers(1, 400), st.integers(1, 9), st.integers(1, 12))
def test_dense_numbering_ignores_partitioning(spark, n, parts, buckets):
    df = spark.range(0, n).select(((F.col("id") * 37) % n).alias("v")).repartition(parts)
    got = sorted(r.k for r in R.number_rows(df, ["v"], "k", start=5, buckets=buckets).collect())
    assert got == list(range(5, 5 + n))


row = st.tuples(st.sampled_from([None, "a", "b", "po 1", ""]), st.sampled_from([None, "x", "y"]))


@SLOW
@given(st.dictionaries(st.integers(1, 30), st.tuples(row, row), min_size=1, max_size=20))
def test_patching_with_a_diff_reproduces_the_target(spark, table):
    before = spark.createDataFrame([(k, *b) for k, (b, _) in table.items()], "k long, s string, t string")
    after = spark.createDataFrame([(k, *a) for k, (_, a) in table.items()], "k long, s string, t string")
    diff = I.snapshot_diff(before, after, "k")
    patches = diff.groupBy("k").agg(
        F.collect_list("column_name").alias("set_columns"),
        F.max(F.when(F.col("column_name") == "s", F.col("new_value"))).alias("s"),
        F.max(F.when(F.col("column_name") == "t", F.col("new_value"))).alias("t"))
    patched, outcomes = C.apply_patch(before, "k", patches)
    assert sorted(tuple(r) for r in patched.collect()) == sorted(tuple(r) for r in after.collect())
    assert all(r.outcome == "updated" for r in outcomes.collect())


@SLOW
@given(st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=1, max_size=30),
       st.sets(st.integers(0, 6), max_size=5))
def test_repair_leaves_no_orphans_and_is_idempotent(spark, child_keys, parent_keys):
    from plantledger.schema import Edge
    db = {"p": spark.createDataFrame([(k,) for k in sorted(parent_keys)], "id long"),
          "c": spark.createDataFrame([(i, k) for i, k in enumerate(child_keys)], "cid long, pid long")}
    edges = [Edge("c", "pid", "p", key="id")]
    once, report = I.repair_and_verify(db, edges)
    r = report.first()
    assert r.orphans_before == sum(1 for k in child_keys if k is not None and k not in parent_keys)
    assert r.orphans_after == (0 if 0 in parent_keys else sum(1 for k in child_keys if k is not None and (k not in parent_keys or k == 0)))
    twice, _ = I.repair_and_verify(once, edges)
    assert sorted(once["c"].collect()) == sorted(twice["c"].collect())
