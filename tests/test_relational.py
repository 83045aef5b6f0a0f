"""Filters, name resolution, key assignment and first-row selection on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plantledger.functions.columns import ntz
from plantledger.operators import relational as R


def test_text_search_regex_and_literal(spark):
    df = spark.createDataFrame([(1, "Aster", None), (2, None, None), (3, "a.t", "x")], "id long, a string, b string")
    assert sorted(r.id for r in R.text_search(df, ["a", "b"], "a.t").collect()) == [1, 3]
    assert [r.id for r in R.text_search(df, ["a", "b"], "a.t", regex=False).collect()] == [3]
    assert df.count() == R.text_search(df, ["a"], "").count()


def test_date_range_is_midnight_inclusive(spark):
    rows = [(1, dt.datetime(2024, 3, 12)), (2, dt.datetime(2024, 3, 12, 0, 1)), (3, None), (4, dt.datetime(2024, 3, 1))]
    df = spark.createDataFrame(rows, "id long, d timestamp_ntz")
    assert sorted(r.id for r in R.date_range_filter(df, "d", "2024-03-01", "2024-03-12").collect()) == [1, 4]


def test_recent_filter_has_no_upper_bound(spark):
    rows = [(1, dt.datetime(2024, 3, 6)), (2, dt.datetime(2024, 3, 20)), (3, dt.datetime(2024, 3, 5, 23, 59))]
    df = spark.createDataFrame(rows, "id long, d timestamp_ntz")
    got = R.recent_filter(df, "d", ntz("2024-03-13 12:00:00"), 7)
    assert sorted(r.id for r in got.collect()) == [1, 2]


def test_flag_filter_null_handling(spark):
    df = spark.createDataFrame([(1, False), (2, True), (3, None)], "id long, f boolean")
    assert [r.id for r in R.flag_filter(df, "f", False).collect()] == [1]
    assert sorted(r.id for r in R.flag_filter(df, "f", False, keep_null=True).collect()) == [1, 3]


def test_exclude_names_keeps_null(spark):
    df = spark.createDataFrame([(1, "Discard Pile"), (2, "UNKNOWN"), (3, None), (4, "Field 1")], "id long, n string")
    assert sorted(r.id for r in R.exclude_names(df, "n", ["discard pile", "Unknown"]).collect()) == [3, 4]


def test_encode_names_last_and_first(spark):
    dim = spark.createDataFrame([(1, "Flat"), (5, "Flat"), (3, "Pot")], "k long, name string")
    req = spark.createDataFrame([("Flat",), ("Pot",), ("Bag",), ("flat",)], "n string")
    last = {r.n: (r.k, r.key_count) for r in R.encode_names(req, "n", dim, "name", "k").collect()}
    first = {r.n: r.k for r in R.encode_names(req, "n", dim, "name", "k", keep="first").collect()}
    assert last == {"Flat": (5, 2), "Pot": (3, 1), "Bag": (None, 0), "flat": (None, 0)}
    assert first["Flat"] == 1


def test_assign_ids_continues_after_max(spark):
    existing = spark.createDataFrame([(0,), (3,), (88,)], "k long")
    new = spark.createDataFrame([("b",), ("a",)], "name string")
    got = sorted((r.name, r.k) for r in R.assign_ids(new, existing, "k", ["name"]).collect())
    assert got == [("a", 89), ("b", 90)]
    empty = spark.createDataFrame([], "k long")
    assert sorted(r.k for r in R.assign_ids(new, empty, "k", ["name"]).collect()) == [1, 2]


def test_number_rows_is_dense_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("v")).repartition(13)
    got = R.number_rows(df, ["v"], "n", buckets=16).collect()
    assert sorted(r.n for r in got) == list(range(1, 5001))
    assert all(r.n == r.v + 1 for r in got)


def test_number_rows_spreads_over_the_shuffle_partitions(spark):
    df = spark.range(0, 100).select((F.col("id") * 3 % 100).alias("v"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert R.shuffle_partitions(spark) == parts
    numbered = R.number_rows(df, ["v"], "n")
    assert sorted(r.n for r in numbered.collect()) == list(range(1, 101))


def test_first_row_per_key(spark):
    df = spark.createDataFrame([(1, 30, "c"), (1, 10, "a"), (2, 20, "b"), (1, 20, "x")], "k long, o long, v string")
    got = sorted((r.k, r.v) for r in R.first_row_per_key(df, "k", ["o"]).collect())
    assert got == [(1, "a"), (2, "b")]


def test_filter_by_dimension_name_with_many_keys(spark):
    fact = spark.createDataFrame([(1, 10), (2, 11), (3, 12), (4, None)], "id long, item_id long")
    dim = spark.createDataFrame([(10, "Salvia"), (11, "Salvia"), (12, "Aster")], "item_id long, item string")
    got = R.filter_by_dimension(fact, dim, "item_id", "item", ["Salvia"])
    assert sorted(r.id for r in got.collect()) == [1, 2]


def test_decode_keys_default(spark):
    fact = spark.createDataFrame([(1, 2), (2, 9), (3, None)], "id long, location_id long")
    dim = spark.createDataFrame([(2, "GH 2")], "location_id long, location string")
    got = sorted((r.id, r.name) for r in R.decode_keys(fact, dim, "location_id", "location", "name", "?").collect())
    assert got == [(1, "GH 2"), (2, "?"), (3, "?")]


def test_sort_recent_and_top_k(spark):
    import datetime as dt
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (2, None), (3, dt.datetime(2024, 1, 1)),
                                (4, dt.datetime(2024, 2, 1))], "k long, d timestamp_ntz")
    assert [r.k for r in R.sort_recent(df, ["d"], "k").collect()] == [4, 1, 3, 2]
    assert [r.k for r in R.top_k(df, [F.col("d").desc_nulls_last(), "k"], 2).collect()] == [4, 1]



def test_table_browse_presets(spark):
    import datetime as dt
    from plantledger.plans.catalog import table_browse
    db = {
        "stock_counts": spark.createDataFrame(
            [(1, dt.datetime(2024, 3, 1), 10), (2, dt.datetime(2024, 3, 9), 11), (3, None, 10)],
            "inventory_id long, date_counted timestamp_ntz, item_id long"),
        "plant_catalog": spark.createDataFrame([(10, "Salvia", None, None), (11, "Aster", None, None)],
                                               "item_id long, item string, variety string, color string"),
    }
    got = table_browse(db, "inventory", start="2024-03-01", end="2024-03-05", item_names=["Salvia"])
    assert [r.inventory_id for r in got.collect()] == [1]
    items = table_browse(db, "items", search="sal")
    assert [r.item_id for r in items.collect()] == [10]


def test_number_rows_within_groups_with_a_hot_group(spark):
    # One group holds most rows and one group key is NULL.
    rows = [(1, i) for i in range(300)] + [(2, i) for i in range(5)] + [(None, i) for i in range(3)]
    df = spark.createDataFrame(rows, "g long, v long").repartition(7)
    got = R.number_rows(df, [F.col("v").desc()], "n", buckets=9, group=["g"]).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.n, r.v))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [n for n, _ in pairs] == list(range(1, len(pairs) + 1))
        assert [v for _, v in pairs] == sorted((v for _, v in pairs), reverse=True)
    assert len(by_group[1]) == 300


def test_orders_browse_supplier_filter(spark, small_dir):
    from plantledger.plans.orders import orders_browse
    from plantledger.sources.tables import read_tables
    db = read_tables(spark, small_dir, ("purchase_orders", "po_lines", "plant_suppliers"))
    names = [r.supplier for r in db["plant_suppliers"].where("supplier IS NOT NULL").limit(2).collect()]
    got = orders_browse(db, search=None, suppliers=names, status=None, start=None, end=None, limit=1000)
    rows = got.collect()
    assert rows and all(r.supplier in names for r in rows)
    everything = orders_browse(db, search=None, status=None, start=None, end=None, limit=100000)
    assert len(rows) == everything.where(F.col("supplier").isin(names)).count()


def test_number_rows_after_a_shuffle_of_unordered_input(spark):
    # Input arrives from a round-robin shuffle and a join, so its order within partitions varies between reads.
    rows = [(g, p, p * 3 % 7) for g in range(300) for p in range(g % 5 + 1)]
    df = (spark.createDataFrame(rows, "g long, position long, location_id long").repartition(5)
          .join(spark.range(300).withColumnRenamed("id", "g"), "g"))
    got = R.number_rows(df, ["position", "location_id"], "i", start=0, group=["g"], count_out="n").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.position, r.i, r.n))
    for g, v in by_group.items():
        v.sort()
        assert [i for _, i, _ in v] == list(range(len(v)))
        assert all(n == len(v) for _, _, n in v)
