"""Patches, bulk settings and deletes on small made-up tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from plantledger.operators import changes as C

ORDERS = "order_id long, order_number string, tracking_number string, order_comments string"


def orders(spark):
    return spark.createDataFrame([(1, "po 1", "T1", None), (2, "PO-2", None, "x"), (3, None, "T3", "y")], ORDERS)


def patches(spark, rows):
    return spark.createDataFrame(rows, "order_id long, set_columns array<string>, order_number string, "
                                       "tracking_number string, order_comments string")


def test_patch_sets_clears_and_reports(spark):
    p = patches(spark, [(1, ["order_number", "tracking_number"], "PO-1", None, "ignored"),
                        (2, ["tracking_number"], None, None, None),
                        (9, ["order_comments"], None, None, "check")])
    new, out = C.apply_patch(orders(spark), "order_id", p)
    got = {r.order_id: tuple(r)[1:] for r in new.collect()}
    assert got[1] == ("PO-1", None, None)  # listed NULL clears; unlisted comment stays
    assert got[2] == ("PO-2", None, "x")
    assert new.count() == 3  # a missing key inserts nothing
    o = {r.order_id: (r.outcome, r.changed) for r in out.collect()}
    assert o == {1: ("updated", ["order_number", "tracking_number"]), 2: ("unchanged", []), 9: ("not_found", [])}


def test_patch_allowed_and_strict(spark):
    p = patches(spark, [(1, ["order_number", "order_comments"], "PO-1", None, "note")])
    new, out = C.apply_patch(orders(spark), "order_id", p, allowed=["order_number"])
    r = new.where("order_id = 1").first()
    assert (r.order_number, r.order_comments) == ("PO-1", None)
    new, out = C.apply_patch(orders(spark), "order_id", p, allowed=["order_number"], strict=True)
    assert out.first().outcome == "rejected"
    assert new.where("order_id = 1").first().order_number == "po 1"


def test_patch_sequence_and_preprocessor(spark):
    p = spark.createDataFrame([(3, ["order_number"], "po 7", 1), (3, ["order_number"], "po 8", 2)],
                              "order_id long, set_columns array<string>, order_number string, seq long")
    new, _ = C.apply_patch(orders(spark), "order_id", p)
    assert new.where("order_id = 3").first().order_number == "po 8"

    def only_digits(c):
        return F.when(c.rlike("^[0-9]+$"), c)

    bad = spark.createDataFrame([(3, ["order_number"], "abc")], "order_id long, set_columns array<string>, order_number string")
    new, out = C.apply_patch(orders(spark), "order_id", bad, preprocessors={"order_number": only_digits})
    assert out.first().outcome == "rejected"
    assert new.where("order_id = 3").first().order_number is None


def test_bulk_set_reports_matches(spark):
    cat = spark.createDataFrame([(1, True), (2, None), (3, True)], "item_id long, should_stock boolean")
    ids = spark.createDataFrame([(1,), (2,), (7,), (None,)], "item_id long")
    new, rep = C.bulk_set(cat, "item_id", ids, {"should_stock": False})
    assert {r.item_id: r.should_stock for r in new.collect()} == {1: False, 2: False, 3: True}
    assert sorted(tuple(r) for r in rep.collect()) == [(1, True, True, False), (2, True, None, False),
                                                       (7, False, None, None)]


def test_delete_rows_counts_copies(spark):
    log = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k long, v string")
    ids = spark.createDataFrame([(1,), (5,)], "k long")
    remaining, rep = C.delete_rows(log, "k", ids)
    assert [r.k for r in remaining.collect()] == [2]
    assert sorted(tuple(r) for r in rep.collect()) == [(1, True, 2), (5, False, 0)]


def tables(spark):
    # Made-up rows: order 1 has lines 10 and 11, line 10 has two allocations; order 2 has a line; line 30 is an orphan.
    return {
        "purchase_orders": spark.createDataFrame([(1, 7), (2, 8)], "order_id long, supplier_id long"),
        "po_lines": spark.createDataFrame([(10, 1), (11, 1), (20, 2), (30, 99), (40, None)], "order_item_id long, order_id long"),
        "line_allocations": spark.createDataFrame([(100, 10), (101, 10), (200, 20)], "order_item_destination_id long, order_item_id long"),
        "plant_suppliers": spark.createDataFrame([(7,), (8,), (9,)], "supplier_id long"),
    }


def test_delete_cascade(spark):
    db = tables(spark)
    new, rep = C.delete_cascade(db, "purchase_orders", spark.createDataFrame([(1,)], "order_id long"))
    assert sorted(r.order_item_id for r in new["po_lines"].collect()) == [20, 30, 40]
    assert [r.order_item_destination_id for r in new["line_allocations"].collect()] == [200]
    got = {r.table_name: (r.rows_before, r.rows_deleted, r.rows_after) for r in rep.collect()}
    assert got == {"purchase_orders": (2, 1, 1), "po_lines": (5, 2, 3), "line_allocations": (3, 2, 1)}


def test_delete_detach(spark):
    db = tables(spark)
    new, rep = C.delete_detach(db, "purchase_orders", spark.createDataFrame([(1,)], "order_id long"),
                               [("po_lines", "order_id")])
    lines = {r.order_item_id: r.order_id for r in new["po_lines"].collect()}
    assert lines == {10: None, 11: None, 20: 2, 30: 99, 40: None}
    got = {r.table_name: (r.rows_deleted, r.rows_detached) for r in rep.collect()}
    assert got == {"purchase_orders": (1, 0), "po_lines": (0, 2)}


def test_delete_restrict(spark):
    db = tables(spark)
    ids = spark.createDataFrame([(7,), (9,)], "supplier_id long")
    remaining, rep = C.delete_restrict(db, "plant_suppliers", "supplier_id", ids, [("purchase_orders", "supplier_id")])
    assert sorted(r.supplier_id for r in remaining.collect()) == [7, 8]
    assert sorted(tuple(r) for r in rep.collect()) == [(7, "refused", 1), (9, "deleted", 0)]


def test_append_rows_with_defaults(spark):
    df = spark.createDataFrame([(3, "a", False)], "k long, name string, flag boolean")
    rows = spark.createDataFrame([("b",), ("c",)], "name string")
    new, inserted = C.append_rows(df, rows, "k", ["name"], {"flag": F.lit(False)})
    assert sorted(tuple(r) for r in new.collect()) == [(3, "a", False), (4, "b", False), (5, "c", False)]


def test_insert_rows_fills_defaults(spark):
    import datetime as dt
    from plantledger.functions.columns import ntz
    counts = spark.createDataFrame([(7, dt.datetime(2024, 1, 1), 3)], "inventory_id long, date_counted timestamp_ntz, item_id long")
    new = spark.createDataFrame([(4, None), (5, dt.datetime(2023, 5, 5))], "item_id long, date_counted timestamp_ntz")
    table, inserted = C.insert_rows(counts, "stock_counts", new, ntz("2024-03-13 12:00:00"), ["item_id"])
    got = sorted((r.inventory_id, r.item_id, r.date_counted) for r in table.collect())
    assert got == [(7, 3, dt.datetime(2024, 1, 1)), (8, 4, dt.datetime(2024, 3, 13, 12)), (9, 5, dt.datetime(2023, 5, 5))]


def test_patches_without_a_sequence_never_repeat_a_row(spark):
    orders = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "order_id long, order_number string, tracking_number string")
    patches = spark.createDataFrame([(1, ["order_number"], "c", None), (1, ["order_number"], "d", None), (1, ["tracking_number"], None, None)],
                                    "order_id long, set_columns array<string>, order_number string, tracking_number string")
    new, outcomes = C.apply_patch(orders, "order_id", patches)
    first, second = sorted(tuple(r) for r in new.collect())
    assert first in [(1, "c", None), (1, "d", None)] and second == (2, "b", "y")
    assert [tuple(r) for r in outcomes.collect()] == [(1, "updated", ["order_number", "tracking_number"])]
