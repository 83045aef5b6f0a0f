"""Receiving, allocation splits, order placement and label merging on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantledger.functions.columns import ntz
from plantledger.operators import receiving as RC
from plantledger.plans.labels import label_order_totals, merge_label_requests
from plantledger.plans.orders import order_kpis, order_summary

ORDER_COLS = "order_id long, date_received timestamp_ntz, order_comments string, supplier_id long, total_cost double, date_due timestamp_ntz"


@pytest.mark.parametrize("total,n,shares", [(10, 3, [4, 3, 3]), (11, 3, [4, 4, 3]), (2, 3, [1, 1, 0])])
def test_split_evenly(spark, total, n, shares):
    df = spark.range(n).select(RC.split_evenly(F.lit(total), F.lit(n), F.col("id")).alias("s"))
    assert [r.s for r in df.orderBy(F.monotonically_increasing_id()).collect()] == shares


def test_assign_destinations(spark):
    lines = spark.createDataFrame([(1, "10"), (2, "2"), (3, "0.5"), (4, "0")], "order_item_id long, number_of_units string")
    alloc = spark.createDataFrame([(50, 1, 1, 7, 9), (51, 3, 1, 0, 9)],
                                  "order_item_destination_id long, order_item_id long, count long, unit_id long, location_id long")
    req = spark.createDataFrame([(1, 4, 0), (1, 5, 1), (1, 6, 2), (1, 9, 3), (2, 4, 0), (2, 5, 1), (2, 6, 2),
                                 (3, 4, 0), (4, 4, 0), (4, 5, 1)], "order_item_id long, location_id long, position int")
    new, inserted, zero = RC.assign_destinations(lines, alloc, req)
    got = sorted((r.order_item_id, r.location_id, r["count"], r.unit_id, r.order_item_destination_id) for r in inserted.collect())
    assert got == [(1, 4, 4, 7, 52), (1, 5, 3, 7, 53), (1, 6, 3, 7, 54),
                   (2, 4, 1, 1, 55), (2, 5, 1, 1, 56),
                   (3, 4, 1, 1, 57)]
    assert [r.order_item_id for r in zero.collect()] == [4]
    assert new.count() == 8


def test_receive_orders(spark):
    o = spark.createDataFrame([(1, None, "old", 1, 1.0, None), (2, None, None, 1, 1.0, None),
                               (3, dt.datetime(2024, 1, 1), "done", 1, 1.0, None)], ORDER_COLS)
    lines = spark.createDataFrame([(10, 1, True, None), (11, 1, None, None), (20, 2, False, None), (30, 3, False, None)],
                                  "order_item_id long, order_id long, received boolean, order_comments string")
    receipts = spark.createDataFrame([(1, "arrived"), (2, "wet"), (3, "again")], "order_id long, note string")
    as_of = ntz("2024-03-13 12:00:00")
    new_o, new_l, rec = RC.receive_orders(o, lines, receipts, as_of)
    got = {r.order_id: (r.order_comments, r.lines_ticked) for r in rec.collect()}
    assert got == {1: ("old\n[03/13/24] arrived", 1), 2: ("[03/13/24] wet", 1)}
    assert {r.order_id: r.order_comments for r in new_o.collect()}[3] == "done"
    assert {r.order_item_id: r.received for r in new_l.collect()} == {10: True, 11: True, 20: True, 30: False}


def test_receipts_of_single_lines_apply_in_order(spark):
    o = spark.createDataFrame([(1, None, None, 1, 1.0, None), (3, dt.datetime(2024, 1, 1), None, 1, 1.0, None)], ORDER_COLS)
    lines = spark.createDataFrame([(10, 1, False, None), (11, 1, True, "old "), (12, 1, None, "as is "), (30, 3, False, None)],
                                  "order_item_id long, order_id long, received boolean, order_comments string")
    receipts = spark.createDataFrame(
        [(2, 10, None, "two"), (1, 10, True, "one"), (3, 11, False, None), (4, 12, None, ""), (5, 30, True, "late"), (6, 99, True, "?")],
        "receipt_id long, order_item_id long, received boolean, note string")
    new, changed = RC.receive_lines(o, lines, receipts, ntz("2024-03-13 12:00:00"))
    expected = {10: (True, "[03/13/24] one\n[03/13/24] two"), 11: (False, "old "), 12: (None, "as is ")}
    assert {r.order_item_id: (r.received, r.order_comments) for r in changed.collect()} == expected
    assert {r.order_item_id: (r.received, r.order_comments) for r in new.collect()} == expected | {30: (False, None)}


def test_order_summary_grain_and_kpis(spark):
    # Made-up rows: order 1 costs 100 with two lines, one of them allocated twice; order 2 has no lines.
    db = {
        "purchase_orders": spark.createDataFrame([(1, None, None, 5, 100.0, None), (2, None, None, 5, 50.0, None)], ORDER_COLS)
        .withColumn("date_placed", F.lit(None).cast("timestamp_ntz")).withColumn("order_number", F.lit(None).cast("string"))
        .withColumn("tracking_number", F.lit(None).cast("string")).withColumn("growing_season", F.lit(None).cast("string")),
        "po_lines": spark.createDataFrame([(10, 1), (11, 1), (12, None), (13, 77)], "order_item_id long, order_id long"),
        "plant_suppliers": spark.createDataFrame([(5, "Acme")], "supplier_id long, supplier string"),
    }
    s = order_summary(db).collect()
    assert [(r.order_id, r.line_count, r.total_cost, r.supplier) for r in s] == [(1, 2, 100.0, "Acme")]
    k = order_kpis(db).first()
    assert (k.order_count, float(k.total_cost), k.pending_count, k.received_count) == (1, 100.0, 1, 0)


def test_fully_received_orders(spark):
    o = spark.createDataFrame([(1, None, None, 1, 1.0, None), (2, None, None, 1, 1.0, None),
                               (3, dt.datetime(2024, 1, 1), None, 1, 1.0, None), (4, None, None, 1, 1.0, None)], ORDER_COLS)
    lines = spark.createDataFrame([(10, 1, True), (11, 1, True), (20, 2, True), (21, 2, None), (30, 3, True)],
                                  "order_item_id long, order_id long, received boolean")
    assert [r.order_id for r in RC.fully_received_orders(o, lines).collect()] == [1]
    new, out = RC.set_order_received(o, spark.createDataFrame([(1, True), (3, False)], "order_id long, received boolean"),
                                     ntz("2024-03-13 12:00:00"))
    got = {r.order_id: r.date_received for r in new.collect()}
    assert got[1] == dt.datetime(2024, 3, 13, 12) and got[3] is None


def test_create_orders_resolves_highest_key(spark):
    orders = spark.createDataFrame([(5, 1, None, None)], "order_id long, supplier_id long, date_placed timestamp_ntz, date_due timestamp_ntz")
    lines = spark.createDataFrame([(50, 5, 3, "2", True)], "order_item_id long, order_id long, item_id long, number_of_units string, received boolean")
    sup = spark.createDataFrame([(1, "Acme"), (4, "Acme"), (2, "Zed")], "supplier_id long, supplier string")
    due = dt.datetime(2024, 4, 1)
    headers = spark.createDataFrame([(1, "Acme", due, due), (2, "Nobody", due, due), (3, "Zed", due, None)],
                                    "request_id long, supplier string, date_placed timestamp_ntz, date_due timestamp_ntz")
    new_lines = spark.createDataFrame([(1, 2, 7, "3"), (1, 1, 8, "1")], "request_id long, line_seq long, item_id long, number_of_units string")
    o2, l2, placed, rejected = RC.create_orders(orders, lines, sup, headers, new_lines)
    assert [(r.order_id, r.supplier_id, r.line_count) for r in placed.collect()] == [(6, 4, 2)]
    assert sorted((r.request_id, r.reason) for r in rejected.collect()) == [(2, "unknown_supplier"), (3, "no_due_date")]
    assert sorted((r.order_item_id, r.item_id, r.received) for r in l2.where("order_id = 6").collect()) == [(51, 8, False), (52, 7, False)]


def test_label_merge(spark):
    cat = spark.createDataFrame([(7,), (3,)], "item_id long")
    req = spark.createDataFrame([(1, 1, 7, 2), (1, 2, 3, 1), (1, 3, 7, 4), (1, 4, 99, 9), (1, 5, 3, 0), (1, 6, None, 1)],
                                "label_order_id long, sequence long, item_id long, quantity long")
    merged, refused = merge_label_requests(req, cat)
    assert sorted(tuple(r) for r in merged.collect()) == [(1, 3, 1, 2), (1, 7, 6, 1)]
    assert sorted(r.reason for r in refused.collect()) == ["bad_quantity", "no_item", "unknown_item"]
    t = label_order_totals(merged).first()
    assert (t.total_labels, t.total_items) == (7, 2)


def test_blank_notes_are_stamped_and_opposite_changes_give_one_order(spark):
    orders = spark.createDataFrame([(1, None), (2, None)], "order_id long, date_received timestamp_ntz")
    lines = spark.createDataFrame([(10, 1, None, None)], "order_item_id long, order_id long, received boolean, order_comments string")
    receipts = spark.createDataFrame([(1, 10, None, "  "), (2, 10, None, ""), (3, 10, None, None)],
                                     "receipt_id long, order_item_id long, received boolean, note string")
    _, changed = RC.receive_lines(orders, lines, receipts, ntz("2024-03-13 12:00:00"))
    assert [r.order_comments for r in changed.collect()] == ["[03/13/24]"]
    changes = spark.createDataFrame([(1, True), (1, False), (2, False)], "order_id long, received boolean")
    new, outcomes = RC.set_order_received(orders, changes, ntz("2024-03-13 12:00:00"))
    assert sorted((r.order_id, r.date_received is not None) for r in new.collect()) == [(1, True), (2, False)]
    assert outcomes.count() == 2
