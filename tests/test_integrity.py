"""Orphan audit and repair, key checks, entry rules, diffs and reconciliation on made-up tables."""

from __future__ import annotations

from plantledger.operators import integrity as I
from plantledger.schema import Edge


def small_db(spark):
    return {
        "parents": spark.createDataFrame([(0,), (1,)], "pid long"),
        "kids": spark.createDataFrame([(1, 1), (2, 99), (3, None)], "kid long, pid long"),
    }


def test_remap_and_drop(spark):
    db = small_db(spark)
    remap = I.repair_table(db["kids"], [Edge("kids", "pid", "parents", key="pid")], db)
    assert sorted((r.kid, r.pid) for r in remap.collect()) == [(1, 1), (2, 0), (3, None)]


def test_drop_keeps_null_keys(spark):
    db = small_db(spark)
    edges = [Edge("kids", "pid", "parents", "drop", key="pid")]
    dropped = I.repair_table(db["kids"], edges, db)
    assert sorted((r.kid, r.pid) for r in dropped.collect()) == [(1, 1), (3, None)]


def order_db(spark):
    # Made-up rows: order 9 is missing, so line 20 is an orphan and its allocation 200 goes with it.
    return {
        "purchase_orders": spark.createDataFrame([(1, 5)], "order_id long, supplier_id long"),
        "plant_suppliers": spark.createDataFrame([(0,), (5,)], "supplier_id long"),
        "po_lines": spark.createDataFrame([(10, 1, 3), (20, 9, 3), (30, None, 4)], "order_item_id long, order_id long, item_id long"),
        "plant_catalog": spark.createDataFrame([(3,)], "item_id long"),
        "line_allocations": spark.createDataFrame([(100, 10, 1), (200, 20, 1), (300, 77, 1)],
                                                  "order_item_destination_id long, order_item_id long, unit_id long"),
        "pack_units": spark.createDataFrame([(1,)], "unit_id long"),
    }


EDGES = (
    Edge("purchase_orders", "supplier_id", "plant_suppliers"),
    Edge("po_lines", "order_id", "purchase_orders", "drop"),
    Edge("po_lines", "item_id", "plant_catalog"),
    Edge("line_allocations", "order_item_id", "po_lines", "drop"),
    Edge("line_allocations", "unit_id", "pack_units"),
)


def test_repair_cascades_dropped_lines(spark):
    db = order_db(spark)
    repaired, report = I.repair_and_verify(db, EDGES)
    rep = {(r.child_table, r.child_column): (r.orphans_before, r.rows_changed, r.orphans_after) for r in report.collect()}
    assert rep[("line_allocations", "order_item_id")] == (1, 2, 0)
    assert rep[("po_lines", "order_id")] == (1, 1, 0)
    assert rep[("po_lines", "item_id")] == (1, 1, 1)  # catalogue has no row 0
    assert sorted(r.order_item_id for r in repaired["po_lines"].collect()) == [10, 30]
    assert [r.order_item_destination_id for r in repaired["line_allocations"].collect()] == [100]
    item = {r.order_item_id: r.item_id for r in repaired["po_lines"].collect()}
    assert item[30] == 0


def test_repair_is_idempotent(spark):
    db = order_db(spark)
    once, _ = I.repair_and_verify(db, EDGES)
    twice, report = I.repair_and_verify(once, EDGES)
    for t in ("po_lines", "line_allocations"):
        assert sorted(once[t].collect()) == sorted(twice[t].collect())
    assert all(r.rows_changed == 0 or r.child_column == "item_id" for r in report.collect())


def test_orphan_audit_counts_repeated_rows(spark):
    db = {"p": spark.createDataFrame([(1,)], "id long"),
          "c": spark.createDataFrame([(7,), (7,), (1,), (None,)], "pid long")}
    got = I.orphan_audit(db, [Edge("c", "pid", "p", key="id")]).first()
    assert got.orphans == 2


def test_key_violations(spark):
    # Made-up rows: key 1 has two identical copies, key 2 two different rows, one key is NULL.
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "x"), (2, "y"), (None, "z"), (3, "q")], "k long, v string")
    got = {(r.key_value, r.kind): (r.occurrences, r.distinct_rows) for r in I.key_violations(df, "t", "k").collect()}
    assert got == {("1", "duplicate"): (2, 1), ("2", "duplicate"): (2, 2), (None, "null_key"): (1, 1)}


def test_validate_rows_lists_every_failed_rule(spark):
    df = spark.createDataFrame([(None, None, "0"), (1, 2, "3"), (1, None, "TBD")],
                               "item_id long, unit_id long, number_of_units string")
    got = [(r.accepted, r.failed) for r in I.validate_rows(df, I.log_rules("counts")).collect()]
    assert got == [(False, ["item", "unit", "quantity"]), (True, []), (False, ["unit", "quantity"])]
    d = spark.createDataFrame([(" \n",), ("2",), (None,)], "number_of_units string")
    assert [r.failed for r in I.validate_rows(d, I.log_rules("discards")).collect()] == [["quantity"], [], ["quantity"]]


def test_snapshot_diff_and_reconcile(spark):
    import datetime as dt
    before = spark.createDataFrame([(1, "a", dt.datetime(2024, 1, 2)), (2, None, None), (3, "c", None)],
                                   "k long, s string, t timestamp_ntz")
    after = spark.createDataFrame([(1, "b", dt.datetime(2024, 1, 2)), (2, None, dt.datetime(2024, 5, 6, 7, 8, 9)),
                                   (4, "d", None)], "k long, s string, t timestamp_ntz")
    diff = sorted(tuple(r) for r in I.snapshot_diff(before, after, "k").collect())
    assert diff == [(1, "s", "a", "b"), (2, "t", None, "2024-05-06 07:08:09")]
    state = {r.k: r.state for r in I.reconcile(after, before, "k").collect()}
    assert state == {1: "different", 2: "different", 3: "missing_in_copy", 4: "missing_in_source"}
    same = {r.k: r.state for r in I.reconcile(before, before, "k").collect()}
    assert set(same.values()) == {"in_sync"}


def test_enforce_foreign_keys(spark):
    rows = spark.createDataFrame([(1, 1, 1), (9, None, 8), (None, 2, None)], "item_id long, unit_id long, location_id long")
    parents = {"plant_catalog": spark.createDataFrame([(1,)], "item_id long"),
               "pack_units": spark.createDataFrame([(1,), (2,)], "unit_id long"),
               "grow_sites": spark.createDataFrame([(1,)], "location_id long")}
    got = I.enforce_foreign_keys(rows, "stock_counts", parents,
                                 names={"item_id": "item", "unit_id": "unit", "location_id": "location"})
    assert [(r.accepted, r.violations) for r in got.collect()] == [(True, []), (False, ["item", "location"]), (True, [])]
    assert "violations" in got.columns and not any(c.startswith("__") for c in got.columns)


def test_entry_rules_of_other_tables(spark):
    import datetime as dt
    orders = spark.createDataFrame([(1, None, None), (2, 5, dt.datetime(2024, 1, 1))],
                                   "order_id long, supplier_id long, date_due timestamp_ntz")
    got = [r.failed for r in I.validate_rows(orders, I.entry_rules("purchase_orders")).collect()]
    assert got == [["supplier", "due_date"], []]
    units = spark.createDataFrame([(1, "Pot", " "), (2, "Flat", '4"')], "unit_id long, unit_type string, unit_size string")
    assert [r.accepted for r in I.validate_rows(units, I.entry_rules("pack_units")).collect()] == [False, True]
    alloc = spark.createDataFrame([(1, 0), (2, None), (3, 4)], "order_item_destination_id long, count long")
    assert [r.accepted for r in I.validate_rows(alloc, I.entry_rules("line_allocations")).collect()] == [False, False, True]
    prices = spark.createDataFrame([(1, -1.0), (2, 2.5)], "price_id long, unit_price double")
    assert [r.accepted for r in I.validate_rows(prices, I.price_rules()).collect()] == [False, True]


def test_a_dropped_row_counts_only_where_it_was_dropped(spark):
    # Line 2 misses both its order and its item; line 3 only its item.
    db = {"purchase_orders": spark.createDataFrame([(1,)], "order_id long"), "plant_catalog": spark.createDataFrame([(5,)], "item_id long"),
          "po_lines": spark.createDataFrame([(1, 1, 5), (2, 9, 8), (3, 1, 8)], "order_item_id long, order_id long, item_id long")}
    edges = [e for e in EDGES if e.child == "po_lines" and e.parent in db]
    repaired, report = I.repair_and_verify(db, edges)
    assert {r.child_column: r.rows_changed for r in report.collect()} == {"order_id": 1, "item_id": 1}
    assert sorted(map(tuple, repaired["po_lines"].collect())) == [(1, 1, 5), (3, 1, 0)]


def test_a_hot_item_can_be_split(spark):
    """The audit's join reads the parent's unique keys as they are, so no aggregation binds its partitions."""
    db = {"plant_catalog": spark.range(10).withColumnRenamed("id", "item_id"),
          "po_lines": spark.range(10).selectExpr("id AS order_item_id", "id AS item_id")}
    edges = [e for e in EDGES if e.child == "po_lines" and e.parent == "plant_catalog"]
    marked, _ = I._mark_orphans(db["po_lines"], edges, db)
    assert "Aggregate" not in marked._jdf.queryExecution().optimizedPlan().toString()
