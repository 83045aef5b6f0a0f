"""Double entries, repeated items, submitted counts, typed edits and status periods on hand-made rows."""

from __future__ import annotations

import datetime as dt

from plantledger.operators.accounts import status_history
from plantledger.operators.changes import typed_edits
from plantledger.plans.cleaning import duplicate_items, mark_double_entries, point_at_kept_items, submitted_counts
from plantledger.schema import SCHEMAS, SIDE_SCHEMAS


def at(text):
    return dt.datetime.fromisoformat(text)


def test_doubles_are_found_across_midnight_and_only_within_a_minute(spark):
    def entry(key, when, quantity="5"):
        return key, when and at(when), 3, 1, quantity, None, 2

    rows = [entry(1, "2026-05-01 23:59:30"), entry(2, "2026-05-02 00:00:30"), entry(3, "2026-05-02 00:01:00"),
            entry(4, "2026-05-02 00:02:01"), entry(5, "2026-05-02 00:00:00", "6"), entry(6, None), entry(7, None),
            entry(9, "2026-05-03 10:00:00"), entry(8, "2026-05-03 10:00:10"), entry(8, "2026-05-03 10:00:10")]
    log = spark.createDataFrame(rows, SCHEMAS["stock_counts"])
    marked = [(r.inventory_id, r.first_entry_id) for r in mark_double_entries(log, "inventory_id", "date_counted").collect()]
    # 3 repeats only 2, itself a double; 4 comes a second too late; 8 has the lower key, yet comes after 9.
    assert sorted(marked) == [(1, None), (2, 1), (3, 2), (4, None), (5, None), (6, None), (7, None), (8, None), (9, None)]


def test_items_entered_twice_are_merged(spark):
    item = lambda key, *names: (key, None, *names, None, None, None, None, None, None, None)
    catalog = spark.createDataFrame([item(7, " Salvia\n", "", None), item(4, "salvia", None, " "), item(5, "Salvia", "Blue", None),
                                     item(8, None, None, None), item(9, " ", None, None)], SCHEMAS["plant_catalog"])
    removed = duplicate_items(catalog)
    assert [tuple(r) for r in removed.collect()] == [(7, 4)]
    prices = spark.createDataFrame([("1", "7.0", "2", "3", None), ("2", "x", "2", "3", None), ("3", None, "2", "3", None)],
                                   SCHEMAS["price_list"])
    assert sorted((r.price_id, r.item_id) for r in point_at_kept_items(prices, "price_list", removed).collect()) == [
        ("1", "4"), ("2", "x"), ("3", None)]


def test_submitted_counts_are_checked(spark):
    send = lambda key, count, item, unit, quantity: (key, count, None, item, unit, quantity, None, None)
    rows = [send(1, None, 3, 1, "2"), send(1, None, 3, 1, "2"), send(2, 50, 3, 1, "2"), send(3, None, None, 1, "2"),
            send(4, None, 3, None, "2"), send(5, None, 3, 1, "TBD"), send(6, None, 3, 1, None), send(7, None, 3, 1, "-1")]
    accepted, refused = submitted_counts(spark.createDataFrame(rows, SIDE_SCHEMAS["count_sends"]))
    assert sorted(r.send_id for r in accepted.collect()) == [1, 7]
    assert sorted((r.send_id, r.reason) for r in refused.collect()) == [
        (3, "missing_item"), (4, "missing_unit"), (5, "no_quantity"), (6, "no_quantity")]


def test_typed_edits(spark):
    catalog = spark.createDataFrame([(1, False, 5), (2, None, 5), (3, False, None)], "item_id long, inactive boolean, type_id long")
    types = spark.createDataFrame([(5,), (6,), (7,)], "type_id long")
    edits = spark.createDataFrame([
        (1, "1, +2,1", "type", 7), (2, "1", "type", 6), (3, "2, 99, 123456789012345678901", "inactive", None), (4, "3, all", "inactive", None),
        (5, "3", "type", 8), (6, "3", "type", None), (7, "3,", "inactive", None), (8, None, "inactive", None), (9, "3", "drop", None),
    ], "edit_id long, item_ids string, action string, type_id long")
    new, changed, outcomes = typed_edits(catalog, types, edits)
    assert sorted(tuple(r) for r in changed.collect()) == [(1, False, 6, 2), (2, True, 7, 2)]
    assert sorted(new.collect()) == [(1, False, 6), (2, True, 7), (3, False, None)]
    assert sorted(tuple(r) for r in outcomes.collect()) == [
        (1, "applied", 2, 2), (2, "applied", 1, 1), (3, "applied", 2, 1), (4, "unreadable_items", 0, 0), (5, "unknown_type", 1, 0),
        (6, "unknown_type", 1, 0), (7, "unreadable_items", 0, 0), (8, "unreadable_items", 0, 0), (9, "unknown_action", 1, 0)]


def test_status_periods_span_months(spark):
    events = spark.createDataFrame([
        (1, at("2026-01-05"), 1, "activate"), (1, at("2026-01-05"), 2, "deny"), (1, at("2026-01-20"), 3, "role"),
        (1, at("2026-03-01"), 4, "deny"), (1, at("2026-03-02"), 5, "reset"), (1, at("2026-06-01"), 6, "deactivate"),
        (1, at("2026-08-01"), 7, "activate"), (1, None, 8, "deny"), (2, at("2026-01-01"), 9, "role"), (3, at("2026-01-01"), 10, "deny"),
        (None, at("2026-01-01"), 11, "deny")], "user_id long, at timestamp_ntz, seq long, event string")
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    assert sorted(tuple(r) for r in status_history(users, events).collect()) == [
        (1, at("2026-01-05"), at("2026-03-02"), "Denied"), (1, at("2026-03-02"), at("2026-08-01"), "Pending"),
        (1, at("2026-08-01"), None, "Active")]
