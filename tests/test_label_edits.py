"""Label orders built from edits, against applying the edits one by one."""

from __future__ import annotations

import random

from plantledger.plans.labels import apply_label_edits


def one_by_one(edits, items) -> tuple[dict, dict]:
    orders, refused = {}, {}
    for order, seq, item, action, quantity in sorted(edits, key=lambda e: e[1]):
        entries = orders.setdefault(order, {})
        if order is None:
            refused[seq] = "no_label_order"
        elif item is None:
            refused[seq] = "no_item"
        elif item not in items:
            refused[seq] = "unknown_item"
        elif action not in ("add", "set", "remove"):
            refused[seq] = "unknown_action"
        elif action != "remove" and (quantity is None or quantity < 1):
            refused[seq] = "bad_quantity"
        elif action != "add" and item not in entries:
            refused[seq] = "no_entry"
        elif action == "remove":
            del entries[item]
        elif action == "set":
            entries[item] = quantity
        else:
            entries[item] = entries.get(item, 0) + quantity
    kept = {(order, item): (count, k + 1) for order, entries in orders.items() for k, (item, count) in enumerate(entries.items())}
    return kept, refused


def test_edits_apply_in_order(spark):
    draw = random.Random(3)
    # Edits made up for the test; item 1 of order 7 has most of them.
    edits = [(draw.choice([7, 7, 7, 8, None]), seq, draw.choice([1, 1, 1, 1, 2, 3, 99, None]),
              draw.choices(["add", "set", "remove", "move", None], [9, 4, 3, 1, 1])[0], draw.choice([1, 2, 5, 0, None])) for seq in range(600)]
    catalog = spark.createDataFrame([(1,), (2,), (3,)], "item_id long")
    df = spark.createDataFrame(edits, "label_order_id long, sequence long, item_id long, action string, quantity long").repartition(5)
    entries, refused = apply_label_edits(df, catalog)
    kept, reasons = one_by_one(edits, {1, 2, 3})
    assert {(r.label_order_id, r.item_id): (r.label_count, r.position) for r in entries.collect()} == kept
    assert {r.sequence: r.reason for r in refused.collect()} == reasons
    entries, refused = apply_label_edits(df.limit(0), catalog)
    assert entries.count() == refused.count() == 0
