"""Receiving purchase orders, allocating received stock to sites and placing orders.

All steps are joins of the current tables with a DataFrame of requests, so
a batch of thousands of orders costs the same few shuffles as one order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantledger.functions import columns as X
from plantledger.operators.relational import assign_ids, encode_names, new_pairs


def receive_lines(orders: DataFrame, lines: DataFrame, receipts: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Receive single lines of pending orders, leaving the orders open.

    ``receipts`` has ``receipt_id, order_item_id, received, note`` and applies in
    the order of ``receipt_id``.  The last ``received`` that isn't NULL becomes
    the line's flag (false unticks it), and every note that isn't empty is appended,
    dated ``as_of``, to the line's comments.  Receipts of unknown lines and of
    lines whose order is missing or received change nothing.

    Returns ``(new_lines, received)``; ``received`` has ``order_item_id, order_id,
    received, order_comments`` of each line with a receipt that applied.
    """
    pending = orders.where(F.col("date_received").isNull()).select("order_id")
    open_lines = lines.join(pending, "order_id", "left_semi").select("order_item_id")
    note = F.struct("receipt_id", "note")
    merged = (receipts.join(open_lines, "order_item_id", "left_semi").groupBy(F.col("order_item_id").alias("__lid"))
              .agg(F.max_by("received", F.when(F.col("received").isNotNull(), F.col("receipt_id"))).alias("__flag"),
                   F.array_sort(F.collect_list(F.when(F.length("note") > 0, note))).alias("__notes")))
    j = lines.join(merged, F.col("order_item_id") == F.col("__lid"), "left")
    comments = F.when(F.size("__notes") > 0, F.aggregate(
        "__notes", F.coalesce("order_comments", F.lit("")), lambda text, n: X.strip_whitespace(
            F.concat(text, F.lit("\n["), F.date_format(as_of, "MM/dd/yy"), F.lit("] "), n["note"])))) \
        .otherwise(F.col("order_comments"))
    changed = {"received": F.coalesce("__flag", "received"), "order_comments": comments}
    j = j.select("__lid", *[changed.get(c, F.col(c)).alias(c) for c in lines.columns])
    received = j.where(F.col("__lid").isNotNull()).select("order_item_id", "order_id", "received", "order_comments")
    return j.select(*lines.columns), received


def receive_orders(orders: DataFrame, lines: DataFrame, receipts: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Receive pending orders.

    ``receipts`` has ``order_id`` and ``note``: "receive all" for that order,
    which dates the header at ``as_of``, appends a dated note to the header's
    comments and ticks every line.  Orders already received are left untouched.

    Returns ``(new_orders, new_lines, received)``; ``received`` has one row per
    received order with ``order_id, date_received, order_comments,
    lines_ticked`` (lines whose flag was not already true).
    """
    pending = orders.where(F.col("date_received").isNull()).select(F.col("order_id").alias("__oid"))
    rec = (receipts.select(F.col("order_id").alias("__rid"), F.col("note").alias("__note"))
           .join(pending, F.col("__rid") == F.col("__oid"), "left_semi")
           .groupBy("__rid").agg(F.first("__note", ignorenulls=True).alias("__note")))
    o = orders.join(rec, F.col("order_id") == F.col("__rid"), "left")
    hit = F.col("__rid").isNotNull()
    new_orders = o.select(*[
        (F.when(hit, as_of).otherwise(F.col(c)) if c == "date_received"
         else F.when(hit, X.append_dated_note(F.col(c), F.col("__note"), as_of)).otherwise(F.col(c))
         if c == "order_comments" else F.col(c)).alias(c) for c in orders.columns])

    lj = lines.join(rec.select("__rid"), F.col("order_id") == F.col("__rid"), "left")
    tick_all = F.col("__rid").isNotNull()
    lj = lj.withColumn("__was", F.col("received"))
    new_lines = lj.select(*[
        (F.when(tick_all, F.lit(True)).otherwise(F.col(c)) if c == "received" else F.col(c)).alias(c)
        for c in lines.columns])

    ticked = (lj.where(tick_all & ~F.coalesce(F.col("__was"), F.lit(False)))
              .groupBy(F.col("__rid").alias("order_id")).agg(F.count(F.lit(1)).alias("lines_ticked")))
    received = (new_orders.join(rec.select(F.col("__rid").alias("order_id")), "order_id", "left_semi")
                .join(ticked, "order_id", "left")
                .select("order_id", "date_received", "order_comments",
                        F.coalesce("lines_ticked", F.lit(0)).cast("bigint").alias("lines_ticked")))
    return new_orders, new_lines, received


def set_order_received(orders: DataFrame, changes: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Set (``received`` true) or clear (false) the header's received date; lines are untouched.

    If the changes to an order contradict each other, it is set.  Returns
    ``(new_orders, outcomes)`` with ``order_id, date_received, outcome``.
    """
    ch = changes.groupBy(F.col("order_id").alias("__cid")).agg(F.max("received").alias("__set"))
    o = orders.join(ch, F.col("order_id") == F.col("__cid"), "left")
    new_value = F.when(F.col("__set"), as_of).otherwise(F.lit(None).cast("timestamp_ntz"))
    hit = F.col("__cid").isNotNull()
    new_orders = o.select(*[(F.when(hit, new_value).otherwise(F.col(c)) if c == "date_received" else F.col(c)).alias(c)
                            for c in orders.columns])
    outcome = (F.when(F.col("order_id").isNull(), F.lit("not_found"))
               .when(F.col("date_received").eqNullSafe(new_value), F.lit("unchanged"))
               .otherwise(F.lit("updated")))
    outcomes = ch.join(orders.select("order_id", "date_received"), F.col("__cid") == F.col("order_id"), "left") \
        .select(F.col("__cid").alias("order_id"), new_value.alias("date_received"), outcome.alias("outcome"))
    return new_orders, outcomes


def fully_received_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders without a received date that have lines, all of them ticked received."""
    per_order = lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.bool_and(F.coalesce(F.col("received"), F.lit(False))).alias("__all"))
    return (orders.where(F.col("date_received").isNull()).select("order_id")
            .join(per_order.where("__all"), "order_id", "inner").select("order_id"))


def split_evenly(total: Column, n: Column, i: Column) -> Column:
    """Share of position ``i`` (from 0) when ``total`` is split over ``n``: ``t div n`` plus 1 if ``i < t mod n``."""
    return (F.floor(total / n) + F.when(i < total % n, 1).otherwise(0)).cast("bigint")


def assign_destinations(lines: DataFrame, allocations: DataFrame, requests: DataFrame,
                        default_unit_id: int = 1) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Allocate lines to requested sites, keeping existing allocations.

    ``requests`` has ``order_item_id, location_id, position``.  Pairs already
    allocated are dropped.  ``t`` is the line's quantity read by
    :func:`~plantledger.functions.columns.leading_count` (a negative one counts
    as 0).  One new site gets ``max(t, 1)``; ``n`` new sites split ``t``
    evenly by position, and zero shares are not written.  The unit is that of
    the line's lowest-keyed allocation unless it is NULL or 0, else
    ``default_unit_id``.  New keys follow (line, position).

    Returns ``(new_allocations, inserted, all_zero)``; ``all_zero`` lists the
    lines whose split gave nothing to write.
    """
    fresh = new_pairs(requests, allocations, ["order_item_id", "location_id"])
    line = Window.partitionBy("order_item_id")  # a line is asked for at a few sites at most
    fresh = (fresh.withColumn("__i", F.row_number().over(line.orderBy("position", "location_id")) - 1)
             .withColumn("__n", F.count(F.lit(1)).over(line)))
    qty = lines.select("order_item_id", F.greatest(X.leading_count("number_of_units"), F.lit(0)).alias("__t"))
    first_unit = (allocations.join(fresh.select("order_item_id"), "order_item_id", "left_semi")
                  .groupBy("order_item_id")
                  .agg(F.min_by("unit_id", "order_item_destination_id").alias("__first_unit")))
    j = (fresh.join(qty, "order_item_id", "left").join(first_unit, "order_item_id", "left")
         .withColumn("__t", F.coalesce("__t", F.lit(1))))
    share = F.when(F.col("__n") == 1, F.greatest(F.col("__t"), F.lit(1))).otherwise(
        split_evenly(F.col("__t"), F.col("__n"), F.col("__i")))
    unit = F.col("__first_unit")
    j = j.withColumn("count", share.cast("bigint")).withColumn(
        "unit_id", F.when(unit.isNotNull() & (unit != 0), unit).otherwise(F.lit(default_unit_id)).cast("bigint"))
    all_zero = (j.groupBy("order_item_id").agg(F.max("count").alias("__max"), F.first("__t").alias("quantity"),
                                               F.count(F.lit(1)).alias("sites"))
                .where(F.col("__max") == 0).drop("__max"))
    rows = j.where(F.col("count") > 0).select("order_item_id", "location_id", "count", "unit_id", "position")
    keyed = assign_ids(rows, allocations, "order_item_destination_id", ["order_item_id", "position", "location_id"])
    inserted = keyed.select("order_item_destination_id", "order_item_id", "location_id", "count", "unit_id")
    new_alloc = allocations.unionByName(inserted.select(*allocations.columns))
    return new_alloc, inserted, all_zero


def allocate_entries(lines: DataFrame, allocations: DataFrame, sites: DataFrame, entries: DataFrame,
                     default_unit_id: int = 1) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Allocate lines to sites in the quantities typed for them.

    ``entries`` has ``entry_id, order_item_id, quantity, location``; site names
    match exactly, and of sites with one name the highest key counts.  Of several
    entries for one line and site only the last one counts.  It is refused if
    the line or site doesn't exist, the site has key 0, the quantity is below 1 or
    the line is already allocated there.  Units and new keys are found as in
    :func:`assign_destinations`, keys by line and site.

    Returns ``(new_allocations, inserted, refused)``.
    """
    named = encode_names(entries, "location", sites, "location", "location_id").drop("key_count")
    pair = ["order_item_id", "location_id"]
    last = named.groupBy(*pair).agg(F.max("entry_id").alias("entry_id"), F.max_by("quantity", "entry_id").alias("quantity"))
    known = lines.select(F.col("order_item_id").alias("__lid"))
    stored = allocations.select(F.col("order_item_id").alias("__aid"), F.col("location_id").alias("__site")).distinct()
    checked = (last.join(known, F.col("order_item_id") == F.col("__lid"), "left")
               .join(stored, (F.col("order_item_id") == F.col("__aid")) & (F.col("location_id") == F.col("__site")), "left")
               .withColumn("reason", F.when(F.col("__lid").isNull(), "unknown_line")
                           .when(F.coalesce("location_id", F.lit(0)) == 0, "unknown_site")
                           .when(~F.coalesce(F.col("quantity") >= 1, F.lit(False)), "bad_quantity")
                           .when(F.col("__aid").isNotNull(), "allocated_already")))
    fresh = checked.where("reason IS NULL").select(*pair, F.col("quantity").cast("bigint").alias("count"))
    units = (allocations.join(fresh.select("order_item_id"), "order_item_id", "left_semi").groupBy("order_item_id")
             .agg(F.min_by("unit_id", "order_item_destination_id").alias("unit_id")))
    fresh = fresh.join(units, "order_item_id", "left").withColumn(
        "unit_id", F.coalesce(F.nullif("unit_id", F.lit(0)), F.lit(default_unit_id)).cast("bigint"))
    inserted = assign_ids(fresh, allocations, "order_item_destination_id", pair).select(
        "order_item_destination_id", *pair, "count", "unit_id")
    refused = checked.where("reason IS NOT NULL").select("entry_id", *pair, "quantity", "reason")
    return allocations.unionByName(inserted.select(*allocations.columns)), inserted, refused


def create_orders(orders: DataFrame, lines: DataFrame, suppliers: DataFrame, headers: DataFrame,
                  new_lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Place new orders from requests, resolving supplier names to keys and assigning keys.

    ``headers`` has ``request_id, supplier, date_placed, date_due`` and may
    carry other order columns; ``new_lines`` has ``request_id, line_seq,
    item_id, number_of_units``.  The supplier is the highest key with exactly
    that name.  Requests with no resolvable supplier or no due date are
    rejected.  Order keys follow ``request_id``; line keys follow
    ``(request_id, line_seq)``; lines are not received.

    Returns ``(new_orders, new_lines_table, placed, rejected)``.
    """
    resolved = encode_names(headers, "supplier", suppliers, "supplier", "supplier_id", keep="last")
    reason = (F.when(F.col("supplier_id").isNull(), F.lit("unknown_supplier"))
              .when(F.col("date_due").isNull(), F.lit("no_due_date")))
    checked = resolved.withColumn("reason", reason)
    rejected = checked.where(F.col("reason").isNotNull()).select("request_id", "supplier", "reason")
    ok = checked.where(F.col("reason").isNull()).drop("reason", "key_count")
    keyed = assign_ids(ok, orders, "order_id", ["request_id"])
    order_rows = keyed.select(*[F.col(c).cast(t).alias(c) if c in keyed.columns else F.lit(None).cast(t).alias(c)
                                for c, t in orders.dtypes])
    ids = keyed.select("request_id", "order_id")
    nl = new_lines.join(ids, "request_id", "inner")
    nl = assign_ids(nl, lines, "order_item_id", ["request_id", "line_seq"]).withColumn("received", F.lit(False))
    line_rows = nl.select(*[F.col(c).cast(t).alias(c) if c in nl.columns else F.lit(None).cast(t).alias(c)
                            for c, t in lines.dtypes])
    counts = nl.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    placed = (keyed.join(counts, "order_id", "left")
              .select("order_id", "request_id", "supplier_id", "date_placed", "date_due",
                      F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count")))
    return orders.unionByName(order_rows), lines.unionByName(line_rows), placed, rejected
