"""Purchase-order tracking: summaries, status, overdue lists, timelines and line searches.

An order summary has one row per order that has lines.  Line counts are
aggregated per order first and joined to the headers, so the large line table
is reduced before it meets anything else, and a header filter (status, dates)
is applied to the headers and then to the lines by a semi join before the
aggregation.  Costs are the header's own, never a sum of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantledger.functions import columns as X
from plantledger.operators import relational as R
from plantledger.plans.views import Tables, lookup, orders_view
from plantledger.sources.tables import read_tables

#: Reference instant for order status in the standard reports.
ORDER_AS_OF = "2026-06-15 12:00:00"

SUMMARY_COLUMNS = ("order_id", "supplier_id", "supplier", "date_placed", "date_due", "date_received",
                   "order_number", "tracking_number", "total_cost", "growing_season", "order_comments",
                   "line_count")

MONEY = T.DecimalType(18, 2)


def money_sum(c: str) -> Column:
    """Exact sum of a double money column as ``decimal(18,2)``, 0 when nothing is summed."""
    return F.coalesce(F.sum(F.col(c).cast(MONEY)), F.lit(0).cast(MONEY)).cast(MONEY)


def order_summary(db: Tables, headers: DataFrame | None = None) -> DataFrame:
    """One row per order that has at least one line: header values, supplier name, line count.

    ``headers`` is an optional filtered subset of ``purchase_orders``; the
    lines are then semi-joined to it before they are counted.
    """
    orders = headers if headers is not None else db["purchase_orders"]
    lines = db["po_lines"].select("order_id", "order_item_id").where(F.col("order_id").isNotNull())
    if headers is not None:
        lines = lines.join(orders.select("order_id"), "order_id", "left_semi")
    # Line keys are unique, so counting lines counts distinct line keys (one shuffle, combined map-side).
    counts = lines.groupBy("order_id").agg(F.count("order_item_id").alias("line_count"))
    sup = db["plant_suppliers"].select(F.col("supplier_id").alias("s_supplier_id"), "supplier")
    s = (orders.join(counts, "order_id", "inner")
         .join(sup, F.col("supplier_id") == F.col("s_supplier_id"), "left"))
    return s.select(*SUMMARY_COLUMNS)


def orders_browse(db: Tables, as_of: str = ORDER_AS_OF, search: str | None = "farm|seed",
                  suppliers: Sequence[str] | None = None, status: str | None = "pending",
                  season: str | None = None, start: str | None = "2025-01-01",
                  end: str | None = "2026-06-01", limit: int = 25) -> DataFrame:
    """The order tracking page: filtered summaries with status, newest first, first page.

    Searches supplier, order number and comments (case-insensitive regular
    expression).  ``pending`` includes overdue orders; the status column does not.
    """
    now = X.ntz(as_of)
    headers = db["purchase_orders"]
    headers = R.order_status_filter(headers, status, now)
    headers = R.date_range_filter(headers, "date_placed", start, end)
    headers = R.value_filter(headers, "growing_season", season)
    if suppliers:
        # Named suppliers become a key set on the headers, so only their orders' lines are counted.
        headers = R.filter_by_dimension(headers, db["plant_suppliers"], "supplier_id", "supplier", list(suppliers))
    s = order_summary(db, headers)
    s = R.text_search(s, ["supplier", "order_number", "order_comments"], search)
    s = s.withColumn("status", X.order_status("date_received", "date_due", now))
    s = R.top_k(s, [F.col("date_placed").desc_nulls_last(), F.col("date_due").desc_nulls_last(),
                    F.col("order_id").asc()], limit)
    return s.select("order_id", "supplier", "order_number", "date_placed", "date_due", "date_received",
                    "total_cost", "line_count", "status")


def orders_display(browse: DataFrame) -> DataFrame:
    """Rows of :func:`orders_browse` formatted for display."""
    return browse.select(
        "order_id",
        F.coalesce("supplier", F.lit("Unknown")).alias("supplier"),
        F.coalesce("order_number", F.lit("N/A")).alias("order_number"),
        X.format_date("date_placed").alias("placed"),
        X.format_date("date_due").alias("due"),
        X.format_date("date_received").alias("received"),
        X.format_currency("total_cost").alias("cost"),
        "status")


def overdue_orders(db: Tables, as_of: str = ORDER_AS_OF) -> DataFrame:
    """Unreceived orders past their due date with whole days late, earliest due first."""
    now = X.ntz(as_of)
    headers = db["purchase_orders"].where(
        F.col("date_received").isNull() & F.col("date_due").isNotNull() & (F.col("date_due") < now))
    s = order_summary(db, headers)
    return (s.withColumn("days_late", X.days_late("date_due", now))
            .select("order_id", "supplier_id", "supplier", "order_number", "date_due", "total_cost",
                    "line_count", "days_late")
            .orderBy("date_due", "order_id"))


def overdue_by_supplier(db: Tables, as_of: str = ORDER_AS_OF) -> DataFrame:
    """Per supplier: overdue orders, their lines, exact header cost and the worst lateness."""
    now = X.ntz(as_of)
    late = db["purchase_orders"].where(F.col("date_received").isNull() & (F.col("date_due") < now)).select(
        "order_id", "supplier_id", "date_due", "total_cost")
    counts = (db["po_lines"].join(late.select("order_id"), "order_id", "left_semi")
              .groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count")))
    # Names are joined to one row per supplier, so one with very many orders needs no task of its own.
    totals = (late.join(counts, "order_id").groupBy("supplier_id")
              .agg(F.count(F.lit(1)).alias("overdue_orders"), F.sum("line_count").cast("bigint").alias("lines"),
                   money_sum("total_cost").alias("total_cost"), F.max(X.days_late("date_due", now)).alias("max_days_late")))
    names = db["plant_suppliers"].select(F.col("supplier_id").alias("s_supplier_id"), "supplier")
    return totals.join(names, F.col("supplier_id") == F.col("s_supplier_id"), "left").select(
        "supplier_id", "supplier", "overdue_orders", "lines", "total_cost", "max_days_late")


def weekly_timeline(db: Tables, as_of: str = ORDER_AS_OF) -> DataFrame:
    """Orders with a due date that are not overdue, under the Monday-Sunday week they fall due."""
    now = X.ntz(as_of)
    headers = db["purchase_orders"].where(
        F.col("date_due").isNotNull() & (F.col("date_received").isNotNull() | (F.col("date_due") >= now)))
    s = order_summary(db, headers)
    return (s.select("order_id", "supplier", "date_due",
                     X.order_status("date_received", "date_due", now).alias("status"),
                     X.week_start("date_due").alias("week_start"),
                     X.week_end("date_due").alias("week_end"))
            .orderBy("week_start", "date_due", "order_id"))


def order_kpis(db: Tables) -> DataFrame:
    """Order count, exact summed header cost, pending and received counts over all summaries."""
    lines = db["po_lines"].select("order_id")
    orders = db["purchase_orders"].join(lines, "order_id", "left_semi")
    return orders.agg(
        F.count(F.lit(1)).alias("order_count"),
        money_sum("total_cost").alias("total_cost"),
        F.count_if(F.col("date_received").isNull()).alias("pending_count"),
        F.count_if(F.col("date_received").isNotNull()).alias("received_count"))


def first_allocation_site(db: Tables, lines: DataFrame, default: str = "?") -> DataFrame:
    """Per line in ``lines``: the site name of its lowest-keyed allocation, ``default`` if none."""
    alloc = db["line_allocations"].join(lines.select("order_item_id"), "order_item_id", "left_semi")
    first = alloc.groupBy("order_item_id").agg(
        F.min_by("location_id", "order_item_destination_id").alias("__first_loc"))
    sites = lookup(db, "grow_sites", "location_id", "location",
                   rename={"location_id": "__loc", "location": "__name"})
    first = (first.join(sites, F.col("__first_loc") == F.col("__loc"), "left")
             .select("order_item_id", F.col("__name").alias("__first_site")))
    return (lines.join(first, "order_item_id", "left")
            .withColumn("location_name", F.coalesce("__first_site", F.lit(default)))
            .drop("__first_site"))


def _open_2026_lines(db: Tables, search: str | None) -> DataFrame:
    headers = db["purchase_orders"].where(
        F.col("date_received").isNull() & (F.col("date_placed") >= X.ntz("2026-01-01"))
        & (F.col("date_placed") < X.ntz("2027-01-01"))).select("order_id")
    lines = R.lines_of_orders(db["po_lines"], headers).select(
        "order_item_id", "order_id", "item_id", "item_code", "number_of_units", "received")
    cat = lookup(db, "plant_catalog", "item_id", "item", "variety", rename={"item_id": "c_item_id"})
    lines = (lines.join(cat, F.col("item_id") == F.col("c_item_id"), "left")
             .select("order_item_id", "order_id", "item", "variety", "item_code", "number_of_units",
                     "received"))
    return R.text_search(lines, ["item", "variety", "item_code"], search)


def order_lines_browse(db: Tables, search: str | None = "salvia|blue", limit: int = 200) -> DataFrame:
    """Lines of unreceived 2026 orders matching the search, with the first allocation's site."""
    lines = _open_2026_lines(db, search)
    lines = R.top_k(lines, ["order_id", "order_item_id"], limit)
    out = first_allocation_site(db, lines)
    return out.select("order_item_id", "order_id", "item", "variety", "item_code", "number_of_units",
                      "received", "location_name").orderBy("order_id", "order_item_id")


def line_match_counts(db: Tables, search: str | None = "salvia|blue") -> DataFrame:
    """How many lines match the line search, across how many orders, before any limit."""
    return _open_2026_lines(db, search).agg(
        F.count(F.lit(1)).alias("matching_lines"),
        F.countDistinct("order_id").alias("matching_orders"))


def allocation_sites(db: Tables, lines: DataFrame) -> DataFrame:
    """Per line: the site names of its allocations in allocation-key order (``?`` when missing)."""
    alloc = db["line_allocations"].join(lines.select("order_item_id"), "order_item_id", "left_semi")
    sites = lookup(db, "grow_sites", "location_id", "location",
                   rename={"location_id": "__loc", "location": "__name"})
    named = alloc.join(sites, alloc["location_id"] == F.col("__loc"), "left").select(
        "order_item_id", "order_item_destination_id", F.coalesce("__name", F.lit("?")).alias("__site"))
    return named.groupBy("order_item_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("order_item_destination_id", "__site"))),
                    lambda s: s["__site"]).alias("sites"))


def receiving_worklist(db: Tables, limit: int = 25) -> DataFrame:
    """Lines of the newest pending orders with label, quantity, received flag and allocation sites."""
    pending = order_summary(db, db["purchase_orders"].where(F.col("date_received").isNull()))
    top = R.top_k(pending.select("order_id", "date_placed"),
                  [F.col("date_placed").desc_nulls_last(), "order_id"], limit)
    lines = R.lines_of_orders(db["po_lines"], top).select(
        "order_id", "order_item_id", "item_id", "number_of_units", "received")
    cat = lookup(db, "plant_catalog", "item_id", "item", "variety", "color", rename={"item_id": "c_item_id"})
    lines = lines.join(cat, F.col("item_id") == F.col("c_item_id"), "left")
    sites = allocation_sites(db, lines)
    return (lines.join(sites, "order_item_id", "left")
            .select("order_id", "order_item_id",
                    X.item_label("item", "variety", "color").alias("item_label"),
                    "number_of_units", "received",
                    F.coalesce("sites", F.array().cast("array<string>")).alias("sites")))


def order_unit_breakdown(db: Tables) -> DataFrame:
    """Per order and unit text: the number of lines that state a quantity (a count, not a sum)."""
    lines = R.lines_of_orders(db["po_lines"], db["purchase_orders"]).where(F.col("unit").isNotNull())
    return lines.groupBy("order_id", "unit").agg(F.count("number_of_units").alias("quantity_count"))


ALLOCATION_STRUCT = "array<struct<order_item_destination_id:bigint,location_id:bigint,count:bigint,unit_id:bigint>>"


def nest_order_lines(db: Tables) -> DataFrame:
    """Each order with lines as one record: its lines sorted by key, each with sorted allocations."""
    alloc = db["line_allocations"].select("order_item_id", "order_item_destination_id", "location_id",
                                          "count", "unit_id")
    per_line = R.nest_children(alloc, "order_item_id", "order_item_destination_id",
                               ["location_id", "count", "unit_id"], "allocations")
    lines = R.lines_of_orders(db["po_lines"], db["purchase_orders"]).select(
        "order_id", "order_item_id", "item_id", "number_of_units", "received")
    lines = (lines.join(per_line, "order_item_id", "left")
             .withColumn("allocations", F.coalesce("allocations", F.array().cast(ALLOCATION_STRUCT))))
    return R.nest_children(lines, "order_id", "order_item_id",
                           ["item_id", "number_of_units", "received", "allocations"], "lines")


def order_detail(db: Tables, order_id: int | None = None) -> DataFrame:
    """All view rows of one order; by default the existing order with the most lines."""
    if order_id is None:
        counts = (R.lines_of_orders(db["po_lines"], db["purchase_orders"])
                  .groupBy("order_id").agg(F.count("order_item_id").alias("n")))
        chosen = R.top_k(counts, [F.col("n").desc(), "order_id"], 1).select("order_id")
    else:
        chosen = db["purchase_orders"].where(F.col("order_id") == order_id).select("order_id").limit(1)
    lines = db["po_lines"].join(F.broadcast(chosen), "order_id", "left_semi")
    v = orders_view(db, lines)
    return v.select("order_id", "order_item_id", "item", "number_of_units", "order_item_destination_id",
                    "location_name", "destination_count")


def first_allocation_rows(db: Tables) -> DataFrame:
    """The orders view collapsed to one row per line, keeping its lowest allocation."""
    first = R.first_by_unique(db["line_allocations"], "order_item_id", "order_item_destination_id").select(
        F.col("order_item_id").alias("__line"), "order_item_destination_id", F.col("location_id").alias("__site"),
        F.col("count").alias("destination_count"))
    orders = db["purchase_orders"].select(F.col("order_id").alias("__order"))
    sites = lookup(db, "grow_sites", "location_id")
    return (db["po_lines"].select("order_item_id", F.col("order_id").alias("__of"))
            .join(orders, F.col("__of") == F.col("__order"), "left").join(first, F.col("order_item_id") == F.col("__line"), "left")
            .join(sites, F.col("__site") == F.col("location_id"), "left")
            .select("order_item_id", F.col("__order").alias("order_id"), "order_item_destination_id", "location_id",
                    "destination_count"))


def order_summary_extended(db: Tables) -> DataFrame:
    """Per order with lines: its supplier's comments and the received flag of the first line that has one."""
    flags = (db["po_lines"].where(F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("__order"))
             .agg(F.min_by("received", F.when(F.col("received").isNotNull(), F.col("order_item_id"))).alias("first_line_received")))
    notes = db["plant_suppliers"].select(F.col("supplier_id").alias("__supplier"), "supplier_comments")
    return (db["purchase_orders"].select("order_id", "supplier_id").join(flags, F.col("order_id") == F.col("__order"))
            .join(notes, F.col("supplier_id") == F.col("__supplier"), "left")
            .select("order_id", "supplier_comments", "first_line_received"))


def lines_by_key(db: Tables, keys: DataFrame) -> DataFrame:
    """The order lines with the distinct non-NULL ``order_item_id`` of ``keys``; ``found`` is false for unknown ones."""
    lines = db["po_lines"].select(F.col("order_item_id").alias("__line"), "order_id", "item_id", "unit", "number_of_units", "received")
    asked = keys.where(F.col("order_item_id").isNotNull()).select("order_item_id").distinct()
    return asked.join(lines, F.col("order_item_id") == F.col("__line"), "left").select(
        "order_item_id", F.col("__line").isNotNull().alias("found"), "order_id", "item_id", "unit", "number_of_units", "received")


def lines_in_season(db: Tables, season: str = "2025") -> DataFrame:
    """All lines of the orders whose season text equals ``season``."""
    orders = db["purchase_orders"].where(F.col("growing_season") == season)
    return R.lines_of_orders(db["po_lines"], orders).select(
        "order_item_id", "order_id", "item_id", "number_of_units", "received")


def lines_of_items(db: Tables, names: Sequence[str] = ("Salvia", "Aster")) -> DataFrame:
    """Order lines whose item has one of ``names`` (one name may cover many item keys)."""
    lines = R.filter_by_dimension(db["po_lines"], db["plant_catalog"], "item_id", "item", list(names))
    return lines.select("order_item_id", "order_id", "item_id", "number_of_units", "unit_price", "received")


def allocation_site_names(db: Tables) -> DataFrame:
    """Allocations with site keys replaced by names, ``?`` for an unknown site."""
    alloc = db["line_allocations"].select("order_item_destination_id", "order_item_id", "location_id")
    sites = lookup(db, "grow_sites", "location_id", "location")
    return (R.decode_keys(alloc, sites, "location_id", "location", "location_name", "?")
            .select("order_item_destination_id", "order_item_id", "location_name"))


# --- jobs over a data folder ------------------------------------------------------

ORDER_TABLES = ("purchase_orders", "po_lines", "plant_suppliers")
VIEW_TABLES = ("po_lines", "plant_catalog", "plant_types", "line_allocations", "pack_units", "grow_sites",
               "purchase_orders", "plant_suppliers")


def run_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_summary(read_tables(spark, data_dir, ORDER_TABLES))


def run_orders_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_browse(read_tables(spark, data_dir, ORDER_TABLES))


def run_orders_display(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_display(orders_browse(read_tables(spark, data_dir, ORDER_TABLES)))


def run_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return overdue_orders(read_tables(spark, data_dir, ORDER_TABLES)).drop("supplier_id")


def run_overdue_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return overdue_by_supplier(read_tables(spark, data_dir, ORDER_TABLES))


def run_weekly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_timeline(read_tables(spark, data_dir, ORDER_TABLES))


def run_order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_kpis(read_tables(spark, data_dir, ORDER_TABLES))


def run_order_lines_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_lines_browse(read_tables(spark, data_dir, VIEW_TABLES))


def run_line_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_match_counts(read_tables(spark, data_dir, VIEW_TABLES))


def run_receiving_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return receiving_worklist(read_tables(spark, data_dir, VIEW_TABLES))


def run_order_unit_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_unit_breakdown(read_tables(spark, data_dir, ORDER_TABLES))


def run_nest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return nest_order_lines(read_tables(spark, data_dir, VIEW_TABLES))


def run_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_detail(read_tables(spark, data_dir, VIEW_TABLES))


def run_orders_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_view(read_tables(spark, data_dir, VIEW_TABLES))


def run_order_summary_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_summary_extended(read_tables(spark, data_dir, ("purchase_orders", "po_lines", "plant_suppliers")))


def run_line_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the order lines that line receipts name."""
    return lines_by_key(read_tables(spark, data_dir, ("po_lines",)), spark.read.parquet(f"{data_dir}/line_receipts.parquet"))


ORDER_SUMMARY_EXTENDED_SQL = """
SELECT o.order_id, s.supplier_comments, l.received AS first_line_received
FROM purchase_orders o
JOIN (SELECT order_id, arg_min(received, order_item_id) FILTER (WHERE received IS NOT NULL) AS received
      FROM po_lines GROUP BY order_id) l ON l.order_id = o.order_id
LEFT JOIN plant_suppliers s ON s.supplier_id = o.supplier_id
"""

LINE_LOOKUP_SQL = """
SELECT k.order_item_id, l.order_item_id IS NOT NULL AS found, l.order_id, l.item_id, l.unit, l.number_of_units, l.received
FROM (SELECT DISTINCT order_item_id FROM line_receipts WHERE order_item_id IS NOT NULL) k
LEFT JOIN po_lines l ON l.order_item_id = k.order_item_id
"""


def run_first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_allocation_rows(read_tables(spark, data_dir, VIEW_TABLES))


def run_lines_of_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_in_season(read_tables(spark, data_dir, ORDER_TABLES))


def run_filter_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_of_items(read_tables(spark, data_dir, ("po_lines", "plant_catalog")))


def run_decode_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation_site_names(read_tables(spark, data_dir, ("line_allocations", "grow_sites")))


# --- reference SQL (DuckDB dialect) for tests ----------------------------------------

ORDER_SUMMARY_SQL = """
SELECT o.order_id, o.supplier_id, s.supplier, o.date_placed, o.date_due, o.date_received,
       o.order_number, o.tracking_number, o.total_cost, o.growing_season, o.order_comments,
       c.line_count
FROM purchase_orders o
JOIN (SELECT order_id, COUNT(DISTINCT order_item_id) AS line_count
      FROM po_lines WHERE order_id IS NOT NULL GROUP BY order_id) c ON c.order_id = o.order_id
LEFT JOIN plant_suppliers s ON s.supplier_id = o.supplier_id
"""

ORDERS_BROWSE_SQL = f"""
WITH summary AS ({ORDER_SUMMARY_SQL})
SELECT order_id, supplier, order_number, date_placed, date_due, date_received, total_cost, line_count,
       CASE WHEN date_received IS NOT NULL THEN 'received'
            WHEN date_due < TIMESTAMP '2026-06-15 12:00:00' THEN 'overdue' ELSE 'pending' END AS status
FROM summary
WHERE date_received IS NULL
  AND date_placed >= TIMESTAMP '2025-01-01 00:00:00' AND date_placed <= TIMESTAMP '2026-06-01 00:00:00'
  AND (coalesce(regexp_matches(supplier, 'farm|seed', 'i'), false)
       OR coalesce(regexp_matches(order_number, 'farm|seed', 'i'), false)
       OR coalesce(regexp_matches(order_comments, 'farm|seed', 'i'), false))
ORDER BY date_placed DESC NULLS LAST, date_due DESC NULLS LAST, order_id
LIMIT 25
"""

OVERDUE_ORDERS_SQL = f"""
WITH summary AS ({ORDER_SUMMARY_SQL})
SELECT order_id, supplier, order_number, date_due, total_cost, line_count,
       CAST(floor(epoch(TIMESTAMP '2026-06-15 12:00:00' - date_due) / 86400) AS BIGINT) AS days_late
FROM summary
WHERE date_received IS NULL AND date_due IS NOT NULL AND date_due < TIMESTAMP '2026-06-15 12:00:00'
ORDER BY date_due, order_id
"""

OVERDUE_BY_SUPPLIER_SQL = f"""
WITH summary AS ({ORDER_SUMMARY_SQL}),
overdue AS (
  SELECT *, CAST(floor(epoch(TIMESTAMP '2026-06-15 12:00:00' - date_due) / 86400) AS BIGINT) AS days_late
  FROM summary
  WHERE date_received IS NULL AND date_due IS NOT NULL AND date_due < TIMESTAMP '2026-06-15 12:00:00')
SELECT supplier_id, max(supplier) AS supplier, count(*) AS overdue_orders,
       CAST(sum(line_count) AS BIGINT) AS lines,
       CAST(coalesce(sum(CAST(total_cost AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS total_cost,
       max(days_late) AS max_days_late
FROM overdue GROUP BY supplier_id
"""

WEEKLY_TIMELINE_SQL = f"""
WITH summary AS ({ORDER_SUMMARY_SQL})
SELECT order_id, supplier, date_due,
       CASE WHEN date_received IS NOT NULL THEN 'received'
            WHEN date_due < TIMESTAMP '2026-06-15 12:00:00' THEN 'overdue' ELSE 'pending' END AS status,
       CAST(date_trunc('week', date_due) AS DATE) AS week_start,
       CAST(date_trunc('week', date_due) AS DATE) + 6 AS week_end
FROM summary
WHERE date_due IS NOT NULL
  AND (date_received IS NOT NULL OR date_due >= TIMESTAMP '2026-06-15 12:00:00')
"""

ORDER_KPIS_SQL = f"""
WITH summary AS ({ORDER_SUMMARY_SQL})
SELECT count(*) AS order_count,
       CAST(coalesce(sum(CAST(total_cost AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS total_cost,
       count(*) FILTER (WHERE date_received IS NULL) AS pending_count,
       count(*) FILTER (WHERE date_received IS NOT NULL) AS received_count
FROM summary
"""

_OPEN_2026_LINES_SQL = """
SELECT l.order_item_id, l.order_id, c.item, c.variety, l.item_code, l.number_of_units, l.received
FROM po_lines l
LEFT JOIN plant_catalog c ON c.item_id = l.item_id
WHERE l.order_id IN (SELECT order_id FROM purchase_orders
                     WHERE date_received IS NULL AND year(date_placed) = 2026)
  AND (coalesce(regexp_matches(c.item, 'salvia|blue', 'i'), false)
       OR coalesce(regexp_matches(c.variety, 'salvia|blue', 'i'), false)
       OR coalesce(regexp_matches(l.item_code, 'salvia|blue', 'i'), false))
"""

ORDER_LINES_BROWSE_SQL = f"""
WITH m AS ({_OPEN_2026_LINES_SQL}),
firsts AS (
  SELECT order_item_id, arg_min_null(location_id, order_item_destination_id) AS location_id
  FROM line_allocations GROUP BY order_item_id)
SELECT m.order_item_id, m.order_id, m.item, m.variety, m.item_code, m.number_of_units, m.received,
       coalesce(g.location, '?') AS location_name
FROM m LEFT JOIN firsts f ON f.order_item_id = m.order_item_id
LEFT JOIN grow_sites g ON g.location_id = f.location_id
ORDER BY m.order_id, m.order_item_id
LIMIT 200
"""

LINE_MATCH_COUNTS_SQL = f"""
WITH m AS ({_OPEN_2026_LINES_SQL})
SELECT count(*) AS matching_lines, count(DISTINCT order_id) AS matching_orders FROM m
"""

ORDER_UNIT_BREAKDOWN_SQL = """
SELECT order_id, unit, count(number_of_units) AS quantity_count
FROM po_lines
WHERE unit IS NOT NULL AND order_id IN (SELECT order_id FROM purchase_orders)
GROUP BY order_id, unit
"""

RECEIVING_WORKLIST_SQL = f"""
WITH summary AS ({ORDER_SUMMARY_SQL}),
top AS (SELECT order_id FROM summary WHERE date_received IS NULL
        ORDER BY date_placed DESC NULLS LAST, order_id LIMIT 25),
sites AS (
  SELECT a.order_item_id,
         list(coalesce(g.location, '?') ORDER BY a.order_item_destination_id) AS sites
  FROM line_allocations a LEFT JOIN grow_sites g ON g.location_id = a.location_id
  GROUP BY a.order_item_id)
SELECT l.order_id, l.order_item_id,
       concat_ws(' ', coalesce(c.item, 'Unknown'), '- ' || c.variety, '(' || c.color || ')') AS item_label,
       l.number_of_units, l.received, coalesce(s.sites, []::VARCHAR[]) AS sites
FROM po_lines l
LEFT JOIN plant_catalog c ON c.item_id = l.item_id
LEFT JOIN sites s ON s.order_item_id = l.order_item_id
WHERE l.order_id IN (SELECT order_id FROM top)
"""

ORDERS_VIEW_SQL = """
SELECT l.order_item_id, l.item_id, l.item_code, l.unit, l.unit_price, l.number_of_units, l.received,
       l.order_comments AS order_item_comments, c.item, c.variety, c.color, t.type AS item_type_name,
       a.order_item_destination_id, a.count AS destination_count, a.unit_id AS destination_unit_id,
       u.unit_type AS destination_unit_type, u.unit_size AS destination_unit_size,
       g.location_id, g.location AS location_name, o.order_id, o.date_placed, o.date_due,
       o.date_received, o.order_number, o.tracking_number, o.order_comments, o.total_cost,
       o.growing_season, s.supplier_id, s.supplier, s.supplier_type
FROM po_lines l
LEFT JOIN plant_catalog c ON c.item_id = l.item_id
LEFT JOIN plant_types t ON t.type_id = c.type_id
LEFT JOIN line_allocations a ON a.order_item_id = l.order_item_id
LEFT JOIN pack_units u ON u.unit_id = a.unit_id
LEFT JOIN grow_sites g ON g.location_id = a.location_id
LEFT JOIN purchase_orders o ON o.order_id = l.order_id
LEFT JOIN plant_suppliers s ON s.supplier_id = o.supplier_id
"""

ORDER_DETAIL_SQL = f"""
WITH v AS ({ORDERS_VIEW_SQL}),
chosen AS (
  SELECT order_id FROM po_lines WHERE order_id IN (SELECT order_id FROM purchase_orders)
  GROUP BY order_id ORDER BY count(DISTINCT order_item_id) DESC, order_id LIMIT 1)
SELECT order_id, order_item_id, item, number_of_units, order_item_destination_id, location_name,
       destination_count
FROM v WHERE order_id = (SELECT order_id FROM chosen)
"""

FIRST_ROW_PER_KEY_SQL = f"""
WITH v AS ({ORDERS_VIEW_SQL})
SELECT order_item_id, order_id, order_item_destination_id, location_id, destination_count
FROM v
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY order_item_destination_id NULLS LAST) = 1
"""

LINES_OF_ORDERS_SQL = """
SELECT order_item_id, order_id, item_id, number_of_units, received
FROM po_lines WHERE order_id IN (SELECT order_id FROM purchase_orders WHERE growing_season = '2025')
"""

FILTER_BY_DIMENSION_SQL = """
SELECT order_item_id, order_id, item_id, number_of_units, unit_price, received
FROM po_lines WHERE item_id IN (SELECT item_id FROM plant_catalog WHERE item IN ('Salvia', 'Aster'))
"""

DECODE_KEYS_SQL = """
SELECT a.order_item_destination_id, a.order_item_id, coalesce(g.location, '?') AS location_name
FROM line_allocations a LEFT JOIN grow_sites g ON g.location_id = a.location_id
"""

NEST_ORDER_LINES_SQL = """
WITH a AS (
  SELECT order_item_id,
         list({'order_item_destination_id': order_item_destination_id, 'location_id': location_id,
               'count': count, 'unit_id': unit_id} ORDER BY order_item_destination_id) AS allocations
  FROM line_allocations GROUP BY order_item_id),
l AS (
  SELECT l.order_id, l.order_item_id, l.item_id, l.number_of_units, l.received,
         coalesce(a.allocations, []) AS allocations
  FROM po_lines l LEFT JOIN a ON a.order_item_id = l.order_item_id
  WHERE l.order_id IN (SELECT order_id FROM purchase_orders))
SELECT order_id,
       list({'order_item_id': order_item_id, 'item_id': item_id, 'number_of_units': number_of_units,
             'received': received, 'allocations': allocations} ORDER BY order_item_id) AS lines
FROM l GROUP BY order_id
"""

ORDERS_DISPLAY_SQL = f"""
WITH b AS ({ORDERS_BROWSE_SQL})
SELECT order_id, coalesce(supplier, 'Unknown') AS supplier, coalesce(order_number, 'N/A') AS order_number,
       coalesce(strftime(date_placed, '%b %d, %Y'), 'Not set') AS placed,
       coalesce(strftime(date_due, '%b %d, %Y'), 'Not set') AS due,
       coalesce(strftime(date_received, '%b %d, %Y'), 'Not set') AS received,
       CASE WHEN total_cost IS NULL THEN 'N/A'
            ELSE '$' || format('{{:,.2f}}', total_cost) END AS cost,
       status
FROM b
"""
