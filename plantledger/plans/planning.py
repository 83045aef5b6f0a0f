"""Planning reports: stock to expect, demand, next season's orders, and what goes wrong on the way.

Fact tables are summed per key before they meet other tables.  Where a row needs
the latest of many earlier ones, such as the delivery that a discard came from,
both are put in one order and looked up in parallel, so that a popular item is
spread over tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.functions import columns as X
from plantledger.operators import relational as R
from plantledger.plans.field_logs import LOG_AS_OF, quantity_sql
from plantledger.plans.views import Tables
from plantledger.sources.store import job_output, write_table
from plantledger.sources.tables import read_tables


def expected_stock(db: Tables, as_of: str = LOG_AS_OF) -> DataFrame:
    """Per item and unit: the counts of the day it was last counted, and what came and went on later days.

    Log rows after ``as_of`` or without date, item or unit are left out, as are
    re-exported copies.  Received stock is what was allocated of order lines,
    dated by the order's received date.
    """
    def by_day(log: str, key: str, ts: str, out: str) -> DataFrame:
        rows = db[log].select(key, ts, "item_id", "unit_id", "number_of_units").distinct()
        return (rows.where((F.col(ts) <= X.ntz(as_of)) & F.col("item_id").isNotNull() & F.col("unit_id").isNotNull())
                .groupBy("item_id", "unit_id", F.to_date(ts).alias("day")).agg(F.sum(X.parse_quantity("number_of_units")).alias(out)))

    counted = (by_day("stock_counts", "inventory_id", "date_counted", "counted").groupBy("item_id", "unit_id")
               .agg(F.max("day").alias("last_counted"), F.max_by("counted", "day").alias("counted")))
    orders = db["purchase_orders"].where(F.col("date_received") <= X.ntz(as_of)).select("order_id", F.to_date("date_received").alias("day"))
    received = (db["line_allocations"].where("unit_id IS NOT NULL AND count IS NOT NULL").select("order_item_id", "unit_id", "count")
                .join(db["po_lines"].where("item_id IS NOT NULL").select("order_item_id", "order_id", "item_id"), "order_item_id")
                .join(orders, "order_id").groupBy("item_id", "unit_id", "day").agg(F.sum("count").cast("double").alias("received")))
    moves = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        by_day("planting_log", "planting_id", "date_planted", "planted"), by_day("discard_log", "pitch_id", "date_pitched", "discarded"),
        received])
    later = (moves.join(counted.select("item_id", "unit_id", "last_counted"), ["item_id", "unit_id"]).where("day > last_counted")
             .groupBy("item_id", "unit_id").agg(*[F.sum(c).alias(c) for c in ("planted", "received", "discarded")]))
    zero = {c: F.coalesce(c, F.lit(0.0)) for c in ("planted", "received", "discarded")}
    return counted.join(later, ["item_id", "unit_id"], "left").select(
        "item_id", "unit_id", "last_counted", "counted", *[v.alias(c) for c, v in zero.items()],
        (F.col("counted") + zero["planted"] + zero["received"] - zero["discarded"]).alias("expected"))


def discards_by_supplier(db: Tables) -> DataFrame:
    """Discards, their quantity and the mean days kept per supplier of the delivery that each most likely came from.

    That is the delivery of the item received last at or before the discard; of
    those received at one instant, the line with the highest key.  Discards
    without such a delivery count under a NULL supplier.
    """
    received = db["purchase_orders"].where("date_received IS NOT NULL").select("order_id", "date_received", "supplier_id")
    deliveries = db["po_lines"].where("item_id IS NOT NULL").select("order_item_id", "order_id", "item_id").join(received, "order_id").select(
        "item_id", F.struct(F.col("date_received").alias("at"), F.lit(0).alias("kind"), F.col("order_item_id").alias("id")).alias("place"),
        F.struct("date_received", "supplier_id").alias("delivery"))
    discards = db["discard_log"].select("pitch_id", "date_pitched", "item_id", "number_of_units").distinct().withColumn(
        "qty", X.parse_quantity("number_of_units"))
    datable = F.col("item_id").isNotNull() & F.col("date_pitched").isNotNull()
    placed = discards.where(datable).select(
        "item_id", F.struct(F.col("date_pitched").alias("at"), F.lit(1).alias("kind"), F.col("pitch_id").alias("id")).alias("place"), "qty")
    found = R.last_before(placed.unionByName(deliveries, allowMissingColumns=True), ["item_id"], "place", {"latest": F.col("delivery")})
    charged = found.where("place.kind = 1").select("qty", F.col("place.at").alias("at"), "latest.*").unionByName(
        discards.where(~datable).select("qty"), allowMissingColumns=True)
    kept = F.timestamp_diff("MICROSECOND", "date_received", "at") / F.lit(86_400_000_000.0)
    return charged.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("discards"), F.sum("qty").alias("quantity"), F.avg(kept).alias("mean_days_kept"))


def items_ordered_together(db: Tables, minimum: int = 5) -> DataFrame:
    """Pairs of items found in at least ``minimum`` orders, and how much more often than by chance.

    Items in fewer orders are left out before pairs are formed, since no pair of
    theirs can qualify.
    """
    bought = db["po_lines"].where("order_id IS NOT NULL AND item_id IS NOT NULL").select("order_id", "item_id").distinct()
    orders = bought.agg(F.count_distinct("order_id").alias("orders"))
    per_item = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= minimum)
    often = bought.join(per_item.select("item_id"), "item_id", "left_semi")
    a, b = (often.select("order_id", F.col("item_id").alias(name)) for name in ("item_a", "item_b"))
    pairs = (a.join(b, "order_id").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_both"))
             .where(F.col("orders_both") >= minimum))
    for side in ("a", "b"):
        pairs = pairs.join(per_item.select(F.col("item_id").alias(f"item_{side}"), F.col("n").alias(f"orders_{side}")), f"item_{side}")
    lift = F.col("orders_both").cast("double") * F.col("orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(F.broadcast(orders)).select("item_a", "item_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def delivery_problems(db: Tables) -> DataFrame:
    """Noted order lines per growing season, shipper and kind of note, beside all lines, and the money affected."""
    key = ["growing_season_id", "shipper_id"]
    lines = db["po_lines"].join(db["purchase_orders"].select("order_id", *key), "order_id")
    value = F.coalesce(F.col("unit_price") * X.quantity_value("number_of_units"), F.lit(0.0))
    counts = lines.groupBy(*key, "order_note").agg(F.count(F.lit(1)).alias("noted_lines"), F.sum(value).alias("value"))
    all_lines = counts.groupBy(*[F.col(c).alias(f"a_{c}") for c in key]).agg(F.sum("noted_lines").alias("all_lines"))
    return (counts.where("order_note <> 0").join(all_lines, [F.col(c).eqNullSafe(F.col(f"a_{c}")) for c in key])
            .select(*key, "order_note", "noted_lines", "all_lines", "value"))


def next_season_orders(db: Tables, year: int = 2026) -> tuple[DataFrame, DataFrame]:
    """Draft orders from what growers typed as 'to order' on the lines of ``year``.  Returns ``(drafts, refused)``.

    Each supplier gets one order with a line per item and unit; units are told
    apart trimmed and in lower case.  The price is that of the newest line that
    has one.  Wishes for unknown or inactive items, or from unknown suppliers, are
    refused with the reason.
    """
    placed = (F.col("date_placed") >= X.ntz(f"{year}-01-01 00:00:00")) & (F.col("date_placed") < X.ntz(f"{year + 1}-01-01 00:00:00"))
    items = db["plant_catalog"].select(F.col("item_id").alias("c_item_id"), F.coalesce("inactive", F.lit(False)).alias("inactive"))
    suppliers = db["plant_suppliers"].select(F.col("supplier_id").alias("s_supplier_id"))
    wishes = (db["po_lines"].select("order_item_id", "order_id", "item_id", "unit", "unit_price", X.quantity_value("to_order").alias("quantity"))
              .where("quantity > 0").join(db["purchase_orders"].where(placed).select("order_id", "supplier_id"), "order_id")
              .join(items, F.col("item_id") == F.col("c_item_id"), "left")
              .join(suppliers, F.col("supplier_id") == F.col("s_supplier_id"), "left")
              .withColumn("unit", X.empty_to_null(F.lower(X.strip_whitespace("unit"))))
              .withColumn("reason", F.when(F.col("c_item_id").isNull(), "unknown_item").when(F.col("inactive"), "inactive_item")
                          .when(F.col("s_supplier_id").isNull(), "unknown_supplier")))
    lines = wishes.where("reason IS NULL").groupBy("supplier_id", "item_id", "unit").agg(
        F.sum("quantity").alias("quantity"), F.max_by("unit_price", F.when(F.col("unit_price").isNotNull(), F.col("order_item_id"))).alias("unit_price"))
    keys = R.assign_ids(lines.select("supplier_id").distinct(), db["purchase_orders"], "order_id", ["supplier_id"])
    drafts = lines.join(keys, "supplier_id").select("order_id", "supplier_id", "item_id", "unit", "quantity", "unit_price")
    return drafts, wishes.where("reason IS NOT NULL").select("order_item_id", "item_id", "supplier_id", "quantity", "reason")


def monthly_units(db: Tables) -> DataFrame:
    """Units ordered per item and month of the order's placement; unreadable and negative quantities count as 0."""
    orders = db["purchase_orders"].where("date_placed IS NOT NULL").select("order_id", F.trunc("date_placed", "month").alias("month"))
    return (db["po_lines"].where("item_id IS NOT NULL").select("order_id", "item_id", F.greatest(X.parse_quantity("number_of_units"), F.lit(0.0)).alias("u"))
            .join(orders, "order_id").groupBy("item_id", "month").agg(F.sum("u").alias("units")))


def demand_forecast(units: DataFrame, start: str = "2025-09-01", years: int = 3) -> DataFrame:
    """Units of each item for the twelve months from ``start``, from :func:`monthly_units` before it.

    An item's rate is its monthly mean over the last ``years``; each calendar
    month scales it by that month's share of everything ordered in those years.
    A single item's months vary too much to be repeated one by one.
    """
    first = F.lit(start).cast("date")
    past = units.where(F.col("month") < first)
    recent = past.where(F.col("month") >= F.add_months(first, -12 * years))
    rates = recent.groupBy("item_id").agg((F.sum("units") / (12 * years)).alias("rate"))
    share = recent.groupBy(F.month("month").alias("m")).agg(F.sum("units").alias("of_month"))
    share = share.join(F.broadcast(recent.agg((F.sum("units") / 12).alias("of_mean")))).select(
        "m", F.coalesce(F.try_divide("of_month", "of_mean"), F.lit(0.0)).alias("season"))
    months = past.select("item_id").distinct().select("item_id", F.explode(F.sequence(first, F.add_months(first, 11), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (months.join(rates, "item_id", "left").join(F.broadcast(share), F.month("month") == F.col("m"), "left")
            .select("item_id", "month", F.coalesce(F.col("rate") * F.col("season"), F.lit(0.0)).alias("units")))


def forecast_errors(forecast: DataFrame, units: DataFrame) -> DataFrame:
    """One row: the summed squared ``error`` of ``forecast``, and the ``error_of_last_year`` if each month were repeated."""
    true = units.select("item_id", "month", F.col("units").alias("ordered"))
    last = units.select("item_id", F.add_months("month", 12).alias("month"), F.col("units").alias("before"))
    rows = forecast.join(true, ["item_id", "month"], "left").join(last, ["item_id", "month"], "left").fillna(0.0, ["ordered", "before"])
    return rows.agg(F.sum((F.col("units") - F.col("ordered")) ** 2).alias("error"), F.sum((F.col("before") - F.col("ordered")) ** 2).alias("error_of_last_year"))


# --- jobs over a data folder ------------------------------------------------------

def run_expected_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return expected_stock(read_tables(spark, data_dir, (
        "stock_counts", "planting_log", "discard_log", "purchase_orders", "po_lines", "line_allocations")))


def run_discards_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return discards_by_supplier(read_tables(spark, data_dir, ("discard_log", "po_lines", "purchase_orders")))


def run_items_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_ordered_together(read_tables(spark, data_dir, ("po_lines",)))


def run_delivery_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_problems(read_tables(spark, data_dir, ("po_lines", "purchase_orders")))


def run_next_season_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders and lines with next season's drafts appended, and the refused wishes; return the drafted lines."""
    db = read_tables(spark, data_dir, ("po_lines", "purchase_orders", "plant_catalog", "plant_suppliers"))
    out = job_output(spark, "next_season_orders")
    drafts, refused = next_season_orders(db)
    refused.write.parquet(f"{out}/refused.parquet")
    drafts = write_table(drafts, f"{out}/drafts.parquet")
    db["purchase_orders"].unionByName(drafts.select("order_id", "supplier_id").distinct(), allowMissingColumns=True).write.parquet(
        f"{out}/purchase_orders.parquet")
    lines = R.assign_ids(drafts, db["po_lines"], "order_item_id", ["order_id", "item_id", "unit"]).select(
        "order_item_id", "order_id", "item_id", "unit", "unit_price", F.col("quantity").cast("string").alias("number_of_units"),
        F.lit(False).alias("received"))
    db["po_lines"].unionByName(lines, allowMissingColumns=True).write.parquet(f"{out}/po_lines.parquet")
    return drafts


def run_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the forecast for later use, and its error beside that of repeating last year; return the forecast."""
    out = job_output(spark, "demand_forecast")
    units = write_table(monthly_units(read_tables(spark, data_dir, ("po_lines", "purchase_orders"))), f"{out}/monthly_units.parquet")
    forecast = write_table(demand_forecast(units), f"{out}/forecast.parquet")
    forecast_errors(forecast, units).write.parquet(f"{out}/errors.parquet")
    return forecast


# --- reference SQL (DuckDB dialect) for tests ----------------------------------------

_QTY = f"coalesce({quantity_sql('number_of_units')}, 0.0)"


def _moves_sql(log: str, key: str, ts: str) -> str:
    return (f"SELECT DISTINCT {key}, item_id, unit_id, CAST({ts} AS DATE) AS day, {_QTY} AS q FROM {log} "
            f"WHERE {ts} <= TIMESTAMP '{LOG_AS_OF}' AND item_id IS NOT NULL AND unit_id IS NOT NULL")


EXPECTED_STOCK_SQL = f"""
WITH c AS ({_moves_sql('stock_counts', 'inventory_id', 'date_counted')}),
p AS ({_moves_sql('planting_log', 'planting_id', 'date_planted')}),
d AS ({_moves_sql('discard_log', 'pitch_id', 'date_pitched')}),
r AS (SELECT l.item_id, a.unit_id, CAST(o.date_received AS DATE) AS day, coalesce(a.count, 0) AS q
      FROM line_allocations a JOIN po_lines l USING (order_item_id) JOIN purchase_orders o USING (order_id)
      WHERE o.date_received <= TIMESTAMP '{LOG_AS_OF}'),
k AS (SELECT item_id, unit_id, max(day) AS last_counted FROM c GROUP BY 1, 2),
s AS (SELECT k.*, (SELECT sum(q) FROM c WHERE c.item_id = k.item_id AND c.unit_id = k.unit_id AND day = last_counted) AS counted,
             coalesce((SELECT sum(q) FROM p WHERE p.item_id = k.item_id AND p.unit_id = k.unit_id AND day > last_counted), 0.0) AS planted,
             CAST(coalesce((SELECT sum(q) FROM r WHERE r.item_id = k.item_id AND r.unit_id = k.unit_id AND day > last_counted), 0) AS DOUBLE) AS received,
             coalesce((SELECT sum(q) FROM d WHERE d.item_id = k.item_id AND d.unit_id = k.unit_id AND day > last_counted), 0.0) AS discarded
      FROM k)
SELECT *, counted + planted + received - discarded AS expected FROM s
"""

DISCARDS_BY_SUPPLIER_SQL = f"""
WITH d AS (SELECT DISTINCT pitch_id, date_pitched, item_id, {_QTY} AS q FROM discard_log),
l AS (SELECT l.item_id, o.date_received, o.supplier_id, l.order_item_id FROM po_lines l JOIN purchase_orders o USING (order_id)
      WHERE o.date_received IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY l.item_id, o.date_received ORDER BY l.order_item_id DESC) = 1)
SELECT l.supplier_id, count(*) AS discards, sum(q) AS quantity, avg(epoch(d.date_pitched - l.date_received) / 86400) AS mean_days_kept
FROM d ASOF LEFT JOIN l ON d.item_id = l.item_id AND d.date_pitched >= l.date_received GROUP BY 1
"""

ITEMS_ORDERED_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, item_id FROM po_lines WHERE order_id IS NOT NULL AND item_id IS NOT NULL),
n AS (SELECT item_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS orders_both
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.item_id < y.item_id GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT item_a, item_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       orders_both * (SELECT count(DISTINCT order_id) FROM b)::DOUBLE / (a.n * b.n) AS lift
FROM p JOIN n a ON a.item_id = item_a JOIN n b ON b.item_id = item_b
"""

DELIVERY_PROBLEMS_SQL = f"""
WITH l AS (SELECT l.*, o.growing_season_id, o.shipper_id FROM po_lines l JOIN purchase_orders o USING (order_id))
SELECT growing_season_id, shipper_id, order_note, count(*) AS noted_lines,
       (SELECT count(*) FROM l a WHERE a.growing_season_id IS NOT DISTINCT FROM l.growing_season_id
                                   AND a.shipper_id IS NOT DISTINCT FROM l.shipper_id) AS all_lines,
       sum(coalesce(unit_price * {quantity_sql('number_of_units')}, 0.0)) AS value
FROM l WHERE order_note <> 0 GROUP BY 1, 2, 3
"""

NEXT_SEASON_ORDERS_SQL = f"""
WITH w AS (
  SELECT o.supplier_id, l.item_id, nullif(lower(trim(l.unit)), '') AS unit, l.unit_price, l.order_item_id, {quantity_sql('to_order')} AS q
  FROM po_lines l JOIN purchase_orders o USING (order_id) WHERE year(o.date_placed) = 2026),
g AS (
  SELECT supplier_id, item_id, unit, sum(q) AS quantity, arg_max(unit_price, order_item_id) FILTER (unit_price IS NOT NULL) AS unit_price
  FROM w WHERE q > 0 AND item_id IN (SELECT item_id FROM plant_catalog WHERE inactive IS DISTINCT FROM true)
    AND supplier_id IN (SELECT supplier_id FROM plant_suppliers) GROUP BY 1, 2, 3)
SELECT (SELECT max(order_id) FROM purchase_orders) + dense_rank() OVER (ORDER BY supplier_id) AS order_id,
       supplier_id, item_id, unit, quantity, unit_price
FROM g
"""
