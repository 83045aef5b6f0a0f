"""Maintenance jobs that change tables: bulk settings, purges, receiving dates and re-ordering.

Each job derives its requests from the tables with Spark, applies a
set-based operator from :mod:`plantledger.operators.changes` or
:mod:`plantledger.operators.receiving`, writes the new tables to a new
folder below the shared work folder and returns its report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.functions import columns as X
from plantledger.operators import changes as C
from plantledger.operators import receiving as RC
from plantledger.plans.orders import ORDER_AS_OF, overdue_orders
from plantledger.plans.views import Tables
from plantledger.schema import LOGS
from plantledger.sources.store import job_output, write_table
from plantledger.sources.tables import read_tables


def dead_items_of_year(db: Tables, year: int = 2026) -> DataFrame:
    """Distinct items discarded in ``year`` with a reason of class ``dead``."""
    d = db["discard_log"]
    return (d.where((F.col("date_pitched") >= X.ntz(f"{year}-01-01")) & (F.col("date_pitched") < X.ntz(f"{year + 1}-01-01"))
                    & (X.discard_reason_class("pitch_reason") == "dead")
                    & F.col("item_id").isNotNull())
            .select("item_id").distinct())


def stop_stocking_dead_items(db: Tables, year: int = 2026) -> tuple[DataFrame, DataFrame]:
    """Set should_stock false on every item discarded as dead in ``year``; report per requested key."""
    return C.bulk_set(db["plant_catalog"], "item_id", dead_items_of_year(db, year), {"should_stock": False})


def future_entry_keys(db: Tables, table: str, since: str = "2028-01-01 00:00:00") -> DataFrame:
    """Keys of log entries dated on or after ``since`` (mistyped years)."""
    _log, key, ts = LOGS[table]
    return db[table].where(F.col(ts) >= X.ntz(since)).select(key).distinct()


def dormant_suppliers(db: Tables, since: str = "2024-01-01 00:00:00") -> DataFrame:
    """Suppliers with no order placed on or after ``since`` (undated orders are not recent)."""
    recent = db["purchase_orders"].where(F.col("date_placed") >= X.ntz(since)).select("supplier_id").distinct()
    return db["plant_suppliers"].select("supplier_id").join(recent, "supplier_id", "left_anti")


def orders_placed_before(db: Tables, before: str = "2020-01-01 00:00:00") -> DataFrame:
    return db["purchase_orders"].where(F.col("date_placed") < X.ntz(before)).select("order_id")


def replace_overdue_orders(db: Tables, as_of: str = ORDER_AS_OF, due_days: int = 14):
    """Re-place every overdue order as a new order with the same supplier (by name) and lines."""
    now = X.ntz(as_of)
    placed = X.midnight(now)
    overdue = overdue_orders(db, as_of).select(F.col("order_id").alias("request_id"), "supplier")
    headers = overdue.select("request_id", "supplier", placed.alias("date_placed"),
                             F.date_add(F.to_date(now), due_days).cast("timestamp_ntz").alias("date_due"))
    src_lines = (db["po_lines"].join(overdue.select(F.col("request_id").alias("order_id")), "order_id", "left_semi")
                 .select(F.col("order_id").alias("request_id"), F.col("order_item_id").alias("line_seq"),
                         "item_id", "number_of_units"))
    return RC.create_orders(db["purchase_orders"], db["po_lines"], db["plant_suppliers"], headers, src_lines)


# --- jobs over a data folder ------------------------------------------------------

def run_bulk_set(spark: SparkSession, data_dir: str) -> DataFrame:
    db = read_tables(spark, data_dir, ("discard_log", "plant_catalog"))
    out = job_output(spark, "bulk_set")
    new, report = stop_stocking_dead_items(db)
    report = write_table(report, f"{out}/report.parquet")
    new.write.parquet(f"{out}/plant_catalog.parquet")
    report.agg(F.count(F.lit(1)).alias("requested"), F.count_if("matched").alias("matched")) \
        .write.parquet(f"{out}/summary.parquet")
    return report


def run_delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    db = read_tables(spark, data_dir, tuple(LOGS))
    out = job_output(spark, "delete_rows")
    parts = []
    for table, (log, key, _ts) in LOGS.items():
        remaining, report = C.delete_rows(db[table], key, future_entry_keys(db, table))
        remaining.write.parquet(f"{out}/{table}.parquet")
        parts.append(report.select(F.lit(log).alias("log"), F.col(key).alias("entry_id"), "found", "rows_deleted"))
    return write_table(reduce(DataFrame.unionByName, parts), f"{out}/report.parquet")


def run_delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    db = read_tables(spark, data_dir, ("plant_suppliers", "purchase_orders"))
    out = job_output(spark, "delete_restrict")
    remaining, report = C.delete_restrict(db, "plant_suppliers", "supplier_id", dormant_suppliers(db),
                                          [("purchase_orders", "supplier_id")])
    report = write_table(report.withColumnRenamed("references", "referencing_orders"), f"{out}/report.parquet")
    remaining.write.parquet(f"{out}/plant_suppliers.parquet")
    return report


def run_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    db = read_tables(spark, data_dir, ("purchase_orders", "po_lines", "line_allocations"))
    out = job_output(spark, "delete_cascade")
    new, report = C.delete_cascade(db, "purchase_orders", orders_placed_before(db))
    report = write_table(report, f"{out}/report.parquet")
    for t, df in new.items():
        df.write.parquet(f"{out}/{t}.parquet")
    return report


def run_delete_detach(spark: SparkSession, data_dir: str) -> DataFrame:
    db = read_tables(spark, data_dir, ("purchase_orders", "po_lines", "line_allocations"))
    out = job_output(spark, "delete_detach")
    new, report = C.delete_detach(db, "purchase_orders", orders_placed_before(db), [("po_lines", "order_id")])
    untouched = spark.createDataFrame([("line_allocations", 0, 0)],
                                      "table_name string, rows_deleted bigint, rows_detached bigint")
    report = write_table(report.unionByName(untouched), f"{out}/report.parquet")
    for t, df in new.items():
        df.write.parquet(f"{out}/{t}.parquet")
    return report


def run_receive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply receipts of single lines; write the new lines and return the changed ones."""
    db = read_tables(spark, data_dir, ("purchase_orders", "po_lines"))
    out = job_output(spark, "receive_lines")
    lines, received = RC.receive_lines(db["purchase_orders"], db["po_lines"],
                                    spark.read.parquet(f"{data_dir}/line_receipts.parquet"), X.ntz(ORDER_AS_OF))
    lines.write.parquet(f"{out}/po_lines.parquet")
    return write_table(received, f"{out}/received.parquet")


def run_set_order_received(spark: SparkSession, data_dir: str) -> DataFrame:
    db = read_tables(spark, data_dir, ("purchase_orders", "po_lines"))
    out = job_output(spark, "set_order_received")
    changes = RC.fully_received_orders(db["purchase_orders"], db["po_lines"]).withColumn("received", F.lit(True))
    new, outcomes = RC.set_order_received(db["purchase_orders"], changes, X.ntz(ORDER_AS_OF))
    outcomes = write_table(outcomes, f"{out}/outcomes.parquet")
    new.write.parquet(f"{out}/purchase_orders.parquet")
    return outcomes


def run_create_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    db = read_tables(spark, data_dir, ("purchase_orders", "po_lines", "plant_suppliers"))
    out = job_output(spark, "create_orders")
    orders, lines, placed, rejected = replace_overdue_orders(db)
    placed = write_table(placed.withColumnRenamed("request_id", "source_order_id")
                         .select("order_id", "source_order_id", "supplier_id", "date_placed", "date_due",
                                 "line_count"), f"{out}/placed.parquet")
    rejected.write.parquet(f"{out}/rejected.parquet")
    orders.write.parquet(f"{out}/purchase_orders.parquet")
    lines.write.parquet(f"{out}/po_lines.parquet")
    return placed


# --- reference SQL (DuckDB dialect) for tests ----------------------------------------

BULK_SET_SQL = """
WITH req AS (
  SELECT DISTINCT item_id FROM discard_log
  WHERE year(date_pitched) = 2026 AND item_id IS NOT NULL AND contains(lower(pitch_reason), 'dead'))
SELECT r.item_id, c.item_id IS NOT NULL AS matched, c.should_stock AS should_stock_before,
       CASE WHEN c.item_id IS NOT NULL THEN false END AS should_stock_after
FROM req r LEFT JOIN plant_catalog c ON c.item_id = r.item_id
"""

DELETE_ROWS_SQL = """
WITH l AS (
  SELECT 'counts' AS log, inventory_id AS entry_id, date_counted AS ts FROM stock_counts
  UNION ALL SELECT 'plantings', planting_id, date_planted FROM planting_log
  UNION ALL SELECT 'discards', pitch_id, date_pitched FROM discard_log),
req AS (SELECT DISTINCT log, entry_id FROM l WHERE ts >= TIMESTAMP '2028-01-01 00:00:00')
SELECT r.log, r.entry_id, true AS found,
       (SELECT count(*) FROM l WHERE l.log = r.log AND l.entry_id = r.entry_id) AS rows_deleted
FROM req r
"""

DELETE_RESTRICT_SQL = """
WITH req AS (
  SELECT supplier_id FROM plant_suppliers
  WHERE supplier_id NOT IN (SELECT supplier_id FROM purchase_orders
                            WHERE date_placed >= TIMESTAMP '2024-01-01 00:00:00' AND supplier_id IS NOT NULL))
SELECT r.supplier_id,
       CASE WHEN count(o.order_id) > 0 THEN 'refused' ELSE 'deleted' END AS outcome,
       count(o.order_id) AS referencing_orders
FROM req r LEFT JOIN purchase_orders o ON o.supplier_id = r.supplier_id
GROUP BY r.supplier_id
"""

_OLD_ORDERS = "SELECT order_id FROM purchase_orders WHERE date_placed < TIMESTAMP '2020-01-01 00:00:00'"

DELETE_CASCADE_SQL = f"""
WITH o AS ({_OLD_ORDERS}),
l AS (SELECT order_item_id FROM po_lines WHERE order_id IN (SELECT order_id FROM o))
SELECT 'purchase_orders' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM o)) AS rows_deleted,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM o)) AS rows_after
FROM purchase_orders
UNION ALL
SELECT 'po_lines', count(*), count(*) FILTER (WHERE order_id IN (SELECT order_id FROM o)),
       count(*) - count(*) FILTER (WHERE order_id IN (SELECT order_id FROM o))
FROM po_lines
UNION ALL
SELECT 'line_allocations', count(*), count(*) FILTER (WHERE order_item_id IN (SELECT order_item_id FROM l)),
       count(*) - count(*) FILTER (WHERE order_item_id IN (SELECT order_item_id FROM l))
FROM line_allocations
"""

DELETE_DETACH_SQL = f"""
WITH o AS ({_OLD_ORDERS})
SELECT 'purchase_orders' AS table_name, count(*) AS rows_deleted, CAST(0 AS BIGINT) AS rows_detached
FROM purchase_orders WHERE order_id IN (SELECT order_id FROM o)
UNION ALL
SELECT 'po_lines', 0, count(*) FROM po_lines WHERE order_id IN (SELECT order_id FROM o)
UNION ALL
SELECT 'line_allocations', 0, 0
"""

SET_ORDER_RECEIVED_SQL = """
SELECT o.order_id, TIMESTAMP '2026-06-15 12:00:00' AS date_received, 'updated' AS outcome
FROM purchase_orders o
WHERE o.date_received IS NULL
  AND o.order_id IN (SELECT order_id FROM po_lines WHERE order_id IS NOT NULL
                     GROUP BY order_id HAVING bool_and(coalesce(received, false)))
"""

CREATE_ORDERS_SQL = """
WITH summary AS (
  SELECT o.order_id, s.supplier
  FROM purchase_orders o
  LEFT JOIN plant_suppliers s ON s.supplier_id = o.supplier_id
  WHERE o.order_id IN (SELECT order_id FROM po_lines)
    AND o.date_received IS NULL AND o.date_due IS NOT NULL AND o.date_due < TIMESTAMP '2026-06-15 12:00:00'),
names AS (SELECT supplier, max(supplier_id) AS supplier_id FROM plant_suppliers WHERE supplier IS NOT NULL
          GROUP BY supplier),
ok AS (SELECT s.order_id AS source_order_id, n.supplier_id FROM summary s JOIN names n ON n.supplier = s.supplier)
SELECT CAST((SELECT max(order_id) FROM purchase_orders) + row_number() OVER (ORDER BY source_order_id) AS BIGINT)
         AS order_id,
       source_order_id, supplier_id, TIMESTAMP '2026-06-15 00:00:00' AS date_placed,
       TIMESTAMP '2026-06-29 00:00:00' AS date_due,
       (SELECT count(*) FROM po_lines l WHERE l.order_id = ok.source_order_id) AS line_count
FROM ok
"""
