"""Parameterized SQL over the tables and the views.

Tables and views are registered as temporary views under their names, and a
caller's SELECT runs with named parameters bound by Spark (``:name``), so
values never need to be pasted into the SQL text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from plantledger.plans.views import discards_view, inventory_view, label_view, orders_view, plantings_view
from plantledger.sources.tables import read_tables

VIEWS = {
    "inventory_view": (inventory_view, ("stock_counts", "plant_catalog", "plant_types", "pack_units", "grow_sites")),
    "plantings_view": (plantings_view, ("planting_log", "plant_catalog", "plant_types", "pack_units", "grow_sites")),
    "discards_view": (discards_view, ("discard_log", "plant_catalog", "plant_types", "pack_units")),
    "orders_view": (orders_view, ("po_lines", "plant_catalog", "plant_types", "line_allocations", "pack_units",
                                  "grow_sites", "purchase_orders", "plant_suppliers")),
    "label_view": (label_view, ("plant_catalog", "plant_types", "price_list", "pack_units")),
}


def register_views(db: Mapping[str, DataFrame]) -> None:
    """Register every table, and every view whose tables are present, as a temporary view."""
    for name, df in db.items():
        df.createOrReplaceTempView(name)
    for name, (build, needs) in VIEWS.items():
        if all(t in db for t in needs):
            build(db).createOrReplaceTempView(name)


def sql_query(spark: SparkSession, db: Mapping[str, DataFrame], sql: str, args: Mapping | None = None) -> DataFrame:
    """Run a parameterized SELECT over the tables and views of ``db``."""
    register_views(db)
    return spark.sql(sql, args=dict(args or {}))


#: Open orders and lines per supplier placed since a date, over the orders view.
OPEN_LINES_BY_SUPPLIER = """
SELECT supplier, count(DISTINCT order_id) AS open_orders, count(DISTINCT order_item_id) AS open_lines
FROM orders_view
WHERE date_received IS NULL AND order_id IS NOT NULL AND date_placed >= CAST(:since AS TIMESTAMP_NTZ)
GROUP BY supplier
"""


def run_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    db = read_tables(spark, data_dir, VIEWS["orders_view"][1])
    return sql_query(spark, db, OPEN_LINES_BY_SUPPLIER, {"since": "2025-01-01 00:00:00"})


SQL_QUERY_SQL = """
SELECT s.supplier, count(DISTINCT o.order_id) AS open_orders, count(DISTINCT l.order_item_id) AS open_lines
FROM po_lines l
JOIN purchase_orders o ON o.order_id = l.order_id
LEFT JOIN plant_suppliers s ON s.supplier_id = o.supplier_id
WHERE o.date_received IS NULL AND o.date_placed >= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY s.supplier
"""
