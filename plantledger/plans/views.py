"""Denormalized views: facts left-joined to their dimensions.

Each view is a lazy DataFrame over a mapping ``db`` of table name to
DataFrame.  Every join is LEFT, so a fact row survives a missing dimension
row; dimension keys taken from the dimension row are NULL then.
The small lookups (types, units, sites) are broadcast after a row count
confirms they are small; the catalogue, suppliers, orders and allocations
grow with the data and are left to the planner's size threshold and adaptive
execution.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.operators.relational import bounded_lookup
from plantledger.schema import LOOKUP_MAX_ROWS, LOOKUPS
from plantledger.sources.price_sheet import typed_prices

Tables = Mapping[str, DataFrame]


def lookup(db: Tables, name: str, *cols: str, prefix: str = "", rename: Mapping[str, str] | None = None) -> DataFrame:
    """A projection of a dimension with its columns renamed for joining.

    Columns are renamed to ``prefix + name`` (or by ``rename``) so that joins
    never rely on ambiguous names.
    """
    rename = dict(rename or {})
    df = db[name].select(*[F.col(c).alias(rename.get(c, prefix + c)) for c in cols])
    return bounded_lookup(df, db[name], LOOKUP_MAX_ROWS) if name in LOOKUPS else df


def _catalog(db: Tables, *cols: str) -> DataFrame:
    return lookup(db, "plant_catalog", "item_id", *cols, prefix="c_")


def _types(db: Tables, name_as: str = "type") -> DataFrame:
    return lookup(db, "plant_types", "type_id", "type", rename={"type_id": "t_type_id", "type": name_as})


def _units(db: Tables, prefix: str = "u_") -> DataFrame:
    return lookup(db, "pack_units", "unit_id", "unit_type", "unit_size", "unit_category_id", prefix=prefix)


def _sites(db: Tables, name_as: str, key_as: str = "s_location_id") -> DataFrame:
    return lookup(db, "grow_sites", "location_id", "location",
                  rename={"location_id": key_as, "location": name_as})


def inventory_view(db: Tables) -> DataFrame:
    """Stock counts with item, item type, unit and site; one row per stored count row."""
    s = db["stock_counts"]
    cat = _catalog(db, "item", "variety", "color", "inactive", "should_stock", "label_description",
                   "sun_conditions", "type_id")
    j = (s.join(cat, F.col("item_id") == F.col("c_item_id"), "left")
         .join(_types(db), F.col("c_type_id") == F.col("t_type_id"), "left")
         .join(_units(db), F.col("unit_id") == F.col("u_unit_id"), "left")
         .join(_sites(db, "location"), F.col("location_id") == F.col("s_location_id"), "left"))
    return j.select(
        "inventory_id", "date_counted", "number_of_units", "inventory_comments",
        F.col("c_item_id").alias("item_id"), F.col("c_item").alias("item"),
        F.col("c_variety").alias("variety"), F.col("c_color").alias("color"),
        F.col("c_inactive").alias("inactive"), F.col("c_should_stock").alias("should_stock"),
        F.col("c_label_description").alias("label_description"),
        F.col("c_sun_conditions").alias("sun_conditions"), F.col("c_type_id").alias("type_id"),
        F.col("type"), F.col("u_unit_id").alias("unit_id"), F.col("u_unit_type").alias("unit_type"),
        F.col("u_unit_size").alias("unit_size"), F.col("u_unit_category_id").alias("unit_category_id"),
        "location_id", "location")


def plantings_view(db: Tables) -> DataFrame:
    """Plantings with item, type, unit and planting site; one row per stored planting row."""
    p = db["planting_log"]
    cat = _catalog(db, "item", "variety", "color", "inactive", "should_stock", "type_id")
    j = (p.join(cat, F.col("item_id") == F.col("c_item_id"), "left")
         .join(_types(db), F.col("c_type_id") == F.col("t_type_id"), "left")
         .join(_units(db), F.col("unit_id") == F.col("u_unit_id"), "left")
         .join(_sites(db, "planting_location"), F.col("location_id") == F.col("s_location_id"), "left"))
    return j.select(
        "planting_id", "date_planted", "number_of_units", "planting_comments",
        F.col("location_id").alias("planting_location_id"), "planting_location",
        F.col("c_item_id").alias("item_id"), F.col("c_item").alias("item"),
        F.col("c_variety").alias("variety"), F.col("c_color").alias("color"),
        F.col("c_inactive").alias("inactive"), F.col("c_should_stock").alias("should_stock"),
        F.col("c_type_id").alias("type_id"), F.col("type"),
        F.col("u_unit_id").alias("unit_id"), F.col("u_unit_type").alias("unit_type"),
        F.col("u_unit_size").alias("unit_size"))


def discards_view(db: Tables) -> DataFrame:
    """Discards with item, item type and unit; one row per stored discard row."""
    d = db["discard_log"]
    cat = _catalog(db, "item", "variety", "color", "should_stock", "type_id")
    j = (d.join(cat, F.col("item_id") == F.col("c_item_id"), "left")
         .join(_types(db, "item_type_name"), F.col("c_type_id") == F.col("t_type_id"), "left")
         .join(_units(db), F.col("unit_id") == F.col("u_unit_id"), "left"))
    return j.select(
        "pitch_id", "date_pitched", "number_of_units", "pitch_comments", "pitch_reason",
        F.col("c_item_id").alias("item_id"), F.col("c_item").alias("item"),
        F.col("c_variety").alias("variety"), F.col("c_color").alias("color"),
        F.col("item_type_name"), F.col("c_should_stock").alias("should_stock"),
        F.col("u_unit_id").alias("unit_id"), F.col("u_unit_type").alias("unit_type"),
        F.col("u_unit_size").alias("unit_size"))


def orders_view(db: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Order lines with item, type, allocations (site and unit), header and supplier.

    One row per line and allocation; a line without allocations gives one
    row with NULL allocation columns.  ``order_id`` and header values come
    from the header, so they are NULL for a line whose order is missing.
    ``lines`` restricts the view to a subset of po_lines (for example one
    order), which keeps every later join small.
    """
    ln = (lines if lines is not None else db["po_lines"]).select(
        "order_item_id", F.col("order_id").alias("l_order_id"), "item_id", "item_code", "unit",
        "unit_price", "number_of_units", "received", F.col("order_comments").alias("order_item_comments"))
    cat = _catalog(db, "item", "variety", "color", "type_id")
    alloc = db["line_allocations"].select(
        F.col("order_item_id").alias("a_order_item_id"), "order_item_destination_id",
        F.col("count").alias("destination_count"), F.col("unit_id").alias("destination_unit_id"),
        F.col("location_id").alias("a_location_id"))
    units = lookup(db, "pack_units", "unit_id", "unit_type", "unit_size",
                   rename={"unit_id": "du_unit_id", "unit_type": "destination_unit_type",
                           "unit_size": "destination_unit_size"})
    sites = lookup(db, "grow_sites", "location_id", "location",
                   rename={"location_id": "g_location_id", "location": "location_name"})
    orders = db["purchase_orders"].select(
        F.col("order_id").alias("o_order_id"), "date_placed", "date_due", "date_received", "order_number",
        "tracking_number", "order_comments", "total_cost", "growing_season",
        F.col("supplier_id").alias("o_supplier_id"))
    sup = db["plant_suppliers"].select(F.col("supplier_id").alias("s_supplier_id"), "supplier", "supplier_type")
    # Suppliers meet the (smaller) headers before the headers meet the lines, and the
    # allocations get their unit and site from broadcast lookups before they fan the lines out.
    headers = orders.join(sup, F.col("o_supplier_id") == F.col("s_supplier_id"), "left")
    alloc = (alloc.join(units, F.col("destination_unit_id") == F.col("du_unit_id"), "left")
             .join(sites, F.col("a_location_id") == F.col("g_location_id"), "left"))
    j = (ln.join(headers, F.col("l_order_id") == F.col("o_order_id"), "left")
         .join(cat, F.col("item_id") == F.col("c_item_id"), "left")
         .join(_types(db, "item_type_name"), F.col("c_type_id") == F.col("t_type_id"), "left")
         .join(alloc, F.col("order_item_id") == F.col("a_order_item_id"), "left"))
    return j.select(
        "order_item_id", "item_id", "item_code", "unit", "unit_price", "number_of_units", "received",
        "order_item_comments", F.col("c_item").alias("item"), F.col("c_variety").alias("variety"),
        F.col("c_color").alias("color"), "item_type_name", "order_item_destination_id",
        "destination_count", "destination_unit_id", "destination_unit_type", "destination_unit_size",
        F.col("g_location_id").alias("location_id"), "location_name", F.col("o_order_id").alias("order_id"),
        "date_placed", "date_due", "date_received", "order_number", "tracking_number", "order_comments",
        "total_cost", "growing_season", F.col("s_supplier_id").alias("supplier_id"), "supplier",
        "supplier_type")


def label_view(db: Tables, prices: DataFrame | None = None) -> DataFrame:
    """Catalogue items with type and every price with its unit; unpriced items kept once.

    ``prices`` defaults to the typed, de-duplicated price sheet.
    """
    items = db["plant_catalog"]
    pr = (prices if prices is not None else typed_prices(db["price_list"])).select(
        "price_id", F.col("item_id").alias("p_item_id"), "unit_id", "unit_price", "year")
    units = lookup(db, "pack_units", "unit_id", "unit_type", "unit_size", "unit_category_id",
                   rename={"unit_id": "u_unit_id"})
    j = (items.join(_types(db), F.col("type_id") == F.col("t_type_id"), "left")
         .join(pr, F.col("item_id") == F.col("p_item_id"), "left")
         .join(units, F.col("unit_id") == F.col("u_unit_id"), "left"))
    return j.select(
        "item_id", "item", "variety", "color", "sun_conditions", "label_description", "definition",
        "picture_link", "picture_layout", "inactive", "should_stock", "type_id", "type",
        "price_id", "unit_id", "unit_price", "year", "unit_type", "unit_size", "unit_category_id")
