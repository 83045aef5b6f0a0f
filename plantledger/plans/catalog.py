"""Admin browsing of the catalogue, suppliers, units, sites and allocations.

Each browse is a set of optional filters (text, equality, flag and minimum)
over one table and the names of its dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.functions import columns as X
from plantledger.operators import relational as R
from plantledger.plans.labels import PRICE_BROWSE_SQL, price_browse
from plantledger.plans.views import Tables, lookup
from plantledger.schema import SCHEMAS, key_of
from plantledger.sources.tables import read_tables

#: Site names hidden from site pickers (compared ignoring case).
HIDDEN_SITES = ("Discard Pile", "Unknown")


def unit_labels(db: Tables) -> DataFrame:
    """Display labels of every unit in the two screen styles."""
    u = db["pack_units"]
    return u.select("unit_id",
                    X.unit_label("unit_type", "unit_size", "type_first").alias("type_first"),
                    X.unit_label("unit_type", "unit_size", "size_first").alias("size_first"))


def location_category_counts(db: Tables, hidden: Sequence[str] = HIDDEN_SITES) -> DataFrame:
    """Sites per category (Greenhouses, Fields, Other), hiding the discard pile and unknown site."""
    sites = R.exclude_names(db["grow_sites"], "location", list(hidden))
    return (sites.withColumn("category", X.location_category("location"))
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("site_count"),
                 F.transform(F.sort_array(F.collect_list(F.struct("location", "location_id"))),
                             lambda s: s["location"]).alias("sites")))


def locations_grouped(db: Tables, hidden: Sequence[str] = HIDDEN_SITES) -> DataFrame:
    """The site picker: sites in the order Greenhouses, Fields, Other, then by name as text.

    ``position`` numbers the sites in that order (so ``Field 10`` precedes ``Field 2``).
    """
    rank = (F.when(F.col("category") == "Greenhouses", 0).when(F.col("category") == "Fields", 1).otherwise(2))
    sites = R.exclude_names(db["grow_sites"], "location", list(hidden))
    sites = sites.withColumn("category", X.location_category("location")).withColumn("__rank", rank)
    numbered = R.number_rows(sites, ["__rank", F.col("location").asc_nulls_first(), "location_id"], "position",
                             buckets=4)
    return numbered.select("location_id", "location", "category", "position")


def supplier_browse(db: Tables, search: str | None = "farm", supplier_type: str | None = "Seed") -> DataFrame:
    """Suppliers matching text on name, city or contact, of one supplier type."""
    s = R.text_search(db["plant_suppliers"], ["supplier", "city", "contact_person"], search)
    s = R.value_filter(s, "supplier_type", supplier_type)
    return s.select("supplier_id", "supplier", "city", "contact_person", "supplier_type")


def item_catalog_browse(db: Tables, search: str | None = "blue|gold",
                        types: Sequence[str] | None = ("Annual", "Perennial"),
                        inactive: bool | None = False, should_stock: bool | None = True) -> DataFrame:
    """Catalogue items by text, type name and the inactive and should-stock flags."""
    types_df = lookup(db, "plant_types", "type_id", "type", rename={"type_id": "t_type_id"})
    items = R.flag_filter(db["plant_catalog"], "inactive", inactive)
    items = R.flag_filter(items, "should_stock", should_stock)
    items = R.text_search(items, ["item", "variety", "color"], search)
    items = items.join(types_df, F.col("type_id") == F.col("t_type_id"), "left")
    items = R.value_filter(items, "type", list(types) if types else None)
    return items.select("item_id", "item", "variety", "color", "type", "inactive", "should_stock")


def allocation_browse(db: Tables, sites: Sequence[str] | None = ("Greenhouse 1", "Field 3"),
                      minimum: float | None = 10) -> DataFrame:
    """Line allocations at sites with the given names (all keys of a name) and a minimum count."""
    names = lookup(db, "grow_sites", "location_id", "location", rename={"location_id": "s_location_id"})
    alloc = R.minimum_filter(db["line_allocations"], "count", minimum)
    how = "left"
    if sites:
        names = names.where(F.col("location").isin(list(sites)))
        how = "inner"
    return (alloc.join(names, F.col("location_id") == F.col("s_location_id"), how)
            .select("order_item_destination_id", "order_item_id", "count", "location_id", "location"))


def item_quick_search(db: Tables, term: str | None = "sal", limit: int = 20) -> DataFrame:
    """Item keys and display labels matching a short term on item, variety or colour.

    Inactive items are included.  An empty term returns no rows (a picker
    shows nothing until something is typed).
    """
    items = db["plant_catalog"]
    if not term:
        return items.limit(0).select("item_id", F.lit(None).cast("string").alias("item_label"))
    items = R.text_search(items, ["item", "variety", "color"], term)
    return R.top_k(items, ["item_id"], limit).select(
        "item_id", X.item_label("item", "variety", "color").alias("item_label"))


#: Filter presets of the admin table pages: searched columns and the other filters each page offers.
BROWSE_PRESETS: dict[str, dict] = {
    "items": {"table": "plant_catalog", "search": ("item", "variety", "color")},
    "suppliers": {"table": "plant_suppliers", "search": ("supplier", "city", "contact_person")},
    "units": {"table": "pack_units", "search": ("unit_type", "unit_size")},
    "locations": {"table": "grow_sites", "search": ("location",)},
    "item_types": {"table": "plant_types", "search": ("type",)},
    "orders": {"table": "purchase_orders", "search": (), "dates": "date_placed"},
    "order_lines": {"table": "po_lines", "search": ()},
    "line_destinations": {"table": "line_allocations", "search": (), "minimum": "count"},
    "inventory": {"table": "stock_counts", "search": (), "dates": "date_counted"},
    "plantings": {"table": "planting_log", "search": (), "dates": "date_planted"},
    "discards": {"table": "discard_log", "search": (), "dates": "date_pitched"},
}


def table_browse(db: Tables, preset: str, search: str | None = None, equals: dict | None = None,
                 start: str | None = None, end: str | None = None, minimum: float | None = None,
                 item_names: Sequence[str] | None = None) -> DataFrame:
    """One admin table page: text search, equality filters, a date range, a minimum and item names.

    Every filter is optional and active filters are ANDed.  ``item_names``
    keeps rows whose item has one of the names (any of the keys with that name).
    """
    p = BROWSE_PRESETS[preset]
    df = db[p["table"]]
    df = R.text_search(df, list(p["search"]), search)
    for col, values in (equals or {}).items():
        df = R.value_filter(df, col, values)
    if p.get("dates"):
        df = R.date_range_filter(df, p["dates"], start, end)
    if p.get("minimum"):
        df = R.minimum_filter(df, p["minimum"], minimum)
    if item_names and "item_id" in df.columns and p["table"] != "plant_catalog":
        df = R.filter_by_dimension(df, db["plant_catalog"], "item_id", "item", list(item_names))
    return df


def filtered_pages(db: Tables, items: Sequence[str] = ("Salvia", "Hosta"), start: str = "2026-01-01", end: str = "2026-06-30",
                   supplier_types: Sequence[str] = ("Seed", "Plug", "Bulb")) -> DataFrame:
    """``table_name, row_key`` of the rows that each admin page shows under its standing filters.

    Pages of rows with an item show those named ``items``, dated pages those
    from ``start`` to ``end``, and orders those of suppliers whose name a
    supplier of one of ``supplier_types`` bears.
    """
    named = dict(start=start, end=end, item_names=items)
    of_type = R.value_filter(db["plant_suppliers"], "supplier_type", list(supplier_types)).select("supplier").distinct()
    suppliers = db["plant_suppliers"].join(of_type, "supplier", "left_semi").select("supplier_id")
    notes = R.filter_by_dimension(db["season_notes"], db["plant_catalog"], "item_id", "item", list(items))
    pages = {
        "plant_catalog": item_catalog_browse(db), "plant_suppliers": supplier_browse(db), "price_list": price_browse(db),
        "line_allocations": allocation_browse(db),
        "purchase_orders": table_browse(db, "orders", start=start, end=end).join(suppliers, "supplier_id", "left_semi")
        .select("order_id"),
        "po_lines": R.flag_filter(table_browse(db, "order_lines", item_names=items), "received", False),
        "stock_counts": table_browse(db, "inventory", **named), "planting_log": table_browse(db, "plantings", **named),
        "discard_log": table_browse(db, "discards", **named), "season_notes": R.flag_filter(notes, "greenhouse", True).select("note_id"),
        "pack_units": table_browse(db, "units", "pot|cell"), "plant_types": table_browse(db, "item_types", "un|2"),
        "grow_sites": table_browse(db, "locations", "un|2"),
    }
    keys = [page.select(F.lit(name).alias("table_name"), F.col(key_of(name) if name in SCHEMAS else page.columns[0]).alias("row_key"))
            for name, page in pages.items()]
    return reduce(DataFrame.unionByName, keys).distinct()


def fill_display_defaults(df: DataFrame, defaults: dict[str, str] | None = None) -> DataFrame:
    """Show placeholders for missing values: supplier ``Unknown``, order number ``N/A``, site ``Unassigned``."""
    defaults = defaults or {"supplier": "Unknown", "order_number": "N/A", "location": "Unassigned"}
    return df.fillna({k: v for k, v in defaults.items() if k in df.columns})


# --- jobs over a data folder ------------------------------------------------------

def run_filtered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    notes = spark.read.parquet(f"{data_dir}/season_notes.parquet")
    return filtered_pages({**read_tables(spark, data_dir), "season_notes": notes})


_NAMED_SQL = "item_id IN (SELECT item_id FROM plant_catalog WHERE item IN ('Salvia', 'Hosta'))"


def _dated_sql(column: str) -> str:
    return f"{column} BETWEEN TIMESTAMP '2026-01-01' AND TIMESTAMP '2026-06-30'"


FILTERED_PAGES_SQL = f"""
SELECT DISTINCT * FROM (
SELECT 'plant_catalog' AS table_name, item_id AS row_key FROM plant_catalog c JOIN plant_types t USING (type_id)
WHERE regexp_matches(concat_ws(chr(10), item, variety, color), 'blue|gold', 'i') AND t.type IN ('Annual', 'Perennial')
  AND NOT inactive AND should_stock
UNION ALL SELECT 'plant_suppliers', supplier_id FROM plant_suppliers
WHERE regexp_matches(concat_ws(chr(10), supplier, city, contact_person), 'farm', 'i') AND supplier_type = 'Seed'
UNION ALL SELECT 'price_list', price_id FROM ({PRICE_BROWSE_SQL})
UNION ALL SELECT 'line_allocations', order_item_destination_id FROM line_allocations
WHERE count >= 10 AND location_id IN (SELECT location_id FROM grow_sites WHERE location IN ('Greenhouse 1', 'Field 3'))
UNION ALL SELECT 'purchase_orders', order_id FROM purchase_orders WHERE {_dated_sql('date_placed')} AND supplier_id IN (
  SELECT supplier_id FROM plant_suppliers WHERE supplier IN (
    SELECT supplier FROM plant_suppliers WHERE supplier_type IN ('Seed', 'Plug', 'Bulb')))
UNION ALL SELECT 'po_lines', order_item_id FROM po_lines WHERE {_NAMED_SQL} AND NOT received
UNION ALL SELECT 'stock_counts', inventory_id FROM stock_counts WHERE {_NAMED_SQL} AND {_dated_sql('date_counted')}
UNION ALL SELECT 'planting_log', planting_id FROM planting_log WHERE {_NAMED_SQL} AND {_dated_sql('date_planted')}
UNION ALL SELECT 'discard_log', pitch_id FROM discard_log WHERE {_NAMED_SQL} AND {_dated_sql('date_pitched')}
UNION ALL SELECT 'season_notes', note_id FROM season_notes WHERE {_NAMED_SQL} AND greenhouse
UNION ALL SELECT 'pack_units', unit_id FROM pack_units WHERE regexp_matches(concat_ws(chr(10), unit_type, unit_size), 'pot|cell', 'i')
UNION ALL SELECT 'plant_types', type_id FROM plant_types WHERE regexp_matches(type, 'un|2', 'i')
UNION ALL SELECT 'grow_sites', location_id FROM grow_sites WHERE regexp_matches(location, 'un|2', 'i'))
"""


def run_unit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_labels(read_tables(spark, data_dir, ("pack_units",)))


def run_location_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_category_counts(read_tables(spark, data_dir, ("grow_sites",)))


def run_supplier_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    return supplier_browse(read_tables(spark, data_dir, ("plant_suppliers",)))


def run_item_catalog_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_catalog_browse(read_tables(spark, data_dir, ("plant_catalog", "plant_types")))


def run_allocation_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation_browse(read_tables(spark, data_dir, ("line_allocations", "grow_sites")))


def run_site_picker(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations_grouped(read_tables(spark, data_dir, ("grow_sites",)))


def run_item_quick_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_quick_search(read_tables(spark, data_dir, ("plant_catalog",)))


# --- reference SQL (DuckDB dialect) for tests ----------------------------------------

UNIT_LABELS_SQL = """
SELECT unit_id,
       CASE WHEN unit_type IS NULL AND unit_size IS NULL THEN NULL ELSE concat_ws(' - ', unit_type, unit_size) END
         AS type_first,
       CASE WHEN unit_type IS NULL AND unit_size IS NULL THEN NULL ELSE concat_ws(' ', unit_size, unit_type) END
         AS size_first
FROM pack_units
"""

LOCATION_CATEGORY_COUNTS_SQL = """
WITH s AS (
  SELECT location_id, location,
         CASE WHEN starts_with(lower(trim(location)), 'field') THEN 'Fields'
              WHEN starts_with(lower(trim(location)), 'greenhouse') OR starts_with(lower(trim(location)), 'green house')
                   OR starts_with(lower(trim(location)), 'gh') THEN 'Greenhouses'
              ELSE 'Other' END AS category
  FROM grow_sites
  WHERE lower(location) IS NULL OR lower(location) NOT IN ('discard pile', 'unknown'))
SELECT category, count(*) AS site_count, list(location ORDER BY location NULLS FIRST, location_id) AS sites
FROM s GROUP BY category
"""

SUPPLIER_BROWSE_SQL = """
SELECT supplier_id, supplier, city, contact_person, supplier_type FROM plant_suppliers
WHERE (coalesce(regexp_matches(supplier, 'farm', 'i'), false) OR coalesce(regexp_matches(city, 'farm', 'i'), false)
       OR coalesce(regexp_matches(contact_person, 'farm', 'i'), false))
  AND supplier_type = 'Seed'
"""

ITEM_CATALOG_BROWSE_SQL = """
SELECT c.item_id, c.item, c.variety, c.color, t.type, c.inactive, c.should_stock
FROM plant_catalog c LEFT JOIN plant_types t ON t.type_id = c.type_id
WHERE (coalesce(regexp_matches(c.item, 'blue|gold', 'i'), false)
       OR coalesce(regexp_matches(c.variety, 'blue|gold', 'i'), false)
       OR coalesce(regexp_matches(c.color, 'blue|gold', 'i'), false))
  AND t.type IN ('Annual', 'Perennial') AND c.inactive = false AND c.should_stock = true
"""

SITE_PICKER_SQL = """
WITH s AS (
  SELECT location_id, location,
         CASE WHEN starts_with(lower(trim(location)), 'field') THEN 'Fields'
              WHEN starts_with(lower(trim(location)), 'greenhouse') OR starts_with(lower(trim(location)), 'green house')
                   OR starts_with(lower(trim(location)), 'gh') THEN 'Greenhouses'
              ELSE 'Other' END AS category
  FROM grow_sites
  WHERE lower(location) IS NULL OR lower(location) NOT IN ('discard pile', 'unknown'))
SELECT location_id, location, category,
       row_number() OVER (ORDER BY CASE category WHEN 'Greenhouses' THEN 0 WHEN 'Fields' THEN 1 ELSE 2 END,
                          location NULLS FIRST, location_id) AS position
FROM s
"""

ITEM_QUICK_SEARCH_SQL = """
SELECT item_id, concat_ws(' ', coalesce(item, 'Unknown'), '- ' || variety, '(' || color || ')') AS item_label
FROM plant_catalog
WHERE coalesce(regexp_matches(item, 'sal', 'i'), false) OR coalesce(regexp_matches(variety, 'sal', 'i'), false)
   OR coalesce(regexp_matches(color, 'sal', 'i'), false)
ORDER BY item_id
LIMIT 20
"""

ALLOCATION_BROWSE_SQL = """
SELECT a.order_item_destination_id, a.order_item_id, a.count, a.location_id, g.location
FROM line_allocations a JOIN grow_sites g ON g.location_id = a.location_id
WHERE g.location IN ('Greenhouse 1', 'Field 3') AND a.count >= 10
"""
