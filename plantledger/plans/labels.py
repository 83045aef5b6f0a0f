"""Plant labels and prices: price sheet loading, price lists, label search and label orders.

A label order is a list of items, each with a label count; every item carries
its attributes and the list of its prices.  Price lists are built per item
with ``collect_list`` over that item's few prices, never over a whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.functions import columns as X
from plantledger.operators import relational as R
from plantledger.plans.views import Tables, label_view, lookup
from plantledger.sources.legacy_csv import export_csv, read_exported_csv
from plantledger.sources.price_sheet import load_price_sheet, typed_prices
from plantledger.sources.store import job_output, write_table
from plantledger.sources.tables import read_tables

PRICE_STRUCT = "array<struct<unit_type:string,unit_size:string,unit_price:double,year:string>>"


def label_price_list(db: Tables, prices: DataFrame | None = None, only_items: DataFrame | None = None) -> DataFrame:
    """Per catalogue item: label attributes and all its priced rows with unit and year, by price key.

    ``only_items`` (a frame with ``item_id``) restricts the list to those
    items before any price is grouped, as label orders need only theirs.
    """
    pr = (prices if prices is not None else typed_prices(db["price_list"])).where(F.col("unit_price").isNotNull())
    items = db["plant_catalog"]
    if only_items is not None:
        wanted = only_items.select("item_id").distinct()
        pr = pr.join(wanted, "item_id", "left_semi")
        items = items.join(wanted, "item_id", "left_semi")
    units = lookup(db, "pack_units", "unit_id", "unit_type", "unit_size", rename={"unit_id": "u_unit_id"})
    per_item = (pr.join(units, F.col("unit_id") == F.col("u_unit_id"), "left")
                .groupBy(F.col("item_id").alias("p_item_id"))
                .agg(F.transform(
                    F.sort_array(F.collect_list(F.struct("price_id", "unit_type", "unit_size", "unit_price", "year"))),
                    lambda p: F.struct(p["unit_type"].alias("unit_type"), p["unit_size"].alias("unit_size"),
                                       p["unit_price"].alias("unit_price"), p["year"].alias("year"))).alias("prices")))
    types = lookup(db, "plant_types", "type_id", "type", rename={"type_id": "t_type_id"})
    return (items.join(types, F.col("type_id") == F.col("t_type_id"), "left")
            .join(per_item, F.col("item_id") == F.col("p_item_id"), "left")
            .select("item_id", "item", "variety", "color", "type", "sun_conditions", "label_description",
                    "definition", "picture_link", "picture_layout",
                    F.coalesce("prices", F.array().cast(PRICE_STRUCT)).alias("prices")))


def label_search(db: Tables, search: str | None = "dwarf|compact", item_type: str | None = "Perennial",
                 limit: int = 50) -> DataFrame:
    """Items that are not inactive (NULL kept) matching the text and type, by key, first page."""
    types = lookup(db, "plant_types", "type_id", "type", rename={"type_id": "t_type_id"})
    items = R.flag_filter(db["plant_catalog"], "inactive", False, keep_null=True)
    items = items.join(types, F.col("type_id") == F.col("t_type_id"), "left")
    items = R.text_search(items, ["item", "variety", "color", "label_description"], search)
    items = R.value_filter(items, "type", item_type)
    return R.top_k(items, ["item_id"], limit).select(
        "item_id", "item", "variety", "color", "type",
        X.text_preview("label_description", 100).alias("description_preview"))


def merge_label_requests(requests: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge label requests into label orders.  Returns ``(merged, refused)``.

    ``requests`` has ``label_order_id, sequence, item_id, quantity``.  A
    request is refused when its quantity is below 1 or its item is NULL or not
    in the catalogue.  Accepted repeats of an item in one order add up; the
    item keeps the position of its first request.  ``merged`` has
    ``label_order_id, item_id, label_count, position``; ``refused`` has the
    request columns and ``reason``.
    """
    known = catalog.select(F.col("item_id").alias("__known")).where(F.col("__known").isNotNull())
    checked = requests.join(known, F.col("item_id") == F.col("__known"), "left")
    reason = (F.when(F.col("item_id").isNull(), F.lit("no_item"))
              .when(F.col("__known").isNull(), F.lit("unknown_item"))
              .when(F.col("quantity").isNull() | (F.col("quantity") < 1), F.lit("bad_quantity")))
    checked = checked.withColumn("reason", reason).drop("__known")
    refused = checked.where(F.col("reason").isNotNull())
    # Requests are summed before the catalogue is asked, so an item in very many requests is one row by then.
    merged = (requests.where(F.col("item_id").isNotNull() & (F.col("quantity") >= 1)).groupBy("label_order_id", "item_id")
              .agg(F.sum("quantity").cast("bigint").alias("label_count"), F.min("sequence").alias("__first"))
              .join(known, F.col("item_id") == F.col("__known"), "left_semi"))
    merged = R.number_rows(merged, ["__first", "item_id"], "position", group=["label_order_id"]).drop("__first")
    return merged, refused


def apply_label_edits(edits: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build label orders from their edits.  Returns ``(entries, refused)``.

    ``edits`` has ``label_order_id, sequence, item_id, action, quantity``; each
    sequence number occurs once, and edits apply in that order.  ``add`` adds to
    the item's entry, or appends one at the end of the label order; ``set``
    replaces an entry's quantity; ``remove`` deletes it.  ``entries`` has the
    columns of :func:`merge_label_requests`.  ``refused`` has the edits that
    changed nothing, with the ``reason``: no label order or item, an unknown
    item, an unknown action, a quantity below 1, or no entry to set or remove.
    """
    known = catalog.select(F.col("item_id").alias("__known")).where(F.col("__known").isNotNull())
    reason = (F.when(F.col("label_order_id").isNull(), "no_label_order").when(F.col("item_id").isNull(), "no_item")
              .when(F.col("__known").isNull(), "unknown_item")
              .when(~F.coalesce(F.col("action").isin("add", "set", "remove"), F.lit(False)), "unknown_action")
              .when((F.col("action") != "remove") & ~F.coalesce(F.col("quantity") >= 1, F.lit(False)), "bad_quantity"))
    checked = edits.join(known, F.col("item_id") == F.col("__known"), "left").withColumn("reason", reason).drop("__known")
    key = ["label_order_id", "item_id"]
    # An entry exists if the last edit that adds or removes it added it, whatever was set or refused in between.
    adds = F.when(F.col("action") != "set", F.col("action") == "add")
    valid = R.last_before(checked.where("reason IS NULL").drop("reason"), key, "sequence", {"exists": adds})
    valid = valid.withColumn("exists", F.coalesce("exists", F.lit(False)))
    accepted = valid.where("exists OR action = 'add'")
    missing = valid.where("NOT exists AND action <> 'add'").drop("exists").withColumn("reason", F.lit("no_entry"))
    # Quantities add up from the last edit that appended, set or removed the entry.
    restart = F.when(~F.col("exists") | (F.col("action") != "add"), F.col("sequence"))
    sums = (R.last_before(accepted, key, "sequence", {"since": restart}).withColumn("since", F.coalesce(restart, "since"))
            .groupBy(*key, "since").agg(F.sum("quantity").alias("label_count"), F.bool_or(F.col("action") == "remove").alias("removed"),
                                        F.max(F.when(~F.col("exists"), F.col("sequence"))).alias("appended")))
    entries = (sums.groupBy(*key).agg(F.max_by("label_count", "since").cast("bigint").alias("label_count"),
                                      F.max_by("removed", "since").alias("removed"), F.max("appended").alias("appended"))
               .where("NOT removed").select(*key, "label_count", "appended"))
    entries = R.number_rows(entries, ["appended"], "position", group=["label_order_id"]).drop("appended")
    return entries, checked.where("reason IS NOT NULL").unionByName(missing)


def label_order_totals(merged: DataFrame) -> DataFrame:
    """Total labels and number of items per label order."""
    return merged.groupBy("label_order_id").agg(
        F.sum("label_count").cast("bigint").alias("total_labels"), F.count(F.lit(1)).alias("total_items"))


def label_preview(merged: DataFrame, price_list: DataFrame) -> DataFrame:
    """Printable rows: item attributes, label count and the joined price text."""
    pl = price_list.select(F.col("item_id").alias("p_item_id"), "item", "variety", "color", "type",
                           "sun_conditions", "prices")
    j = merged.join(pl, F.col("item_id") == F.col("p_item_id"), "left")
    blank = F.lit("")
    return j.select(
        "label_order_id", "item_id", "position", "item",
        F.coalesce("variety", blank).alias("variety"), F.coalesce("color", blank).alias("color"),
        F.coalesce("type", blank).alias("type"), F.coalesce("sun_conditions", blank).alias("sun_conditions"),
        "label_count", F.coalesce(X.price_list_text("prices"), blank).alias("price_text"))


LABEL_CSV_COLUMNS = ("label_order_id", "item_id", "item_name", "variety", "color", "type", "sun_conditions",
                     "label_description", "label_count", "picture_link")
LABEL_CSV_SCHEMA = ("label_order_id bigint, item_id bigint, item_name string, variety string, color string, "
                    "type string, sun_conditions string, label_description string, label_count bigint, "
                    "picture_link string")


def label_rows(merged: DataFrame, db: Tables) -> DataFrame:
    """Flat label rows for a printer, in position order within each label order."""
    types = lookup(db, "plant_types", "type_id", "type", rename={"type_id": "t_type_id"})
    items = (db["plant_catalog"].join(types, F.col("type_id") == F.col("t_type_id"), "left")
             .select(F.col("item_id").alias("c_item_id"), F.col("item").alias("item_name"), "variety", "color",
                     "type", "sun_conditions", "label_description", "picture_link"))
    return (merged.join(items, F.col("item_id") == F.col("c_item_id"), "left")
            .orderBy("label_order_id", "position")
            .select(*LABEL_CSV_COLUMNS))


def write_label_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write label rows as CSV (header, quotes doubled, multi-line values quoted) and read them back."""
    export_csv(rows, path)
    return read_exported_csv(rows.sparkSession, path, schema=LABEL_CSV_SCHEMA)


def label_json_records(merged: DataFrame, price_list: DataFrame, created: str) -> DataFrame:
    """JSON-ready records of label orders: a header at position 0, then one record per item with its prices.

    A record never holds more than one item, so a label order may name the whole catalogue.
    """
    pl = price_list.select(F.col("item_id").alias("p_item_id"), F.col("item").alias("item_name"), "variety", "color", "type",
                           "sun_conditions", "label_description", "definition", "picture_link",
                           "picture_layout", "prices")
    items = merged.join(pl, F.col("item_id") == F.col("p_item_id"), "left").select(
        "label_order_id", "position", F.struct("item_id", "label_count", *[c for c in pl.columns if c != "p_item_id"]).alias("item"))
    headers = label_order_totals(merged).select(
        "label_order_id", F.lit(0).cast("bigint").alias("position"),
        F.struct(X.ntz(created).alias("created"), "total_labels", "total_items").alias("label_order"))
    return headers.unionByName(items, allowMissingColumns=True)


def write_label_json(records: DataFrame, path: str) -> None:
    """Write label records as JSON lines, keeping NULL fields."""
    records.write.mode("errorifexists").option("ignoreNullFields", False).json(path)


# --- prices -----------------------------------------------------------------------

def price_browse(db: Tables, items: Sequence[str] | None = ("Salvia", "Hosta"),
                 years: Sequence[str] | None = ("2025", "2026"), minimum: float | None = 5.0) -> DataFrame:
    """Typed prices filtered by item name, year and minimum price, by price key."""
    pr = typed_prices(db["price_list"])
    cat = lookup(db, "plant_catalog", "item_id", "item", rename={"item_id": "c_item_id"})
    if items:
        cat = cat.where(F.col("item").isin(list(items)))
        j = pr.join(cat, F.col("item_id") == F.col("c_item_id"), "inner")
    else:
        j = pr.join(cat, F.col("item_id") == F.col("c_item_id"), "left")
    j = R.value_filter(j, "year", list(years) if years else None)
    j = R.minimum_filter(j, "unit_price", minimum)
    return j.select("price_id", "item_id", "item", "unit_id", "unit_price", "year").orderBy("price_id")


def roll_prices_forward(prices: DataFrame, from_year: str = "2026", to_year: str = "2027",
                        rate: float = 0.05) -> DataFrame:
    """New rows for next year's prices: each positive ``from_year`` price raised by ``rate``.

    The new price is rounded half up to cents on exact decimals.  New keys
    follow (item_id, unit_id, source price key), NULLs last, from the current
    maximum key plus one.  Returns only the new rows, with ``source_price_id``.
    """
    src = prices.where((F.col("year") == from_year) & F.col("unit_price").isNotNull() & (F.col("unit_price") > 0))
    factor = F.lit(str(1 + rate)).cast("decimal(10,4)")
    new = src.select(
        F.col("price_id").alias("source_price_id"), "item_id", "unit_id",
        F.round(F.col("unit_price").cast("decimal(20,8)") * factor, 2).cast("double").alias("unit_price"),
        F.lit(to_year).alias("year"))
    keyed = R.assign_ids(new, prices, "price_id", [F.col("item_id").asc_nulls_last(),
                                                   F.col("unit_id").asc_nulls_last(), "source_price_id"])
    return keyed.select("price_id", "item_id", "unit_id", "unit_price", "year", "source_price_id")


def filter_facets(db: Tables) -> DataFrame:
    """The choices of the filter lists, each ranked: suppliers, seasons (descending), years, supplier types."""
    facets = [
        ("supplier", db["plant_suppliers"].select(F.col("supplier").alias("value")), False),
        ("season", db["purchase_orders"].select(F.col("growing_season").alias("value")), True),
        ("year", db["price_list"].select(F.col("year").alias("value")).where(F.col("value") != ""), False),
        ("supplier_type", db["plant_suppliers"].select(F.col("supplier_type").alias("value")), False),
    ]
    out = None
    for name, values, descending in facets:
        v = values.where(F.col("value").isNotNull()).distinct()
        ranked = R.number_rows(v, [F.col("value").desc() if descending else F.col("value").asc()], "rank")
        ranked = ranked.select(F.lit(name).alias("facet"), "value", "rank")
        out = ranked if out is None else out.unionByName(ranked)
    return out


# --- jobs over a data folder ------------------------------------------------------

LABEL_TABLES = ("plant_catalog", "plant_types", "price_list", "pack_units")


def run_label_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_view(read_tables(spark, data_dir, LABEL_TABLES))


def run_label_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_price_list(read_tables(spark, data_dir, LABEL_TABLES))


def run_label_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_search(read_tables(spark, data_dir, ("plant_catalog", "plant_types")))


def run_price_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price sheet; write the typed prices and the issue rows; return the prices."""
    raw = read_tables(spark, data_dir, ("price_list",))["price_list"]
    prices, issues = load_price_sheet(raw)
    out = job_output(spark, "price_sheet_load")
    issues.write.parquet(f"{out}/price_issues.parquet")
    return write_table(prices, f"{out}/prices.parquet")


def run_price_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_browse(read_tables(spark, data_dir, ("price_list", "plant_catalog")))


def run_roll_prices_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append next year's prices to the typed price table; write it; return the new rows."""
    prices = typed_prices(read_tables(spark, data_dir, ("price_list",))["price_list"])
    out = job_output(spark, "roll_prices_forward")
    prices = write_table(prices, f"{out}/prices_before.parquet")
    new = write_table(roll_prices_forward(prices), f"{out}/new_prices.parquet")
    prices.unionByName(new.drop("source_price_id")).write.parquet(f"{out}/prices.parquet")
    return new


def run_filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_facets(read_tables(spark, data_dir, ("plant_suppliers", "purchase_orders", "price_list")))


# --- reference SQL (DuckDB dialect) for tests ----------------------------------------

def _key_sql(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '^\\s*([0-9]+)(\\.0)?\\s*$') "
            f"THEN TRY_CAST(regexp_extract({col}, '^\\s*([0-9]+)(\\.0)?\\s*$', 1) AS BIGINT) END")


def _money_sql(col: str) -> str:
    t = f"regexp_replace(trim({col}), '^\\$', '')"
    return f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN TRY_CAST({t} AS DOUBLE) END"


TYPED_PRICES_SQL = f"""
SELECT price_id, item_id, unit_id, unit_price, year FROM (
  SELECT *, row_number() OVER (PARTITION BY price_id ORDER BY item_id NULLS LAST, unit_id NULLS LAST,
                                unit_price NULLS LAST, year NULLS LAST) AS rn
  FROM (SELECT DISTINCT {_key_sql('price_id')} AS price_id, {_key_sql('item_id')} AS item_id,
               {_key_sql('unit_id')} AS unit_id, {_money_sql('unit_price')} AS unit_price,
               nullif(year, '') AS year
        FROM price_list)
  WHERE price_id IS NOT NULL)
WHERE rn = 1
"""

LABEL_VIEW_SQL = f"""
WITH pr AS ({TYPED_PRICES_SQL})
SELECT c.item_id, c.item, c.variety, c.color, c.sun_conditions, c.label_description, c.definition, c.picture_link,
       c.picture_layout, c.inactive, c.should_stock, c.type_id, t.type, p.price_id, p.unit_id, p.unit_price,
       p.year, u.unit_type, u.unit_size, u.unit_category_id
FROM plant_catalog c
LEFT JOIN plant_types t ON t.type_id = c.type_id
LEFT JOIN pr p ON p.item_id = c.item_id
LEFT JOIN pack_units u ON u.unit_id = p.unit_id
"""

LABEL_PRICE_LIST_SQL = f"""
WITH pr AS ({TYPED_PRICES_SQL}),
per_item AS (
  SELECT p.item_id, list({{'unit_type': u.unit_type, 'unit_size': u.unit_size, 'unit_price': p.unit_price,
                          'year': p.year}} ORDER BY p.price_id) AS prices
  FROM pr p LEFT JOIN pack_units u ON u.unit_id = p.unit_id
  WHERE p.unit_price IS NOT NULL GROUP BY p.item_id)
SELECT c.item_id, c.item, c.variety, c.color, t.type, c.sun_conditions, c.label_description, c.definition,
       c.picture_link, c.picture_layout, coalesce(pi.prices, []) AS prices
FROM plant_catalog c
LEFT JOIN plant_types t ON t.type_id = c.type_id
LEFT JOIN per_item pi ON pi.item_id = c.item_id
"""

LABEL_SEARCH_SQL = """
SELECT c.item_id, c.item, c.variety, c.color, t.type,
       CASE WHEN length(c.label_description) > 100 THEN substr(c.label_description, 1, 100) || '...'
            ELSE c.label_description END AS description_preview
FROM plant_catalog c LEFT JOIN plant_types t ON t.type_id = c.type_id
WHERE c.inactive IS DISTINCT FROM true
  AND (coalesce(regexp_matches(c.item, 'dwarf|compact', 'i'), false)
       OR coalesce(regexp_matches(c.variety, 'dwarf|compact', 'i'), false)
       OR coalesce(regexp_matches(c.color, 'dwarf|compact', 'i'), false)
       OR coalesce(regexp_matches(c.label_description, 'dwarf|compact', 'i'), false))
  AND t.type = 'Perennial'
ORDER BY c.item_id
LIMIT 50
"""

PRICE_SHEET_LOAD_SQL = TYPED_PRICES_SQL

PRICE_BROWSE_SQL = f"""
WITH pr AS ({TYPED_PRICES_SQL})
SELECT p.price_id, p.item_id, c.item, p.unit_id, p.unit_price, p.year
FROM pr p JOIN plant_catalog c ON c.item_id = p.item_id
WHERE c.item IN ('Salvia', 'Hosta') AND p.year IN ('2025', '2026') AND p.unit_price >= 5.0
ORDER BY p.price_id
"""

ROLL_PRICES_FORWARD_SQL = f"""
WITH pr AS ({TYPED_PRICES_SQL}),
src AS (SELECT * FROM pr WHERE year = '2026' AND unit_price IS NOT NULL AND unit_price > 0)
SELECT CAST((SELECT max(price_id) FROM pr) + row_number() OVER (
           ORDER BY item_id NULLS LAST, unit_id NULLS LAST, price_id) AS BIGINT) AS price_id,
       item_id, unit_id,
       CAST(round(CAST(unit_price AS DECIMAL(18,2)) * CAST(1.05 AS DECIMAL(10,4)), 2) AS DOUBLE) AS unit_price,
       '2027' AS year, price_id AS source_price_id
FROM src
"""

FILTER_FACETS_SQL = """
SELECT 'supplier' AS facet, value, row_number() OVER (ORDER BY value) AS rank
FROM (SELECT DISTINCT supplier AS value FROM plant_suppliers WHERE supplier IS NOT NULL)
UNION ALL
SELECT 'season', value, row_number() OVER (ORDER BY value DESC)
FROM (SELECT DISTINCT growing_season AS value FROM purchase_orders WHERE growing_season IS NOT NULL)
UNION ALL
SELECT 'year', value, row_number() OVER (ORDER BY value)
FROM (SELECT DISTINCT year AS value FROM price_list WHERE year IS NOT NULL AND year <> '')
UNION ALL
SELECT 'supplier_type', value, row_number() OVER (ORDER BY value)
FROM (SELECT DISTINCT supplier_type AS value FROM plant_suppliers WHERE supplier_type IS NOT NULL)
"""
