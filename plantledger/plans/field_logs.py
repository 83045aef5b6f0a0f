"""Stock counts, plantings and discards: browsing, headline numbers and field activity.

The three logs are hand-entered.  Re-exported copies repeat a whole row
under the same key, so reports that count entries either count distinct keys
or take distinct rows (a hash aggregation on the used columns), after their
filters where they have any.  Time
windows are given by an ``as_of`` instant instead of the wall clock.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.functions import columns as X
from plantledger.operators import relational as R
from plantledger.plans.views import Tables, discards_view, inventory_view, lookup, plantings_view
from plantledger.schema import REPEATING_KEY_TABLES
from plantledger.sources.tables import read_tables

#: Reference instant for the field logs in the standard reports.
LOG_AS_OF = "2026-12-30 12:00:00"

INVENTORY_TABLES = ("stock_counts", "plant_catalog", "plant_types", "pack_units", "grow_sites")
PLANTING_TABLES = ("planting_log", "plant_catalog", "plant_types", "pack_units", "grow_sites")
DISCARD_TABLES = ("discard_log", "plant_catalog", "plant_types", "pack_units")


def inventory_browse(db: Tables, search: str | None = "blue", types: Sequence[str] | None = ("Perennial", "Herb"),
                     locations: Sequence[str] | None = None, status: str | None = "active",
                     limit: int = 25) -> DataFrame:
    """Stock counts with item, type and site, filtered, newest first, first page.

    ``status`` is ``all``, ``active`` (inactive is false), ``inactive`` or
    ``should_stock``; a NULL flag matches neither active nor inactive.
    """
    v = inventory_view(db)
    v = R.text_search(v, ["item", "variety", "color"], search)
    v = R.value_filter(v, "type", list(types) if types else None)
    v = R.value_filter(v, "location", list(locations) if locations else None)
    if status == "active":
        v = R.flag_filter(v, "inactive", False)
    elif status == "inactive":
        v = R.flag_filter(v, "inactive", True)
    elif status == "should_stock":
        v = R.flag_filter(v, "should_stock", True)
    # Only the page's columns are compared to remove re-exported copies.
    v = v.select("inventory_id", "date_counted", "item", "variety", "color", "type", "unit_type",
                 "unit_size", "number_of_units", "location").distinct()
    return R.top_k(v, [F.col("date_counted").desc_nulls_last(), F.col("inventory_id").asc()], limit)


def inventory_kpis(db: Tables) -> DataFrame:
    """Counts, distinct catalogue items and counts whose item is active (repeated rows once).

    Rows that share a count key are copies, so distinct rows are counted as
    distinct keys: only the key and item columns are read and shuffled.
    """
    counts = db["stock_counts"].select("inventory_id", "item_id")
    cat = lookup(db, "plant_catalog", "item_id", "inactive", prefix="c_")
    j = counts.join(cat, F.col("item_id") == F.col("c_item_id"), "left")
    return j.agg(F.countDistinct("inventory_id").alias("count_rows"),
                 F.countDistinct("c_item_id").alias("distinct_items"),
                 F.countDistinct(F.when(F.col("c_inactive") == F.lit(False), F.col("inventory_id"))).alias("active_rows"))


def plantings_browse(db: Tables, search: str | None = "", types: Sequence[str] | None = None,
                     locations: Sequence[str] | None = ("Greenhouse 1", "Greenhouse 2"),
                     start: str | None = "2025-04-01", end: str | None = "2025-06-30",
                     limit: int = 25) -> DataFrame:
    """Plantings filtered by text, type, planting site and date range; newest first, first page."""
    v = plantings_view(db)
    v = R.date_range_filter(v, "date_planted", start, end)
    v = R.text_search(v, ["item", "variety", "color"], search)
    v = R.value_filter(v, "type", list(types) if types else None)
    v = R.value_filter(v, "planting_location", list(locations) if locations else None)
    v = v.select("planting_id", "date_planted", "item", "variety", "color", "type", "number_of_units",
                 "planting_location").distinct()
    return R.top_k(v, [F.col("date_planted").desc_nulls_last(), F.col("planting_id").desc()], limit)


def planting_kpis(db: Tables) -> DataFrame:
    """Plantings, distinct catalogue items and distinct planting site names."""
    p = db["planting_log"].select("planting_id", "item_id", "location_id")
    cat = lookup(db, "plant_catalog", "item_id", prefix="c_")
    sites = lookup(db, "grow_sites", "location_id", "location", prefix="s_")
    j = (p.join(cat, F.col("item_id") == F.col("c_item_id"), "left")
         .join(sites, F.col("location_id") == F.col("s_location_id"), "left"))
    return j.agg(F.countDistinct("planting_id").alias("plantings"),
                 F.countDistinct("c_item_id").alias("distinct_items"),
                 F.countDistinct("s_location").alias("distinct_locations"))


def _log_frame(db: Tables, table: str, log: str, key: str, ts: str) -> DataFrame:
    return db[table].select(F.lit(log).alias("log"), F.col(key).alias("entry_id"),
                            F.col(ts).alias("ts"), "item_id")


def activity_counts(db: Tables, as_of: str = LOG_AS_OF) -> DataFrame:
    """Entries and distinct items today and over the last eight calendar days, per log.

    "Today" starts at ``as_of``'s midnight and "this week" at midnight seven
    days earlier; neither has an upper bound, so future-dated entries count.
    """
    now = X.ntz(as_of)
    today = X.midnight(now)
    week = F.date_sub(F.to_date(now), 7).cast("timestamp_ntz")
    logs = (_log_frame(db, "discard_log", "discards", "pitch_id", "date_pitched")
            .unionByName(_log_frame(db, "planting_log", "plantings", "planting_id", "date_planted"))
            .where(F.col("ts") >= week))
    is_today = F.col("ts") >= today
    counted = logs.groupBy("log").agg(
        F.countDistinct(F.when(is_today, F.col("entry_id"))).alias("entries_today"),
        F.countDistinct(F.when(is_today, F.col("item_id"))).alias("items_today"),
        F.countDistinct("entry_id").alias("entries_week"),
        F.countDistinct("item_id").alias("items_week"))
    # Both logs always get a row, even with no activity.
    spark = db["discard_log"].sparkSession
    names = spark.createDataFrame([("discards",), ("plantings",)], "log string")
    zero = F.lit(0).cast("bigint")
    return names.join(counted, "log", "left").select(
        "log", *[F.coalesce(c, zero).alias(c) for c in
                 ("entries_today", "items_today", "entries_week", "items_week")])


def today_discards(db: Tables, as_of: str = LOG_AS_OF, limit: int = 20) -> DataFrame:
    """Today's discards (no upper bound) with item, variety and reason class, newest first."""
    d = R.recent_filter(db["discard_log"], "date_pitched", X.ntz(as_of), 0).distinct()
    cat = lookup(db, "plant_catalog", "item_id", "item", "variety", prefix="c_")
    d = R.top_k(d, [F.col("date_pitched").desc(), F.col("pitch_id").desc()], limit)
    return (d.join(cat, F.col("item_id") == F.col("c_item_id"), "left")
            .select("pitch_id", "date_pitched", F.col("c_item").alias("item"),
                    F.col("c_variety").alias("variety"), "number_of_units", "pitch_reason",
                    X.discard_reason_class("pitch_reason").alias("reason_class"))
            .orderBy(F.col("date_pitched").desc(), F.col("pitch_id").desc()))


def today_plantings(db: Tables, as_of: str = LOG_AS_OF, limit: int = 20) -> DataFrame:
    """Today's plantings (no upper bound) with item, variety and site, newest first."""
    p = R.recent_filter(db["planting_log"], "date_planted", X.ntz(as_of), 0).distinct()
    p = R.top_k(p, [F.col("date_planted").desc(), F.col("planting_id").desc()], limit)
    cat = lookup(db, "plant_catalog", "item_id", "item", "variety", prefix="c_")
    sites = lookup(db, "grow_sites", "location_id", "location", prefix="s_")
    return (p.join(cat, F.col("item_id") == F.col("c_item_id"), "left")
            .join(sites, F.col("location_id") == F.col("s_location_id"), "left")
            .select("planting_id", "date_planted", F.col("c_item").alias("item"),
                    F.col("c_variety").alias("variety"), "number_of_units",
                    F.col("s_location").alias("location"))
            .orderBy(F.col("date_planted").desc(), F.col("planting_id").desc()))


def discard_reason_classes(db: Tables) -> DataFrame:
    """Discards and discarded quantity per month and reason class (repeated keys once)."""
    d = (db["discard_log"].where(F.col("date_pitched").isNotNull())
         .select("pitch_id", "date_pitched", "number_of_units", "pitch_reason")
         .distinct())
    exact = F.col("qty").try_cast("decimal(28,10)")
    return (d.select(F.trunc(F.to_date("date_pitched"), "month").alias("month"),
                     X.discard_reason_class("pitch_reason").alias("reason_class"),
                     X.parse_quantity("number_of_units").alias("qty"))
            .groupBy("month", "reason_class")
            # Summed as exact decimals, so the total does not depend on the order rows arrive in; absurd quantities don't fit one.
            .agg(F.count(F.lit(1)).alias("discards"),
                 (F.coalesce(F.sum(exact).cast("double"), F.lit(0.0))
                  + F.sum(F.when(exact.isNull(), F.col("qty")).otherwise(0.0))).alias("quantity")))


#: Quantity text columns per table: (table, key, columns).
QUANTITY_COLUMNS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("po_lines", "order_item_id", ("number_of_units", "leftover", "to_order")),
    ("stock_counts", "inventory_id", ("number_of_units",)),
    ("planting_log", "planting_id", ("number_of_units",)),
    ("discard_log", "pitch_id", ("number_of_units",)),
)


def quantity_normalize(db: Tables) -> DataFrame:
    """Every non-NULL quantity text as a number, with ``readable`` false where it cannot be read."""
    parts = []
    for table, key, cols in QUANTITY_COLUMNS:
        long = db[table].select(
            F.col(key).alias("entry_id"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in cols]))
            .alias("q"))
        rows = (long.select(F.lit(table).alias("source_table"), "entry_id", "q.column_name", "q.raw")
                .where(F.col("raw").isNotNull()))
        if table in REPEATING_KEY_TABLES:
            # Re-exported copies repeat their key with the same values; each entry counts once.
            rows = rows.distinct()
        parts.append(rows)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _with_quantity(out)


def _with_quantity(out: DataFrame) -> DataFrame:
    # The parsed value is projected once and then read twice, so the regular expressions run once per text.
    parsed = out.withColumn("__v", X.quantity_value("raw"))
    return parsed.select("source_table", "entry_id", "column_name", "raw",
                         F.coalesce("__v", F.lit(0.0)).alias("value"), F.col("__v").isNotNull().alias("readable"))


# --- jobs over a data folder ------------------------------------------------------

def run_inventory_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_view(read_tables(spark, data_dir, INVENTORY_TABLES))


def run_inventory_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_browse(read_tables(spark, data_dir, INVENTORY_TABLES))


def run_inventory_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_kpis(read_tables(spark, data_dir, ("stock_counts", "plant_catalog")))


def run_plantings_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return plantings_view(read_tables(spark, data_dir, PLANTING_TABLES))


def run_plantings_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    return plantings_browse(read_tables(spark, data_dir, PLANTING_TABLES))


def run_planting_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return planting_kpis(read_tables(spark, data_dir, ("planting_log", "plant_catalog", "grow_sites")))


def run_discards_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return discards_view(read_tables(spark, data_dir, DISCARD_TABLES)).select(
        "pitch_id", "date_pitched", "number_of_units", "pitch_comments", "pitch_reason", "item_id", "item",
        "variety", "color", "item_type_name", "should_stock", "unit_id", "unit_type", "unit_size")


def run_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_counts(read_tables(spark, data_dir, ("discard_log", "planting_log")))


def run_today_discards(spark: SparkSession, data_dir: str) -> DataFrame:
    return today_discards(read_tables(spark, data_dir, ("discard_log", "plant_catalog")))


def run_today_plantings(spark: SparkSession, data_dir: str) -> DataFrame:
    return today_plantings(read_tables(spark, data_dir, ("planting_log", "plant_catalog", "grow_sites")))


def run_discard_reason_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return discard_reason_classes(read_tables(spark, data_dir, ("discard_log",)))


def run_quantity_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantity_normalize(read_tables(
        spark, data_dir, ("po_lines", "stock_counts", "planting_log", "discard_log")))


# --- reference SQL (DuckDB dialect) for tests ----------------------------------------

INVENTORY_VIEW_SQL = """
SELECT s.inventory_id, s.date_counted, s.number_of_units, s.inventory_comments, c.item_id, c.item, c.variety,
       c.color, c.inactive, c.should_stock, c.label_description, c.sun_conditions, c.type_id, t.type,
       u.unit_id, u.unit_type, u.unit_size, u.unit_category_id, s.location_id, g.location
FROM stock_counts s
LEFT JOIN plant_catalog c ON c.item_id = s.item_id
LEFT JOIN plant_types t ON t.type_id = c.type_id
LEFT JOIN pack_units u ON u.unit_id = s.unit_id
LEFT JOIN grow_sites g ON g.location_id = s.location_id
"""

INVENTORY_BROWSE_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({INVENTORY_VIEW_SQL}))
SELECT inventory_id, date_counted, item, variety, color, type, unit_type, unit_size, number_of_units, location
FROM v
WHERE (coalesce(regexp_matches(item, 'blue', 'i'), false) OR coalesce(regexp_matches(variety, 'blue', 'i'), false)
       OR coalesce(regexp_matches(color, 'blue', 'i'), false))
  AND type IN ('Perennial', 'Herb') AND inactive = false
ORDER BY date_counted DESC NULLS LAST, inventory_id
LIMIT 25
"""

INVENTORY_KPIS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({INVENTORY_VIEW_SQL}))
SELECT count(*) AS count_rows, count(DISTINCT item_id) AS distinct_items,
       count(*) FILTER (WHERE inactive = false) AS active_rows
FROM v
"""

PLANTINGS_VIEW_SQL = """
SELECT p.planting_id, p.date_planted, p.number_of_units, p.planting_comments, p.location_id AS planting_location_id,
       g.location AS planting_location, c.item_id, c.item, c.variety, c.color, c.inactive, c.should_stock,
       c.type_id, t.type, u.unit_id, u.unit_type, u.unit_size
FROM planting_log p
LEFT JOIN plant_catalog c ON c.item_id = p.item_id
LEFT JOIN plant_types t ON t.type_id = c.type_id
LEFT JOIN pack_units u ON u.unit_id = p.unit_id
LEFT JOIN grow_sites g ON g.location_id = p.location_id
"""

PLANTINGS_BROWSE_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({PLANTINGS_VIEW_SQL}))
SELECT planting_id, date_planted, item, variety, color, type, number_of_units, planting_location
FROM v
WHERE planting_location IN ('Greenhouse 1', 'Greenhouse 2')
  AND date_planted >= TIMESTAMP '2025-04-01 00:00:00' AND date_planted <= TIMESTAMP '2025-06-30 00:00:00'
ORDER BY date_planted DESC NULLS LAST, planting_id DESC
LIMIT 25
"""

PLANTING_KPIS_SQL = f"""
WITH v AS ({PLANTINGS_VIEW_SQL})
SELECT count(DISTINCT planting_id) AS plantings, count(DISTINCT item_id) AS distinct_items,
       count(DISTINCT planting_location) AS distinct_locations
FROM v
"""

DISCARDS_VIEW_SQL = """
SELECT d.pitch_id, d.date_pitched, d.number_of_units, d.pitch_comments, d.pitch_reason, c.item_id, c.item,
       c.variety, c.color, t.type AS item_type_name, c.should_stock, u.unit_id, u.unit_type, u.unit_size
FROM discard_log d
LEFT JOIN plant_catalog c ON c.item_id = d.item_id
LEFT JOIN plant_types t ON t.type_id = c.type_id
LEFT JOIN pack_units u ON u.unit_id = d.unit_id
"""

ACTIVITY_COUNTS_SQL = """
WITH logs AS (
  SELECT 'discards' AS log, pitch_id AS entry_id, date_pitched AS ts, item_id FROM discard_log
  UNION ALL
  SELECT 'plantings', planting_id, date_planted, item_id FROM planting_log),
names AS (SELECT * FROM (VALUES ('discards'), ('plantings')) n(log))
SELECT n.log,
       count(DISTINCT l.entry_id) FILTER (WHERE l.ts >= TIMESTAMP '2026-12-30 00:00:00') AS entries_today,
       count(DISTINCT l.item_id) FILTER (WHERE l.ts >= TIMESTAMP '2026-12-30 00:00:00') AS items_today,
       count(DISTINCT l.entry_id) FILTER (WHERE l.ts >= TIMESTAMP '2026-12-23 00:00:00') AS entries_week,
       count(DISTINCT l.item_id) FILTER (WHERE l.ts >= TIMESTAMP '2026-12-23 00:00:00') AS items_week
FROM names n LEFT JOIN logs l ON l.log = n.log
GROUP BY n.log
"""

REASON_CLASS_SQL = """
CASE WHEN contains(lower(pitch_reason), 'dead') THEN 'dead'
     WHEN contains(lower(pitch_reason), 'damage') THEN 'damaged'
     WHEN contains(lower(pitch_reason), 'expir') THEN 'expired'
     WHEN contains(lower(pitch_reason), 'quality') OR contains(lower(pitch_reason), 'unsell') THEN 'quality'
     ELSE 'other' END
"""

TODAY_DISCARDS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM discard_log WHERE date_pitched >= TIMESTAMP '2026-12-30 00:00:00')
SELECT d.pitch_id, d.date_pitched, c.item, c.variety, d.number_of_units, d.pitch_reason,
       {REASON_CLASS_SQL} AS reason_class
FROM d LEFT JOIN plant_catalog c ON c.item_id = d.item_id
ORDER BY d.date_pitched DESC, d.pitch_id DESC
LIMIT 20
"""

TODAY_PLANTINGS_SQL = """
WITH p AS (SELECT DISTINCT * FROM planting_log WHERE date_planted >= TIMESTAMP '2026-12-30 00:00:00')
SELECT p.planting_id, p.date_planted, c.item, c.variety, p.number_of_units, g.location
FROM p LEFT JOIN plant_catalog c ON c.item_id = p.item_id
LEFT JOIN grow_sites g ON g.location_id = p.location_id
ORDER BY p.date_planted DESC, p.planting_id DESC
LIMIT 20
"""

_PART_SQL = r"(?:[+-]?[0-9]+/[0-9]+|[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))"
QUANTITY_PATTERN_SQL = rf"^\s*({_PART_SQL})(?:\s+({_PART_SQL}))?\s*$"


def quantity_sql(col: str) -> str:
    """DuckDB expression: the quantity value of ``col`` or NULL when unreadable."""
    def part(i: int) -> str:
        p = f"regexp_extract({col}, '{QUANTITY_PATTERN_SQL}', {i})"
        return (f"(CASE WHEN {p} = '' THEN 0.0 WHEN contains({p}, '/') THEN "
                f"(CASE WHEN CAST(split_part({p}, '/', 2) AS DOUBLE) <> 0 THEN "
                f"CAST(split_part({p}, '/', 1) AS DOUBLE) / CAST(split_part({p}, '/', 2) AS DOUBLE) END) "
                f"ELSE CAST({p} AS DOUBLE) END)")
    return f"(CASE WHEN regexp_matches({col}, '{QUANTITY_PATTERN_SQL}') THEN {part(1)} + {part(2)} END)"


DISCARD_REASON_CLASSES_SQL = f"""
WITH d AS (SELECT DISTINCT pitch_id, date_pitched, number_of_units, pitch_reason FROM discard_log
           WHERE date_pitched IS NOT NULL)
SELECT CAST(date_trunc('month', date_pitched) AS DATE) AS month, {REASON_CLASS_SQL} AS reason_class,
       count(*) AS discards,
       CAST(sum(CAST(coalesce({quantity_sql('number_of_units')}, 0.0) AS DECIMAL(38,10))) AS DOUBLE) AS quantity
FROM d GROUP BY 1, 2
"""

QUANTITY_NORMALIZE_SQL = f"""
WITH q AS (
  SELECT DISTINCT * FROM (
    SELECT 'po_lines' AS source_table, order_item_id AS entry_id, 'number_of_units' AS column_name,
           number_of_units AS raw FROM po_lines
    UNION ALL SELECT 'po_lines', order_item_id, 'leftover', leftover FROM po_lines
    UNION ALL SELECT 'po_lines', order_item_id, 'to_order', to_order FROM po_lines
    UNION ALL SELECT 'stock_counts', inventory_id, 'number_of_units', number_of_units FROM stock_counts
    UNION ALL SELECT 'planting_log', planting_id, 'number_of_units', number_of_units FROM planting_log
    UNION ALL SELECT 'discard_log', pitch_id, 'number_of_units', number_of_units FROM discard_log)
  WHERE raw IS NOT NULL)
SELECT source_table, entry_id, column_name, raw, coalesce({quantity_sql('raw')}, 0.0) AS value,
       {quantity_sql('raw')} IS NOT NULL AS readable
FROM q
"""
