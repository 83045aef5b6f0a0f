"""Cleaning the hand-entered data: double log entries, items entered twice, and newly submitted counts.

Each job writes the cleaned tables to a new folder below the shared work folder
and returns what it changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.functions import columns as X
from plantledger.operators.changes import insert_rows
from plantledger.plans.field_logs import LOG_AS_OF, quantity_sql
from plantledger.plans.views import Tables
from plantledger.schema import LOGS
from plantledger.sources.store import job_output, write_table
from plantledger.sources.tables import read_tables

#: Tables that name catalogue items.
ITEM_REFERENCES = ("po_lines", "price_list", "stock_counts", "planting_log", "discard_log", "season_notes")


def mark_double_entries(log: DataFrame, key: str, timestamp: str) -> DataFrame:
    """The distinct rows of ``log`` with ``first_entry_id``, which is NULL unless the entry is a double.

    A double repeats an entry of a lower key in every other column, dated at
    most a minute earlier; ``first_entry_id`` is the lowest such key.  Undated
    entries are never doubles.

    Equal entries are compared day by day, so that a combination entered again
    and again is spread over tasks.  An entry of a day's last minute is also
    shown to the next day.
    """
    others = [c for c in log.columns if c not in (key, timestamp)]
    day, reach = F.to_date(timestamp), F.to_date(F.col(timestamp) + F.expr("INTERVAL '1' MINUTE"))
    # An undated entry is compared with nothing, so each has a group of its own.
    alone = F.when(F.col(timestamp).isNull(), F.col(key))
    spread = (log.distinct().withColumn("__alone", alone)
              .withColumn("__day", F.explode(F.array_distinct(F.array(day, reach)))))
    group = ", ".join(f"`{c}`" for c in [*others, "__day", "__alone"])
    least = F.expr(f"min(`{key}`) OVER (PARTITION BY {group} ORDER BY `{timestamp}` "
                   "RANGE BETWEEN INTERVAL '1' MINUTE PRECEDING AND CURRENT ROW)")
    return (spread.withColumn("__least", least).where(F.col("__day").eqNullSafe(day))
            .select(*log.columns, F.when(F.col("__least") < F.col(key), F.col("__least")).alias("first_entry_id")))


def duplicate_items(catalog: DataFrame) -> DataFrame:
    """``item_id, kept_item_id`` of every item that repeats one with a lower key.

    Items are the same if item, variety and color agree without outer white
    space and upper case; NULL equals empty text.  Nameless items never are.
    """
    names = [F.lower(X.strip_whitespace(F.coalesce(c, F.lit("")))).alias(f"__{c}") for c in ("item", "variety", "color")]
    named = catalog.select("item_id", *names).where(F.col("__item") != "")
    keys = [c for c in named.columns if c != "item_id"]
    kept = named.groupBy(*keys).agg(F.min("item_id").alias("kept_item_id"), F.count(F.lit(1)).alias("__n")).where("__n > 1")
    return named.join(kept, keys).where("item_id <> kept_item_id").select("item_id", "kept_item_id")


def _item_key(table: str):
    """The item that a row names, as a number; the price sheet holds it as text."""
    return X.parse_key("item_id") if table == "price_list" else F.col("item_id")


def point_at_kept_items(rows: DataFrame, table: str, removed: DataFrame) -> DataFrame:
    """``rows`` of ``table`` with removed items replaced by the ones that stay."""
    old = removed.select(F.col("item_id").alias("__old"), F.col("kept_item_id").alias("__kept"))
    new = F.coalesce(F.col("__kept").cast(dict(rows.dtypes)["item_id"]), F.col("item_id")).alias("item_id")
    return (rows.withColumn("__item", _item_key(table)).join(old, F.col("__item") == F.col("__old"), "left")
            .select(*[new if c == "item_id" else c for c in rows.columns]))


def references_moved(db: Tables, removed: DataFrame) -> DataFrame:
    """``removed`` with ``rows_moved``, the stored rows of all tables that named the item."""
    named = reduce(DataFrame.unionByName, (db[t].select(_item_key(t).alias("item_id")) for t in ITEM_REFERENCES))
    counts = named.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return removed.join(counts, "item_id", "left").select(
        "item_id", "kept_item_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_moved"))


def submitted_counts(sends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New counts among ``sends`` (those without a key), as ``(accepted, refused)``; refused ones carry a ``reason``.

    A count needs an item, a unit and a quantity other than 0.  Repeats of a
    send count once.
    """
    reason = (F.when(F.col("item_id").isNull(), "missing_item").when(F.col("unit_id").isNull(), "missing_unit")
              .when(X.parse_quantity("number_of_units") == 0, "no_quantity"))
    checked = sends.where(F.col("inventory_id").isNull()).drop("inventory_id").distinct().withColumn("reason", reason)
    return checked.where("reason IS NULL").drop("reason"), checked.where("reason IS NOT NULL")


# --- jobs over a data folder ------------------------------------------------------

def run_drop_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three logs without copies and doubles; return the doubles."""
    db, out = read_tables(spark, data_dir, tuple(LOGS)), job_output(spark, "drop_double_entries")
    doubles = []
    for table, (_log, key, timestamp) in LOGS.items():
        marked = write_table(mark_double_entries(db[table], key, timestamp), f"{out}/marked/{table}.parquet")
        marked.where("first_entry_id IS NULL").drop("first_entry_id").write.parquet(f"{out}/{table}.parquet")
        doubles.append(marked.where("first_entry_id IS NOT NULL").select(
            F.lit(table).alias("log"), F.col(key).alias("entry_id"), "first_entry_id"))
    return reduce(DataFrame.unionByName, doubles)


def run_merge_duplicate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue without repeated items and the tables that named them; return the removed items."""
    db, out = read_tables(spark, data_dir, ("plant_catalog", *ITEM_REFERENCES)), job_output(spark, "merge_duplicate_items")
    # Stored first: joins with a table can be split at an item that very many rows name.
    removed = write_table(duplicate_items(db["plant_catalog"]), f"{out}/removed.parquet")
    db["plant_catalog"].join(removed, "item_id", "left_anti").write.parquet(f"{out}/plant_catalog.parquet")
    for table in ITEM_REFERENCES:
        point_at_kept_items(db[table], table, removed).write.parquet(f"{out}/{table}.parquet")
    return write_table(references_moved(db, removed), f"{out}/report.parquet")


def run_post_new_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stock counts with accepted submissions added, and the refused ones; return the new counts."""
    db, out = read_tables(spark, data_dir, ("count_sends", "stock_counts")), job_output(spark, "post_new_counts")
    accepted, refused = submitted_counts(db["count_sends"])
    refused.write.parquet(f"{out}/refused.parquet")
    _, inserted = insert_rows(db["stock_counts"], "stock_counts", accepted, X.ntz(LOG_AS_OF), ["send_id"])
    inserted = write_table(inserted.select("inventory_id", "send_id", "date_counted", "item_id", "unit_id", "number_of_units",
                                           "inventory_comments", "location_id"), f"{out}/inserted.parquet")
    db["stock_counts"].unionByName(inserted.drop("send_id")).write.parquet(f"{out}/stock_counts.parquet")
    return inserted


# --- reference SQL (DuckDB dialect) for tests ----------------------------------------

def _doubles_sql(table: str) -> str:
    _log, key, ts = LOGS[table]
    last = "pitch_reason" if table == "discard_log" else "location_id"
    comments = {"stock_counts": "inventory_comments", "planting_log": "planting_comments"}.get(table, "pitch_comments")
    same = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in ("item_id", "unit_id", "number_of_units", comments, last))
    return f"""SELECT '{table}' AS log, b.{key} AS entry_id, min(a.{key}) AS first_entry_id
FROM {table} a JOIN {table} b ON a.{key} < b.{key} AND {same}
  AND a.{ts} BETWEEN b.{ts} - INTERVAL 60 SECOND AND b.{ts}
GROUP BY b.{key}"""


DOUBLE_ENTRIES_SQL = "\nUNION ALL\n".join(_doubles_sql(t) for t in LOGS)

_NAME_SQL = "lower(regexp_replace(coalesce({0}, ''), '^\\s+|\\s+$', '', 'g'))"
_PRICE_ITEM_SQL = "TRY_CAST(regexp_extract(item_id, '^\\s*([0-9]+)(\\.0)?\\s*$', 1) AS BIGINT)"

DUPLICATE_ITEMS_SQL = f"""
WITH c AS (SELECT item_id, {_NAME_SQL.format('item')} AS a, {_NAME_SQL.format('variety')} AS b, {_NAME_SQL.format('color')} AS c
           FROM plant_catalog),
k AS (SELECT item_id, min(item_id) OVER (PARTITION BY a, b, c) AS kept_item_id FROM c WHERE a <> ''),
used AS ({' UNION ALL '.join(f"SELECT {_PRICE_ITEM_SQL if t == 'price_list' else 'item_id'} AS item_id FROM {t}" for t in ITEM_REFERENCES)})
SELECT item_id, kept_item_id, (SELECT count(*) FROM used u WHERE u.item_id = k.item_id) AS rows_moved
FROM k WHERE item_id <> kept_item_id
"""

NEW_COUNTS_SQL = f"""
SELECT coalesce((SELECT max(inventory_id) FROM stock_counts), 0) + row_number() OVER (ORDER BY send_id) AS inventory_id, send_id,
       coalesce(date_counted, TIMESTAMP '2026-12-30 12:00:00') AS date_counted, item_id, unit_id, number_of_units,
       inventory_comments, location_id
FROM (SELECT DISTINCT * FROM count_sends)
WHERE inventory_id IS NULL AND item_id IS NOT NULL AND unit_id IS NOT NULL
  AND coalesce({quantity_sql('number_of_units')}, 0) <> 0
"""
