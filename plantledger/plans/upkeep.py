"""Upkeep of the tables around the main ones: leftover references, the archive of old records, and single-row lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.functions import columns as X
from plantledger.operators.integrity import repair_and_verify
from plantledger.operators.relational import point_lookup, table_scan
from plantledger.plans.labels import TYPED_PRICES_SQL
from plantledger.plans.views import Tables
from plantledger.schema import LOGS, SIDE_EDGES
from plantledger.sources.price_sheet import typed_prices
from plantledger.sources.store import (job_output, restore_increment, same_rows, save_increment, write_for_lookup, write_table,
                                       write_tables)
from plantledger.sources.tables import read_tables

#: Rows dated before this are old.
ARCHIVE_BEFORE = "2025-01-01 00:00:00"


def split_old_records(db: Tables, before: str = ARCHIVE_BEFORE) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The old rows of the field logs, season notes and planting destinations, and the rows that stay.

    Rows are old by their own date, destinations by that of their planting.  Rows
    without a date, and destinations without a planting, stay.
    """
    dates = {table: ts for table, (_, _, ts) in LOGS.items()} | {"season_notes": "last_update"}
    old = {t: F.coalesce(F.col(ts) < X.ntz(before), F.lit(False)) for t, ts in dates.items()}
    archive = {t: db[t].where(is_old) for t, is_old in old.items()}
    rest = {t: db[t].where(~is_old) for t, is_old in old.items()}
    plantings = archive["planting_log"].select("planting_id").distinct()
    archive["planting_destinations"] = db["planting_destinations"].join(plantings, "planting_id", "left_semi").select(*db["planting_destinations"].columns)
    rest["planting_destinations"] = db["planting_destinations"].join(plantings, "planting_id", "left_anti").select(*db["planting_destinations"].columns)
    return archive, rest


def run_archive_old_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive and the tables without its rows; report the rows of each table."""
    db = read_tables(spark, data_dir, (*LOGS, "planting_destinations", "season_notes"))
    out = job_output(spark, "archive_old_records")
    old, rest = split_old_records(db)
    counted = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("table_name"), F.lit(kind).alias("kind"), "n")
               for kind, tables in (("archived", write_tables(old, f"{out}/archive")), ("left", write_tables(rest, f"{out}/tables")))
               for t, df in tables.items()]
    n = {kind: F.sum(F.when(F.col("kind") == kind, F.col("n"))) for kind in ("archived", "left")}
    return reduce(DataFrame.unionByName, counted).groupBy("table_name").agg(
        F.sum("n").alias("rows_before"), n["archived"].alias("rows_archived"), n["left"].alias("rows_left"))


def run_repair_side_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the references of prices, season notes and planting destinations; write the tables; report each reference."""
    db = read_tables(spark, data_dir, ("price_list", "plant_catalog", "pack_units", "season_notes", "planting_destinations",
                                       "planting_log", "grow_sites"))
    out = job_output(spark, "repair_side_references")
    db["price_list"] = write_table(typed_prices(db["price_list"]), f"{out}/typed/price_list.parquet")
    return repair_and_verify(db, SIDE_EDGES, save=lambda name, df: write_table(df, f"{out}/{name}.parquet"))[1]


def run_incremental_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the field logs, delete discards dated more than a year ahead, back up again and restore the second backup.

    Reports the parts of each table, how many of them the second backup wrote, and
    whether the restored table equals the current one.
    """
    db = read_tables(spark, data_dir, tuple(LOGS))
    out = job_output(spark, "incremental_backup")
    first = save_increment(db, out, "2026-12-30 12:00:00")
    db["discard_log"] = db["discard_log"].where(~F.coalesce(F.col("date_pitched") > X.ntz("2027-12-30 12:00:00"), F.lit(False)))
    second = save_increment(db, out, "2026-12-31 12:00:00", previous=first)
    restored = restore_increment(spark, second, {t: df.schema for t, df in db.items()})
    same = reduce(DataFrame.unionByName, [same_rows(df, restored[t]).select(F.lit(t).alias("table_name"), "equal") for t, df in db.items()])
    parts = spark.read.parquet(f"{second}/contents").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("parts"), F.count_if(F.col("folder") == second).alias("parts_written"))
    return parts.join(same, "table_name").select("table_name", "parts", "parts_written", F.col("equal").alias("same_content"))


def counts_beside(counts: DataFrame, inventory_id: int) -> DataFrame:
    """The stock count ``inventory_id`` and all others of its item at its site; ``looked_up`` tells which it is."""
    row = point_lookup(counts, "inventory_id", inventory_id).first()
    if row is None:
        return counts.limit(0).withColumn("looked_up", F.lit(False))
    found = table_scan(counts, {"item_id": row["item_id"], "location_id": row["location_id"]})
    return found.withColumn("looked_up", F.col("inventory_id") == inventory_id)


def run_corrected_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored count that was sent again most often, beside the others of its item and site."""
    db = read_tables(spark, data_dir, ("stock_counts", "count_sends"))
    counts = write_for_lookup(db["stock_counts"].distinct(), f"{job_output(spark, 'corrected_count')}/stock_counts.parquet",
                              "inventory_id", also=["item_id"])
    sent = (db["count_sends"].distinct().join(db["stock_counts"].select("inventory_id"), "inventory_id", "left_semi")
            .groupBy("inventory_id").count().orderBy(F.desc("count"), "inventory_id").first())
    return counts_beside(counts, sent["inventory_id"] if sent else -1)


# --- reference SQL (DuckDB dialect) for tests ----------------------------------------

CORRECTED_COUNT_SQL = """
WITH k AS (SELECT inventory_id FROM (SELECT DISTINCT * FROM count_sends) WHERE inventory_id IN (SELECT inventory_id FROM stock_counts)
           GROUP BY 1 ORDER BY count(*) DESC, inventory_id LIMIT 1),
r AS (SELECT DISTINCT * FROM stock_counts WHERE inventory_id = (SELECT inventory_id FROM k))
SELECT DISTINCT s.*, s.inventory_id = r.inventory_id AS looked_up
FROM stock_counts s JOIN r ON s.item_id IS NOT DISTINCT FROM r.item_id AND s.location_id IS NOT DISTINCT FROM r.location_id
"""

_OLD = f"< TIMESTAMP '{ARCHIVE_BEFORE}'"
ARCHIVE_OLD_RECORDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER ({old}) AS rows_archived, "
    f"count(*) FILTER (({old}) IS NOT TRUE) AS rows_left FROM {table}"
    for table, old in [*[(t, f"{ts} {_OLD}") for t, (_, _, ts) in LOGS.items()], ("season_notes", f"last_update {_OLD}"), (
        "planting_destinations", f"planting_id IN (SELECT planting_id FROM planting_log WHERE date_planted {_OLD})")])


def _repaired_sql(table: str, column: str, parent: str, key: str, kept: str = "true") -> str:
    orphan = f"{column} NOT IN (SELECT {key} FROM {parent})"
    return (f"SELECT '{table}' AS child_table, '{column}' AS child_column, 'remap' AS action, count(*) FILTER ({orphan}) AS orphans_before, "
            f"count(*) FILTER ({orphan} AND {column} <> 0 AND {kept}) AS rows_changed, "
            f"CASE WHEN 0 IN (SELECT {key} FROM {parent}) THEN 0 ELSE count(*) FILTER ({orphan} AND {kept}) END AS orphans_after "
            f"FROM {'prices' if table == 'price_list' else table}")


_PLANTED = "(planting_id IS NULL OR planting_id IN (SELECT planting_id FROM planting_log))"
SIDE_REFERENCES_SQL = f"WITH prices AS ({TYPED_PRICES_SQL})\n" + "\nUNION ALL\n".join([
    _repaired_sql("price_list", "item_id", "plant_catalog", "item_id"), _repaired_sql("price_list", "unit_id", "pack_units", "unit_id"),
    _repaired_sql("season_notes", "item_id", "plant_catalog", "item_id"),
    _repaired_sql("planting_destinations", "location_id", "grow_sites", "location_id", _PLANTED),
    f"SELECT 'planting_destinations', 'planting_id', 'drop', count(*), count(*), 0 FROM planting_destinations WHERE NOT {_PLANTED}"])
