"""Legacy CSV loading, CSV export round trips, the price sheet and snapshots."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from plantledger.functions import columns as X
from plantledger.schema import SCHEMAS
from plantledger.sources.legacy_csv import export_csv, read_exported_csv, read_legacy_csv
from plantledger.sources.price_sheet import load_price_sheet
from plantledger.sources.store import restore_increment, restore_snapshot, same_rows, save_increment, save_snapshot
from plantledger.session import run_dir


def test_legacy_file_with_bom_crlf_and_no_final_newline(spark, tmp_path):
    # A made-up legacy export: BOM, odd header names, CRLF, quoted inch marks and a missing final newline.
    text = ("﻿ID,Type Name,Size,Cat\r\n"
            '1.0,Pot,"4""",2.0\r\n'
            '2,"Flat, large",,0.0\r\n'
            '0.0,Unknown,"a\r\nb",\r\n'
            "x,Bag,1,3")
    path = tmp_path / "units.csv"
    path.write_bytes(text.encode("utf-8"))
    rows, issues = read_legacy_csv(spark, str(path), "pack_units")
    got = sorted((tuple(r) for r in rows.collect()), key=lambda r: (r[0] is None, r[0] or 0))
    # A line end inside a quoted field comes back as a plain newline.
    assert got == [(0, "Unknown", "a\nb", None), (1, "Pot", '4"', 2), (2, "Flat, large", None, 0), (None, "Bag", "1", 3)]
    assert issues.count() == 1


def test_legacy_flags_and_dates(spark, tmp_path):
    # Made-up catalogue and log rows with 1/0 flags and slash dates.
    path = tmp_path / "counts.csv"
    path.write_text("a,b,c,d,e,f,g\n5.0,3/5/24 7:05,2.0,1.0,1 3/10,,4\n6.0,1/1/70,,,,,\n7.0,2/30/23,,,,,\n")
    rows, issues = read_legacy_csv(spark, str(path), "stock_counts")
    got = {r.inventory_id: r.date_counted for r in rows.collect()}
    assert got == {5: dt.datetime(2024, 3, 5, 7, 5), 6: dt.datetime(1970, 1, 1), 7: None}
    assert issues.count() == 1
    detail = [tuple(r) for r in issues.collect()]
    assert detail == [("7.0", "date_counted", "2/30/23")]
    flags = tmp_path / "items.csv"
    flags.write_text("h1,h2,h3\n1.0,1,Salvia\n2.0,0,Aster\n3.0,,Hosta\n")
    items, _ = read_legacy_csv(spark, str(flags), "plant_catalog")
    assert {r.item_id: r.inactive for r in items.collect()} == {1: True, 2: False, 3: None}


def test_export_round_trip_keeps_text(spark):
    # Made-up supplier rows with commas, quotes, inch marks, newlines, accents, empty and NULL text.
    rows = [(1, 'Acme, "The" 4" Pots', "multi\nline\r\ncomment", "Señorita", ""), (2, None, None, "  padded  ", None)]
    df = spark.createDataFrame(rows, "supplier_id long, supplier string, supplier_comments string, city string, zip string")
    full = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c)
                       for c, t in [(f.name, f.dataType) for f in SCHEMAS["plant_suppliers"].fields]])
    path = run_dir(spark, "test_export") + "/suppliers.csv"
    export_csv(full, path, "plant_suppliers")
    back = read_exported_csv(spark, path, "plant_suppliers")
    assert same_rows(full, back).first().equal


def test_price_sheet_load(spark):
    # Made-up price sheet rows: float keys, dollar signs, words, an identical copy and a conflicting copy.
    raw = spark.createDataFrame([
        ("1", "10.0", "2", "$4.50", "2024"), ("1", "10.0", "2", "$4.50", "2024"),
        ("2.0", "11", "", "call", ""), ("3", "", "0.0", "0", "2024-25"),
        ("x", "1", "1", "1", "2024"), ("4", "12", "3", "-1.00", "2025"), ("4", "9", "3", "2", "2025"),
    ], "price_id string, item_id string, unit_id string, unit_price string, year string")
    prices, issues = load_price_sheet(raw)
    got = sorted(tuple(r) for r in prices.collect())
    assert got == [(1, 10, 2, 4.5, "2024"), (2, 11, None, None, None), (3, None, 0, 0.0, "2024-25"), (4, 9, 3, 2.0, "2025")]
    iss = sorted((r.price_id, r.column) for r in issues.collect())
    assert iss == [("2.0", "unit_price"), ("4", "row"), ("x", "price_id")]


def test_snapshot_refuses_overwrite(spark):
    db = {"plant_types": spark.createDataFrame([(0, "Unknown"), (1, "Annual")], SCHEMAS["plant_types"])}
    root = run_dir(spark, "test_snapshot")
    folder = save_snapshot(db, root, "2026-12-30 12:00:00")
    back = restore_snapshot(spark, folder, ["plant_types"])
    assert same_rows(db["plant_types"], back["plant_types"]).first().equal
    try:
        save_snapshot(db, root, "2026-12-30 12:00:00")
        raise AssertionError("overwrote a backup")
    except FileExistsError:
        pass
    assert os.path.basename(folder) == "backup-20261230T120000"


def test_microseconds_and_negative_keys_survive(spark, tmp_path):
    rows = spark.sql("SELECT CAST(-5 AS BIGINT) AS inventory_id, TIMESTAMP_NTZ '2026-01-02 03:04:05.123456' AS date_counted")
    export_csv(rows, str(tmp_path / "out"))
    assert read_exported_csv(spark, str(tmp_path / "out"), schema=rows.schema).collect() == rows.collect()
    legacy = spark.sql("SELECT '-5.0' AS a, '12.' AS b")
    assert tuple(legacy.select(X.parse_integer("a"), X.parse_key("a"), X.parse_key("b")).first()) == (-5, None, None)


def test_second_backup_writes_only_what_changed(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") % 3 > 0, F.lit("x")).alias("a"), F.when(F.col("id") % 3 == 0, F.lit("x")).alias("b"))
    root = run_dir(spark, "test_increment")
    first = save_increment({"t": rows, "none": rows.limit(0)}, root, "2026-01-01 00:00:00")
    # A NULL and a value that change places are a change.
    moved = rows.withColumns({"a": F.when(F.col("id") == 5, F.col("b")).otherwise(F.col("a")),
                              "b": F.when(F.col("id") == 5, F.col("a")).otherwise(F.col("b"))}).repartition(3)
    second = save_increment({"t": moved, "none": rows.limit(0)}, root, "2026-01-02 00:00:00", previous=first)
    contents = spark.read.parquet(f"{second}/contents")
    assert contents.where(F.col("folder") == second).count() == 1 < contents.count()
    for folder, df in ((first, rows), (second, moved)):
        back = restore_increment(spark, folder, {"t": rows.schema, "none": rows.schema})
        assert same_rows(df, back["t"]).first().equal and back["none"].count() == 0


def test_tables_are_compared_without_a_join(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k long, v string")
    found = [same_rows(a, b) for b in (a.orderBy("v"), a.distinct(), a.union(a.limit(1)), a.limit(0))]
    assert [df.first().equal for df in found] == [True, False, False, False]
    assert same_rows(a.limit(0), a.limit(0)).first().equal
    assert not any("Join" in df._jdf.queryExecution().toString() for df in found)
