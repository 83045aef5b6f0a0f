"""Streaming queries end with the same result as their batch definitions, across a restart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantledger.schema import LOOKUP_MAX_ROWS, SCHEMAS
from plantledger.session import run_dir
from plantledger.sources.tables import read_tables
from plantledger.streaming import logs as S


def discards(spark):
    # Made-up discard rows: a re-exported copy, a late entry, a far-future date and a NULL date.
    rows = [
        (1, dt.datetime(2026, 3, 1, 9), 5, None, "2", None, "Dead"),
        (2, dt.datetime(2026, 3, 1, 10), 6, None, "1", None, "Frost"),
        (2, dt.datetime(2026, 3, 1, 10), 6, None, "1", None, "Frost"),
        (3, dt.datetime(2036, 3, 2), 5, None, "1", None, None),
        (4, dt.datetime(2026, 3, 3), None, None, "1", None, None),
        (5, dt.datetime(2026, 2, 1), 7, None, "1", None, None),
        (6, None, 7, None, "1", None, None),
        (7, dt.datetime(2026, 3, 4), 5, None, "1", None, None),
    ]
    return spark.createDataFrame(rows, SCHEMAS["discard_log"])


def land_and_run(spark, df, start):
    out = run_dir(spark, "test_stream")
    landing = f"{out}/landing"
    df.where("pitch_id <= 3").coalesce(1).write.parquet(f"{landing}/a")
    start(f"{landing}/*", out).awaitTermination()
    df.where("pitch_id > 3").coalesce(1).write.parquet(f"{landing}/b")
    start(f"{landing}/*", out).awaitTermination()
    return out


def test_daily_and_rolling_activity_equal_batch(spark):
    log = discards(spark)
    for span in (1, 8):
        def start(landing, out, span=span):
            stream = S.read_log_stream(spark, landing, "discard_log", max_files_per_trigger=1)
            return S.follow_activity(stream, "date_pitched", "pitch_id", f"{out}/state", f"{out}/ck", span_days=span)

        out = land_and_run(spark, log, start)
        streamed = sorted(tuple(r) for r in S.current_activity(spark, f"{out}/state").collect())
        batch = sorted(tuple(r) for r in S.activity_by_day(log, "date_pitched", "pitch_id", span).collect())
        assert streamed == batch
    daily = {r.day: (r.entries, r.items) for r in S.activity_by_day(log, "date_pitched", "pitch_id").collect()}
    assert daily[dt.date(2026, 3, 1)] == (2, 2)
    assert daily[dt.date(2026, 3, 3)] == (1, 0)


def test_enrichment_appends_each_row_once(spark):
    log = discards(spark)
    db = {"plant_catalog": spark.createDataFrame([(5, "Salvia")], "item_id long, item string")
          .select("item_id", F.lit(None).cast("boolean").alias("inactive"), "item",
                  *[F.lit(None).cast(t).alias(c) for c, t in [("variety", "string"), ("color", "string"),
                                                              ("should_stock", "boolean"), ("type_id", "bigint")]]),
          "plant_types": spark.createDataFrame([], "type_id long, type string"),
          "pack_units": spark.createDataFrame([], "unit_id long, unit_type string, unit_size string, unit_category_id long")}

    def start(landing, out):
        stream = S.read_log_stream(spark, landing, "discard_log", max_files_per_trigger=1)
        return S.start_append(S.enrich_discards(stream, db), f"{out}/sink", f"{out}/ck")

    out = land_and_run(spark, log, start)
    sink = spark.read.parquet(f"{out}/sink")
    assert sink.count() == log.count()
    assert {r.pitch_id: r.item for r in sink.collect()}[1] == "Salvia"


def test_upserts_replace_resent_rows(spark):
    log = discards(spark)
    resent = log.where("pitch_id = 1").withColumn("number_of_units", F.lit("9"))

    def start(landing, out):
        stream = S.read_log_stream(spark, landing, "discard_log", max_files_per_trigger=1)
        return S.follow_upserts(stream, "pitch_id", f"{out}/state", f"{out}/ck")

    out = land_and_run(spark, log, start)
    resent.coalesce(1).write.parquet(f"{out}/landing/c")
    start(f"{out}/landing/*", out).awaitTermination()
    table = {r.pitch_id: r.number_of_units for r in S.current_table(spark, f"{out}/state", "pitch_id").collect()}
    assert len(table) == 7
    assert table[1] == "9" and table[2] == "1"


def test_the_last_version_stands_in_any_order_of_arrival(spark):
    rows = [(2, 1, "b"), (1, 1, "a"), (3, 2, "x"), (3, 2, "x"), (4, 7, "y")]
    stored = spark.createDataFrame([(1, "old"), (9, "kept")], "pitch_id long, value string")

    def start(landing, out):
        stream = spark.readStream.schema("seq long, pitch_id long, value string").option("maxFilesPerTrigger", 1).parquet(landing)
        return S.follow_upserts(stream, "pitch_id", f"{out}/state", f"{out}/ck", ["seq"])

    out = land_and_run(spark, spark.createDataFrame(rows, "seq long, pitch_id long, value string"), start)
    spark.createDataFrame([(1, 1, "late")], "seq long, pitch_id long, value string").write.parquet(f"{out}/landing/late")
    start(f"{out}/landing/*", out).awaitTermination()
    # a batch that is written again after a crash leaves the same table
    first = spark.read.parquet(f"{out}/state/versions/batch=0").collect()
    spark.createDataFrame(first, "pitch_id long, seq long, value string").write.mode("overwrite").parquet(f"{out}/state/versions/batch=0")
    table = S.current_table(spark, f"{out}/state", "pitch_id", ["seq"], stored).collect()
    assert sorted((r.pitch_id, r.value) for r in table) == [(1, "b"), (2, "x"), (7, "y"), (9, "kept")]


def test_merged_versions_give_the_same_table(spark):
    out = run_dir(spark, "test_merge")
    schema = "pitch_id long, seq long, value string"

    def arrive(batch, rows):
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/versions/batch={batch}")

    def table():
        return sorted(tuple(r) for r in S.current_table(spark, out, "pitch_id", ["seq"]).collect())

    assert S.merge_versions(spark, out, "pitch_id", ["seq"]) is None
    arrive(0, [(1, 1, "a"), (2, 5, "b")])
    arrive(9, [(1, 3, "c")])
    before = table()
    assert S.merge_versions(spark, out, "pitch_id", ["seq"]) == 9 and table() == before == [(1, 3, "c"), (2, 5, "b")]
    assert not any("versions" in f for f in S.current_table(spark, out, "pitch_id", ["seq"]).inputFiles())
    arrive(10, [(1, 2, "late"), (2, 5, "again"), (3, 1, "new")])
    after = table()
    assert after == [(1, 3, "c"), (2, 5, "again"), (3, 1, "new")]
    assert S.merge_versions(spark, out, "pitch_id", ["seq"]) == 10 and table() == after


def test_activity_reads_no_stored_entries_again(spark):
    log = discards(spark)

    def start(landing, out):
        stream = S.read_log_stream(spark, landing, "discard_log", max_files_per_trigger=1)
        query = S.follow_activity(stream, "date_pitched", "pitch_id", f"{out}/state", f"{out}/ck")
        query.awaitTermination()
        inputs.append(query.lastProgress["numInputRows"])
        return query

    inputs = []
    land_and_run(spark, log, start)
    assert inputs == [4, 4]


def test_rolling_windows_keep_each_entry_once(spark):
    # Made-up rows: entries and items that come again on near, equal and far days, in both halves of the log.
    days = [(1, 1), (1, 6), (2, 3), (3, 20), (4, 3), (4, 10), (5, 2), (5, 9), (6, 14), (1, 3), (2, 11), (3, 21), (7, None), (4, 5)]
    rows = [(k, None if d is None else dt.datetime(2026, 3, d, 9), k % 3 or None, None, "1", None, None) for k, d in days]
    log = spark.createDataFrame(rows, SCHEMAS["discard_log"])
    out = run_dir(spark, "test_windows")
    for part in (rows[:5], rows[5:9], rows[9:]):
        spark.createDataFrame(part, log.schema).coalesce(1).write.mode("append").parquet(f"{out}/landing")
        query = S.follow_activity(S.read_log_stream(spark, f"{out}/landing", "discard_log", 1), "date_pitched", "pitch_id", f"{out}/state", f"{out}/ck", 8)
        query.awaitTermination()
        assert sum(s["numRowsTotal"] for s in query.lastProgress["stateOperators"]) <= 2 * len(rows)
        assert spark.read.parquet(f"{out}/state/seen").count() <= 2 * len(rows)
    streamed = sorted(tuple(r) for r in S.current_activity(spark, f"{out}/state").collect())
    assert streamed == sorted(tuple(r) for r in S.activity_by_day(log, "date_pitched", "pitch_id", 8).collect())


def test_order_progress_goes_through_all_lines_once_a_start(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(order_id):
        read.add(1)
        return order_id

    lines = (spark.createDataFrame([(k, k // 3, k == 2) for k in range(30)], "order_item_id long, order_id long, received boolean")
             .withColumn("order_id", counted.asNondeterministic()("order_id")))
    orders = spark.createDataFrame([(k, None if k < 5 else dt.datetime(2026, 3, 1)) for k in range(10)], "order_id long, date_received timestamp")
    out = run_dir(spark, "test_progress")
    schema = "receipt_id long, order_item_id long, received boolean"
    for k, row in enumerate([(5, 0, True), (2, 0, False), (3, 1, True), (4, 29, True), (6, 3, False)]):
        spark.createDataFrame([row], schema).write.parquet(f"{out}/landing/{k}")
    receipts = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(f"{out}/landing")
    S.follow_order_progress(receipts, lines, orders, f"{out}/state", f"{out}/ck").awaitTermination()
    assert sorted(tuple(r) for r in S.current_progress(spark, f"{out}/state").collect()) == [(0, 3, 3, True), (1, 3, 0, False)]
    assert read.value <= 30


@pytest.mark.parametrize("log, enrich", [("planting_log", S.enrich_plantings), ("discard_log", S.enrich_discards)])
def test_large_catalogues_are_dealt_out_to_streams(spark, small_dir, log, enrich):
    db = read_tables(spark, small_dir)
    items = spark.range(LOOKUP_MAX_ROWS + 1).select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "item_id" else F.col("id").alias("item_id")
                                                      for f in SCHEMAS["plant_catalog"]])
    assert "SortMergeJoin" in enrich(db[log], {**db, "plant_catalog": items})._jdf.queryExecution().toString()
    assert "SortMergeJoin" not in enrich(db[log], db)._jdf.queryExecution().toString()
