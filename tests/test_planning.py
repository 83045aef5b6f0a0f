"""The demand forecast, the archive, the account log and lookups of single rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from plantledger.operators.accounts import replay_account_log
from plantledger.operators.relational import last_before, point_lookup
from plantledger.plans.planning import demand_forecast, forecast_errors, monthly_units
from plantledger.plans.upkeep import split_old_records
from plantledger.session import run_dir
from plantledger.sources.store import write_for_lookup
from plantledger.sources.tables import read_tables


def test_forecast_beats_repeating_last_year(spark, data_root):
    db = read_tables(spark, f"{data_root}/sf0.1", ("po_lines", "purchase_orders"))
    units = monthly_units(db).cache()
    forecast = demand_forecast(units)
    errors = forecast_errors(forecast, units).first()
    assert errors.error <= 0.8 * errors.error_of_last_year
    known = units.where("month < '2025-09-01'").select("item_id").distinct().count()
    assert forecast.where("units >= 0").count() == 12 * known == forecast.select("item_id", "month").distinct().count()
    # Nothing placed later is used.
    assert demand_forecast(units.where("month < '2025-09-01'")).exceptAll(forecast).count() == 0
    units.unpersist()


def test_archiving_twice_moves_nothing(spark, data_root):
    db = read_tables(spark, f"{data_root}/odd", ("stock_counts", "planting_log", "discard_log", "planting_destinations", "season_notes"))
    old, rest = split_old_records(db)
    again, left = split_old_records(rest)
    for table, df in db.items():
        assert again[table].count() == 0 and left[table].count() == rest[table].count()
        assert old[table].unionByName(rest[table]).exceptAll(df).count() == 0
        assert old[table].count() + rest[table].count() == df.count()


def test_account_log_applies_in_order(spark):
    draw = random.Random(2)
    events = ["register", "create", "activate", "deactivate", "reset", "deny", "role", "delete"]
    # A log made up for the test; one account has most of its entries.
    log = [(seq, draw.choice(["Ann@x", " ann@x ", "ann@x", "bo@x", " ", None]), draw.choice(events), f"r{seq}", f"l{seq}") for seq in range(400)]
    accounts, refused, opened = {}, {}, 0
    for seq, email, event, role, level in log:
        email = (email or "").strip().lower()
        if not email:
            refused[seq] = "no_email"
        elif event in ("register", "create"):
            if email in accounts:
                refused[seq] = "exists"
            else:
                opened += 1
                accounts[email] = [opened, email, role, level, int(event == "create")]
        elif email not in accounts:
            refused[seq] = "no_account"
        elif event == "delete":
            del accounts[email]
        elif event == "role":
            accounts[email][2:4] = role, level
        else:
            accounts[email][4] = {"activate": 1, "deny": 2}.get(event, 0)
    left, no = replay_account_log(spark.createDataFrame(log, "seq long, email string, event string, role string, permission_level string").repartition(6))
    assert sorted(list(r) for r in left.collect()) == sorted(accounts.values())
    assert {r.seq: r.reason for r in no.collect()} == refused


def test_last_before_in_a_group_over_many_partitions(spark):
    rows = spark.range(2000).select(F.when(F.col("id") % 10 > 0, F.lit("hot")).otherwise(F.lit(None)).alias("g"), "id", (F.col("id") % 7).alias("v"))
    found = last_before(rows.repartition(9), ["g"], "id", {"seen": F.when(F.col("v") == 3, F.col("id"))}, buckets=8)
    last = {}
    want = {}
    for r in sorted(rows.collect(), key=lambda r: r.id):
        want[r.id] = last.get(r.g)
        if r.v == 3:
            last[r.g] = r.id
    assert {r.id: r.seen for r in found.collect()} == want


def test_lookups_read_few_row_groups(spark):
    rows = spark.range(200_000).select((F.col("id") * 7919 % 200_000).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("name"))
    table = write_for_lookup(rows, run_dir(spark, "test_lookup") + "/rows.parquet", "k", also=["name"], row_group_mb=1)

    def read(df) -> tuple[int, int]:
        found = len(df.collect())
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        return found, leaves.apply(0).metrics().apply("numOutputRows").value()

    found, scanned = read(point_lookup(table, "k", 4711))
    assert found == 1 and scanned < 60_000
    name = rows.where("k = 4711").first().name
    found, scanned = read(point_lookup(table, "name", name))
    assert found == 1 and scanned < 60_000
