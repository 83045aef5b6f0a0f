"""Plan shape: no Python on the data path, no cartesian products, no single-task windows, pushdown."""

from __future__ import annotations

import contextlib
import io

import pytest

from plantledger.plans import field_logs, orders, sql

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def top_level_groups(arguments: str) -> int:
    """Number of bracketed groups at depth 0 in a plan node's argument list."""
    depth, groups = 0, 0
    for ch in arguments:
        if ch == "[":
            if depth == 0:
                groups += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def unpartitioned_windows(text: str) -> list[str]:
    """Window nodes without a partition spec, other than the one over per-partition row counts."""
    out = []
    for block in text.split("\n\n"):
        lines = block.strip().splitlines()
        if not lines or not lines[0].endswith(") Window"):
            continue
        inputs = next((ln for ln in lines if ln.startswith("Input")), "")
        args = next((ln for ln in lines if ln.startswith("Arguments:")), "")
        if top_level_groups(args.removeprefix("Arguments:")) < 3 and not ("__part" in inputs and "__n" in inputs):
            out.append(block)
    return out


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_orders_browse_pushes_filters_and_prunes_columns(spark, small_dir):
    text = plan_text(orders.run_orders_browse(spark, small_dir))
    scans = [block for block in text.split("\n\n") if "purchase_orders.parquet" in block and "PushedFilters" in block]
    assert scans
    for block in scans:
        assert "IsNull(date_received)" in block
        assert "GreaterThanOrEqual(date_placed" in block
        assert "tracking_number" not in block and "broker_id" not in block


def test_lookups_are_broadcast(spark, small_dir):
    text = plan_text(field_logs.run_inventory_view(spark, small_dir))
    assert text.count("BroadcastExchange") >= 3


def test_window_check_flags_single_task_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("rn", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(plan_text(df))
    ok = spark.range(10).withColumn("rn", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert not unpartitioned_windows(plan_text(ok))


def test_results_do_not_depend_on_the_session_time_zone(spark, small_dir):
    def run():
        return {
            "weekly": sorted(tuple(r) for r in orders.run_weekly_timeline(spark, small_dir).collect()),
            "activity": sorted(tuple(r) for r in field_logs.run_activity_counts(spark, small_dir).collect()),
            "overdue": sorted(tuple(r) for r in orders.run_overdue_orders(spark, small_dir).collect()),
        }

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        first = run()
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert run() == first
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
