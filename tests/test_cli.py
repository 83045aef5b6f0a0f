"""The command line lists the jobs and runs one."""

from __future__ import annotations

from plantledger.__main__ import jobs, main


def test_runs_a_job(spark, small_dir, capsys):
    assert main(["order_kpis", small_dir, "--show", "5"]) == 0
    assert "order_count" in capsys.readouterr().out
