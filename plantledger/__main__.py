"""Run one job over a data folder and show or save its result.

    python -m plantledger JOB DATA_DIR [--out PATH] [--show N] [--master URL]

``JOB`` is the name of a ``run_<name>`` job in one of the plans modules
(for example ``orders_browse`` or ``repair_and_verify``); ``--list`` prints
them.  With ``--out`` the result is written as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import sys

from plantledger.plans import admin, catalog, changes, cleaning, field_logs, labels, orders, planning, purchasing, sql, upkeep
from plantledger.session import build_session

MODULES = (orders, purchasing, planning, field_logs, labels, catalog, admin, upkeep, changes, cleaning, sql)


def jobs() -> dict:
    found = {}
    for m in MODULES:
        for name in dir(m):
            if name.startswith("run_"):
                found[name.removeprefix("run_")] = getattr(m, name)
    return found


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="plantledger", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?")
    p.add_argument("data_dir", nargs="?")
    p.add_argument("--out")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--master")
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    known = jobs()
    if a.list or not a.job:
        print("\n".join(sorted(known)))
        return 0
    if a.job not in known or not a.data_dir:
        p.error(f"unknown job {a.job!r} or missing data folder; use --list")
    spark = build_session(a.master)
    df = known[a.job](spark, a.data_dir)
    if a.out:
        df.write.mode("errorifexists").parquet(a.out)
    else:
        df.show(a.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
