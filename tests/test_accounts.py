"""Account registration, events and the roster on made-up accounts."""

from __future__ import annotations

import datetime as dt

from plantledger.functions.columns import ntz
from plantledger.operators.accounts import USERS_SCHEMA, account_roster, apply_account_events, register_accounts

AS_OF = "2024-03-13 12:00:00"
T0 = dt.datetime(2024, 1, 1)


def users(spark):
    # Made-up accounts for the test; the addresses are not real.
    return spark.createDataFrame([(1, "buyer", "admin", "ann@example.test", 1, T0, T0),
                                  (4, "grower", None, "bob@example.test", 0, T0, T0)], USERS_SCHEMA)


def test_register_accounts(spark):
    req = spark.createDataFrame([
        (10, "  New@Example.TEST ", "grower", None, True),
        (11, "new@example.test", "grower", "admin", False),
        (12, "ANN@example.test", "buyer", "admin", False),
        (13, "   ", "buyer", "admin", False),
        (14, "cy@example.test", "lead", "owner", False),
        (15, "dee@example.test", "lead", "Superadmin", False),
    ], "request_id long, email string, role string, permission_level string, self_registered boolean")
    new, out = register_accounts(users(spark), req, ntz(AS_OF))
    got = {r.request_id: (r.email, r.outcome, r.user_id) for r in out.collect()}
    assert got[10] == ("new@example.test", "registered", 5)
    assert got[11][1] == "duplicate_in_batch"
    assert got[12][1] == "exists" and got[13][1] == "blank_email" and got[14][1] == "unknown_level"
    assert got[15] == ("dee@example.test", "registered", 6)
    rows = {r.user_id: (r.role, r.permission_level, r.active) for r in new.collect()}
    assert rows[5] == ("employee", "employee", 0) and rows[6] == ("lead", "superadmin", 1)


def test_account_events_latest_wins(spark):
    ev = spark.createDataFrame([
        (1, 1, "deny", None, None), (1, 2, "activate", None, None), (1, 3, "role", "lead", "superadmin"),
        (4, 1, "role", "boss", "owner"), (4, 2, "reset", None, None), (9, 1, "activate", None, None),
    ], "user_id long, seq long, event string, role string, permission_level string")
    new, out = apply_account_events(users(spark), ev, ntz(AS_OF))
    rows = {r.user_id: (r.role, r.permission_level, r.active, r.updated_at) for r in new.collect()}
    assert rows[1] == ("lead", "superadmin", 1, dt.datetime(2024, 3, 13, 12))
    assert rows[4] == ("grower", None, 0, dt.datetime(2024, 3, 13, 12))
    outcomes = {(r.user_id, r.seq): r.outcome for r in out.collect()}
    assert outcomes[(4, 1)] == "rejected" and outcomes[(9, 1)] == "not_found"


def test_roster_labels_and_levels(spark):
    extra = spark.createDataFrame([(7, "x", "superadmin", "z@example.test", 2, T0, T0),
                                   (8, "x", "weird", "w@example.test", 5, T0, T0)], USERS_SCHEMA)
    roster = account_roster(users(spark).unionByName(extra))
    got = {r.user_id: (r.status, r.level) for r in roster.collect()}
    assert got == {1: ("Active", 2), 4: ("Pending", 1), 7: ("Denied", 3), 8: ("Unknown", 1)}
    assert [r.user_id for r in account_roster(users(spark).unionByName(extra), min_level=2).collect()] == [1, 7]
