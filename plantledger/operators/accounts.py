"""Staff accounts: bulk registration, account events and the roster.

An account's ``active`` status is 0 pending, 1 active or 2 denied.
Permission levels are ``employee`` (1), ``admin`` (2) and ``superadmin``
(3); a NULL or unknown level counts as 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantledger.functions.columns import strip_whitespace
from plantledger.operators.relational import assign_ids, last_before, number_rows

USERS_SCHEMA = ("user_id bigint, role string, permission_level string, email string, active int, "
                "created_at timestamp_ntz, updated_at timestamp_ntz")

#: Permission levels and their ranks.
LEVELS = {"employee": 1, "admin": 2, "superadmin": 3}
#: Account status codes and their labels.
STATUS_LABELS = {0: "Pending", 1: "Active", 2: "Denied"}
#: Status set by each account event.
EVENT_STATUS = {"activate": 1, "deactivate": 0, "reset": 0, "deny": 2}


def level_rank(level: Column) -> Column:
    """1, 2 or 3 for employee, admin, superadmin; 1 for NULL or unknown."""
    out = F.lit(1)
    for name, rank in LEVELS.items():
        out = F.when(F.lower(level) == name, F.lit(rank)).otherwise(out)
    return out


def normalize_email(c: Column) -> Column:
    return F.lower(strip_whitespace(c))


def register_accounts(users: DataFrame, requests: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Register accounts in bulk.

    ``requests`` has ``request_id, email, role, permission_level,
    self_registered``.  Emails are trimmed and lower-cased; blank ones, ones
    already registered and repeats within the batch (after the first valid
    request) are refused.  A self-registration is a pending ``employee``; an admin entry
    needs a known permission level and is active.

    Returns ``(new_users, outcomes)``; outcomes have ``request_id, email,
    outcome, user_id``.
    """
    r = requests.withColumn("email", normalize_email(F.col("email")))
    existing = users.select(normalize_email(F.col("email")).alias("__known")).distinct()
    level_ok = F.coalesce(F.col("self_registered"), F.lit(False)) | F.coalesce(
        F.lower(F.col("permission_level")).isin(list(LEVELS)), F.lit(False))
    first = (r.where(level_ok & (F.col("email") != "")).groupBy(F.col("email").alias("__e"))
             .agg(F.min("request_id").alias("__first")))
    r = r.join(first, F.col("email") == F.col("__e"), "left")
    r = r.join(existing, F.col("email") == F.col("__known"), "left")
    outcome = (F.when(F.col("email").isNull() | (F.col("email") == ""), F.lit("blank_email"))
               .when(F.col("__known").isNotNull(), F.lit("exists"))
               .when(~level_ok, F.lit("unknown_level"))
               .when(F.col("request_id") != F.col("__first"), F.lit("duplicate_in_batch"))
               .otherwise(F.lit("registered")))
    r = r.withColumn("outcome", outcome)
    ok = r.where(F.col("outcome") == "registered")
    self_reg = F.coalesce(F.col("self_registered"), F.lit(False))
    rows = ok.select(
        "request_id", "email",
        F.when(self_reg, F.lit("employee")).otherwise(F.col("role")).alias("role"),
        F.when(self_reg, F.lit("employee")).otherwise(F.lower(F.col("permission_level"))).alias("permission_level"),
        F.when(self_reg, F.lit(0)).otherwise(F.lit(1)).cast("int").alias("active"),
        as_of.alias("created_at"), as_of.alias("updated_at"))
    keyed = assign_ids(rows, users, "user_id", ["request_id"])
    new_users = users.unionByName(keyed.select(*users.columns))
    outcomes = (r.select("request_id", "email", "outcome")
                .join(keyed.select("request_id", "user_id"), "request_id", "left"))
    return new_users, outcomes


def apply_account_events(users: DataFrame, events: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Apply account events in order of ``seq``.

    ``events`` has ``user_id, seq, event`` and, for a ``role`` event,
    ``role`` and ``permission_level``.  Activate sets status 1, deactivate
    and reset 0, deny 2; a role change needs a known level.  The latest
    status event and the latest valid role event per account win, and every
    applied event stamps ``updated_at``.  Prior status is not checked.

    Returns ``(new_users, outcomes)``; outcomes have ``user_id, seq, event, outcome``.
    """
    ev = events.withColumn("event", F.lower("event"))
    status_code = F.lit(None).cast("int")
    for name, code in EVENT_STATUS.items():
        status_code = F.when(F.col("event") == name, F.lit(code)).otherwise(status_code)
    valid_role = (F.col("event") == "role") & F.lower(F.col("permission_level")).isin(list(LEVELS))
    known_user = users.select(F.col("user_id").alias("__uid"))
    ev = ev.join(known_user, F.col("user_id") == F.col("__uid"), "left")
    outcome = (F.when(F.col("__uid").isNull(), F.lit("not_found"))
               .when(status_code.isNotNull() | valid_role, F.lit("applied"))
               .otherwise(F.lit("rejected")))
    ev = ev.withColumn("outcome", outcome).withColumn("__status", status_code).withColumn("__role_ok", valid_role)
    applied = ev.where(F.col("outcome") == "applied")
    latest = applied.groupBy("user_id").agg(
        F.max_by("__status", F.when(F.col("__status").isNotNull(), F.col("seq"))).alias("__new_status"),
        F.max_by("role", F.when(F.col("__role_ok"), F.col("seq"))).alias("__new_role"),
        F.max_by(F.lower("permission_level"), F.when(F.col("__role_ok"), F.col("seq"))).alias("__new_level"),
        F.count_if(F.col("__role_ok")).alias("__roles"),
        F.count_if(F.col("__status").isNotNull()).alias("__statuses"))
    j = users.join(latest.withColumnRenamed("user_id", "__lid"), F.col("user_id") == F.col("__lid"), "left")
    hit = F.col("__lid").isNotNull()
    new_users = j.select(
        "user_id",
        F.when(F.col("__roles") > 0, F.col("__new_role")).otherwise(F.col("role")).alias("role"),
        F.when(F.col("__roles") > 0, F.col("__new_level")).otherwise(F.col("permission_level")).alias("permission_level"),
        "email",
        F.when(F.col("__statuses") > 0, F.col("__new_status")).otherwise(F.col("active")).cast("int").alias("active"),
        "created_at",
        F.when(hit, as_of).otherwise(F.col("updated_at")).alias("updated_at"))
    return new_users, ev.select("user_id", "seq", "event", "outcome")


#: Events that open an account, with its first status.
OPENING_STATUS = {"register": 0, "create": 1}


def replay_account_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rebuild the accounts from the log of everything done to them.  Returns ``(accounts, refused)``.

    ``log`` has ``seq, email, event`` and, for events that set them, ``role`` and
    ``permission_level``; it applies in the order of ``seq``, which is unique.
    ``register`` and ``create`` open an account, ``delete`` removes it and frees
    its email, ``role`` and the status events change it.  Emails are trimmed
    and lower-cased.  An event is refused if it has no email, opens an account that
    exists, or needs one that doesn't.  ``accounts`` has ``user_id, email, role,
    permission_level, active``; keys count the accepted openings in order,
    also those of accounts deleted later.
    """
    status = F.lit(None).cast("long")
    for name, code in (OPENING_STATUS | EVENT_STATUS).items():
        status = F.when(F.col("event") == name, F.lit(code).cast("long")).otherwise(status)
    opens = F.col("event").isin(list(OPENING_STATUS))
    rows = log.withColumn("email", F.nullif(normalize_email(F.col("email")), F.lit("")))
    # An account exists if the last event that opens or deletes it opens it, whether or not that was refused.
    known = last_before(rows.where("email IS NOT NULL"), ["email"], "seq", {"exists": F.when(opens | (F.col("event") == "delete"), opens)})
    known = known.withColumn("exists", F.coalesce("exists", F.lit(False)))
    accepted = known.where(opens != F.col("exists"))
    reason = F.when(F.col("email").isNull(), "no_email").when(opens, "exists").otherwise("no_account")
    refused = rows.where("email IS NULL").unionByName(known.where(opens == F.col("exists")).drop("exists")).withColumn("reason", reason)
    sets_role = opens | (F.col("event") == "role")
    left = accepted.groupBy("email").agg(
        F.max_by("role", F.when(sets_role, F.col("seq"))).alias("role"),
        F.max_by("permission_level", F.when(sets_role, F.col("seq"))).alias("permission_level"),
        F.max_by(status, F.when(status.isNotNull(), F.col("seq"))).alias("active"),
        F.max(F.when(opens, F.col("seq"))).alias("opened"), F.max(F.when(F.col("event") == "delete", F.col("seq"))).alias("deleted"))
    keys = number_rows(accepted.where(opens).select(F.col("seq").alias("opened")), ["opened"], "user_id")
    accounts = left.where("deleted IS NULL OR deleted < opened").join(keys, "opened")
    return accounts.select("user_id", "email", "role", "permission_level", "active"), refused


def status_history(users: DataFrame, events: DataFrame) -> DataFrame:
    """Periods of one status per account: ``user_id, valid_from, valid_to, status``.

    ``events`` has ``user_id, at, seq, event``.  Of the status events of one
    instant the one with the highest ``seq`` counts, and successive events that
    set the same status form one period.  The last period is open.  Events
    without a time, of unknown accounts or without an effect on the status are
    ignored.

    Events are put in order month by month.  Only the status at the end of each
    month, and the first change in it, is carried to the next one, so an account
    with very many events is spread over tasks.
    """
    label = F.lit(None).cast("string")
    for name, code in EVENT_STATUS.items():
        label = F.when(F.lower("event") == name, F.lit(STATUS_LABELS[code])).otherwise(label)
    month = ["user_id", "month"]
    within, across = Window.partitionBy(*month).orderBy("valid_from"), Window.partitionBy("user_id").orderBy("month")
    steps = (events.withColumn("status", label).where(F.col("status").isNotNull() & F.col("at").isNotNull())
             .groupBy("user_id", F.col("at").alias("valid_from")).agg(F.max_by("status", "seq").alias("status"))
             .join(users.select("user_id").distinct(), "user_id", "left_semi")
             .withColumn("month", F.last_day("valid_from")))
    before = (steps.groupBy(*month).agg(F.max_by("status", "valid_from").alias("ends"))
              .select(*month, F.lag("ends").over(across).alias("before")))
    changes = (steps.withColumn("previous", F.lag("status").over(within)).join(before, month)
               .where(~F.col("status").eqNullSafe(F.coalesce("previous", "before"))).select(*month, "valid_from", "status"))
    after = (changes.groupBy(*month).agg(F.min("valid_from").alias("starts"))
             .select(*month, F.lead("starts").over(across).alias("after")))
    return (changes.withColumn("next", F.lead("valid_from").over(within)).join(after, month)
            .select("user_id", "valid_from", F.coalesce("next", "after").alias("valid_to"), "status"))


def account_roster(users: DataFrame, status: int | None = None, min_level: int | None = None) -> DataFrame:
    """Accounts with readable status and level, filtered by status and minimum level."""
    label = F.lit("Unknown")
    for code, name in STATUS_LABELS.items():
        label = F.when(F.col("active") == code, F.lit(name)).otherwise(label)
    out = users.select("user_id", "email", "role", "permission_level",
                       level_rank(F.col("permission_level")).alias("level"), "active", label.alias("status"))
    if status is not None:
        out = out.where(F.col("active") == status)
    if min_level is not None:
        out = out.where(F.col("level") >= min_level)
    return out
