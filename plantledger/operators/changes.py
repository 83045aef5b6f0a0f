"""Set-based changes: patches, bulk settings, appends and deletes.

Parquet files cannot be updated in place, so each operator takes the current
table and a DataFrame of changes and returns the new table together with an
outcome per change.  Callers write the new table to a new folder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantledger.functions.columns import typed_keys
from plantledger.operators.relational import assign_ids
from plantledger.schema import key_of

Preprocessors = Mapping[str, Callable[[Column], Column]]

#: Delete rules of owned rows: parent table -> [(child table, child column)].
CASCADES: dict[str, list[tuple[str, str]]] = {
    "purchase_orders": [("po_lines", "order_id")],
    "po_lines": [("line_allocations", "order_item_id")],
}


def apply_patch(df: DataFrame, key: str, patches: DataFrame, allowed: Sequence[str] | None = None,
                strict: bool = False, preprocessors: Preprocessors | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply partial updates that can set a value or clear it to NULL.

    ``patches`` has ``key``, a ``set_columns`` array naming the columns each
    patch sets, and a value column for each of them (NULL clears).  With an
    optional ``seq`` column, several patches to one key resolve per column to
    the highest ``seq`` that sets it; without one, a checksum of the patches
    takes its place, so that a key still has one result.  Columns outside ``allowed`` are ignored,
    or void the whole patch when ``strict``.  ``preprocessors`` map a column
    to a function run on its new value; a non-NULL value turned into NULL
    voids the patch.  A patch for a missing key inserts nothing.

    Returns ``(new_df, outcomes)``; outcomes have ``key``, ``outcome``
    (``updated``, ``unchanged``, ``not_found`` or ``rejected``) and
    ``changed``, the changed columns in alphabetical order.
    """
    value_cols = [c for c in patches.columns if c not in (key, "set_columns", "seq") and c in df.columns]
    if "seq" not in patches.columns:
        patches = patches.withColumn("seq", F.xxhash64(*patches.columns))
    agg = [F.array_distinct(F.flatten(F.collect_set("set_columns"))).alias("set_columns")]
    for c in value_cols:
        agg.append(F.max_by(c, F.when(F.array_contains("set_columns", c), F.col("seq"))).alias(c))
    patches = patches.groupBy(key).agg(*agg)
    p = patches.select(F.col(key).alias("__pk"), "set_columns", *[F.col(c).alias(f"__new_{c}") for c in value_cols])

    bad = F.lit(False)
    if allowed is not None:
        outside = F.array_except("set_columns", F.array(*[F.lit(a) for a in allowed]))
        if strict:
            bad = bad | (F.size(outside) > 0)
        else:
            p = p.withColumn("set_columns", F.array_intersect("set_columns", F.array(*[F.lit(a) for a in allowed])))
    for i, (c, fn) in enumerate((preprocessors or {}).items()):
        if c not in value_cols:
            continue
        new = F.col(f"__new_{c}")
        out = fn(new)
        p = (p.withColumn(f"__fail{i}", F.array_contains("set_columns", c) & new.isNotNull() & out.isNull())
             .withColumn(f"__new_{c}", F.when(F.array_contains("set_columns", c), out).otherwise(new)))
        bad = bad | F.col(f"__fail{i}")
    p = p.withColumn("__bad", bad)
    p = p.drop(*[c for c in p.columns if c.startswith("__fail")])

    cur = df.select(F.col(key).alias("__ck"), *[F.col(c).alias(f"__old_{c}") for c in value_cols])
    j = p.join(cur, F.col("__pk") == F.col("__ck"), "left")
    diffs = F.array(*[
        F.when(F.array_contains("set_columns", c) & ~F.col(f"__old_{c}").eqNullSafe(F.col(f"__new_{c}")), F.lit(c))
        for c in sorted(value_cols)]) if value_cols else F.array().cast("array<string>")
    changed = F.array_compact(diffs)
    outcome = (F.when(F.col("__ck").isNull(), F.lit("not_found"))
               .when(F.col("__bad"), F.lit("rejected"))
               .when(F.size(changed) > 0, F.lit("updated"))
               .otherwise(F.lit("unchanged")))
    outcomes = j.select(F.col("__pk").alias(key), outcome.alias("outcome"),
                        F.when(F.col("__ck").isNotNull() & ~F.col("__bad"), changed)
                        .otherwise(F.array().cast("array<string>")).alias("changed"))

    good = p.where(~F.col("__bad")).drop("__bad")
    t = df.join(good, F.col(key) == F.col("__pk"), "left")
    cols = []
    for c in df.columns:
        if c in value_cols:
            cols.append(F.when(F.col("__pk").isNotNull() & F.array_contains("set_columns", c), F.col(f"__new_{c}"))
                        .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return t.select(*cols), outcomes


def bulk_set(df: DataFrame, key: str, ids: DataFrame, values: Mapping[str, object]) -> tuple[DataFrame, DataFrame]:
    """Set constant ``values`` on the rows whose key is in ``ids``.

    Returns ``(new_df, report)``; the report has one row per requested key:
    ``matched`` and each changed column before and after.
    """
    req = ids.select(F.col(ids.columns[0]).alias("__id")).where(F.col("__id").isNotNull()).distinct()
    marked = df.join(req.withColumn("__hit", F.lit(True)), F.col(key) == F.col("__id"), "left")
    new = marked.select(*[
        (F.when(F.col("__hit"), F.lit(values[c]).cast(dict(df.dtypes)[c])).otherwise(F.col(c)) if c in values
         else F.col(c)).alias(c) for c in df.columns])
    cur = df.select(F.col(key).alias("__k"), *[F.col(c).alias(f"__old_{c}") for c in values])
    rep = req.join(cur, F.col("__id") == F.col("__k"), "left")
    cols = [F.col("__id").alias(key), F.col("__k").isNotNull().alias("matched")]
    for c, v in values.items():
        cols.append(F.col(f"__old_{c}").alias(f"{c}_before"))
        cols.append(F.when(F.col("__k").isNotNull(), F.lit(v).cast(dict(df.dtypes)[c])).alias(f"{c}_after"))
    return new, rep.select(*cols)


def typed_edits(catalog: DataFrame, types: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply bulk edits of the catalogue that were typed as lists of item keys.

    ``edits`` has ``edit_id`` (the order in which they apply), ``item_ids``
    (comma-separated), ``action`` and ``type_id``.  ``inactive`` takes the
    items out of use, ``type`` gives them a type, the last one standing.  An
    edit with an unreadable list or an unknown type is refused as a whole, and
    keys missing from the catalogue are skipped.

    Returns ``(new_catalog, changed, outcomes)``.  ``changed`` has ``item_id,
    inactive, type_id, edit_count`` for every item that an accepted edit names;
    ``outcomes`` has ``edit_id, outcome`` (``applied``, ``unreadable_items``,
    ``unknown_type`` or ``unknown_action``) and the keys ``requested`` and
    ``matched``.
    """
    known = types.select(F.col("type_id").alias("__type")).distinct()
    outcome = (F.when(F.col("keys").isNull(), "unreadable_items")
               .when((F.col("action") == "type") & F.col("__type").isNull(), "unknown_type")
               .when(F.col("action").isin("type", "inactive"), "applied").otherwise("unknown_action"))
    checked = (edits.withColumn("keys", typed_keys("item_ids")).join(known, F.col("type_id") == F.col("__type"), "left")
               .select("edit_id", "action", "type_id", "keys", outcome.alias("outcome")))
    named = (checked.where(F.col("outcome") == "applied").withColumn("item_id", F.explode("keys"))
             .select("edit_id", "action", F.col("type_id").alias("new_type"), "item_id"))
    matched = (named.join(catalog.select("item_id"), "item_id", "left_semi")
               .groupBy("edit_id").agg(F.count(F.lit(1)).alias("matched")))
    outcomes = checked.join(matched, "edit_id", "left").select(
        "edit_id", "outcome", F.coalesce(F.size("keys"), F.lit(0)).cast("bigint").alias("requested"),
        F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"))
    per_item = named.groupBy(F.col("item_id").alias("__item")).agg(
        F.count(F.lit(1)).alias("edit_count"), F.bool_or(F.col("action") == "inactive").alias("__off"),
        F.max_by("new_type", F.when(F.col("action") == "type", F.col("edit_id"))).alias("__new_type"))
    edited = (catalog.join(per_item, F.col("item_id") == F.col("__item"), "left")
              .withColumn("inactive", F.when(F.col("__off"), F.lit(True)).otherwise(F.col("inactive")))
              .withColumn("type_id", F.coalesce("__new_type", "type_id")))
    changed = edited.where(F.col("__item").isNotNull()).select("item_id", "inactive", "type_id", "edit_count")
    return edited.select(*catalog.columns), changed, outcomes


def delete_rows(df: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete every row whose key is in ``ids`` (copies included).

    Returns ``(remaining, report)``; the report has one row per requested key
    with ``found`` and ``rows_deleted``.
    """
    req = ids.select(F.col(ids.columns[0]).alias("__id")).where(F.col("__id").isNotNull()).distinct()
    remaining = df.join(req, F.col(key) == F.col("__id"), "left_anti")
    counts = df.join(req, F.col(key) == F.col("__id"), "left_semi").groupBy(key).agg(
        F.count(F.lit(1)).alias("__n"))
    report = req.join(counts, F.col("__id") == F.col(key), "left").select(
        F.col("__id").alias(key), F.col("__n").isNotNull().alias("found"),
        F.coalesce("__n", F.lit(0)).cast("bigint").alias("rows_deleted"))
    return remaining, report


def referencing_counts(db: Mapping[str, DataFrame], table: str, ids: DataFrame,
                       refs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per requested key of ``table``: how many child rows reference it over ``refs``."""
    req = ids.select(F.col(ids.columns[0]).alias("__id")).distinct()
    parts = [db[child].select(F.col(col).alias("__id")).join(req, "__id", "left_semi") for child, col in refs]
    refs_df = reduce(DataFrame.unionByName, parts).groupBy("__id").agg(F.count(F.lit(1)).alias("__n"))
    return req.join(refs_df, "__id", "left").select(
        "__id", F.coalesce("__n", F.lit(0)).cast("bigint").alias("references"))


def delete_restrict(db: Mapping[str, DataFrame], table: str, key: str, ids: DataFrame,
                    refs: Sequence[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Delete the requested keys that no child references; refuse the others.

    Returns ``(remaining, report)`` with ``outcome`` ``deleted`` or
    ``refused`` and the number of ``references`` per requested key.
    """
    counts = referencing_counts(db, table, ids, refs)
    report = counts.select(F.col("__id").alias(key),
                           F.when(F.col("references") > 0, F.lit("refused")).otherwise(F.lit("deleted")).alias("outcome"),
                           "references")
    gone = report.where(F.col("outcome") == "deleted").select(F.col(key).alias("__id"))
    remaining = db[table].join(gone, F.col(key) == F.col("__id"), "left_anti")
    return remaining, report


def cascade_keys(db: Mapping[str, DataFrame], table: str, key_col: str, ids: DataFrame,
                 cascades: Mapping[str, list[tuple[str, str]]] = CASCADES) -> dict[str, DataFrame]:
    """The keys to delete in ``table`` and in every table owned by it, down the cascade rules."""
    out = {table: ids.select(F.col(ids.columns[0]).alias(key_col)).distinct()}
    todo = [table]
    while todo:
        parent = todo.pop(0)
        for child, col in cascades.get(parent, []):
            ckey = key_of(child)
            doomed = db[child].join(out[parent].select(F.col(out[parent].columns[0]).alias(col)), col, "left_semi")
            out[child] = doomed.select(ckey).distinct()
            todo.append(child)
    return out


def delete_cascade(db: Mapping[str, DataFrame], table: str, ids: DataFrame,
                   cascades: Mapping[str, list[tuple[str, str]]] = CASCADES) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete ``ids`` of ``table`` and every owned row down the cascade rules.

    Returns ``(new_tables, report)``; the report has ``table_name``,
    ``rows_before``, ``rows_deleted`` and ``rows_after`` per affected table.
    """
    keys = cascade_keys(db, table, key_of(table), ids, cascades)
    new = {}
    parts = []
    for t, k in keys.items():
        kc = key_of(t)
        new[t] = db[t].join(k.select(F.col(kc).alias("__del")), F.col(kc) == F.col("__del"), "left_anti")
        flagged = db[t].join(k.select(F.col(kc).alias("__del")).withColumn("__d", F.lit(1)),
                             F.col(kc) == F.col("__del"), "left")
        parts.append(flagged.agg(
            F.count(F.lit(1)).alias("rows_before"),
            F.count("__d").alias("rows_deleted")).select(
            F.lit(t).alias("table_name"), "rows_before", "rows_deleted",
            (F.col("rows_before") - F.col("rows_deleted")).alias("rows_after")))
    return new, reduce(DataFrame.unionByName, parts)


def delete_detach(db: Mapping[str, DataFrame], table: str, ids: DataFrame,
                  refs: Sequence[tuple[str, str]]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete ``ids`` of ``table`` and set the children's references to NULL instead of deleting them.

    Returns ``(new_tables, report)`` with ``rows_deleted`` and ``rows_detached`` per table.
    """
    kc = key_of(table)
    req = ids.select(F.col(ids.columns[0]).alias("__del")).distinct()
    new = {table: db[table].join(req, F.col(kc) == F.col("__del"), "left_anti")}
    deleted = db[table].join(req, F.col(kc) == F.col("__del"), "left_semi").agg(
        F.count(F.lit(1)).alias("rows_deleted"))
    parts = [deleted.select(F.lit(table).alias("table_name"), "rows_deleted",
                            F.lit(0).cast("bigint").alias("rows_detached"))]
    for child, col in refs:
        marked = db[child].join(req.withColumn("__hit", F.lit(True)), F.col(col) == F.col("__del"), "left")
        new[child] = marked.select(*[
            (F.when(F.col("__hit"), F.lit(None).cast(dict(db[child].dtypes)[c])).otherwise(F.col(c))
             if c == col else F.col(c)).alias(c) for c in db[child].columns])
        parts.append(marked.agg(F.count("__hit").alias("rows_detached")).select(
            F.lit(child).alias("table_name"), F.lit(0).cast("bigint").alias("rows_deleted"), "rows_detached"))
    return new, reduce(DataFrame.unionByName, parts)


def append_rows(df: DataFrame, rows: DataFrame, key: str, order_by: Sequence[Column | str],
                defaults: Mapping[str, Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """Insert ``rows`` with new consecutive keys; missing columns are NULL or take ``defaults``.

    Returns ``(new_df, inserted)``; ``inserted`` holds the new rows with their keys.
    """
    keyed = assign_ids(rows, df, key, order_by)
    for c, v in (defaults or {}).items():
        keyed = keyed.withColumn(c, F.coalesce(F.col(c), v) if c in keyed.columns else v)
    cols = [F.col(c).cast(t).alias(c) if c in keyed.columns else F.lit(None).cast(t).alias(c) for c, t in df.dtypes]
    inserted = keyed.select(*cols)
    return df.unionByName(inserted), keyed


def entry_defaults(table: str, as_of: Column) -> dict[str, Column]:
    """Values a new row of ``table`` takes where it gives none.

    Count, planting, discard and order dates default to ``as_of``; item flags
    and line receipts to false.
    """
    defaults = {
        "stock_counts": {"date_counted": as_of},
        "planting_log": {"date_planted": as_of},
        "discard_log": {"date_pitched": as_of},
        "purchase_orders": {"date_placed": as_of},
        "po_lines": {"received": F.lit(False)},
        "plant_catalog": {"inactive": F.lit(False), "should_stock": F.lit(False)},
    }
    return defaults.get(table, {})


def insert_rows(df: DataFrame, table: str, rows: DataFrame, as_of: Column,
                order_by: Sequence[Column | str]) -> tuple[DataFrame, DataFrame]:
    """Insert new rows into ``table``: defaults filled, new consecutive keys following ``order_by``."""
    return append_rows(df, rows, key_of(table), order_by, entry_defaults(table, as_of))
