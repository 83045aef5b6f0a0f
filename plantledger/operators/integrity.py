"""Referential integrity: orphan audits, repair, key checks, entry rules and table comparison.

Storage enforces no reference, so these jobs check and repair them as joins.
Each child table is scanned once per audit: its reference columns are left
joined to the key sets of their parents, and one aggregation counts the
orphans of every edge of that table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantledger.functions import columns as X
from plantledger.schema import EDGES, LOOKUP_MAX_ROWS, LOOKUPS, REPEATING_KEY_TABLES, SCHEMAS, Edge, key_of
from plantledger.operators.relational import bounded_lookup

Tables = Mapping[str, DataFrame]


def _parent_keys(parent: DataFrame, edge: Edge, tag: str) -> DataFrame:
    """The non-NULL keys of a parent, each once, with a marker column ``tag`` that is true on match.

    Keys that the schema declares unique aren't aggregated, which leaves adaptive
    execution free to split the join at a key that many child rows share.
    """
    keys = parent.select(F.col(edge.parent_key).alias(f"{tag}_k")).where(F.col(f"{tag}_k").isNotNull())
    unique = edge.parent in SCHEMAS and edge.parent not in REPEATING_KEY_TABLES and edge.parent_key == key_of(edge.parent)
    if not unique:
        keys = keys.distinct()
    return keys.withColumn(tag, F.lit(True))


def missing_keys(child: DataFrame, edge: Edge, parents: Tables) -> DataFrame:
    """The non-NULL keys of ``edge`` that have no parent row, each once, as ``missing``; only keys are shuffled."""
    keys = child.select(F.col(edge.column).alias("missing")).where("missing IS NOT NULL").distinct()
    return keys.join(_parent_keys(parents[edge.parent], edge, "__p"), F.col("missing") == F.col("__p_k"), "left_anti")


def _mark_orphans(child: DataFrame, edges: Sequence[Edge], parents: Tables, tag_prefix: str = "__m",
                  missing: Mapping[Edge, DataFrame] | None = None) -> tuple[DataFrame, list[Column]]:
    """Left-join each edge's parent keys; return the joined frame and one orphan flag per edge.

    Edges in ``missing`` are joined to their stored :func:`missing_keys` instead, which are usually few.
    """
    df = child
    flags = []
    for i, e in enumerate(edges):
        tag = f"{tag_prefix}{i}"
        if missing and e in missing:
            df = df.join(missing[e].select(F.col("missing").alias(tag)), F.col(e.column) == F.col(tag), "left")
            flags.append(F.col(tag).isNotNull())
            continue
        keys = _parent_keys(parents[e.parent], e, tag)
        if e.parent in LOOKUPS:
            keys = bounded_lookup(keys, parents[e.parent], LOOKUP_MAX_ROWS)
        df = df.join(keys, F.col(e.column) == F.col(f"{tag}_k"), "left").drop(f"{tag}_k")
        flags.append(F.col(e.column).isNotNull() & F.col(tag).isNull())
    return df, flags


def _edges_by_child(edges: Sequence[Edge]) -> dict[str, list[Edge]]:
    out: dict[str, list[Edge]] = {}
    for e in edges:
        out.setdefault(e.child, []).append(e)
    return out


def orphan_audit(db: Tables, edges: Sequence[Edge] = EDGES, parents: Tables | None = None,
                 also_against: Tables | None = None) -> DataFrame:
    """Per edge: child rows whose non-NULL key has no parent row (repeated rows each counted).

    ``parents`` optionally supplies other versions of the parent tables
    (for example repaired ones) to check ``db``'s children against.  With
    ``also_against``, a second count ``orphans_also`` checks the same child
    rows against those parents in the same scan; rows that another edge drops,
    and keys that are 0 already, don't count on an edge that remaps.
    """
    parents = parents or db
    parts = []
    for child, es in _edges_by_child(edges).items():
        cols = sorted({e.column for e in es})
        marked, flags = _mark_orphans(db[child].select(*cols), es, parents)
        aggs = [F.count_if(f).alias(f"__c{i}") for i, f in enumerate(flags)]
        if also_against is not None:
            marked, more = _mark_orphans(marked, es, also_against, tag_prefix="__n")
            dropped = reduce(Column.__or__, [f for e, f in zip(es, more) if e.action == "drop"], F.lit(False))
            aggs += [F.count_if(f if e.action == "drop" else f & (F.col(e.column) != 0) & ~dropped).alias(f"__d{i}")
                     for i, (e, f) in enumerate(zip(es, more))]
        counts = marked.agg(*aggs)

        def fields(i: int, e: Edge) -> list[Column]:
            out = [F.lit(e.child).alias("child_table"), F.lit(e.column).alias("child_column"),
                   F.lit(e.parent).alias("parent_table"), F.col(f"__c{i}").alias("orphans")]
            return out + ([F.col(f"__d{i}").alias("orphans_also")] if also_against is not None else [])

        rows = F.explode(F.array(*[F.struct(*fields(i, e)) for i, e in enumerate(es)]))
        parts.append(counts.select(rows.alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts)


def repair_table(child: DataFrame, edges: Sequence[Edge], parents: Tables,
                 missing: Mapping[Edge, DataFrame] | None = None) -> DataFrame:
    """One pass over a child table: orphans on ``remap`` edges become 0, on ``drop`` edges the row goes.

    NULL keys are never orphans and stay NULL.  Other columns are unchanged.
    ``missing`` may hold the stored :func:`missing_keys` of edges.
    """
    cols = child.columns
    marked, flags = _mark_orphans(child, edges, parents, missing=missing)
    for e, flag in zip(edges, flags):
        if e.action == "drop":
            marked = marked.where(~flag)
    out = []
    for c in cols:
        expr = F.col(c)
        for e, flag in zip(edges, flags):
            if e.action == "remap" and e.column == c:
                expr = F.when(flag, F.lit(0).cast("bigint")).otherwise(F.col(c))
        out.append(expr.alias(c))
    return marked.select(*out)


def repair(db: Tables, edges: Sequence[Edge] = EDGES, save=None) -> dict[str, DataFrame]:
    """Repair every table with references, parents before children.

    ``save(name, df) -> df`` is called on each repaired table (for example to
    write it and read it back, which keeps later plans short).  It is called on the
    missing keys of large parents first, so that whole rows needn't be shuffled to find them.
    """
    repaired = dict(db)
    by_child = _edges_by_child(edges)
    for level in _repair_levels(by_child):
        def fix(child: str) -> DataFrame:
            es = by_child[child]
            if not save:
                return repair_table(db[child], es, repaired)
            missing = {e: save(f"missing_keys/{child}.{e.column}", missing_keys(db[child], e, repaired)) for e in es if e.parent not in LOOKUPS}
            return save(child, repair_table(db[child], es, repaired, missing))

        # Tables of one level only read parents of earlier levels, so their jobs run side by side.
        with ThreadPoolExecutor(max_workers=min(4, len(level))) as pool:
            saved = dict(zip(level, pool.map(fix, level)))
        repaired.update(saved)
    return repaired


def _repair_levels(by_child: Mapping[str, Sequence[Edge]]) -> list[list[str]]:
    """Children grouped so that every table comes after the repaired tables it references."""
    level: dict[str, int] = {}
    for child in by_child:
        parents = [e.parent for e in by_child[child] if e.parent in by_child]
        level[child] = 1 + max((level[p] for p in parents), default=-1)
    return [[c for c in by_child if level[c] == n] for n in range(max(level.values(), default=-1) + 1)]


def repair_and_verify(db: Tables, edges: Sequence[Edge] = EDGES, save=None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Audit, repair (parents before children), audit again; report rows affected per edge.

    ``rows_changed`` counts the rows each edge deleted or remapped: the
    original child rows that are orphans against the repaired parents (so an
    allocation of a dropped line is dropped too), a dropped row only where it was dropped.
    """
    repaired = repair(db, edges, save)
    # One scan of each original child counts its orphans against the original and the repaired parents.
    before = orphan_audit(db, edges, also_against=repaired)
    after = orphan_audit(repaired, edges)
    k = ["child_table", "child_column"]
    action = before.sparkSession.createDataFrame(
        [(e.child, e.column, e.action) for e in edges], "child_table string, child_column string, action string")
    report = (action
              .join(before.select(*k, F.col("orphans").alias("orphans_before"),
                                  F.col("orphans_also").alias("rows_changed")), k)
              .join(after.select(*k, F.col("orphans").alias("orphans_after")), k)
              .select("child_table", "child_column", "action", "orphans_before", "rows_changed", "orphans_after"))
    return repaired, report


def suspect_keys(df: DataFrame, key: str) -> DataFrame:
    """``key, occurrences`` of keys found in two or more rows, and of NULL; only the key column is shuffled."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col(key).isNull() | (F.col("occurrences") > 1))


def key_violations(df: DataFrame, table: str, key: str | None = None, suspects: DataFrame | None = None) -> DataFrame:
    """Keys that occur in two or more rows, and NULL keys, of one table.

    One row per duplicated key value (``kind`` ``duplicate``) with its number
    of rows and of distinct whole rows, plus one ``null_key`` row when the key
    is NULL somewhere.  Keys are counted first (only the key column is
    shuffled, combined map-side); whole rows are compared only for the keys
    found more than once.  ``suspects`` may hold the stored :func:`suspect_keys`.
    """
    key = key or key_of(table)
    suspects = suspect_keys(df, key) if suspects is None else suspects
    marked = suspects.select(F.col(key).alias("__k"), "occurrences")
    rows = df.join(marked, df[key].eqNullSafe(marked["__k"]), "inner").drop("__k", "occurrences")
    distinct_rows = rows.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("distinct_rows"))
    out = suspects.join(distinct_rows.select(F.col(key).alias("__k"), "distinct_rows"),
                        suspects[key].eqNullSafe(F.col("__k")), "left")
    return out.select(
        F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"),
        F.when(F.col(key).isNull(), F.lit("null_key")).otherwise(F.lit("duplicate")).alias("kind"),
        F.col("occurrences").cast("bigint"), F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"))


def enforce_foreign_keys(rows: DataFrame, table: str, parents: Tables,
                         edges: Sequence[Edge] = EDGES, names: Mapping[str, str] | None = None) -> DataFrame:
    """Add ``violations`` (names of edges whose non-NULL key finds no parent) and ``accepted``.

    ``names`` maps a reference column to the name reported for it.
    """
    es = [e for e in edges if e.child == table]
    marked, flags = _mark_orphans(rows, es, parents)
    label = names or {}
    arr = F.array(*[F.when(f, F.lit(label.get(e.column, e.column))) for e, f in zip(es, flags)])
    out = marked.withColumn("violations", F.array_compact(arr))
    return (out.withColumn("accepted", F.size("violations") == 0)
            .drop(*[c for c in out.columns if c.startswith("__m")]))


def validate_rows(rows: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``failed`` (names of broken rules, in rule order) and ``accepted``.

    Each rule is ``(name, broken)`` where ``broken`` is a boolean column.
    """
    arr = F.array(*[F.when(F.coalesce(broken, F.lit(False)), F.lit(name)) for name, broken in rules])
    out = rows.withColumn("failed", F.array_compact(arr))
    return out.withColumn("accepted", F.size("failed") == 0)


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (X.strip_whitespace(c) == "")


def entry_rules(table: str) -> list[tuple[str, Column]]:
    """The entry rules of a table as ``(rule name, broken)`` pairs, in reporting order.

    Counts and plantings need an item, a unit and a non-zero quantity;
    discards need a quantity; orders need a supplier and a due date; lines
    need an item and a quantity; prices and allocation counts must be
    positive; units need a type and a size; catalogue items and lookups need
    a name.
    """
    if table in ("stock_counts", "planting_log"):
        return [("item", F.col("item_id").isNull()),
                ("unit", F.col("unit_id").isNull()),
                ("quantity", X.parse_quantity("number_of_units") == 0)]
    if table == "discard_log":
        return [("quantity", _blank("number_of_units"))]
    if table == "purchase_orders":
        return [("supplier", F.col("supplier_id").isNull()), ("due_date", F.col("date_due").isNull())]
    if table == "po_lines":
        return [("item", F.col("item_id").isNull()), ("quantity", _blank("number_of_units"))]
    if table == "line_allocations":
        return [("count", F.coalesce(F.col("count") <= 0, F.lit(True)))]
    if table == "pack_units":
        return [("type", _blank("unit_type")), ("size", _blank("unit_size"))]
    names = {"plant_catalog": "item", "plant_types": "type", "grow_sites": "location", "plant_suppliers": "supplier"}
    if table in names:
        return [("name", _blank(names[table]))]
    raise ValueError(f"no entry rules for {table!r}")


#: Short log names and their tables, for the rules of field entries.
_LOG_TABLES = {"counts": "stock_counts", "plantings": "planting_log", "discards": "discard_log"}


def log_rules(log: str) -> list[tuple[str, Column]]:
    """Entry rules of a log by its short name (``counts``, ``plantings``, ``discards``)."""
    return entry_rules(_LOG_TABLES[log])


def price_rules() -> list[tuple[str, Column]]:
    """Entry rule of typed prices: the price must be positive."""
    return [("price", F.coalesce(F.col("unit_price") <= 0, F.lit(True)))]


#: Buckets of keys that two versions of a table are first compared by, and so the rows of the table that is broadcast.
KEY_BUCKETS = 1 << 14


def key_bucket(key: str, buckets: int = KEY_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def bucket_digests(df: DataFrame, key: str, cols: Sequence[str], buckets: int = KEY_BUCKETS) -> DataFrame:
    """``bucket, digest``: what the rows with the keys of each bucket amount to, whatever their order."""
    cells = [F.col(c) for c in (key, *cols)]
    filled = F.concat(*[F.when(c.isNull(), "0").otherwise("1") for c in cells])  # hashes skip NULLs
    one, two = F.xxhash64(filled, *cells), F.xxhash64(F.lit("second"), *reversed(cells), filled)
    return (df.select(key_bucket(key, buckets).alias("bucket"), one.alias("one"), two.alias("two")).groupBy("bucket")
            .agg(F.concat_ws("-", F.count(F.lit(1)).cast("string"), F.hex(F.bit_xor("one")), F.hex(F.bit_xor("two")),
                             F.hex(F.sum(F.shiftright("two", 32)))).alias("digest")))


def _changed_buckets(a: DataFrame, b: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """The buckets of keys in which two versions differ: at most :data:`KEY_BUCKETS` rows, which may be broadcast."""
    both = bucket_digests(a, key, cols).join(bucket_digests(b, key, cols).withColumnRenamed("digest", "other"), "bucket", "full_outer")
    return F.broadcast(both.where(~F.col("digest").eqNullSafe(F.col("other"))).select(F.col("bucket").alias("__bucket")))


def snapshot_diff(before: DataFrame, after: DataFrame, key: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Changed cells of rows present in both versions, as ``(key, column_name, old_value, new_value)``.

    Two NULLs are equal and the key is never compared.  Values are shown as
    text (timestamps as ``yyyy-MM-dd HH:mm:ss``).  Digests of buckets of keys are
    compared first, and only rows of buckets that differ are joined.
    """
    cols = [c for c in (cols or before.columns) if c != key]
    changed = _changed_buckets(before, after, key, cols)
    before, after = (df.join(changed, key_bucket(key) == F.col("__bucket"), "left_semi") for df in (before, after))
    b = before.select(F.col(key), *[F.col(c).alias(f"__b_{c}") for c in cols])
    a = after.select(F.col(key).alias("__a_key"), *[F.col(c).alias(f"__a_{c}") for c in cols])
    j = b.join(a, F.col(key) == F.col("__a_key"), "inner")
    types = dict(before.dtypes)

    def text(col: str, c: str) -> Column:
        if types[c].startswith("timestamp"):
            return F.date_format(F.col(col), "yyyy-MM-dd HH:mm:ss")
        return F.col(col).cast("string")

    cells = F.array(*[
        F.when(~F.col(f"__b_{c}").eqNullSafe(F.col(f"__a_{c}")),
               F.struct(F.lit(c).alias("column_name"), text(f"__b_{c}", c).alias("old_value"),
                        text(f"__a_{c}", c).alias("new_value")))
        for c in cols])
    return (j.select(key, F.explode(F.array_compact(cells)).alias("d"))
            .select(key, "d.column_name", "d.old_value", "d.new_value"))


def reconcile(copy: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Mark each key ``in_sync``, ``different``, ``missing_in_copy`` or ``missing_in_source``.

    Digests of buckets of keys are compared first; where they agree, all keys are
    in sync, and only the rows of the other buckets are joined.
    """
    cols = [c for c in source.columns if c != key]
    changed = _changed_buckets(source, copy, key, cols)
    alike = source.join(changed, key_bucket(key) == F.col("__bucket"), "left_anti").select(key, F.lit("in_sync").alias("state"))
    source, copy = (df.join(changed, key_bucket(key) == F.col("__bucket"), "left_semi") for df in (source, copy))
    s = source.select(F.col(key).alias("__s_key"), F.struct(*cols).alias("__s"))
    c = copy.select(F.col(key).alias("__c_key"), F.struct(*cols).alias("__c"))
    j = s.join(c, F.col("__s_key") == F.col("__c_key"), "full_outer")
    state = (F.when(F.col("__c_key").isNull(), F.lit("missing_in_copy"))
             .when(F.col("__s_key").isNull(), F.lit("missing_in_source"))
             .when(F.col("__s").eqNullSafe(F.col("__c")), F.lit("in_sync"))
             .otherwise(F.lit("different")))
    return alike.unionByName(j.select(F.coalesce("__s_key", "__c_key").alias(key), state.alias("state")))
