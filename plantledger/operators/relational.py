"""Filters, lookups, key handling and ordering on DataFrames.

These are the building blocks the reports compose.  An empty or ``None``
parameter turns its filter off; active filters are ANDed by chaining.
"""

from __future__ import annotations

import weakref
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantledger.functions.columns import ntz
from plantledger.session import shared_dir


# --- lookups and joins ------------------------------------------------------------

_ROW_BOUNDS: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def within_rows(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    At most ``max_rows + 1`` rows are counted (every task stops after that
    many), and the answer is remembered for the DataFrame and the bound.
    """
    known = _ROW_BOUNDS.setdefault(df, {})
    if max_rows not in known:
        known[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return known[max_rows]


def bounded_lookup(df: DataFrame, source: DataFrame | None = None, max_rows: int = 10_000) -> DataFrame:
    """Mark ``df`` (a projection of ``source``) for broadcast when ``source`` has at most ``max_rows`` rows.

    Beyond the bound the join is left to the planner's size threshold and to
    adaptive execution, which fall back to a shuffle join.
    """
    return F.broadcast(df) if within_rows(source if source is not None else df, max_rows) else df


def point_lookup(df: DataFrame, key: str, value) -> DataFrame:
    """The row (or rows) whose ``key`` equals ``value``."""
    return df.where(F.col(key) == F.lit(value))


def table_scan(df: DataFrame, filters: dict | None = None) -> DataFrame:
    """Rows matching ANDed equalities; a ``None`` value means IS NULL."""
    for col, value in (filters or {}).items():
        df = df.where(F.col(col).eqNullSafe(F.lit(value)))
    return df


def filter_by_dimension(fact: DataFrame, dim: DataFrame, key: str, name_col: str,
                        names: Sequence[str]) -> DataFrame:
    """Facts whose dimension row has one of ``names``; a name may cover several keys."""
    if not names:
        return fact
    keys = dim.where(F.col(name_col).isin(list(names))).select(key)
    return fact.join(keys, key, "left_semi")


def lines_of_orders(lines: DataFrame, orders: DataFrame, key: str = "order_id") -> DataFrame:
    """Rows of ``lines`` whose ``key`` is one of the keys in ``orders``."""
    return lines.join(orders.select(key), key, "left_semi")


def decode_keys(df: DataFrame, dim: DataFrame, key: str, name_col: str, out: str,
                default: str = "") -> DataFrame:
    """Add ``out``: the dimension name for ``key``, or ``default`` when missing."""
    names = dim.select(F.col(key).alias("__k"), F.col(name_col).alias("__name"))
    return (df.join(names, df[key] == names["__k"], "left")
            .withColumn(out, F.coalesce(F.col("__name"), F.lit(default)))
            .drop("__k", "__name"))


def encode_names(requests: DataFrame, name_col: str, dim: DataFrame, dim_name: str, dim_key: str,
                 keep: str = "last") -> DataFrame:
    """Resolve exact names to keys; a repeated name resolves to the highest (``last``) or lowest key.

    Adds ``<dim_key>`` (NULL when no row has the name) and ``key_count``.
    The dimension is reduced to one row per name before the join, so a name
    shared by many keys cannot fan out the requests.
    """
    pick = F.max if keep == "last" else F.min
    ensure_checkpoint_dir(dim.sparkSession)
    # The names are stored before the join, which can then be split at a name that many requests share.
    resolved = (dim.where(F.col(dim_name).isNotNull())
                .groupBy(F.col(dim_name).alias("__name"))
                .agg(pick(dim_key).alias("__key"), F.count(F.lit(1)).alias("__n"))).checkpoint()
    return (requests.join(resolved, requests[name_col] == resolved["__name"], "left")
            .withColumn(dim_key, F.col("__key"))
            .withColumn("key_count", F.coalesce(F.col("__n"), F.lit(0)).cast("bigint"))
            .drop("__name", "__key", "__n"))


def new_pairs(requested: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Requested key pairs that are not stored yet (an anti join never repeats a request)."""
    return requested.join(existing.select(*keys), list(keys), "left_anti")


# --- filters ------------------------------------------------------------------------

def text_search(df: DataFrame, cols: Sequence[str], term: str | None, regex: bool = True) -> DataFrame:
    """Rows where any of ``cols`` matches ``term``, ignoring case; NULL never matches.

    The term is a (Java) regular expression matched anywhere; ``regex=False``
    matches it literally.  An empty term turns the filter off.
    """
    if not term:
        return df
    cond: Column | None = None
    for c in cols:
        if regex:
            m = F.col(c).rlike(f"(?iu){term}")
        else:
            m = F.lower(F.col(c)).contains(term.lower())
        cond = m if cond is None else (cond | m)
    return df.where(F.coalesce(cond, F.lit(False)))


def value_filter(df: DataFrame, col: str, values: Sequence | None) -> DataFrame:
    """Rows whose ``col`` equals one of ``values``; off when empty."""
    if values is None or (isinstance(values, (list, tuple, set)) and not values):
        return df
    if not isinstance(values, (list, tuple, set)):
        values = [values]
    return df.where(F.col(col).isin(list(values)))


def date_range_filter(df: DataFrame, col: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Both bounds optional and inclusive, each taken as midnight of its date."""
    if start:
        df = df.where(F.col(col) >= ntz(f"{start[:10]} 00:00:00"))
    if end:
        df = df.where(F.col(col) <= ntz(f"{end[:10]} 00:00:00"))
    return df


def flag_filter(df: DataFrame, col: str, value: bool | None, keep_null: bool = False) -> DataFrame:
    """Rows whose flag equals ``value``; NULL matches neither value unless ``keep_null``."""
    if value is None:
        return df
    if keep_null:
        return df.where(~F.col(col).eqNullSafe(F.lit(not value)))
    return df.where(F.col(col) == F.lit(value))


def minimum_filter(df: DataFrame, col: str, minimum: float | None) -> DataFrame:
    """Rows at or above ``minimum``; off unless it is positive.  NULL fails."""
    if minimum is None or minimum <= 0:
        return df
    return df.where(F.col(col) >= F.lit(minimum))


def order_status_filter(df: DataFrame, status: str | None, as_of: Column,
                        received: str = "date_received", due: str = "date_due") -> DataFrame:
    """``pending`` (not received, overdue included), ``received`` or ``overdue``."""
    if not status or status == "all":
        return df
    if status == "pending":
        return df.where(F.col(received).isNull())
    if status == "received":
        return df.where(F.col(received).isNotNull())
    if status == "overdue":
        return df.where(F.col(received).isNull() & (F.col(due) < as_of))
    raise ValueError(f"unknown order status {status!r}")


def exclude_names(df: DataFrame, col: str, names: Sequence[str]) -> DataFrame:
    """Drop rows whose ``col`` equals one of ``names`` ignoring case; NULL names stay."""
    lowered = [n.lower() for n in names]
    return df.where(~F.coalesce(F.lower(F.col(col)).isin(lowered), F.lit(False)))


def recent_filter(df: DataFrame, col: str, as_of: Column, days: int = 0) -> DataFrame:
    """Rows at or after midnight ``days`` days before ``as_of``; no upper bound."""
    start = F.date_sub(F.to_date(as_of), days).cast("timestamp_ntz")
    return df.where(F.col(col) >= start)


# --- ordering, positions and keys ------------------------------------------------

def first_row_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per ``key``: the first by ``order_by``.

    ``order_by`` lists ascending sort keys with NULLs first; put
    ``col.isNull()`` before a column to sort its NULLs last.  End it with a
    unique column for a deterministic pick.  The pick is an aggregation
    (``min_by``), so it is combined map-side before the shuffle and a key
    holding a large share of the rows never lands whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order_by])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), order).alias("__row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"__row.{c}").alias(c) for c in df.columns])


def first_by_unique(df: DataFrame, key: str, unique_col: str) -> DataFrame:
    """One row per ``key``: the row with the smallest ``unique_col`` (a column unique across rows).

    The smallest value per key is a hash aggregation of two columns; the
    rows are then picked with a semi join on that value.
    """
    firsts = df.groupBy(key).agg(F.min(unique_col).alias("__first"))
    return df.join(firsts.select("__first"), F.col(unique_col) == F.col("__first"), "left_semi")


def sort_recent(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Newest first: each of ``cols`` descending with NULLs last, ties broken by ``key``."""
    return df.orderBy(*[F.col(c).desc_nulls_last() for c in cols], F.col(key).asc())


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows by ``order_by``; planned as a single take-ordered step."""
    return df.orderBy(*order_by).limit(k)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's ``spark.sql.shuffle.partitions``, or the default parallelism if it is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(int(value), 1)
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoints at the session's shared folder if they have no folder yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def number_rows(df: DataFrame, order_by: Sequence[Column | str], out: str, start: int = 1,
                buckets: int | None = None, group: Sequence[str] = (), count_out: str | None = None) -> DataFrame:
    """Add ``out``: consecutive numbers from ``start`` following ``order_by`` (within each ``group``).

    A ``row_number`` over a whole table, or over one large group, would pull
    all its rows into one task.  Instead rows are range-partitioned on
    (group, ordering), numbered within each partition, and shifted by the
    number of rows of the same group in earlier partitions.  Those offsets
    come from a small aggregate of at most ``buckets`` rows per group.
    ``buckets`` defaults to ``spark.sql.shuffle.partitions``, which is sized
    for the data, so each numbering task holds one shuffle partition's share.
    ``count_out`` also adds the number of rows of the row's group.
    """
    buckets = buckets or shuffle_partitions(df.sparkSession)
    groups = list(group)
    # The range bounds are sampled from the input, so the partition of each row
    # is fixed once in the shared checkpoint folder: the row numbers and the
    # offsets below must both see the same partitions.
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(buckets, *groups, *order_by).withColumn("__part", F.spark_partition_id())
    if groups:
        numbered = ranged.checkpoint().withColumn(
            "__rn", F.row_number().over(Window.partitionBy("__part", *groups).orderBy(*order_by)))
    else:
        # A sorted partition's rows carry ascending ids from its own start, so no second shuffle is needed.
        numbered = ranged.sortWithinPartitions(*order_by).withColumn(
            "__rn", F.monotonically_increasing_id() % F.lit(1 << 33) + 1).checkpoint()
    sizes = numbered.groupBy("__part", *groups).agg(F.count(F.lit(1)).alias("__n"))
    before = (Window.partitionBy(*groups) if groups else Window).orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = [F.sum("__n").over(Window.partitionBy(*groups) if groups else Window.partitionBy())
              .alias(count_out)] if count_out else []
    offsets = sizes.select(F.col("__part").alias("__o_part"), *[F.col(g).alias(f"__o_{g}") for g in groups],
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"), *totals)
    if not groups:
        # At most ``buckets`` rows of three numbers: one per range partition.
        offsets = F.broadcast(offsets)
    cond = [F.col("__part") == F.col("__o_part")] + [F.col(g).eqNullSafe(F.col(f"__o_{g}")) for g in groups]
    return (numbered.join(offsets, cond, "inner")
            .withColumn(out, (F.lit(int(start) - 1) + F.col("__off") + F.col("__rn")).cast("bigint"))
            .drop("__part", "__rn", "__off", "__o_part", *[f"__o_{g}" for g in groups]))


def last_before(df: DataFrame, group: Sequence[str], order_by: str, values: dict[str, Column],
                buckets: int | None = None) -> DataFrame:
    """Add, for each of ``values``, its last non-NULL value among earlier rows of the same ``group``.

    Rows are earlier by ``order_by``, a column whose values are unique within a
    group.  As in :func:`number_rows`, a group may hold most of the table: rows
    are range-partitioned on (group, ordering), looked up within each partition,
    and completed by the last values of earlier partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.withColumns({f"__v_{name}": value for name, value in values.items()})
              .repartitionByRange(buckets or shuffle_partitions(df.sparkSession), *group, order_by)
              .withColumn("__part", F.spark_partition_id()).checkpoint())
    inner = Window.partitionBy("__part", *group).orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranged.groupBy("__part", *group).agg(*[
        F.max_by(f"__v_{name}", F.when(F.col(f"__v_{name}").isNotNull(), F.col(order_by))).alias(f"__e_{name}") for name in values])
    earlier = ends.select(F.col("__part").alias("__o_part"), *[F.col(g).alias(f"__o_{g}") for g in group],
                          *[F.last(f"__e_{name}", ignorenulls=True).over(outer).alias(f"__c_{name}") for name in values])
    cond = [F.col("__part") == F.col("__o_part")] + [F.col(g).eqNullSafe(F.col(f"__o_{g}")) for g in group]
    found = ranged.withColumns({name: F.last(f"__v_{name}", ignorenulls=True).over(inner) for name in values}).join(earlier, cond)
    return found.select(*df.columns, *[F.coalesce(name, f"__c_{name}").alias(name) for name in values])


def assign_ids(new: DataFrame, existing: DataFrame, key: str, order_by: Sequence[Column | str],
               buckets: int | None = None) -> DataFrame:
    """Give ``new`` consecutive keys from ``max(existing key) + 1`` (1 for an empty table), by ``order_by``."""
    base = existing.agg(F.max(key)).first()[0] or 0
    return number_rows(new, order_by, key, int(base) + 1, buckets)


def nest_children(child: DataFrame, parent_key: str, order_key: str, fields: Sequence[str],
                  out: str) -> DataFrame:
    """Group child rows under their parent as an array of structs sorted by ``order_key``."""
    cols = [order_key] + [f for f in fields if f != order_key]
    return (child.groupBy(parent_key)
            .agg(F.sort_array(F.collect_list(F.struct(*cols))).alias(out)))
