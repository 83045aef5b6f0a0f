"""Following the field logs as Structured Streaming queries.

Log entries land as Parquet files in a folder.  Four kinds of query follow
them, each restartable from its checkpoint:

* enrichment: each new entry is joined to the static catalogue, types, units
  and sites and appended to a Parquet sink (exactly once, by the file sink's
  commit log);
* activity counts per day: the state store remembers which entries and items each
  day has had, so a micro-batch passes on only new ones and writes how many there
  are, without reading stored entries again.  Counts per rolling window of days
  keep each entry and item once per day of its own, not once per window, and compare a
  micro-batch with what is stored of the days near its own.  Because no watermark
  drops rows, entries that arrive late, or after a far-future date, are still
  counted, and the sums equal the batch count over the whole log;
* keyed upserts: each micro-batch adds its versions of rows in a folder of its
  own, and reading the table picks the last version of each key.  Older versions
  can be merged into a base table, from which readers then start;
* order progress: receipts of single lines keep the counts of their orders current.

Every write of a micro-batch is idempotent, so a batch replayed after a
failure leaves the same result.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantledger.operators.relational import within_rows
from plantledger.plans.views import discards_view, plantings_view
from plantledger.schema import LOOKUP_MAX_ROWS, SCHEMAS
from plantledger.session import subfolders
from plantledger.sources.store import write_table


def read_log_stream(spark: SparkSession, landing: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files landing in ``landing``, with the log's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


ENRICHED_DISCARD_COLUMNS = ("pitch_id", "date_pitched", "number_of_units", "pitch_reason", "item_id", "item",
                            "variety", "item_type_name", "unit_id", "unit_type", "unit_size")
ENRICHED_PLANTING_COLUMNS = ("planting_id", "date_planted", "number_of_units", "planting_location_id",
                             "planting_location", "item_id", "item", "variety", "unit_id", "unit_type", "unit_size")


def _dealt_out(db: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """``db`` with a catalogue that is dealt out by item, unless it is small.

    Each micro-batch joins it anew, and a copy for every task would pass through the driver each time.
    """
    items = db["plant_catalog"]
    return {**db, "plant_catalog": items if within_rows(items, LOOKUP_MAX_ROWS) else items.hint("merge")}


def enrich_discards(stream: DataFrame, db: Mapping[str, DataFrame]) -> DataFrame:
    """New discards with item, item type and unit names (stream-static left joins)."""
    return discards_view({**_dealt_out(db), "discard_log": stream}).select(*ENRICHED_DISCARD_COLUMNS)


def enrich_plantings(stream: DataFrame, db: Mapping[str, DataFrame]) -> DataFrame:
    """New plantings with item, unit and planting site names (stream-static left joins)."""
    return plantings_view({**_dealt_out(db), "planting_log": stream}).select(*ENRICHED_PLANTING_COLUMNS)


def start_append(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet sink, exactly once, with progress kept in ``checkpoint``."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start(sink)


# --- activity counts ------------------------------------------------------------------

def day_entries(rows: DataFrame, ts: str, key: str, span_days: int = 1, distinct: bool = True) -> DataFrame:
    """The (day, entry_id, item_id) rows, each once unless ``distinct`` is off; with ``span_days`` > 1 each entry counts on the days it spans.

    An entry dated on day ``d`` belongs to the windows of days ``d`` to
    ``d + span_days - 1`` (a window of day D runs from D - (span_days - 1)
    at midnight up to D + 1 at midnight).  NULL dates are left out.
    """
    r = rows.where(F.col(ts).isNotNull()).select(F.to_date(ts).alias("__d"), F.col(key).alias("entry_id"), "item_id")
    if span_days == 1:
        r = r.select(F.col("__d").alias("day"), "entry_id", "item_id")
    else:
        r = r.select(F.explode(F.sequence("__d", F.date_add("__d", span_days - 1))).alias("day"),
                     "entry_id", "item_id")
    return r.distinct() if distinct else r


def count_days(entries: DataFrame) -> DataFrame:
    """Per day: distinct entries and distinct non-NULL items."""
    return entries.groupBy("day").agg(F.countDistinct("entry_id").alias("entries"),
                                      F.countDistinct("item_id").alias("items"))


def activity_by_day(log: DataFrame, ts: str, key: str, span_days: int = 1) -> DataFrame:
    """Batch definition of the activity counts (the streaming result must equal it)."""
    return count_days(day_entries(log, ts, key, span_days))


def follow_activity(stream: DataFrame, ts: str, key: str, out: str, checkpoint: str, span_days: int = 1,
                    available_now: bool = True) -> StreamingQuery:
    """Keep day counts current while a log streams in; see the module notes.

    With ``span_days`` > 1 see :func:`_count_windows`.  Otherwise the state has a row for each entry and each item of a day, spread over the
    state partitions by all its columns, so a busy day is no burden to one task.
    For histories beyond memory, let ``spark.sql.streaming.stateStore.providerClass``
    name the RocksDB provider.
    """
    seen = day_entries(stream, ts, key, distinct=False).select("day", F.explode(F.array(
        F.struct(F.lit("entry").alias("kind"), F.col("entry_id").alias("id")),
        F.struct(F.lit("item").alias("kind"), F.col("item_id").alias("id")))).alias("x")).select("day", "x.*").where("id IS NOT NULL")

    def process(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch gets the same rows from the state store and writes the same folder again.
        (batch.groupBy("day").agg(F.count_if(F.col("kind") == "entry").alias("entries"), F.count_if(F.col("kind") == "item").alias("items"))
         .write.mode("overwrite").parquet(f"{out}/new/batch={batch_id}"))

    def process_windows(batch: DataFrame, batch_id: int) -> None:
        (batch.select("day", (F.col("kind") == "item").alias("is_item"), "id").distinct()
         .write.mode("overwrite").parquet(f"{out}/seen/batch={batch_id}"))
        _count_windows(batch.sparkSession, out, batch_id, span_days).write.mode("overwrite").parquet(f"{out}/new/batch={batch_id}")

    w = seen.dropDuplicates().writeStream.foreachBatch(process) if span_days == 1 else seen.writeStream.foreachBatch(process_windows)
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _count_windows(spark: SparkSession, out: str, batch_id: int, span_days: int) -> DataFrame:
    """``day, entries, items``: how many more each window has with the rows of a micro-batch than with those stored before.

    An entry or item counts in the windows from its day on, for ``span_days`` days or
    until its next day, so that none counts twice in a window.  A new row can only
    change this for rows less than ``span_days`` days away, so no others are compared.
    """
    stored = spark.read.schema("day date, is_item boolean, id long, batch long").parquet(f"{out}/seen").where(F.col("batch") <= batch_id)
    new = stored.where(F.col("batch") == batch_id)
    near = new.select("day").distinct().select(
        F.explode(F.sequence(F.date_sub("day", span_days - 1), F.date_add("day", span_days - 1))).alias("day")).distinct()
    rows = (stored.join(F.broadcast(near), "day", "left_semi")  # at most one row per calendar day
            .join(new.select("is_item", "id").hint("shuffle_hash"), ["is_item", "id"], "left_semi")
            .groupBy("is_item", "id", "day").agg((F.min("batch") < batch_id).alias("old")))
    later = Window.partitionBy("is_item", "id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)

    def days(following: Column) -> Column:
        return F.least(F.lit(span_days), F.date_diff(following, "day"))

    spans = rows.select("is_item", "day", "old", days(F.min("day").over(later)).alias("now"),
                        days(F.min(F.when(F.col("old"), F.col("day"))).over(later)).alias("before"))
    changes = spans.where("NOT old OR now <> before").select("is_item", "day", F.explode(F.array(
        F.struct(F.col("now").alias("days"), F.lit(1).alias("n")),
        F.struct(F.when(F.col("old"), F.col("before")).alias("days"), F.lit(-1).alias("n")))).alias("x")).where("x.days IS NOT NULL")
    counts = changes.groupBy("is_item", "day", "x.days").agg(F.sum("x.n").alias("n"))
    return (counts.select("is_item", "n", F.explode(F.sequence("day", F.expr("date_add(day, days - 1)"))).alias("day")).groupBy("day")
            .agg(F.sum(F.when(F.col("is_item"), 0).otherwise(F.col("n"))).alias("entries"),
                 F.sum(F.when(F.col("is_item"), F.col("n")).otherwise(0)).alias("items")))


def current_activity(spark: SparkSession, out: str) -> DataFrame:
    """The count of every day kept by :func:`follow_activity`."""
    return spark.read.parquet(f"{out}/new").groupBy("day").agg(F.sum("entries").alias("entries"), F.sum("items").alias("items"))


# --- keyed upserts ----------------------------------------------------------------------

def latest_rows(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per key: the one that comes last by ``order``, and by its other values if that is equal."""
    rest = [c for c in rows.columns if c != key and c not in order]
    return rows.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("__row")).select(key, "__row.*")


def follow_upserts(stream: DataFrame, key: str, out: str, checkpoint: str, order_by: Sequence[str] = (),
                   available_now: bool = True) -> StreamingQuery:
    """Collect arriving versions of rows keyed by ``key``; :func:`current_table` gives the ones that stand.

    Each micro-batch writes the last version of each of its keys, by
    ``order_by``, to a folder of its own and touches nothing stored before, so a
    crash at any point loses no row and a replay writes the same folder again.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        latest_rows(batch, key, order_by).write.mode("overwrite").parquet(f"{out}/versions/batch={batch_id}")

    w = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def merge_versions(spark: SparkSession, out: str, key: str, order_by: Sequence[str] = ()) -> int | None:
    """Merge all versions stored so far into a base table; returns the number of the last batch in it.

    Readers start from the newest complete base, and later batches are added as
    before, so this can run while the stream does.  Nothing is deleted: folders
    of merged batches and older bases are no longer read and may be removed.
    """
    batches = subfolders(spark, f"{out}/versions", "batch")
    if not batches:
        return None
    last = batches[-1]
    base, versions = _stored_versions(spark, out, last)
    rows = versions if base is None else versions.unionByName(base) if versions is not None else base
    latest_rows(rows, key, [*order_by, "batch"]).write.mode("overwrite").parquet(f"{out}/base/upto={last}")
    return last


def _stored_versions(spark: SparkSession, out: str, last: int | None = None) -> tuple[DataFrame | None, DataFrame | None]:
    """The newest base table, and the versions of later batches, up to batch ``last`` if given."""
    upto = max((b for b in subfolders(spark, f"{out}/base", "upto") if last is None or b < last), default=-1)
    later = [b for b in subfolders(spark, f"{out}/versions", "batch") if b > upto and (last is None or b <= last)]
    base = spark.read.parquet(f"{out}/base/upto={upto}") if upto >= 0 else None
    versions = spark.read.option("basePath", f"{out}/versions").parquet(*[f"{out}/versions/batch={b}" for b in later]) if later else None
    return base, versions if versions is None else versions.withColumn("batch", F.col("batch").cast("long"))


def current_table(spark: SparkSession, out: str, key: str, order_by: Sequence[str] = (),
                  stored: DataFrame | None = None) -> DataFrame:
    """The rows that stand: per key the last version by ``order_by``, and by arrival where that is equal.

    ``stored`` is the table that the versions change, if there was one; its rows
    come before all versions.
    """
    if stored is not None:
        stored = stored.withColumn("batch", F.lit(None).cast("long"))
    found = [df for df in (*_stored_versions(spark, out), stored) if df is not None]
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    return latest_rows(rows, key, [*order_by, "batch"]).drop("batch")


# --- progress of orders -----------------------------------------------------------------

def follow_order_progress(receipts: DataFrame, lines: DataFrame, orders: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep a table of how far pending orders have come in, while receipts of their lines stream in.

    Each micro-batch stores, per line, its receipt with the highest key that says
    whether the line is received, and counts the orders of those lines anew.
    Receipts may arrive in any order and more than once.  The lines of pending
    orders are looked up once, when the stream starts, and kept in a folder of their
    own, so that no micro-batch goes through all lines; those of earlier starts are no longer read.
    """
    pending = lines.select("order_id", "order_item_id", "received").join(orders.where("date_received IS NULL"), "order_id", "left_semi")
    pending = write_table(pending, f"{out}/pending_lines/{uuid.uuid4().hex}")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, f"{out}/receipts"
        says = F.when(F.col("received").isNotNull(), F.col("receipt_id"))
        (batch.where("order_item_id IS NOT NULL").groupBy("order_item_id")
         .agg(F.max_by("received", says).alias("said"), F.max(says).alias("receipt_id")).write.mode("overwrite").parquet(f"{path}/batch={batch_id}"))
        named = spark.read.parquet(f"{path}/batch={batch_id}").select("order_item_id")
        touched = pending.join(named, "order_item_id", "left_semi").select("order_id").distinct()
        counted = pending.join(touched, "order_id", "left_semi")
        said = (spark.read.parquet(path).where(F.col("batch") <= batch_id).join(counted.select("order_item_id"), "order_item_id", "left_semi")
                .groupBy("order_item_id").agg(F.max_by("said", "receipt_id").alias("said")))
        here = F.coalesce("said", "received", F.lit(False))
        (counted.join(said, "order_item_id", "left").groupBy("order_id")
         .agg(F.count(F.lit(1)).alias("line_count"), F.count_if(here).alias("received_count"))
         .write.mode("overwrite").parquet(f"{out}/progress/batch={batch_id}"))

    w = receipts.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_progress(spark: SparkSession, out: str) -> DataFrame:
    """``order_id, line_count, received_count, complete`` of every order that :func:`follow_order_progress` counted."""
    counts = spark.read.parquet(f"{out}/progress").groupBy("order_id").agg(
        F.max_by("line_count", "batch").alias("line_count"), F.max_by("received_count", "batch").alias("received_count"))
    return counts.withColumn("complete", F.col("line_count") == F.col("received_count"))
