"""Writing tables, snapshots and reading them back.

Parquet files are immutable, so every job that changes a table writes the
new version to a new folder and never overwrites a path it is reading.
Reading a written table back also cuts the lineage of long plans, which keeps
recovery after a lost executor cheap.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantledger.operators.integrity import bucket_digests, key_bucket
from plantledger.schema import SCHEMAS
from plantledger.session import path_exists, run_dir


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_for_lookup(df: DataFrame, path: str, key: str, also: Iterable[str] = (), row_group_mb: int = 16) -> DataFrame:
    """Write ``df`` so that single rows are found fast, and return the table read back.

    Rows are sorted by ``key`` over all files, so the smallest and largest key of
    a row group rule out nearly all others.  ``also`` names further columns to
    search by; their Bloom filters rule out row groups that lack a value.
    """
    writer = (df.repartitionByRange(key).sortWithinPartitions(key).write.mode("errorifexists")
              .option("parquet.block.size", row_group_mb << 20))
    for c in (key, *also):
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(db: Mapping[str, DataFrame], folder: str, threads: int = 4) -> dict[str, DataFrame]:
    """Write each table to ``folder/<table>.parquet`` and read them back.

    The tables are independent, so their jobs are submitted from a few
    threads at once and small tables do not leave the cluster idle.
    """
    names = list(db)
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(names)))) as pool:
        written = pool.map(lambda n: write_table(db[n], f"{folder}/{n}.parquet"), names)
        return dict(zip(names, written))


def save_tables(db: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each table to ``folder/<table>.parquet``; the folder must not exist yet."""
    spark = next(iter(db.values())).sparkSession
    if path_exists(spark, folder):
        raise FileExistsError(f"refusing to overwrite existing folder {folder}")
    return write_tables(db, folder)


def load_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read tables written by :func:`save_tables`, with their stored schemas."""
    return {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in names}


def snapshot_folder(root: str, as_of: str) -> str:
    """The backup folder for an instant: ``root/backup-YYYYmmddTHHMMSS``."""
    stamp = as_of.replace("-", "").replace(":", "").replace(" ", "T")
    return f"{root.rstrip('/')}/backup-{stamp}"


def save_snapshot(db: Mapping[str, DataFrame], root: str, as_of: str) -> str:
    """Save every table to a new dated backup folder below ``root``; never overwrite one."""
    folder = snapshot_folder(root, as_of)
    save_tables(db, folder)
    return folder


def restore_snapshot(spark: SparkSession, folder: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Read a backup folder back as the current tables."""
    return load_tables(spark, folder, names or SCHEMAS.keys())


#: Parts that an incremental backup divides each table into.
BACKUP_PARTS = 64


def save_increment(db: Mapping[str, DataFrame], root: str, as_of: str, previous: str | None = None) -> str:
    """Save every table to a new dated backup folder, writing only what differs from the backup folder ``previous``.

    Each table is divided by its first column.  The folder's ``contents`` list
    every part with a digest of its rows and the folder that holds it, so keep
    the folders that later backups refer to.
    """
    folder = snapshot_folder(root, as_of)
    spark = next(iter(db.values())).sparkSession
    if path_exists(spark, folder):
        raise FileExistsError(f"refusing to overwrite existing folder {folder}")
    before = spark.read.parquet(f"{previous}/contents").withColumnRenamed("folder", "known") if previous else None
    contents = []
    for table, df in db.items():
        key, *others = df.columns
        parts = bucket_digests(df, key, others, BACKUP_PARTS).select(
            F.lit(table).alias("table_name"), "bucket", F.concat_ws(" ", "digest", F.lit(df.schema.simpleString())).alias("digest"))
        parts = parts.withColumn("known", F.lit(None).cast("string")) if before is None else parts.join(
            before, ["table_name", "bucket", "digest"], "left")
        parts = write_table(parts, f"{folder}/digests/{table}")
        changed = F.broadcast(parts.where("known IS NULL").select("bucket"))  # at most BACKUP_PARTS rows
        (df.withColumn("bucket", key_bucket(key, BACKUP_PARTS)).join(changed, "bucket", "left_semi")
         .repartition("bucket").write.partitionBy("bucket").parquet(f"{folder}/{table}"))
        contents.append(parts.select("table_name", "bucket", "digest", F.coalesce("known", F.lit(folder)).alias("folder")))
    reduce(DataFrame.unionByName, contents).coalesce(1).write.parquet(f"{folder}/contents")
    return folder


def restore_increment(spark: SparkSession, folder: str, schemas: Mapping[str, StructType]) -> dict[str, DataFrame]:
    """Read the tables named in ``schemas`` back from a folder of :func:`save_increment`."""
    paths: dict[str, list[str]] = {t: [] for t in schemas}
    for r in spark.read.parquet(f"{folder}/contents").where(F.col("table_name").isin(list(schemas))).collect():
        paths[r.table_name].append(f"{r.folder}/{r.table_name}/bucket={r.bucket}")
    return {t: spark.read.schema(schema).parquet(*paths[t]) if paths[t] else spark.createDataFrame([], schema)
            for t, schema in schemas.items()}


def job_output(spark: SparkSession, job: str) -> str:
    """A new folder below the shared folder for one run of ``job``."""
    return run_dir(spark, job)


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One-row DataFrame with ``equal``: whether ``a`` and ``b`` hold the same multiset of rows.

    The rows of both are dealt out together, once; each value must come as often
    in ``a`` as in ``b``, so no rows are joined, sorted or collected.
    """
    both = a.withColumn("__n", F.lit(1)).union(b.select(*a.columns, F.lit(-1).alias("__n")))
    surplus = both.groupBy(*a.columns).agg(F.sum("__n").alias("__n"))
    return surplus.agg((F.count_if(F.col("__n") != 0) == 0).alias("equal"))
