"""Session settings and the shared work folder.

Jobs that write tables (repairs, snapshots, changed tables, stream sinks and
checkpoints) write below the folder that the cluster names in
``spark.checkpoint.dir``.  That folder must be on shared storage; it is read
from the session and only set here when it is unset on a local master.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

#: Settings the jobs are written for.  Shuffle partitions are sized by the
#: caller for the data; adaptive execution coalesces small ones and splits
#: skewed join partitions (hot items, suppliers and sites).
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "plantledger",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`DEFAULT_CONF` applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Taken from ``spark.checkpoint.dir``.  On a local master with no such
    setting a fresh folder is created and recorded in the session; on a
    cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    path = tempfile.mkdtemp(prefix="plantledger-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` below :func:`shared_dir`."""
    stamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/plantledger/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that Spark would read it from."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str, column: str) -> list[int]:
    """The numbers N, ascending, of the completely written folders ``column=N`` below ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = [s.getPath() for s in fs.listStatus(hpath)]
    return sorted(int(p.getName().split("=", 1)[1]) for p in found
                  if p.getName().startswith(f"{column}=") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))
