"""Reading the corpus tables and storing intermediate ones on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantledger.session import run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df``, written below ``spark.checkpoint.dir`` and read back.

    Later steps start from the files, so a lost executor costs no earlier work,
    and a join with the result can have its hot keys split.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called that, for a column that only a join needs."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
