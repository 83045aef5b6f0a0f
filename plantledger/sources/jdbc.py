"""Parallel extract of tables from a relational database over JDBC.

Each table is read in ``partitions`` key ranges between its smallest and
largest key, so the extract runs as many tasks as ranges instead of one.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from plantledger.schema import TABLES, key_of


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: Mapping[str, str]) -> tuple[int, int]:
    """Smallest and largest key of a database table (one small query)."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=dict(properties)).first()
    return int(row[0] or 0), int(row[1] or 0)


def jdbc_extract(spark: SparkSession, url: str, tables: Iterable[str] = TABLES, partitions: int = 16,
                 properties: Mapping[str, str] | None = None,
                 names: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Read each table in parallel by ranges of its primary key.

    ``names`` maps our table names to the database's names where they differ.
    """
    props = dict(properties or {})
    out = {}
    for t in tables:
        db_name = (names or {}).get(t, t)
        key = key_of(t)
        lo, hi = key_bounds(spark, url, db_name, key, props)
        out[t] = spark.read.jdbc(url, db_name, column=key, lowerBound=lo, upperBound=hi + 1,
                                 numPartitions=partitions, properties=props)
    return out
