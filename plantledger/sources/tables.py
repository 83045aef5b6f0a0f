"""Reading the stored tables.

A data folder holds one Parquet file or folder per table, named
``<table>.parquet``.  Tables are read lazily with their declared column order
and types, so projections and filters reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantledger.schema import SCHEMAS, SIDE_SCHEMAS, TABLES


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def declared_schema(table: str) -> StructType:
    return SCHEMAS[table] if table in SCHEMAS else SIDE_SCHEMAS[table]


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared_schema(table).fields])


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One stored table with its declared schema."""
    return conform(spark.read.schema(declared_schema(table)).parquet(table_path(root, table)), table)


def read_tables(spark: SparkSession, root: str, tables: Iterable[str] = TABLES) -> dict[str, DataFrame]:
    """A mapping of table name to lazily read DataFrame."""
    return {t: read_table(spark, root, t) for t in tables}
