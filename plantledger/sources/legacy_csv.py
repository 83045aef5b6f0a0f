"""Loading legacy CSV exports and exporting tables as CSV.

Legacy files carry a byte-order mark, CRLF line ends, a header whose names
differ from the columns, keys written as floats (``12.0``), flags as ``1``/
``0`` and dates as ``M/d/yy H:mm``.  Files are read with an all-text schema,
the header line is skipped, and columns are bound by position and parsed with
the column functions; a non-empty field that does not parse becomes NULL and
is counted as an issue.  A CRLF inside a quoted field is read as a plain
newline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantledger.functions import columns as X
from plantledger.schema import SCHEMAS
from plantledger.sources.csv_records import read_records

#: Timestamps in exports, to the microsecond.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "mode": "PERMISSIVE", "timestampNTZFormat": TIMESTAMP_FORMAT, "recursiveFileLookup": "true"}


def text_schema(n: int) -> T.StructType:
    return T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(n)])


def parse_as(raw: Column, dtype: T.DataType) -> Column:
    """Parse a text field into ``dtype``; an empty field is NULL."""
    v = X.empty_to_null(raw)
    if isinstance(dtype, T.LongType):
        return X.parse_integer(v)
    if isinstance(dtype, T.BooleanType):
        return F.when(v.isNotNull(), X.parse_flag(v))
    if isinstance(dtype, T.TimestampNTZType):
        return X.parse_mixed_timestamp(v)
    if isinstance(dtype, T.DoubleType):
        return X.parse_money(v)
    return v


def parse_legacy_csv(spark: SparkSession, path: str, table: str,
                     schema: T.StructType | None = None) -> DataFrame:
    """Legacy export rows bound by position to ``table``'s declared schema, plus ``issues``.

    ``issues`` lists the row's non-empty fields that failed to parse, as
    ``key_text, column, raw_value``.  Write the result once and take rows and
    issues from what was written, so that each file is parsed only once.
    """
    schema = schema or SCHEMAS[table]
    raw = read_records(spark, path, text_schema(len(schema.fields)), CSV_OPTIONS)
    parsed, failed = [], []
    for i, f in enumerate(schema.fields):
        r = F.col(f"_c{i}")
        v = parse_as(r, f.dataType)
        parsed.append(v.alias(f.name))
        failed.append(F.when(X.empty_to_null(r).isNotNull() & v.isNull(), F.struct(
            F.col("_c0").alias("key_text"), F.lit(f.name).alias("column"), r.alias("raw_value"))))
    return raw.select(*parsed, F.array_compact(F.array(*failed)).alias("issues"))


def split_issues(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The typed rows of :func:`parse_legacy_csv`, and every field that failed to parse as a row of its own."""
    return parsed.drop("issues"), parsed.select(F.explode("issues").alias("i")).select("i.*")


def read_legacy_csv(spark: SparkSession, path: str, table: str,
                    schema: T.StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """Read one legacy export; returns ``(rows, issues)`` as :func:`split_issues` does."""
    return split_issues(parse_legacy_csv(spark, path, table, schema))


def export_csv(df: DataFrame, path: str, table: str | None = None, line_sep: str | None = None) -> None:
    """Write ``df`` as CSV with a header: declared columns first in order, extra columns after.

    Quotes are escaped by doubling and white space is kept; values holding
    newlines are quoted, so read them back with ``multiLine``.
    """
    cols = df.columns
    if table:
        declared = [f.name for f in SCHEMAS[table].fields if f.name in cols]
        cols = declared + [c for c in cols if c not in declared]
    w = (df.select(*cols).write.mode("errorifexists")
         .option("header", True).option("timestampNTZFormat", TIMESTAMP_FORMAT).option("quote", '"').option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if line_sep:
        w = w.option("lineSep", line_sep)
    w.csv(path)


#: Reading exports back: an unquoted empty field is NULL, a quoted empty one (``""``) is empty text.
EXPORT_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def read_exported_csv(spark: SparkSession, path: str, table: str | None = None,
                      schema: T.StructType | str | None = None) -> DataFrame:
    """Read a CSV written by :func:`export_csv` back with the table's declared schema (or ``schema``)."""
    return spark.read.schema(schema or SCHEMAS[table]).options(**EXPORT_READ_OPTIONS).csv(path)


def blank_text_as_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Turn empty text into NULL in every string column (or ``cols``)."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    targets = set(cols or strings)
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in targets else F.col(c) for c in df.columns])
