"""Reading large CSV files whose quoted fields span lines, with many tasks per file.

A reader that starts in the middle of such a file can't tell whether it stands
inside a quoted field.  The number of quotes before it tells: quoted fields hold
theirs doubled, so a line starts a record if an even number comes before it.  The
lines are read in parallel, counted per part of the file, and the sums of the
earlier parts say how each part begins.  Only records that cross from one part
into another are shuffled, to be put together.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A single quote between other characters: its field isn't quoted, or it isn't doubled.
STRAY_QUOTE = r'[^,"]"[^,"]'


def _lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    return lines.select(F.regexp_replace("value", "\r$", "").alias("line"), F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_block_start").alias("part"))


def parts_of_files(lines: DataFrame) -> tuple[set[tuple[str, int]], list[str]]:
    """The parts of files that begin inside a quoted field, and the files whose quotes don't follow the rules.

    There is one part for each piece of a file that a task reads, which the
    planner lists on the driver as well.
    """
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    parts = lines.groupBy("file", "part").agg(F.sum(quotes).alias("quotes"), F.max(F.col("line").rlike(STRAY_QUOTE)).alias("stray"))
    inside, bad, seen = set(), set(), {}
    for r in sorted(parts.collect(), key=lambda r: (r.file, r.part)):
        before = seen.get(r.file, 0)
        if before % 2:
            inside.add((r.file, r.part))
        if r.stray:
            bad.add(r.file)
        seen[r.file] = before + r.quotes
    return inside, sorted(bad | {f for f, n in seen.items() if n % 2})


#: Whole records, and pieces of those that a part's end cuts: lines that belong to an earlier record, and a record's first lines.
WHOLE, REST, BEGINNING = 0, 1, 2


def _join_lines(inside: set[tuple[str, int]]):
    """A function from lines in order to ``record, file, part, piece``, without the first record of each file."""
    def rows(records: list[str], at: tuple[str, int], piece: int = WHOLE) -> pa.RecordBatch:
        n = len(records)
        return pa.RecordBatch.from_arrays([pa.array(records, pa.string()), pa.array([at[0]] * n, pa.string()),
                                           pa.array([at[1]] * n, pa.int64()), pa.array([piece] * n, pa.int32())],
                                          ["record", "file", "part", "piece"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, quoted, held, piece, header = ("", -1), False, [], WHOLE, False
        for batch in batches:
            line, file, part = batch.columns
            for lo, hi in _runs(file, part):
                key = (file[lo].as_py(), part[lo].as_py())
                if key != at:
                    if held and not header:
                        yield rows(["\n".join(held)], at, BEGINNING if quoted and piece == WHOLE else piece)
                    at, held, quoted, header = key, [], key in inside, key[1] == 0
                    piece = REST if quoted else WHOLE
                texts = line.slice(lo, hi - lo).to_pylist()
                counts = pc.count_substring(line.slice(lo, hi - lo), '"').to_numpy(zero_copy_only=False)
                before = (np.cumsum(counts) - counts + quoted) % 2
                quoted = bool((before[-1] + counts[-1]) % 2)
                starts = np.flatnonzero(before == 0).tolist()
                if not starts:
                    held += texts
                    continue
                held += texts[:starts[0]]
                if held:
                    if not header:
                        yield rows(["\n".join(held)], at, piece)
                    header = False
                piece = WHOLE
                records = [texts[a] if b == a + 1 else "\n".join(texts[a:b]) for a, b in zip(starts, starts[1:])]
                if header and records:
                    records, header = records[1:], False
                yield rows(records, at)
                held = texts[starts[-1]:]
        if held and not header:
            yield rows(["\n".join(held)], at, BEGINNING if quoted and piece == WHOLE else piece)

    return work


def _runs(file: pa.Array, part: pa.Array) -> Iterator[tuple[int, int]]:
    """Where the lines of each part of a file begin and end in a batch."""
    if len(file):
        changed = np.diff(part.to_numpy()) != 0
        if len(file) > 1:
            changed |= pc.not_equal(file[1:], file[:-1]).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(changed) + 1).tolist(), len(file)]
        yield from zip(edges, edges[1:])


def read_records(spark: SparkSession, path: str, schema: T.StructType, options: Mapping[str, str]) -> DataFrame:
    """The records of the CSV files below ``path`` with the text columns of ``schema``, without each file's header.

    Lines end with a line feed, with or without a carriage return before it; a
    line end inside a quoted field is read as a line feed, and empty lines are
    skipped.  A file with a stray quote, or with an odd number of them, is read
    in one task by the ordinary reader, since its records can't be told by
    counting.  ``options`` are those of that reader.
    """
    lines = _lines(spark, path)
    inside, irregular = parts_of_files(lines)
    found = lines.where(~F.col("file").isin(irregular)).mapInArrow(
        _join_lines(inside), "record string, file string, part long, piece int")
    records = found.where(F.col("piece") == WHOLE).select("record")
    if inside:
        in_file = Window.partitionBy("file").orderBy("part", "piece")
        cut = (found.where(F.col("piece") != WHOLE).withColumn("number", F.count_if(F.col("piece") == BEGINNING).over(in_file))
               .where("number > 0").groupBy("file", "number").agg(F.sort_array(F.collect_list(F.struct("part", "record"))).alias("pieces")))
        records = records.unionByName(cut.select(F.array_join("pieces.record", "\n").alias("record")))
    plain = {k: v for k, v in options.items() if k in ("quote", "escape", "mode", "ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace")}
    fields = ", ".join(f"`{name}` string" for name in schema.names)
    # As rows of a generator the fields are parsed once, not once for each use of a column.
    out = records.where("record <> ''").select(F.inline(F.array(F.from_csv("record", fields, plain))))
    if irregular:
        out = out.unionByName(spark.read.schema(schema).options(**options).csv([unquote(f) for f in irregular]))
    return out
