"""Reading CSV files in parts gives the rows that one task reads from the whole file."""

from __future__ import annotations

import random

import pytest

from plantledger.sources.csv_records import read_records
from plantledger.sources.legacy_csv import CSV_OPTIONS, text_schema


def made_up_file(seed: int, rows: int, end: str) -> str:
    """Rows made up for the test: quotes, commas and line ends inside quoted fields, empty fields and lines."""
    draw = random.Random(seed)
    values = ["", "12.0", "Salvia", "é ñ", '"4"""', f'"a,{end}b"', f'"{end}{end}, ""x"" {end}"', '""', " padded ", '"' + f"long{end}" * 60 + '"']
    lines = ["﻿one,two,three"]
    for _ in range(rows):
        lines.append(",".join(draw.choices(values, [9, 9, 9, 9, 3, 2, 2, 1, 3, 1], k=3)))
        if draw.random() < 0.05:
            lines.append("")
    return end.join(lines) + (end if draw.random() < 0.5 else "")


def ordinary(spark, path: str) -> list:
    return spark.read.schema(text_schema(3)).options(**CSV_OPTIONS).csv(path).collect()


def ordered(rows: list) -> list:
    return sorted(tuple(map(str, r)) for r in rows)


@pytest.mark.parametrize("part", [97, 700, 1 << 20])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_parts_give_the_rows_of_the_whole_file(spark, tmp_path, part, end):
    for k in range(3):
        (tmp_path / f"file {k}").mkdir()
        (tmp_path / f"file {k}" / "rows.csv").write_bytes(made_up_file(k, 150 * k, end).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", part)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        found = read_records(spark, str(tmp_path), text_schema(3), CSV_OPTIONS)
        assert ordered(found.collect()) == ordered(ordinary(spark, str(tmp_path)))
        if part < 1000:
            assert found.rdd.getNumPartitions() > 3
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_files_with_stray_quotes_are_read_whole(spark, tmp_path):
    (tmp_path / "good.csv").write_text('a,b,c\n1,"x\ny",2\n')
    (tmp_path / "stray one.csv").write_text('a,b,c\n1,4" pot,2\n3,5" pot,"x\ny"\n')
    (tmp_path / "odd.csv").write_text('a,b,c\n1,4",2\n')
    found = read_records(spark, str(tmp_path), text_schema(3), CSV_OPTIONS).collect()
    assert len(found) == 4 and ordered(found) == ordered(ordinary(spark, str(tmp_path)))
