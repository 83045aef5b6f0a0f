"""Parsing, classification and formatting expressions on hand-made values."""

from __future__ import annotations

import datetime as dt

import pytest

from plantledger.functions import columns as X


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("True", True), ("TRUE", True), ("1", True), ("yes", False), ("0", False), ("2", False), ("", False), (None, False),
])
def test_parse_flag(spark, text, expected):
    assert one(spark, X.parse_flag("v"), text) is expected


@pytest.mark.parametrize("text,expected", [
    ("3/5/24 7:05", dt.datetime(2024, 3, 5, 7, 5)),
    ("1/1/69", dt.datetime(2069, 1, 1)),
    ("1/1/70", dt.datetime(1970, 1, 1)),
    ("2024-03-05", dt.datetime(2024, 3, 5)),
    ("2024-03-05 10:11:12", dt.datetime(2024, 3, 5, 10, 11, 12)),
    ("2/30/23", None),
    ("", None),
    (None, None),
])
def test_parse_mixed_timestamp(spark, text, expected):
    assert one(spark, X.parse_mixed_timestamp("v"), text) == expected


@pytest.mark.parametrize("text,expected", [("5.0", 5), ("0.0", 0), ("12", 12), (" 7 ", 7), ("", None), ("abc", None),
                                           ("1.5", None), (None, None)])
def test_parse_key(spark, text, expected):
    assert one(spark, X.parse_key("v"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("12", 12.0), ("1 3/10", 1.3), ("3/4", 0.75), ("-1 1/2", -0.5), ("2 3", 5.0), ("1 0.5", 1.5), (" 12 ", 12.0),
    ("2.5", 2.5), ("0", 0.0),
    ("1/0", None), ("10 flats", None), ("12f", None), ("2f", None), ("TBD", None), ("", None), ("1 2 3", None),
    (None, None),
])
def test_quantity_value(spark, text, expected):
    got = one(spark, X.quantity_value("v"), text)
    assert got == pytest.approx(expected) if expected is not None else got is None


def test_parse_quantity_default(spark):
    assert one(spark, X.parse_quantity("v"), "TBD") == 0.0
    assert one(spark, X.parse_quantity("v"), None) == 0.0


@pytest.mark.parametrize("text,expected", [("10 flats", 10), ("2.9", 2), ("0.5", 0), ("1/2", 1), ("", 1), (None, 1),
                                           ("-3", -3), ("2 1/2", 2)])
def test_leading_count(spark, text, expected):
    assert one(spark, X.leading_count("v"), text) == expected


def test_order_status_and_days_late(spark):
    as_of = X.ntz("2024-03-13 12:00:00")
    rows = [
        (dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1), "received"),
        (None, dt.datetime(2024, 3, 13), "overdue"),
        (None, dt.datetime(2024, 3, 13, 12), "pending"),
        (None, None, "pending"),
    ]
    df = spark.createDataFrame(rows, "rec timestamp_ntz, due timestamp_ntz, want string")
    got = df.select(X.order_status("rec", "due", as_of).alias("s"), "want").collect()
    assert all(r["s"] == r["want"] for r in got)
    late = spark.createDataFrame([(dt.datetime(2024, 3, 11, 18),), (dt.datetime(2024, 3, 13),)], "due timestamp_ntz")
    assert [r[0] for r in late.select(X.days_late("due", as_of)).collect()] == [1, 0]


def test_week_bounds(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 17, 9),), (dt.datetime(2024, 3, 18),)], "d timestamp_ntz")
    got = df.select(X.week_start("d"), X.week_end("d")).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 3, 11), dt.date(2024, 3, 17)),
                                       (dt.date(2024, 3, 18), dt.date(2024, 3, 24))]


def test_item_label(spark):
    rows = [("Aster", "Tall", "Blue"), ("Aster", None, "Blue"), (None, "Tall", None)]
    df = spark.createDataFrame(rows, "i string, v string, c string")
    got = [r[0] for r in df.select(X.item_label("i", "v", "c")).collect()]
    assert got == ["Aster - Tall (Blue)", "Aster (Blue)", "Unknown - Tall"]


def test_unit_label(spark):
    rows = [("Pot", '4"'), ("Flat", None), (None, None), ("", "6")]
    df = spark.createDataFrame(rows, "t string, s string")
    got = [tuple(r) for r in df.select(X.unit_label("t", "s", "type_first"), X.unit_label("t", "s", "size_first")).collect()]
    assert got == [('Pot - 4"', '4" Pot'), ("Flat", "Flat"), (None, None), (" - 6", "6 ")]


@pytest.mark.parametrize("name,expected", [("FIELD 3", "Fields"), ("Green House 2", "Greenhouses"),
                                           ("Ghost Barn", "Greenhouses"), (" greenhouse 12", "Greenhouses"),
                                           ("GH10", "Greenhouses"), ("North Field", "Other"), (None, "Other")])
def test_location_category(spark, name, expected):
    assert one(spark, X.location_category("v"), name) == expected


@pytest.mark.parametrize("reason,expected", [("Pest Damage", "damaged"), ("dead and damaged", "dead"),
                                             ("Unsellable", "quality"), ("Diseased", "other"), (None, "other"),
                                             ("Expired", "expired"), ("", "other")])
def test_discard_reason_class(spark, reason, expected):
    assert one(spark, X.discard_reason_class("v"), reason) == expected


def test_format_date_and_currency(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 7), 1234.5), (None, None), (None, 0.125), (None, 2.675),
                                (None, -12.0)], "d timestamp_ntz, m double")
    got = [tuple(r) for r in df.select(X.format_date("d"), X.format_currency("m"), X.plain_money("m")).collect()]
    assert got == [("Mar 05, 2024", "$1,234.50", "$1234.50"), ("Not set", "N/A", None), ("Not set", "$0.12", "$0.12"),
                   ("Not set", "$2.67", "$2.67"), ("Not set", "$-12.00", "$-12.00")]


def test_text_preview(spark):
    assert one(spark, X.text_preview("v", 5), "abcdefg") == "abcde..."
    assert one(spark, X.text_preview("v", 5), "abcde") == "abcde"
    assert one(spark, X.text_preview("v", 5), None) is None


def test_append_dated_note(spark):
    as_of = X.ntz("2024-03-13 12:00:00")
    df = spark.createDataFrame([(None, "wet"), ("old", "wet"), ("  \n", "wet"), ("old", "")], "e string, n string")
    got = [r[0] for r in df.select(X.append_dated_note("e", "n", as_of)).collect()]
    assert got == ["[03/13/24] wet", "old\n[03/13/24] wet", "[03/13/24] wet", "old"]


def test_price_list_text(spark):
    df = spark.createDataFrame([([(None, None, 1.0, "2024"), ("Pot", '4"', 1234.5, None)],)],
                               "p array<struct<unit_type:string,unit_size:string,unit_price:double,year:string>>")
    got = df.select(X.price_list_text("p"), X.price_list_text("p", "sized")).first()
    assert got[0] == "$1.00, $1234.50"
    assert got[1] == '$1.00 | $1234.50 (4" Pot)'


def test_parse_id_list(spark):
    assert one(spark, X.parse_id_list("v"), "3, 5.0,x,,7") == [3, 5, 7]


def test_nan_and_positive(spark):
    df = spark.createDataFrame([(float("nan"),), (0.0,), (2.0,)], "v double")
    got = [tuple(r) for r in df.select(X.nan_to_null("v"), X.positive_or_null("v")).collect()]
    assert got[0][0] is None and got[1] == (0.0, None) and got[2] == (2.0, 2.0)
