"""Typed loading of the legacy price sheet.

The sheet is exported as text: keys as ``123`` or ``123.0``, prices as
``4.50`` or ``$4.50`` or ``call``, years as ``2024`` or ``2024-25``.  Loading
keeps every readable value, turns unreadable ones into NULL and reports each
of them as an issue, so a bad cell never aborts the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.functions.columns import parse_key, parse_money
from plantledger.operators.relational import first_row_per_key
from plantledger.schema import PRICES_SCHEMA

PRICE_COLUMNS = ("price_id", "item_id", "unit_id", "unit_price", "year")


def _typed(raw: DataFrame) -> DataFrame:
    t = raw.select(
        *[F.col(c).alias(f"raw_{c}") for c in PRICE_COLUMNS],
        parse_key("price_id").alias("price_id"),
        parse_key("item_id").alias("item_id"),
        parse_key("unit_id").alias("unit_id"),
        parse_money("unit_price").alias("unit_price"),
        F.nullif(F.col("year"), F.lit("")).alias("year"),
    )
    return t


def load_price_sheet(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(prices, issues)``.

    ``prices`` has one row per price_id that reads as a whole number, typed as
    ``price_id, item_id, unit_id`` bigint, ``unit_price`` double, ``year``
    text.  Identical repeated rows count once; when one price_id carries
    different rows, the one with the lowest item_id, then unit_id, then
    unit_price (NULLs last) is kept and the others are issues.
    ``issues`` has ``price_id`` (raw text), ``column`` and ``raw_value``.
    """
    typed = _typed(raw.select(*PRICE_COLUMNS).distinct())

    def blank(c: str):
        return F.trim(F.col(f"raw_{c}")) == ""

    cell_issues = None
    for c in ("price_id", "item_id", "unit_id", "unit_price"):
        bad = typed.where(F.col(c).isNull() & F.col(f"raw_{c}").isNotNull() & ~blank(c)).select(
            F.col("raw_price_id").alias("price_id"), F.lit(c).alias("column"),
            F.col(f"raw_{c}").alias("raw_value"))
        cell_issues = bad if cell_issues is None else cell_issues.unionByName(bad)

    candidates = (typed.where(F.col("price_id").isNotNull())
                  .select("price_id", "item_id", "unit_id", "unit_price", "year",
                          *[f"raw_{c}" for c in PRICE_COLUMNS])
                  .dropDuplicates(["price_id", "item_id", "unit_id", "unit_price", "year"]))
    order = []
    for c in ("item_id", "unit_id", "unit_price", "year"):
        order += [F.col(c).isNull(), F.col(c)]
    prices = first_row_per_key(candidates.select("price_id", "item_id", "unit_id", "unit_price", "year"),
                               "price_id", order)
    kept = prices.select(*[F.col(c).alias(f"__k_{c}") for c in prices.columns])
    same = [F.col(c).eqNullSafe(F.col(f"__k_{c}")) for c in prices.columns]
    conflicts = candidates.join(kept, same, "left_anti").select(
        F.col("raw_price_id").alias("price_id"), F.lit("row").alias("column"),
        F.concat_ws(",", *[F.coalesce(F.col(f"raw_{c}"), F.lit("")) for c in PRICE_COLUMNS]).alias("raw_value"))
    return prices, cell_issues.unionByName(conflicts)


def typed_prices(raw: DataFrame) -> DataFrame:
    """Just the typed, de-duplicated prices of :func:`load_price_sheet`, with the typed price schema."""
    prices = load_price_sheet(raw)[0]
    return prices.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRICES_SCHEMA.fields])
