"""Column expressions for cleaning, parsing and display.

Every function returns a native :class:`~pyspark.sql.Column`, so a whole table
is cleaned inside whole-stage code generation; none needs a Python UDF.
Parsers use ``try_*`` functions and regular-expression guards so that dirty
input gives NULL (or a documented default) under ANSI mode instead of failing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: str | datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from text (``2026-06-15 12:00:00``) or a naive datetime."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def midnight(ts: Column) -> Column:
    """The start of the day of a ``TIMESTAMP_NTZ`` value, still without time zone."""
    return F.to_date(ts).cast("timestamp_ntz")


# --- cleaning -----------------------------------------------------------------

def empty_to_null(c: ColumnOrName, default: Column | None = None) -> Column:
    """An empty string becomes NULL (no trimming), or ``default`` when given."""
    v = F.nullif(_c(c), F.lit(""))
    return v if default is None else F.coalesce(v, default)


def parse_flag(c: ColumnOrName) -> Column:
    """``true`` in any case, or ``1``, is true; anything else, empty or NULL, is false."""
    return F.coalesce(F.lower(_c(c)).isin("true", "1"), F.lit(False))


#: Whole numbers, optionally written with the fraction ``.0`` as exported floats do.
KEY_TEXT = r"^\s*([0-9]+)(\.0)?\s*$"
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)(\.0)?\s*$"


def parse_key(c: ColumnOrName) -> Column:
    """A key written as ``12`` or ``12.0`` (surrounding spaces allowed); otherwise NULL."""
    c = _c(c)
    return F.when(c.rlike(KEY_TEXT), F.regexp_extract(c, KEY_TEXT, 1).try_cast("bigint"))


def parse_integer(c: ColumnOrName) -> Column:
    """A whole number with an optional sign, written as ``-12`` or ``-12.0``; otherwise NULL."""
    return F.regexp_extract(_c(c), INTEGER_TEXT, 1).try_cast("bigint")


def parse_money(c: ColumnOrName) -> Column:
    """A decimal amount after removing one leading ``$``; NULL when unreadable."""
    text = F.regexp_replace(F.trim(_c(c)), r"^\$", "")
    return F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), text.try_cast("double"))


_SLASH_TS = r"^\s*(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})(?:\s+(\d{1,2}):(\d{2}))?\s*$"


def parse_mixed_timestamp(c: ColumnOrName) -> Column:
    """Text with a slash is ``M/d/yy`` with an optional ``H:mm``; anything else is ISO.

    Two-digit years 00-69 are 20xx and 70-99 are 19xx.  A four-digit year is
    taken as written.  Invalid dates and empty text give NULL.
    """
    c = _c(c)

    def timestamp(parts: Column) -> Column:
        number = [F.get(parts, F.lit(i)).try_cast("int") for i in range(5)]
        yy = number[2]
        year = F.when(F.length(F.get(parts, F.lit(2))) == 4, yy).when(yy < 70, yy + 2000).otherwise(yy + 1900)
        return F.try_make_timestamp_ntz(year, number[0], number[1], F.coalesce(number[3], F.lit(0)), F.coalesce(number[4], F.lit(0)), F.lit(0))

    # As the element of an array the text is split once, not once for each part.
    slash = F.transform(F.array(F.split(F.regexp_replace(c, r"^\s+", ""), r"[/:\s]+")), timestamp)[0]
    return (F.when(c.rlike(_SLASH_TS), slash)
            .when(c.contains("/"), F.lit(None).cast("timestamp_ntz"))
            .otherwise(F.nullif(c, F.lit("")).try_cast("timestamp_ntz")))


# --- quantities -----------------------------------------------------------------

_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_FRAC = r"[+-]?[0-9]+/[0-9]+"
_PART = f"(?:{_FRAC}|{_NUM})"
#: One or two white-space separated parts, each a decimal number or a fraction.
QUANTITY_TEXT = rf"^\s*({_PART})(?:\s+({_PART}))?\s*$"


def _part_value(p: Column) -> Column:
    num = F.regexp_extract(p, r"^([+-]?[0-9]+)/", 1).try_cast("double")
    den = F.regexp_extract(p, r"/([0-9]+)$", 1).try_cast("double")
    frac = F.when(den != 0, num / den)
    return F.when(p.contains("/"), frac).otherwise(p.try_cast("double"))


def quantity_value(c: ColumnOrName) -> Column:
    """A hand-typed quantity as a double, or NULL when it cannot be read.

    ``12`` is 12, ``3/4`` is 0.75 and ``1 3/10`` is 1.3.  Two parts are
    simply added, so ``-1 1/2`` is -0.5 and ``2 3`` is 5.  ``1/0``,
    ``10 flats``, ``12f``, ``TBD`` and empty text cannot be read.
    """
    c = _c(c)
    p1 = F.regexp_extract(c, QUANTITY_TEXT, 1)
    p2 = F.regexp_extract(c, QUANTITY_TEXT, 2)
    second = F.when(p2 == "", F.lit(0.0)).otherwise(_part_value(p2))
    return F.when(c.rlike(QUANTITY_TEXT), _part_value(p1) + second)


def parse_quantity(c: ColumnOrName, default: float = 0.0) -> Column:
    """:func:`quantity_value` with unreadable and NULL text replaced by ``default``."""
    return F.coalesce(quantity_value(c), F.lit(float(default)))


def leading_count(c: ColumnOrName) -> Column:
    """The first white-space token read as a number and truncated toward zero; 1 otherwise.

    So ``10 flats`` is 10, ``2.9`` is 2, ``0.5`` is 0 and ``1/2``, empty or
    NULL are 1.
    """
    tok = F.regexp_extract(_c(c), r"^\s*(\S+)", 1)
    n = F.when(tok.rlike(f"^{_NUM}$"), tok.try_cast("double").try_cast("bigint"))
    return F.coalesce(n, F.lit(1).cast("bigint"))


# --- order status ---------------------------------------------------------------

def order_status(received: ColumnOrName, due: ColumnOrName, as_of: Column) -> Column:
    """``received`` when dated, else ``overdue`` when due before ``as_of``, else ``pending``."""
    return (F.when(_c(received).isNotNull(), F.lit("received"))
            .when(_c(due) < as_of, F.lit("overdue"))
            .otherwise(F.lit("pending")))


def days_late(due: ColumnOrName, as_of: Column) -> Column:
    """Whole 24-hour periods from ``due`` to ``as_of``."""
    return F.timestamp_diff("DAY", _c(due), as_of).cast("bigint")


def week_start(c: ColumnOrName) -> Column:
    """The Monday of the value's week (days since Monday are ``(dayofweek + 5) % 7``)."""
    d = F.to_date(_c(c))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def week_end(c: ColumnOrName) -> Column:
    """The Sunday of the value's week."""
    return F.date_add(week_start(c), 6)


# --- labels -----------------------------------------------------------------------

def item_label(item: ColumnOrName, variety: ColumnOrName, color: ColumnOrName,
               style: str = "display") -> Column:
    """``Item - Variety (Color)``, leaving out each NULL part with its punctuation.

    ``display`` shows a NULL item as ``Unknown``; ``short`` has no colour.
    """
    name = F.coalesce(_c(item), F.lit("Unknown")) if style == "display" else _c(item)
    parts = [name, F.concat(F.lit("- "), _c(variety))]
    if style != "short":
        parts.append(F.concat(F.lit("("), _c(color), F.lit(")")))
    return F.concat_ws(" ", *parts)


def unit_label(unit_type: ColumnOrName, unit_size: ColumnOrName, style: str = "type_first") -> Column:
    """``Type - Size`` (type_first) or ``Size Type`` (size_first); NULL parts left out."""
    t, s = _c(unit_type), _c(unit_size)
    text = F.concat_ws(" - ", t, s) if style == "type_first" else F.concat_ws(" ", s, t)
    return F.when(t.isNull() & s.isNull(), F.lit(None).cast("string")).otherwise(text)


def location_category(name: ColumnOrName) -> Column:
    """``Fields``, ``Greenhouses`` or ``Other`` from a site name (trimmed, lower-cased)."""
    n = F.lower(F.trim(_c(name)))
    return (F.when(n.startswith("field"), F.lit("Fields"))
            .when(n.startswith("greenhouse") | n.startswith("green house") | n.startswith("gh"),
                  F.lit("Greenhouses"))
            .otherwise(F.lit("Other")))


#: Discard reason classes: the first substring (of the lower-cased reason) that
#: matches decides the class; no match, empty or NULL is ``other``.
REASON_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("dead",), "dead"),
    (("damage",), "damaged"),
    (("expir",), "expired"),
    (("quality", "unsell"), "quality"),
)


def discard_reason_class(reason: ColumnOrName) -> Column:
    r = F.lower(_c(reason))
    out = None
    for needles, label in REASON_RULES:
        cond = None
        for n in needles:
            cond = r.contains(n) if cond is None else (cond | r.contains(n))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit("other"))


# --- display formatting ------------------------------------------------------------

def format_date(c: ColumnOrName) -> Column:
    """``Mar 05, 2024``; NULL gives ``Not set``."""
    return F.coalesce(F.date_format(_c(c), "MMM dd, yyyy"), F.lit("Not set"))


def format_currency(c: ColumnOrName) -> Column:
    """``$1,234.50`` (half-even on the double's exact value); negative ``$-12.00``; NULL ``N/A``."""
    return F.coalesce(F.concat(F.lit("$"), F.format_number(_c(c), 2)), F.lit("N/A"))


def plain_money(c: ColumnOrName) -> Column:
    """``$1234.50``: two decimals, no thousands separator."""
    return F.concat(F.lit("$"), F.regexp_replace(F.format_number(_c(c), 2), ",", ""))


def text_preview(c: ColumnOrName, n: int = 100) -> Column:
    """The first ``n`` characters and ``...`` when the text is longer than ``n``."""
    c = _c(c)
    return F.when(F.length(c) > n, F.concat(F.substring(c, 1, n), F.lit("..."))).otherwise(c)


def strip_whitespace(c: ColumnOrName) -> Column:
    """Remove outer white space, newlines included (``trim`` only removes spaces)."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def append_dated_note(existing: ColumnOrName, note: ColumnOrName, as_of: Column) -> Column:
    """Append ``[MM/dd/yy] note`` on a new line and strip outer white space.

    NULL or blank existing text gives just the new line; an empty note changes nothing.
    """
    existing, note = _c(existing), _c(note)
    stamped = F.concat(F.lit("["), F.date_format(as_of, "MM/dd/yy"), F.lit("] "), note)
    blank = existing.isNull() | (strip_whitespace(existing) == "")
    joined = F.when(blank, stamped).otherwise(F.concat(existing, F.lit("\n"), stamped))
    return F.when(note.isNull() | (strip_whitespace(note) == ""), existing).otherwise(strip_whitespace(joined))


def price_list_text(prices: ColumnOrName, style: str = "plain") -> Column:
    """A price array as ``$1.00, $2.00`` (plain) or ``$1.00 (size type) | ...`` (sized)."""
    if style == "plain":
        return F.array_join(F.transform(_c(prices), lambda p: plain_money(p["unit_price"])), ", ")
    return F.array_join(
        F.transform(_c(prices), lambda p: F.concat_ws(
            " ", plain_money(p["unit_price"]),
            F.concat(F.lit("("), unit_label(p["unit_type"], p["unit_size"], "size_first"), F.lit(")")))),
        " | ")


def parse_id_list(c: ColumnOrName) -> Column:
    """Comma-separated keys as an array of bigints; unreadable entries are dropped."""
    return F.filter(F.transform(F.split(_c(c), ","), lambda x: parse_key(x)), lambda x: x.isNotNull())


def typed_keys(c: ColumnOrName) -> Column:
    """Comma-separated whole numbers as an array of distinct bigints; NULL if any part is something else.

    A number that no key can reach is left out.
    """
    parts = F.transform(F.split(_c(c), ","), lambda x: strip_whitespace(x))
    keys = F.array_distinct(F.array_compact(F.transform(parts, lambda x: x.try_cast("bigint"))))
    return F.when(F.forall(parts, lambda x: x.rlike(r"^[+-]?[0-9]+$")), keys)


def positive_or_null(c: ColumnOrName) -> Column:
    """A price or cost that is not positive becomes NULL."""
    return F.when(_c(c) > 0, _c(c))


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN and the text ``nan`` become NULL."""
    c = _c(c)
    return F.when(F.lower(c.cast("string")) != "nan", c)
