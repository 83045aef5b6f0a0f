"""Declared schemas, primary keys and reference edges of the nursery tables.

Every table is declared once here.  The first column of each table is its
primary key.  References are not enforced by storage; they drive the semi,
anti and left joins of :mod:`plantledger.operators.integrity`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
B = T.BooleanType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "plant_types": _struct(("type_id", L), ("type", S)),
    "pack_units": _struct(("unit_id", L), ("unit_type", S), ("unit_size", S), ("unit_category_id", L)),
    "grow_sites": _struct(("location_id", L), ("location", S)),
    "plant_suppliers": _struct(
        ("supplier_id", L), ("supplier", S), ("account_number", S), ("phone", S), ("fax", S),
        ("web_site", S), ("email", S), ("contact_person", S), ("address1", S), ("address2", S),
        ("city", S), ("state", S), ("zip", S), ("supplier_comments", S), ("supplier_type", S),
    ),
    "plant_catalog": _struct(
        ("item_id", L), ("inactive", B), ("item", S), ("variety", S), ("color", S),
        ("should_stock", B), ("type_id", L), ("label_description", S), ("definition", S),
        ("picture_layout", S), ("picture_link", S), ("sun_conditions", S),
    ),
    # The price sheet is stored as exported: every field is text.
    "price_list": _struct(("price_id", S), ("item_id", S), ("unit_id", S), ("unit_price", S), ("year", S)),
    "purchase_orders": _struct(
        ("order_id", L), ("growing_season_id", L), ("date_placed", TS), ("date_due", TS),
        ("date_received", TS), ("supplier_id", L), ("order_number", S), ("shipper_id", L),
        ("tracking_number", S), ("order_comments", S), ("total_cost", D), ("growing_season", S),
        ("broker_id", L),
    ),
    "po_lines": _struct(
        ("order_item_id", L), ("order_id", L), ("item_id", L), ("item_code", S),
        ("order_item_type_id", L), ("unit", S), ("unit_price", D), ("number_of_units", S),
        ("received", B), ("order_note", L), ("order_comments", S), ("leftover", S), ("to_order", S),
    ),
    "line_allocations": _struct(
        ("order_item_destination_id", L), ("order_item_id", L), ("count", L), ("unit_id", L),
        ("location_id", L),
    ),
    "stock_counts": _struct(
        ("inventory_id", L), ("date_counted", TS), ("item_id", L), ("unit_id", L),
        ("number_of_units", S), ("inventory_comments", S), ("location_id", L),
    ),
    "planting_log": _struct(
        ("planting_id", L), ("date_planted", TS), ("item_id", L), ("unit_id", L),
        ("number_of_units", S), ("planting_comments", S), ("location_id", L),
    ),
    "discard_log": _struct(
        ("pitch_id", L), ("date_pitched", TS), ("item_id", L), ("unit_id", L),
        ("number_of_units", S), ("pitch_comments", S), ("pitch_reason", S),
    ),
}

#: Notes, destinations of plantings and batches of changes.  Single jobs read them; loads and audits do not.
SIDE_SCHEMAS: dict[str, T.StructType] = {
    "season_notes": _struct(("note_id", L), ("item_id", L), ("growing_season_id", L), ("greenhouse", B), ("note", S),
                            ("last_update", TS)),
    "planting_destinations": _struct(("planting_destination_id", L), ("planting_id", L), ("location_id", L),
                                     ("units_destined", S), ("purpose_comments", S)),
    "count_sends": _struct(("send_id", L), *((f.name, f.dataType) for f in SCHEMAS["stock_counts"].fields)),
    "line_receipts": _struct(("receipt_id", L), ("order_item_id", L), ("received", B), ("note", S)),
}

#: The typed price table that the price sheet loads into.
PRICES_SCHEMA = _struct(("price_id", L), ("item_id", L), ("unit_id", L), ("unit_price", D), ("year", S))

TABLES: tuple[str, ...] = tuple(SCHEMAS)


def key_of(table: str) -> str:
    """The primary key column: the first declared column."""
    return SCHEMAS[table].fields[0].name


def columns_of(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]


#: Small lookups (item types, units, sites).  They are broadcast once a row
#: count confirms they hold at most :data:`LOOKUP_MAX_ROWS` rows; every other
#: join side is left to the planner's size threshold and adaptive execution.
LOOKUPS: tuple[str, ...] = ("plant_types", "pack_units", "grow_sites")
LOOKUP_MAX_ROWS = 10_000

#: Tables whose key may repeat: re-exported copies of a whole row (logs) or of a
#: price sheet line.  Every other table holds each key at most once, so
#: counting its keys needs no de-duplication.
REPEATING_KEY_TABLES: frozenset[str] = frozenset({"price_list", "stock_counts", "planting_log", "discard_log"})

#: Logs keyed by an entry id whose re-exported copies repeat the whole row.
LOGS: dict[str, tuple[str, str, str]] = {
    # table: (short name, key, timestamp column)
    "stock_counts": ("counts", "inventory_id", "date_counted"),
    "planting_log": ("plantings", "planting_id", "date_planted"),
    "discard_log": ("discards", "pitch_id", "date_pitched"),
}


@dataclass(frozen=True)
class Edge:
    """A reference from ``child.column`` to the key of ``parent``.

    ``action`` is what repair does to an orphan: ``remap`` sets the key to 0,
    ``drop`` deletes the child row.
    """

    child: str
    column: str
    parent: str
    action: str = "remap"
    key: str | None = None

    @property
    def parent_key(self) -> str:
        """The parent's key column: ``key`` when given, else the parent table's primary key."""
        return self.key or key_of(self.parent)


#: Reference edges in repair order: parents are repaired before children.
EDGES: tuple[Edge, ...] = (
    Edge("plant_catalog", "type_id", "plant_types"),
    Edge("purchase_orders", "supplier_id", "plant_suppliers"),
    Edge("po_lines", "order_id", "purchase_orders", "drop"),
    Edge("po_lines", "item_id", "plant_catalog"),
    Edge("line_allocations", "order_item_id", "po_lines", "drop"),
    Edge("line_allocations", "unit_id", "pack_units"),
    Edge("line_allocations", "location_id", "grow_sites"),
    Edge("stock_counts", "item_id", "plant_catalog"),
    Edge("stock_counts", "unit_id", "pack_units"),
    Edge("stock_counts", "location_id", "grow_sites"),
    Edge("planting_log", "item_id", "plant_catalog"),
    Edge("planting_log", "unit_id", "pack_units"),
    Edge("planting_log", "location_id", "grow_sites"),
    Edge("discard_log", "item_id", "plant_catalog"),
    Edge("discard_log", "unit_id", "pack_units"),
)

#: References of prices (once loaded as numbers), notes and planting destinations, repaired on their own.
SIDE_EDGES: tuple[Edge, ...] = (
    Edge("price_list", "item_id", "plant_catalog"),
    Edge("price_list", "unit_id", "pack_units"),
    Edge("season_notes", "item_id", "plant_catalog"),
    Edge("planting_destinations", "planting_id", "planting_log", "drop"),
    Edge("planting_destinations", "location_id", "grow_sites"),
)
