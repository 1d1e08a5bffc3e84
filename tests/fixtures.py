"""Small hand-made inputs with known answers.

All rows are made up for the tests. The golden case covers both time rules,
repeated allocations and lines, cancelled bookings, free gifts, NULL code parts
and prices, stock records without quantities and SKUs without stock.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from dailyflash.sources.schemas import (
    BOOKING_DETAIL_SCHEMA,
    BOOKING_HEADER_SCHEMA,
    INVENTORY_BOOKING_SCHEMA,
    ORDER_DETAIL_SCHEMA,
    ORDER_SCHEMA,
    STOCK_DETAIL_SCHEMA,
    STOCK_HEADER_SCHEMA,
)
from dailyflash.sources.tables import FeedTables, SourceTables


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


UQ_ORDERS = [
    ("U1", "ORDER_CONFIRMATION", ts("2024-01-14 17:00:00"), "jp", "uq"),
    ("U2", "SHIPMENT_ORDERED", ts("2024-01-14 18:00:00"), "jp", "uq"),
    ("U3", "DELIVERY_COMPLETE", ts("2024-01-15 16:59:59"), "JP", "UQ"),
    ("U4", "ORDER_ACCEPTANCE", ts("2024-01-15 16:59:59.500000"), "jp", "uq"),
    ("U5", "CANCELLED", ts("2024-01-15 03:00:00"), "jp", "uq"),
    ("U6", "SHIPMENT_PENDING", ts("2024-01-15 17:00:00"), "jp", "uq"),
    ("U7", "SHIPMENT_CONFIRMED", ts("2024-01-14 16:59:59"), "jp", "uq"),
]

UQ_DETAILS = [
    ("U1", 1, "10", "A", "01", "M", "000", "Tee", money("10.0000")),
    ("U2", 1, "10", "A", "01", "M", "000", "Tee", money("10.0025")),
    ("U2", 2, "10", "A", "01", "M", "000", "Tee", money("10.0025")),
    ("U3", 1, "10", "A", "01", "M", "000", "Tee", money("10.0000")),
    ("U3", 2, "20", "B", "02", "L", "000", "Coat", money("50.0000")),
    ("U3", 3, "30", "C", "03", "S", None, "Cap", None),
    ("U3", 4, "40", "D", "04", "F", "000", "Bag", money("5.0000")),
    ("U4", 1, "10", "A", "01", "M", "000", "Tee", money("10.0000")),
    ("U5", 1, "10", "A", "01", "M", "000", "Tee", money("10.0000")),
    ("U6", 1, "10", "A", "01", "M", "000", "Tee", money("10.0000")),
    ("U7", 1, "10", "A", "01", "M", "000", "Tee", money("10.0000")),
]

UQ_INVENTORY = [
    ("U1", 1, "SKU-A"), ("U2", 1, "SKU-A"), ("U2", 2, "SKU-A"), ("U3", 1, "SKU-A"),
    ("U3", 2, "SKU-B"), ("U3", 2, "SKU-B"), ("U3", 4, "SKU-D"), ("U4", 1, "SKU-A"),
    ("U5", 1, "SKU-A"), ("U6", 1, "SKU-A"), ("U7", 1, "SKU-A"),
]

GU_ORDERS = [("G1", "SHIPMENT_ORDER_WAIT", ts("2024-01-15 15:00:00"), "jp", "gu")]
GU_DETAILS = [
    ("G1", 1, "10", "A", "01", "M", "000", "Tee", money("7.0000")),
    ("G1", 2, "50", "E", "05", "M", "000", "Sock", money("3.0000")),
]
GU_INVENTORY = [("G1", 1, "SKU-A"), ("G1", 2, "SKU-E")]

BOOKING_HEADER = [(1, "U1", None), (2, "U2", None), (3, "U3", None), (4, "U3", "CANCELLED"),
                  (5, "G1", None), (6, "U6", None)]
BOOKING_DETAIL = [
    (1, "SKU-A", "CONFIRMED_STOCK", 1, "N"),
    (1, "SKU-A", "OTHER_STOCK", 9, "N"),
    (2, "SKU-A", "CONFIRMED_STOCK", 1, "N"),
    (2, "SKU-A", "STOCK_IN_TRANSIT", 1, "N"),
    (3, "SKU-B", "PRE_ORDER_STOCK", 3, "N"),
    (3, "SKU-D", "CONFIRMED_STOCK", 1, "Y"),
    (4, "SKU-A", "CONFIRMED_STOCK", 5, "N"),
    (5, "SKU-A", "CONFIRMED_STOCK", 2, "N"),
    (5, "SKU-E", "CONFIRMED_STOCK", 1, "N"),
    (5, "SKU-E", "CONFIRMED_STOCK", 4, None),
    (6, "SKU-A", "CONFIRMED_STOCK", 7, "N"),
]
STOCK_HEADER = [(1, "SKU-A", "CONFIRMED_STOCK"), (2, "SKU-A", "STOCK_IN_TRANSIT"), (3, "SKU-B", "CONFIRMED_STOCK"),
                (4, "SKU-D", "PRE_ORDER_STOCK"), (5, "SKU-E", "CONFIRMED_STOCK")]
STOCK_DETAIL = [(1, "AVAILABLE_STOCK", 10), (1, "LAYAWAY_STOCK", 5), (2, "AVAILABLE_STOCK", 20),
                (2, "LAYAWAY_STOCK", 99), (3, "DAMAGED_STOCK", 8), (4, "AVAILABLE_STOCK", 6)]


def golden_sources(spark: SparkSession, uq_orders=None, gu_orders=None, gu_details=None,
                   gu_inventory=None, stock_detail=None) -> SourceTables:
    """The golden input, with optional replacements for single tables."""
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    return SourceTables(
        (
            FeedTables("UQ", df(uq_orders or UQ_ORDERS, ORDER_SCHEMA), df(UQ_DETAILS, ORDER_DETAIL_SCHEMA),
                       df(UQ_INVENTORY, INVENTORY_BOOKING_SCHEMA)),
            FeedTables("GU", df(gu_orders or GU_ORDERS, ORDER_SCHEMA),
                       df(gu_details or GU_DETAILS, ORDER_DETAIL_SCHEMA),
                       df(gu_inventory or GU_INVENTORY, INVENTORY_BOOKING_SCHEMA)),
        ),
        df(BOOKING_HEADER, BOOKING_HEADER_SCHEMA),
        df(BOOKING_DETAIL, BOOKING_DETAIL_SCHEMA),
        df(STOCK_HEADER, STOCK_HEADER_SCHEMA),
        df(stock_detail or STOCK_DETAIL, STOCK_DETAIL_SCHEMA),
    )


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


# Expected report at 2024-01-15 17:30:00, in order (updated_datetime left out).
GOLDEN_REPORT = [
    (d("2024-01-14"), "JP", "UQ", "10", "A-01-M-000", "SKU-A", "Tee", Decimal("10.00"), 1, 34),
    (d("2024-01-15"), "JP", "GU", "10", "A-01-M-000", "SKU-A", "Tee", Decimal("7.00"), 2, 33),
    (d("2024-01-15"), "JP", "GU", "50", "E-05-M-000", "SKU-E", "Sock", Decimal("3.00"), 1, None),
    (d("2024-01-15"), "JP", "UQ", "20", "B-02-L-000", "SKU-B", "Coat", Decimal("100.00"), 6, -6),
    (d("2024-01-15"), "JP", "UQ", "10", "A-01-M-000", "SKU-A", "Tee", Decimal("30.01"), 4, 31),
    (d("2024-01-15"), "JP", "UQ", "40", "D-04-F-000", "SKU-D", "Bag", Decimal("5.00"), 0, 6),
    (d("2024-01-15"), "JP", "UQ", "30", None, None, "Cap", Decimal("0.00"), 0, None),
]
