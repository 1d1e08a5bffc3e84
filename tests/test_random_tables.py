"""The report over small random tables against its reference SQL run by DuckDB.

All rows are made up for the test. Values come from small pools so that order
numbers, lines and SKUs meet often: order numbers shared by both feeds, repeated
rows, times on the window and trading-day boundaries (with fractions of a
second), codes with case and space variants, NULLs in every nullable column.
"""

import datetime as dt
import decimal
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dailyflash.plans.reference_sql import reference_sql
from dailyflash.plans.report import flash_report_history, flash_report_item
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

# Run times on both sides of the 18:00 switch, exactly at it, and with a fraction of a second.
RUN_TIMES = ["2026-11-25 17:30:00", "2026-11-24 18:00:00", "2026-11-24 17:59:59.500000", "2026-11-25 06:00:00"]
WINDOW_DATES = [dt.date(2026, 11, 24), dt.date(2026, 11, 25), dt.date(2026, 11, 26)]

TIMES = [None] + [dt.datetime.fromisoformat(t) for t in (
    "1970-01-01 00:00:00", "2026-11-23 17:00:00", "2026-11-24 16:59:59.500000", "2026-11-24 17:00:00",
    "2026-11-24 17:59:59", "2026-11-24 18:00:00", "2026-11-25 02:30:00", "2026-11-25 14:59:59",
    "2026-11-25 15:00:00", "2026-11-25 16:59:59", "2026-11-25 16:59:59.500000", "2026-11-25 17:00:00",
    "2026-11-26 16:59:59",
)]
STATUSES = [None, "ORDER_ACCEPTANCE", "SHIPMENT_PENDING", "DELIVERY_COMPLETE", "delivery_complete",
            "SHIPMENT_ORDERED ", "CANCELLED"]
ORDER_NOS = ["A1", "A2", "A3", "A4", "A2 "]
SKUS = [None, "S1", "S2", "S3"]
CODES = [None, "jp", "JP", " jp", "kr"]
STOCK_TYPES = [None, "CONFIRMED_STOCK", "STOCK_IN_TRANSIT", "PRE_ORDER_STOCK", "RETURN_STOCK", "confirmed_stock"]
STOCK_STATUSES = [None, "AVAILABLE_STOCK", "LAYAWAY_STOCK", "DAMAGED_STOCK", "available_stock"]

small = st.integers(min_value=-3, max_value=7)
maybe_qty = st.one_of(st.none(), small)
price = st.one_of(st.none(), st.decimals(min_value=-5, max_value=50, places=4, allow_nan=False))

order_row = st.tuples(st.sampled_from(ORDER_NOS), st.sampled_from(STATUSES), st.sampled_from(TIMES),
                      st.sampled_from(CODES), st.sampled_from([None, "uq", "GU", "Uq"]))
detail_row = st.tuples(st.sampled_from(ORDER_NOS[:4]), st.integers(1, 2), st.sampled_from([None, "10", "20"]),
                       st.sampled_from(["P1", "P2"]), st.sampled_from(["01", None]), st.just("M"),
                       st.sampled_from(["000", None]), st.sampled_from([None, "Tee", "Tee "]), price)
inventory_row = st.tuples(st.sampled_from(ORDER_NOS[:4]), st.integers(1, 2), st.sampled_from(SKUS))
booking_detail_row = st.tuples(st.integers(1, 6), st.sampled_from(SKUS), st.sampled_from(STOCK_TYPES),
                               maybe_qty, st.sampled_from([None, "N", "Y", "n"]))
stock_detail_row = st.tuples(st.integers(1, 5), st.sampled_from(STOCK_STATUSES), maybe_qty)


@st.composite
def source_rows(draw):
    rows = {
        "oms_core_order": draw(st.lists(order_row, max_size=8)),
        "oms_core_order_gu": draw(st.lists(order_row, max_size=5)),
        "oms_core_order_detail": draw(st.lists(detail_row, max_size=10)),
        "oms_core_order_detail_gu": draw(st.lists(detail_row, max_size=6)),
        "oms_core_inventory_booking": draw(st.lists(inventory_row, max_size=10)),
        "oms_core_inventory_booking_gu": draw(st.lists(inventory_row, max_size=6)),
        "oms_booking_detail": draw(st.lists(booking_detail_row, max_size=12)),
        "oms_stock_detail": draw(st.lists(stock_detail_row, max_size=10)),
    }
    # Booking and stock record ids are unique in their header tables.
    headers = draw(st.lists(st.tuples(st.sampled_from([None, *ORDER_NOS]), st.sampled_from([None, "", "CANCELLED"])),
                            max_size=6))
    rows["oms_booking_header"] = [(i + 1, o, c) for i, (o, c) in enumerate(headers)]
    stock = draw(st.lists(st.tuples(st.sampled_from(SKUS), st.sampled_from(STOCK_TYPES)), max_size=4))
    rows["oms_stock_header"] = [(i + 1, sku, t) for i, (sku, t) in enumerate(stock)]
    return rows


SCHEMAS = {
    "oms_core_order": ORDER_SCHEMA, "oms_core_order_gu": ORDER_SCHEMA,
    "oms_core_order_detail": ORDER_DETAIL_SCHEMA, "oms_core_order_detail_gu": ORDER_DETAIL_SCHEMA,
    "oms_core_inventory_booking": INVENTORY_BOOKING_SCHEMA, "oms_core_inventory_booking_gu": INVENTORY_BOOKING_SCHEMA,
    "oms_booking_header": BOOKING_HEADER_SCHEMA, "oms_booking_detail": BOOKING_DETAIL_SCHEMA,
    "oms_stock_header": STOCK_HEADER_SCHEMA, "oms_stock_detail": STOCK_DETAIL_SCHEMA,
}
ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "timestamp_ntz": pa.timestamp("us"),
               "decimal(18,4)": pa.decimal128(18, 4)}


def sources_of(spark, rows):
    def df(name):
        return spark.createDataFrame(rows[name], SCHEMAS[name])
    feeds = tuple(FeedTables(feed, df("oms_core_order" + s), df("oms_core_order_detail" + s),
                             df("oms_core_inventory_booking" + s)) for feed, s in (("UQ", ""), ("GU", "_gu")))
    return SourceTables(feeds, df("oms_booking_header"), df("oms_booking_detail"),
                        df("oms_stock_header"), df("oms_stock_detail"))


def duck_of(rows):
    con = duckdb.connect()
    for name, schema in SCHEMAS.items():
        arrow_schema = pa.schema([(f.name, ARROW_TYPES[f.dataType.simpleString()]) for f in schema.fields])
        columns = list(zip(*rows[name])) if rows[name] else [[] for _ in schema.fields]
        table = pa.table([pa.array(list(c), type=t) for c, t in zip(columns, arrow_schema.types)], schema=arrow_schema)
        con.register(f"{name}_rows", table)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_rows")
    return con


def bag(rows):
    return Counter(tuple(v.normalize() if isinstance(v, decimal.Decimal) else v for v in r) for r in rows)


@settings(max_examples=12, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(rows=source_rows(), as_of=st.sampled_from(RUN_TIMES))
def test_report_and_backfill_match_reference_sql(spark, rows, as_of):
    sources = sources_of(spark, rows)
    duck = duck_of(rows)
    params = {"as_of": as_of, "first_window": WINDOW_DATES[0].isoformat(),
              "last_window": WINDOW_DATES[-1].isoformat()}
    report = flash_report_item(sources, as_of)
    assert bag(report.collect()) == bag(duck.execute(reference_sql("flash_report_item", **params)).fetchall())
    history = flash_report_history(sources, WINDOW_DATES)
    assert bag(history.collect()) == bag(duck.execute(reference_sql("flash_report_history", **params)).fetchall())


@pytest.fixture(autouse=True)
def _release_cache(spark):
    yield
    spark.catalog.clearCache()
