"""What orders add to the items of their reports.

A report row adds up the lines of many orders. When an order changes, its report stays
right by taking away what the order added before and adding what it adds now; the lines
of other orders need not be read. A share has the sums of a report row before rounding.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import ReportWindow, run_time_of_window
from ..functions.measures import money, null_to_zero
from ..operators.bookings import booked_per_order, live_bookings
from ..operators.lines import order_lines
from ..operators.orders import eligible_orders
from ..operators.sales import ITEM_KEYS
from ..operators.sizing import possible_matches, stored
from ..operators.stock import stock_position
from ..rules import DEFAULT_RULES, ReportRules
from ..session import share_partitions
from ..sources.schemas import REPORT_COLUMNS
from ..sources.tables import SourceTables

SHARE_KEYS = ("window_date", "feed", *ITEM_KEYS)
# Items of each of the most frequent SKUs are dealt to so many tasks, each with a copy of the SKU's stock.
FREQUENT_SKUS, PARTS_OF_SKU = 50, 64


def counted_orders(orders: DataFrame, windows: Iterable[ReportWindow] | None = None, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Distinct eligible order rows with their ``copies`` and ``order_copies``, those of all rows of the order in the window."""
    keys = ["feed", "window_date", "order_no", "order_confirmed_datetime", "region_code", "brand_code"]
    counted = eligible_orders(orders, windows, rules).groupBy(*keys).agg(F.count("*").alias("copies"))
    of_order = Window.partitionBy("feed", "window_date", "order_no")
    return counted.repartition("order_no").withColumn("order_copies", F.sum("copies").over(of_order))


def order_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Counted order rows that differ, stored: those of ``after``, and those of ``before`` with negative ``copies``."""
    signed = after.withColumn("sign", F.lit(1)).union(before.select(after.columns).withColumn("sign", F.lit(-1)))
    left = signed.groupBy(*after.columns).agg(F.sum("sign").alias("sign")).where("sign != 0")
    return stored(left.withColumn("copies", F.col("copies") * F.col("sign")).drop("sign"), "changed-orders")


def tables_of(orders: DataFrame, sources: SourceTables) -> SourceTables:
    """``sources`` less most lines, allocations and bookings of orders other than the stored ``orders``."""
    of_orders = lambda table: possible_matches(table, "order_no", orders)
    feeds = tuple(replace(ft, details=of_orders(ft.details), inventory=of_orders(ft.inventory)) for ft in sources.feeds)
    header = stored(of_orders(live_bookings(sources.booking_header)), "order-bookings")
    return replace(sources, feeds=feeds, booking_header=header, booking_detail=possible_matches(sources.booking_detail, "booking_header_id", header))


def frequent_skus(sources: SourceTables) -> list[str]:
    """The SKUs with the most allocated lines, about: they only decide how rows are dealt to tasks."""
    allocated = reduce(DataFrame.union, (ft.inventory.select("l3_item_code") for ft in sources.feeds)).where("l3_item_code is not null")
    top = allocated.agg(F.expr(f"approx_top_k(l3_item_code, {FREQUENT_SKUS}, {100 * FREQUENT_SKUS})").alias("top")).first().top
    return [row.item for row in top or []]


def item_shares(orders: DataFrame, sources: SourceTables, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """What counted ``orders`` add to each item of each window's report, with the stock of its SKU.

    Columns: the keys, ``lines``, ``amount``, ``item_quantity``, ``stock`` (NULL for a SKU
    without any) and ``updated_datetime``. Rows are dealt by SKU before they are added up, so
    that the stock joins them without another shuffle. Rows of frequent SKUs and of none are
    also dealt by a part of the item's hash.
    """
    share_partitions(sources.booking_header.sparkSession)
    lines = order_lines(orders, sources, rules, of_most_orders=True)
    booked = booked_per_order(sources.booking_header, sources.booking_detail, rules)
    sku = F.col("l3_item_code")
    frequent = sku.isin(frequent_skus(sources))
    part = F.when(sku.isNull() | frequent, F.pmod(F.xxhash64(*SHARE_KEYS), F.lit(PARTS_OF_SKU)).cast("int")).otherwise(0)
    dealt = lines.join(booked, ["order_no", "l3_item_code"], "left").select(
        *SHARE_KEYS, "price", "copies", (F.col("units") * F.col("order_copies") * F.col("copies")).alias("units"), part.alias("part"))
    sums = dealt.repartition("l3_item_code", "part").groupBy("part", *SHARE_KEYS).agg(
        F.sum("copies").alias("lines"), F.sum(F.col("price") * F.col("copies")).cast("decimal(38,4)").alias("amount"),
        null_to_zero(F.sum("units")).cast("bigint").alias("item_quantity"))
    position = stock_position(sources.stock_header, sources.stock_detail, rules).select(
        "l3_item_code", (F.col("real_stock_qty") + F.col("backordered_stock_qty")).alias("stock"),
        F.explode(F.sequence(F.lit(0), F.when(frequent, PARTS_OF_SKU - 1).otherwise(0))).alias("part"))
    return sums.join(position, ["l3_item_code", "part"], "left").select(
        *SHARE_KEYS, "lines", "amount", "item_quantity", "stock", run_time_of_window(F.col("window_date"), rules).alias("updated_datetime"))


def report_rows(shares: DataFrame) -> DataFrame:
    """Report rows, with their ``window_date``, of whole shares: one for each item."""
    rows = shares.withColumn("item_price", money(F.col("amount"))).withColumn("stock_quantity", F.col("stock") - F.col("item_quantity"))
    return rows.select("window_date", *REPORT_COLUMNS)
