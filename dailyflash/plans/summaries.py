"""Summaries built on the report: management totals, how long the stock lasts, and an audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clock import DAY, parse_wall_time, window_closing_on, window_date, window_for_run
from ..functions.measures import null_to_zero
from ..operators.bookings import live_bookings, sold_booking_lines
from ..operators.orders import all_order_details, all_orders, eligible_orders
from ..operators.sizing import stored
from ..operators.stock import stock_position
from ..rules import DEFAULT_RULES, ReportRules
from ..sources.tables import read_sources
from .report import ReportBuild, build_for_run

TOTAL_KEYS = ("business_date", "region_code", "brand_code", "g_department_code")
COVER_DAYS = 7


def flash_report_totals(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None,
                        rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Totals of the report at ``as_of`` by trading day, region, brand and department, with subtotals.

    ``level`` is the number of keys a total is grouped by; keys beyond it are NULL.
    The stock of a group counts each of its SKUs once, less all units booked of them.
    """
    _, build = build_for_run(read_sources(spark, source_dir), as_of, rules)
    sums = [F.sum("item_price").alias("item_price"), F.sum("item_quantity").alias("item_quantity")]
    stock = F.col("real_stock_qty") + F.col("backordered_stock_qty")
    items = build.sales_with_stock.withColumn("stock", stock).groupBy(*TOTAL_KEYS, "l3_item_code").agg(*sums, F.max("stock").alias("stock"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(len(TOTAL_KEYS)))).alias("level")
    keys = [F.when(F.col("level") > k, F.col(key)).alias(key) for k, key in enumerate(TOTAL_KEYS)]
    levelled = items.select("*", levels).select("level", *keys, "l3_item_code", "item_price", "item_quantity", "stock")
    per_sku = levelled.groupBy("level", *TOTAL_KEYS, "l3_item_code").agg(*sums, F.max("stock").alias("stock"))
    return per_sku.groupBy("level", *TOTAL_KEYS).agg(
        F.sum("item_price").cast("decimal(28,2)").alias("item_price"),
        F.sum("item_quantity").alias("item_quantity"),
        F.sum(F.col("stock") - F.when(F.col("stock").isNotNull(), F.col("item_quantity"))).alias("stock_quantity"),
    )


def stock_cover(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None,
                rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per SKU, the stock left after the current window and the days it lasts at the rate of the last seven.

    A booking line counts once, however many order rows share its order number.
    """
    sources = read_sources(spark, source_dir)
    last = window_for_run(parse_wall_time(as_of), rules).window_date
    windows = [window_closing_on(last - k * DAY, rules) for k in range(COVER_DAYS)]
    orders = eligible_orders(all_orders(sources), windows, rules).groupBy("order_no").agg(
        F.max(F.col("window_date") == F.lit(last)).alias("current"))
    bookings = live_bookings(sources.booking_header).join(stored(orders, "recent-orders"), "order_no")
    bookings = stored(bookings.select("booking_header_id", "current"), "recent-bookings")
    lines = sold_booking_lines(sources.booking_detail, rules).where(F.col("stock_type").isin(*rules.counted_stock_types))
    units = lines.where("l3_item_code is not null").join(bookings, "booking_header_id").groupBy("l3_item_code").agg(
        F.sum(F.when(F.col("current"), F.col("booking_quantity"))).alias("window_units"), F.sum("booking_quantity").alias("recent_units"))
    stock = stock_position(sources.stock_header, sources.stock_detail, rules).where("l3_item_code is not null")
    counted = units.join(stock, "l3_item_code", "full").select(
        "l3_item_code", null_to_zero(F.col("window_units")).alias("window_units"), null_to_zero(F.col("recent_units")).alias("recent_units"),
        F.col("real_stock_qty") + F.col("backordered_stock_qty") - null_to_zero(F.col("window_units")))
    counted = counted.toDF("l3_item_code", "window_units", "recent_units", "remaining_stock")
    left, rate = F.col("remaining_stock"), F.col("recent_units")
    return counted.withColumn("days_left", F.when(left <= 0, F.lit(0.0)).when(rate > 0, COVER_DAYS * left / rate))


def reconcile_report(spark: SparkSession, source_dir: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per feed and window, what the report counts beside the same orders' lines and bookings counted once.

    The two sides differ where order rows or allocations repeat, since the report
    counts those again.
    """
    sources = read_sources(spark, source_dir)
    build = ReportBuild(sources, None, rules)
    window = ["feed", "window_date"]
    priced = all_order_details(sources).groupBy("feed", "order_no").agg(
        F.sum("applied_detail_retail_price_tax_excluded").alias("price"), F.count("*").alias("lines"))
    orders = build.multiplicity.join(priced, ["feed", "order_no"], "left").groupBy(*window).agg(
        F.count("*").alias("order_count"), F.count_if(F.col("lines").isNull()).alias("orders_without_lines"), F.sum("price").alias("line_sales"))
    reported = build.lines.groupBy(*window).agg(F.sum(F.col("price") * F.col("copies")).alias("report_sales"))
    booked = build.booked_once.groupBy(*window).agg(F.sum("units").alias("booked_units"))
    units = build.sales.groupBy(*window).agg(F.sum("item_quantity").alias("report_units"))
    joined = orders.join(reported, window, "left").join(booked, window, "left").join(units, window, "left")
    whole = lambda name, kind: F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)
    return joined.select(
        *window, "order_count", "orders_without_lines", whole("line_sales", "decimal(28,4)"), whole("report_sales", "decimal(28,4)"),
        whole("booked_units", "bigint"), whole("report_units", "bigint"))


def report_coverage(spark: SparkSession, source_dir: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per feed, how many orders, lines and sales the reports cover, and why they leave out the others.

    An order is known by its number in either table of its feed. ``outcome`` is the first
    that applies: NO_ORDER (lines only), NO_LINES, STATUS (never reportable), REPORTED,
    NO_TIME (never confirmed) or BETWEEN_WINDOWS.
    """
    sources, order = read_sources(spark, source_dir), ["feed", "order_no"]
    time, reportable = F.col("order_confirmed_datetime"), F.coalesce(F.col("order_status").isin(*rules.reportable_statuses), F.lit(False))
    orders = all_orders(sources).groupBy(*order).agg(
        F.max(reportable).alias("reportable"), F.max(reportable & time.isNotNull()).alias("timed"),
        F.max(reportable & window_date(time, rules).isNotNull()).alias("reported"))
    lines = all_order_details(sources).groupBy(*order).agg(
        F.count("*").alias("lines"), F.sum("applied_detail_retail_price_tax_excluded").alias("price"))
    outcome = (
        F.when(F.col("reportable").isNull(), "NO_ORDER").when(F.col("lines").isNull(), "NO_LINES").when(~F.col("reportable"), "STATUS")
        .when(F.col("reported"), "REPORTED").when(~F.col("timed"), "NO_TIME").otherwise("BETWEEN_WINDOWS"))
    return orders.join(lines, order, "full").groupBy("feed", outcome.alias("outcome")).agg(
        F.count("*").alias("order_count"), null_to_zero(F.sum("lines")).alias("line_count"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(28,4)").alias("line_sales"))


def sales_week_on_week(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None,
                       rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Sales per region, brand, department and SKU in the window of ``as_of`` beside the window a week earlier.

    Items sold in only one of the two have 0 for the other. ``change_percent`` is NULL without earlier sales.
    """
    windows = [window_for_run(parse_wall_time(as_of) - days * DAY, rules) for days in (0, 7)]
    sales, current = ReportBuild(read_sources(spark, source_dir), windows, rules).sales, F.col("window_date") == F.lit(windows[0].window_date)
    total = lambda name, week, kind: F.sum(F.when(week, F.col(name)).otherwise(0)).cast(kind)
    sums = sales.groupBy("region_code", "brand_code", "g_department_code", "l3_item_code").agg(
        total("item_price", current, "decimal(28,2)").alias("item_price"), total("item_price", ~current, "decimal(28,2)").alias("last_item_price"),
        total("item_quantity", current, "bigint").alias("item_quantity"), total("item_quantity", ~current, "bigint").alias("last_item_quantity"))
    change, last = F.col("item_price") - F.col("last_item_price"), F.col("last_item_price")
    return sums.select(
        "region_code", "brand_code", "g_department_code", "l3_item_code", "item_price", "last_item_price", change.cast("decimal(28,2)").alias("price_change"),
        F.when(last > 0, 100 * change.cast("double") / last.cast("double")).alias("change_percent"), "item_quantity", "last_item_quantity")


def allot_stock(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Each SKU's stock handed out to the orders of the current window, earliest confirmed first.

    An order gets what it booked, or what is left. A booking line counts once, however
    many order rows share its number. Orders of a SKU are first added up by minute, so
    that a SKU in many orders is shared out by many tasks.
    """
    sources = read_sources(spark, source_dir)
    window = window_for_run(parse_wall_time(as_of), rules)
    orders = stored(eligible_orders(all_orders(sources), [window], rules).groupBy("order_no").agg(
        F.min("order_confirmed_datetime").alias("order_confirmed_datetime")), "window-orders")
    bookings = stored(live_bookings(sources.booking_header).join(orders, "order_no").select("booking_header_id", "order_no", "order_confirmed_datetime"), "window-bookings")
    lines = sold_booking_lines(sources.booking_detail, rules).where(F.col("stock_type").isin(*rules.counted_stock_types) & F.col("l3_item_code").isNotNull())
    ordered = lines.join(bookings, "booking_header_id").groupBy("order_no", "l3_item_code", "order_confirmed_datetime").agg(
        F.sum("booking_quantity").alias("ordered_quantity")).where("ordered_quantity > 0")
    ordered = stored(ordered.withColumn("minute", F.date_trunc("minute", "order_confirmed_datetime")), "ordered-units")

    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    minutes = ordered.groupBy("l3_item_code", "minute").agg(F.sum("ordered_quantity").alias("units"))
    minutes = minutes.select("l3_item_code", "minute", null_to_zero(F.sum("units").over(earlier("l3_item_code").orderBy("minute"))).alias("before_minute"))
    stock = stock_position(sources.stock_header, sources.stock_detail, rules).select(
        "l3_item_code", F.greatest(F.col("real_stock_qty") + F.col("backordered_stock_qty"), F.lit(0)).alias("stock"))
    within = null_to_zero(F.sum("ordered_quantity").over(earlier("l3_item_code", "minute").orderBy("order_confirmed_datetime", "order_no")))
    placed = ordered.withColumn("within_minute", within).join(minutes.join(stock, "l3_item_code"), ["l3_item_code", "minute"])
    left = F.greatest(F.col("stock") - F.col("before_minute") - F.col("within_minute"), F.lit(0))
    served = F.least("ordered_quantity", left).cast("bigint")
    return placed.select(
        "order_no", "l3_item_code", "order_confirmed_datetime", "ordered_quantity", served.alias("served_quantity"), (F.col("ordered_quantity") - served).alias("short_quantity"))
