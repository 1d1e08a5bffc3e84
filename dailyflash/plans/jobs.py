"""Runnable jobs: each reads the source tables under a folder and returns one result.

Every job takes ``(spark, source_dir)`` and, where the result depends on a run
time, ``as_of`` (UTC wall time, ``None`` meaning now). The tables are expected
as ``<source_dir>/<table>.parquet``; see :mod:`dailyflash.sources.tables`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import clock, codes
from ..operators import bookings as bk
from ..operators import lines as ln
from ..operators import orders as od
from ..operators import stock as st
from ..operators.sales import ITEM_KEYS
from ..rules import DEFAULT_RULES, ReportRules
from ..session import keep_tasks_small
from ..sources import tables as tb
from ..sources.schemas import check_source_schema as schema_check
from ..sources.sinks import refresh_report as publish
from . import report as rp


def _sources(spark: SparkSession, source_dir: str) -> tb.SourceTables:
    return tb.read_sources(spark, source_dir)


def _per_feed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One per-feed table of every feed, stacked; no other table is opened."""
    return od.stack_feeds((f.name, tb.scan_table(spark, source_dir, table + f.suffix)) for f in tb.DEFAULT_FEEDS)


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows of every feed, with the date partition column where the tables have one."""
    names = {f.name: "oms_core_order" + f.suffix for f in tb.DEFAULT_FEEDS}
    return od.stack_feeds((feed, tb.conform_orders(spark.read.parquet(tb.table_path(source_dir, name)), name)) for feed, name in names.items())


def _pair(spark: SparkSession, source_dir: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """The header and detail tables of bookings or of stock."""
    return tb.scan_table(spark, source_dir, f"oms_{kind}_header"), tb.scan_table(spark, source_dir, f"oms_{kind}_detail")


# Column derivations over every order row of both feeds.

def upper_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region and brand codes of every order row, upper-cased as the report groups them."""
    orders = _orders(spark, source_dir)
    return orders.select("feed", "order_no",
                         codes.upper_code(F.col("region_code")).alias("region_code"),
                         codes.upper_code(F.col("brand_code")).alias("brand_code"))


def concat_item_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display item code of every order line of both feeds."""
    details = _per_feed(spark, source_dir, "oms_core_order_detail")
    return details.select("feed", "order_no", "order_detail_no", codes.item_code(
        F.col("l1_item_code"), F.col("display_color_code"), F.col("display_size_code"),
        F.col("display_pattern_length_code")).alias("item_code"))


def format_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmation time of every order row as text to the whole second."""
    orders = _orders(spark, source_dir)
    ts = F.col("order_confirmed_datetime")
    return orders.select("feed", "order_no", ts, clock.format_to_second(ts).alias("confirmed_text"))


def convert_timezone(spark: SparkSession, source_dir: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Confirmation time of every order row as local (Japan) wall-clock time."""
    orders = _orders(spark, source_dir)
    ts = F.col("order_confirmed_datetime")
    return orders.select("feed", "order_no", ts, clock.to_local_time(ts, rules.local_zone).alias("confirmed_jst"))


def anchor_time_of_day(spark: SparkSession, source_dir: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Every order row with the window close time (17:00:00 UTC by default) on its confirmation date.

    The windows open and close at this anchor; the report compares confirmation
    times against it and against the same anchor a day earlier.
    """
    orders = _orders(spark, source_dir)
    ts = F.col("order_confirmed_datetime")
    return orders.select("feed", "order_no", ts,
                         clock.anchor_time_of_day(ts, rules.window_close_utc).alias("close_on_day"))


def shift_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order row's confirmation time one day earlier and one day later, time of day kept."""
    orders = _orders(spark, source_dir)
    ts = F.col("order_confirmed_datetime")
    return orders.select("feed", "order_no", ts,
                         clock.shift_days(ts, -1).alias("day_before"), clock.shift_days(ts, 1).alias("day_after"))


def timestamp_to_date(spark: SparkSession, source_dir: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Every order row's confirmation date in UTC and in local (Japan) time; the time of day is dropped."""
    orders = _orders(spark, source_dir)
    ts = F.col("order_confirmed_datetime")
    return orders.select("feed", "order_no", ts, ts.cast("date").alias("confirmed_date"),
                         clock.to_local_time(ts, rules.local_zone).cast("date").alias("local_date"))


def business_date(spark: SparkSession, source_dir: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Trading day of every order row of both feeds."""
    orders = _orders(spark, source_dir)
    ts = F.col("order_confirmed_datetime")
    return orders.select("feed", "order_no", ts, clock.business_date(ts, rules).alias("business_date"))


# Sources.

def scan_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One source table with exactly its declared columns, every row as stored."""
    return tb.scan_table(spark, source_dir, table)


def check_source_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required columns of the ten source tables with declared and stored types."""
    return schema_check(spark, tb.stored_tables(spark, source_dir))


# Filters.

def filter_in_list(spark: SparkSession, source_dir: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Order rows of both feeds with a reportable status, at any time."""
    return od.reportable_orders(_orders(spark, source_dir), rules).select("feed", *od.ORDER_COLUMNS)


def filter_equals(spark: SparkSession, source_dir: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Booking lines of sold items (free gifts left out)."""
    return bk.sold_booking_lines(tb.scan_table(spark, source_dir, "oms_booking_detail"), rules)


def filter_is_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live booking headers: no cancel status."""
    return bk.live_bookings(tb.scan_table(spark, source_dir, "oms_booking_header"))


def filter_time_range(spark: SparkSession, source_dir: str, start: dt.datetime | str,
                      end: dt.datetime | str) -> DataFrame:
    """Order rows of both feeds confirmed from ``start`` to ``end``, both inclusive."""
    orders = _orders(spark, source_dir)
    in_range = od.confirmed_between(orders, clock.parse_wall_time(start), clock.parse_wall_time(end))
    return in_range.select("feed", *od.ORDER_COLUMNS)


# Joins and aggregations over the whole tables.

def join_booking_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking lines paired with their header, before any filter."""
    header, detail = _pair(spark, source_dir, "booking")
    return bk.booking_lines(header, detail)


def agg_conditional_sum(spark: SparkSession, source_dir: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Counted booked units per order and SKU over the whole booking tables."""
    keep_tasks_small(spark)
    header, detail = _pair(spark, source_dir, "booking")
    return bk.booked_per_order_sku(header, detail, rules)


def left_join_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line of each feed with its allocated SKU, lines without one kept."""
    details = _per_feed(spark, source_dir, "oms_core_order_detail").select("feed", "order_no", "order_detail_no")
    inventory = _per_feed(spark, source_dir, "oms_core_inventory_booking")
    return ln.allocated_lines(details, inventory, "feed")


def join_stock_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock quantities with the SKU and type of their record."""
    header, detail = _pair(spark, source_dir, "stock")
    return st.stock_rows(header, detail)


def case_bucket(spark: SparkSession, source_dir: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Each joined stock row with its real and backordered parts."""
    header, detail = _pair(spark, source_dir, "stock")
    return st.stock_buckets(st.stock_rows(header, detail), rules)


def stock_position(spark: SparkSession, source_dir: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Real and backordered stock per SKU over the whole stock tables."""
    header, detail = _pair(spark, source_dir, "stock")
    return st.stock_position(header, detail, rules)


# Steps of the report for run time as_of.

def _build(spark: SparkSession, source_dir: str, as_of, rules: ReportRules) -> rp.ReportBuild:
    return rp.build_for_run(_sources(spark, source_dir), as_of, rules)[1]


def eligible_orders(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None,
                    rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Order rows of both feeds that the report for ``as_of`` covers, repeats kept."""
    window = clock.window_for_run(clock.parse_wall_time(as_of), rules)
    return od.eligible_orders(_orders(spark, source_dir), [window], rules).select("feed", *od.ORDER_COLUMNS)


def join_eligible_orders(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None,
                         rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Live, sold booking lines of each feed's eligible orders, one row per eligible order row."""
    build = _build(spark, source_dir, as_of, rules)
    lines = bk.eligible_booking_lines(build.bookings, build.booking_detail, rules)
    return od.expand_copies(lines).select(
        "feed", "booking_header_id", "order_no", "l3_item_code", "stock_type", "booking_quantity")


def booked_quantity(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None,
                    rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Live, sold booked units per feed, eligible order and SKU."""
    build = _build(spark, source_dir, as_of, rules)
    return build.booked.select("feed", "order_no", "l3_item_code", "item_quantity")


def join_order_detail(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None,
                      rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Eligible order rows of each feed with their order lines, repeats multiplied."""
    build = _build(spark, source_dir, as_of, rules)
    pairs = ln.eligible_order_line_pairs(build.order_set, build.order_tables)
    return od.expand_copies(pairs).select("feed", *od.ORDER_COLUMNS, *ln.LINE_COLUMNS)


ORDER_LINE_COLUMNS = ("feed", "order_no", "order_detail_no", "region_code", "brand_code", "g_department_code",
                      "business_date", "item_code", "l3_item_code", "item_name", "price")


def order_lines(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None,
                rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Eligible order lines of both feeds, one row per line and allocation."""
    build = _build(spark, source_dir, as_of, rules)
    return od.expand_copies(build.lines).select(*ORDER_LINE_COLUMNS)


def left_join_booked(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None,
                     rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Eligible order lines with the booked units of their order and SKU."""
    build = _build(spark, source_dir, as_of, rules)
    return od.expand_copies(build.lines_booked).select(*ORDER_LINE_COLUMNS, "item_quantity")


def item_sales(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None,
               rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Sales amount and booked units per feed and item for the window of ``as_of``."""
    build = _build(spark, source_dir, as_of, rules)
    return build.sales.select("feed", *ITEM_KEYS, "item_price", "item_quantity")


def left_join_stock(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None,
                    rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per-feed item sales with the global stock of their SKU."""
    build = _build(spark, source_dir, as_of, rules)
    return build.sales_with_stock.select(
        "feed", *ITEM_KEYS, "item_price", "item_quantity", "real_stock_qty", "backordered_stock_qty")


# The report.

def flash_report_item(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None,
                      rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """The daily flash report for run time ``as_of``, sorted for reading."""
    return rp.flash_report_item(_sources(spark, source_dir), as_of, rules)


def sort_report(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None,
                rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """The daily flash report for ``as_of`` with ``report_rank``, its place in reading order.

    Rows tied on the six sort keys share a rank; the rank makes the order part of
    the result, so it survives writing and reading back.
    """
    return rp.rank_in_reading_order(rp.flash_report_item(_sources(spark, source_dir), as_of, rules))


def flash_report_history(spark: SparkSession, source_dir: str, window_dates: Iterable[dt.date] | None = None,
                         rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """The report of every window closing on one of ``window_dates`` (all windows when ``None``)."""
    return rp.flash_report_history(_sources(spark, source_dir), window_dates, rules)


def refresh_report(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None,
                   table: str = "flash_report_item", rules: ReportRules = DEFAULT_RULES,
                   root: str | None = None) -> DataFrame:
    """The daily job: build the report for ``as_of`` and replace the whole target table with it.

    The sources are checked before anything is written; the table is returned as read back.
    """
    return _refresh(spark, _sources(spark, source_dir), as_of, table, rules, root)


def refresh_report_catalog(spark: SparkSession, database: str, as_of: dt.datetime | str | None = None,
                           table: str = "flash_report_item", rules: ReportRules = DEFAULT_RULES,
                           root: str | None = None) -> DataFrame:
    """The daily job on the source tables of a catalog database; ``table`` may name another database."""
    return _refresh(spark, tb.read_catalog_sources(spark, database), as_of, table, rules, root)


def _refresh(spark: SparkSession, sources: tb.SourceTables, as_of, table: str, rules: ReportRules, root: str | None) -> DataFrame:
    run_time, build = rp.build_for_run(sources, as_of, rules)
    return publish(spark, rp.stamp(build.rows, rp.ntz(run_time)), table, root)


def dates_between(first: dt.date | str, last: dt.date | str) -> list[dt.date]:
    """Every date from ``first`` to ``last``, both included."""
    first = dt.date.fromisoformat(first) if isinstance(first, str) else first
    last = dt.date.fromisoformat(last) if isinstance(last, str) else last
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
