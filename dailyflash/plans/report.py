"""The daily flash report per item, for one run time or for many windows at once.

Plan outline, per build (one or many reporting windows)::

    orders of all feeds -> eligible (status, window) -> counted distinct rows [stored]
      |-> lines of the feed (detail, then allocations)                      -.
      '-> copies per order -> live bookings [stored] -> sold lines -> booked units
                                                     lines + booked units -> item sales per feed
    stock header + stock detail -> stock position per SKU  --left join on SKU--> report rows

The two stored sets are small (one window of orders), so the joins against
the large history tables (order detail, allocations, booking header and detail)
broadcast them and stream the large tables without a shuffle; if they are too
large to broadcast, Spark plans shuffle joins instead, of the rows that a filter
on the keys lets through.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import ReportWindow, ntz, parse_wall_time, run_time_of_window, window_closing_on, window_for_run
from ..functions.measures import remaining_stock
from ..operators.bookings import booked_per_order, booked_quantity, window_bookings
from ..operators.lines import order_lines
from ..operators.orders import (
    all_orders,
    eligible_orders,
    order_multiplicity,
    window_order_set,
)
from ..operators.sales import ITEM_KEYS, item_sales, lines_with_booked
from ..operators.sizing import possible_matches, stored
from ..operators.stock import stock_position
from ..rules import DEFAULT_RULES, ReportRules
from ..session import checkpoint_root, share_partitions
from ..sources.schemas import REPORT_COLUMNS
from ..sources.tables import SourceTables
from .shares import counted_orders, item_shares, report_rows

# Builds of up to this many windows leave out the rows of other windows' orders before they join the history tables.
FEW_WINDOWS = 7


class ReportBuild:
    """The intermediate sets of one report build over the given windows.

    Each set is built on first use and shared by the later ones, so a query that
    needs only the eligible orders runs no booking or stock work.
    ``windows=None`` covers every window that holds an order.
    """

    def __init__(self, sources: SourceTables, windows: Iterable[ReportWindow] | None,
                 rules: ReportRules = DEFAULT_RULES, order_set: DataFrame | None = None):
        self.sources = sources
        self.windows = None if windows is None else tuple(windows)
        self.rules = rules
        # Most orders belong to some window, so builds of many windows read the tables whole.
        self.few_windows = self.windows is not None and len(self.windows) <= FEW_WINDOWS
        share_partitions(sources.booking_header.sparkSession)
        # A stream already holds the counted order set and passes it in; it is built otherwise.
        if order_set is not None:
            self.__dict__["order_set"] = order_set

    @cached_property
    def order_set(self) -> DataFrame:
        """Distinct eligible order rows per feed and window, with ``copies``."""
        eligible = eligible_orders(all_orders(self.sources), self.windows, self.rules)
        return stored(window_order_set(eligible), "window-orders")

    @cached_property
    def multiplicity(self) -> DataFrame:
        """Eligible order rows per feed, window and order number."""
        return order_multiplicity(self.order_set if self.few_windows else self.order_set.repartition("order_no"))

    def _of(self, wanted: DataFrame, table: DataFrame, key: str) -> DataFrame:
        """``table`` less most rows that match nothing in ``wanted``; whole where many windows are built."""
        return possible_matches(table, key, wanted) if self.few_windows else table

    @cached_property
    def order_tables(self) -> SourceTables:
        """The sources with only those lines, allocations and booking headers that may belong to the window's orders."""
        of_orders = lambda table: self._of(self.order_set, table, "order_no")
        feeds = tuple(replace(ft, details=of_orders(ft.details), inventory=of_orders(ft.inventory)) for ft in self.sources.feeds)
        return replace(self.sources, feeds=feeds, booking_header=of_orders(self.sources.booking_header))

    @cached_property
    def bookings(self) -> DataFrame:
        """Live booking headers of the window's orders, with copies [stored]."""
        return window_bookings(self.order_tables.booking_header, self.multiplicity)

    @cached_property
    def booking_detail(self) -> DataFrame:
        """Booking lines that may belong to the window's live bookings."""
        return self._of(self.bookings, self.sources.booking_detail, "booking_header_id")

    @cached_property
    def booked_once(self) -> DataFrame:
        """Booked ``units`` per feed, window, order and SKU, however many order rows there are (``copies``)."""
        return self.multiplicity.join(booked_per_order(self.sources.booking_header, self.sources.booking_detail, self.rules), "order_no")

    @cached_property
    def booked(self) -> DataFrame:
        """Booked units per feed, window, order and SKU."""
        if not self.few_windows:
            return self.booked_once.select("feed", "window_date", "order_no", "l3_item_code", (F.col("units") * F.col("copies")).alias("item_quantity"))
        return booked_quantity(self.bookings, self.booking_detail, self.rules)

    @cached_property
    def lines(self) -> DataFrame:
        """Lines of the window's orders, one row per line and allocation, with copies."""
        return order_lines(self.order_set, self.order_tables, self.rules)

    @cached_property
    def lines_booked(self) -> DataFrame:
        return lines_with_booked(self.lines, self.booked)

    @cached_property
    def sales(self) -> DataFrame:
        """Sales amount and booked units per feed, window and item keys."""
        return item_sales(self.lines_booked)

    @cached_property
    def stock(self) -> DataFrame:
        """Stock position per SKU over the whole stock tables."""
        return stock_position(self.sources.stock_header, self.sources.stock_detail, self.rules)

    @cached_property
    def sales_with_stock(self) -> DataFrame:
        """Item sales with the global stock of their SKU (NULL when the SKU has none)."""
        return self.sales.join(self.stock, "l3_item_code", "left")

    @cached_property
    def rows(self) -> DataFrame:
        """Report rows with ``feed`` and ``window_date``, before the run time is stamped."""
        s = self.sales_with_stock
        return s.select(
            "feed", "window_date", *ITEM_KEYS, "item_price", "item_quantity",
            remaining_stock(F.col("real_stock_qty"), F.col("backordered_stock_qty"), F.col("item_quantity"))
            .alias("stock_quantity"),
        )


def reading_order() -> list:
    """Sort keys of the report: trading day, region and brand ascending, sales descending,
    then department and SKU; NULLs go last in the ascending keys."""
    return [
        F.col("business_date").asc_nulls_last(),
        F.col("region_code").asc_nulls_last(),
        F.col("brand_code").asc_nulls_last(),
        F.col("item_price").desc(),
        F.col("g_department_code").asc_nulls_last(),
        F.col("l3_item_code").asc_nulls_last(),
    ]


def sort_report(report: DataFrame) -> DataFrame:
    """The report in reading order (see :func:`reading_order`).

    Rows tied on the six sort keys keep no particular order.
    """
    return report.orderBy(*reading_order())


def rank_in_reading_order(report: DataFrame, rank_column: str = "report_rank") -> DataFrame:
    """``report`` with its rank in reading order: 1 plus the number of rows strictly before it.

    Rows tied on the six sort keys share a rank, so the rank is the same on every
    run. The rank is computed without moving the report into one task: a range
    sort splits the rows into ordered partitions (equal keys always land in the
    same one), each row is ranked inside its partition, and each partition adds
    the row count of the partitions before it. Only those per-partition counts, at
    most one row per sort partition, are broadcast. The sorted rows are
    checkpointed first, so the partition each row was given is fixed even if an
    executor is lost and work is redone.
    """
    checkpoint_root(report.sparkSession)
    ordered = sort_report(report).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = ordered.withColumn(
        "_local_rank", F.rank().over(Window.partitionBy("_part").orderBy(*reading_order())))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    return local.join(F.broadcast(offsets), "_part").select(
        *report.columns, (F.col("_offset") + F.col("_local_rank")).cast("bigint").alias(rank_column))


def build_for_run(sources: SourceTables, as_of: dt.datetime | str | None = None,
                  rules: ReportRules = DEFAULT_RULES) -> tuple[dt.datetime, ReportBuild]:
    """The run time (now when ``None``) and the build of the window it reports."""
    run_time = parse_wall_time(as_of)
    return run_time, ReportBuild(sources, [window_for_run(run_time, rules)], rules)


def stamp(rows: DataFrame, updated) -> DataFrame:
    """Report rows in target column order, with the run time."""
    cols = [c for c in REPORT_COLUMNS if c != "updated_datetime"]
    return rows.select(*cols, updated.alias("updated_datetime"))


def flash_report_item(sources: SourceTables, as_of: dt.datetime | str | None = None,
                      rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """The daily flash report for run time ``as_of`` (UTC wall time; now when ``None``), sorted.

    One row per feed and item of the window the run reports; rows of two feeds
    with equal keys stay separate and the feed is not shown. ``stock_quantity``
    is the SKU's global real plus backordered stock minus the row's own booked
    units: NULL for a NULL or unstocked SKU, never clamped, not a running total.
    """
    run_time, build = build_for_run(sources, as_of, rules)
    return sort_report(stamp(build.rows, ntz(run_time)))


def flash_report_history(sources: SourceTables, window_dates: Iterable[dt.date] | None = None,
                         rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Backfill: the report of every window, built together, labelled with ``window_date``.

    The rows of window B are those of a run at B 12:00:00 (the backfill run time
    of ``rules``), stamped with that time. An order counts only in the window
    holding its confirmation time; every window uses the same stock position.
    ``None`` covers every window that holds an order. No row order is promised.
    """
    windows = None if window_dates is None else [window_closing_on(d, rules) for d in window_dates]
    build = ReportBuild(sources, windows, rules)
    if not build.few_windows:
        return report_rows(item_shares(counted_orders(all_orders(sources), windows, rules), sources, rules))
    return build.rows.select(
        "window_date",
        *[c for c in REPORT_COLUMNS if c != "updated_datetime"],
        run_time_of_window(F.col("window_date"), rules).alias("updated_datetime"),
    )
