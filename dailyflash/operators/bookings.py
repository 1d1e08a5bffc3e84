"""Booked units per order and SKU from the shared booking tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import counted_quantity
from ..rules import DEFAULT_RULES, ReportRules
from .sizing import stored


def booking_lines(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Every booking line with its header fields; headers and lines without a partner drop out."""
    return header.join(detail, "booking_header_id", "inner").select(
        "booking_header_id", "order_no", "order_cancel_status",
        "l3_item_code", "stock_type", "booking_quantity", "novelty_item_flag",
    )


def live_bookings(header: DataFrame) -> DataFrame:
    """Booking headers with no cancel status; an empty string counts as cancelled."""
    return header.where(F.col("order_cancel_status").isNull())


def sold_booking_lines(detail: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Booking lines of sold items: the novelty flag is exactly the sold flag, NULL is out."""
    return detail.where(F.col("novelty_item_flag") == F.lit(rules.sold_item_flag))


def booked_units(lines: DataFrame, rules: ReportRules = DEFAULT_RULES, weight: str | None = None) -> DataFrame:
    """Booking lines with ``units``: the quantity when the stock type counts, else 0, times ``weight``."""
    units = counted_quantity(F.col("booking_quantity"), F.col("stock_type"), rules.counted_stock_types)
    if weight is not None:
        units = units * F.col(weight)
    return lines.withColumn("units", units)


def booked_per_order_sku(header: DataFrame, detail: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Counted booked units per order and SKU over all booking lines, unfiltered.

    NULL keys form groups; the sum is NULL only when every line of a group has a
    counted type and a NULL quantity.
    """
    return (booked_units(booking_lines(header, detail), rules)
            .groupBy("order_no", "l3_item_code")
            .agg(F.sum("units").alias("item_quantity")))


def window_bookings(header: DataFrame, multiplicity: DataFrame) -> DataFrame:
    """Live booking headers of the window's orders, with feed, window and the order's copies.

    Bookings are matched on the order number alone, so an order number eligible in
    two feeds gives its bookings to both. The result is stored, so that the
    join with the large booking detail table can broadcast it when it is small.
    """
    live = live_bookings(header).select("booking_header_id", "order_no")
    found = live.join(multiplicity, "order_no", "inner")
    return stored(found.select("feed", "window_date", "order_no", "booking_header_id", "copies"), "window-bookings")


def eligible_booking_lines(bookings: DataFrame, detail: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Sold booking lines of the window's live bookings, one row per eligible order copy is implied by ``copies``."""
    sold = sold_booking_lines(detail, rules).select(
        "booking_header_id", "l3_item_code", "stock_type", "booking_quantity")
    return bookings.join(sold, "booking_header_id", "inner")


def booked_quantity(bookings: DataFrame, detail: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Live, non-gift booked units per feed, window, order and SKU.

    A repeated eligible order row multiplies the bookings, through ``copies``.
    """
    lines = booked_units(eligible_booking_lines(bookings, detail, rules), rules, weight="copies")
    return (lines.groupBy("feed", "window_date", "order_no", "l3_item_code")
            .agg(F.sum("units").alias("item_quantity")))


def booked_per_order(header: DataFrame, detail: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Live, non-gift booked ``units`` per order number and SKU, each booking line once, dealt by order number."""
    live = live_bookings(header).select("booking_header_id", "order_no")
    lines = booked_units(eligible_booking_lines(live, detail, rules), rules).select("order_no", "l3_item_code", "units")
    return lines.repartition("order_no").groupBy("order_no", "l3_item_code").agg(F.sum("units").alias("units"))
