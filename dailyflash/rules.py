"""Code lists and clock rules of the daily flash report.

Every value here is a setting with the report's standard default, so a caller
can run the same operators for another shop calendar or another code list.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Order statuses that make an order reportable.
REPORTABLE_STATUSES = (
    "ORDER_ACCEPTANCE",
    "SHIPMENT_PENDING",
    "ORDER_CONFIRMATION",
    "SHIPMENT_ORDER_WAIT",
    "SHIPMENT_ORDERED",
    "SHIPMENT_CONFIRMED",
    "DELIVERY_COMPLETE",
)

# Booking stock types whose units count as booked.
COUNTED_STOCK_TYPES = ("CONFIRMED_STOCK", "STOCK_IN_TRANSIT", "PRE_ORDER_STOCK")

# Flag value of a booking line for a sold item (anything else is a free gift or unknown).
SOLD_ITEM_FLAG = "N"

# Stock buckets. Real stock: confirmed stock records, quantities available or on layaway.
REAL_STOCK_TYPES = ("CONFIRMED_STOCK",)
REAL_STOCK_STATUSES = ("LAYAWAY_STOCK", "AVAILABLE_STOCK")
# Backordered stock: in-transit and pre-order stock records, quantities available.
BACKORDERED_STOCK_TYPES = ("STOCK_IN_TRANSIT", "PRE_ORDER_STOCK")
BACKORDERED_STOCK_STATUSES = ("AVAILABLE_STOCK",)


@dataclass(frozen=True)
class ReportRules:
    """Settings of one report run.

    The clock has three separate settings, all as UTC or local wall-clock times:

    * ``window_close_utc``: a reporting window runs from this time on day B-1 to one
      second before it on day B (both ends inclusive, compared to the microsecond,
      so an order in the last fraction of that second is in no window).
    * ``window_switch_utc``: a run at or after this time reports the window that
      closes the next day; an earlier run reports the window closing that day.
    * ``business_day_start_local``: a trading day starts at this local time in
      ``local_zone``, so earlier orders count for the previous day.

    The local zone is a fixed offset, Japan time by default, so dates before time zones
    were standardised shift by the same nine hours.

    With the defaults the window opens at 02:00 Japan time and the trading day at
    03:00, so the first hour of a window belongs to the previous trading day.
    """

    reportable_statuses: tuple[str, ...] = REPORTABLE_STATUSES
    counted_stock_types: tuple[str, ...] = COUNTED_STOCK_TYPES
    sold_item_flag: str = SOLD_ITEM_FLAG
    real_stock_types: tuple[str, ...] = REAL_STOCK_TYPES
    real_stock_statuses: tuple[str, ...] = REAL_STOCK_STATUSES
    backordered_stock_types: tuple[str, ...] = BACKORDERED_STOCK_TYPES
    backordered_stock_statuses: tuple[str, ...] = BACKORDERED_STOCK_STATUSES
    window_close_utc: dt.time = dt.time(17, 0)
    window_switch_utc: dt.time = dt.time(18, 0)
    local_zone: str = "+09:00"
    business_day_start_local: dt.time = dt.time(3, 0)
    # Run time used for each window of a backfill, on the window's closing date.
    backfill_run_time_utc: dt.time = dt.time(12, 0)


DEFAULT_RULES = ReportRules()


def seconds_of_day(t: dt.time) -> int:
    """Whole seconds since midnight of a wall-clock time."""
    return t.hour * 3600 + t.minute * 60 + t.second
