"""Time rules of the report as Spark column expressions and driver-side constants.

All times are ``TIMESTAMP_NTZ`` values holding UTC wall-clock time. Nothing here
depends on the session time zone: conversions name both zones, and literals are
built from text, never from Python ``datetime`` objects (which Spark would read
as zoned timestamps).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..rules import DEFAULT_RULES, ReportRules, seconds_of_day

DAY = dt.timedelta(days=1)
SECOND = dt.timedelta(seconds=1)


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal holding exactly the given wall-clock time."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(value).cast("timestamp_ntz")


def parse_wall_time(value: dt.datetime | str | None) -> dt.datetime:
    """A run time as naive UTC wall-clock time; ``None`` means now.

    Zoned ``datetime`` values are converted to UTC first.
    """
    if value is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip())
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


@dataclass(frozen=True)
class ReportWindow:
    """A reporting window: orders confirmed from ``start`` to ``end``, both inclusive.

    ``window_date`` is the UTC date on which the window closes.
    """

    window_date: dt.date
    start: dt.datetime
    end: dt.datetime


def window_closing_on(window_date: dt.date, rules: ReportRules = DEFAULT_RULES) -> ReportWindow:
    """The window that closes on ``window_date``: B-1 at the close time to B one second before it."""
    close = dt.datetime.combine(window_date, rules.window_close_utc)
    return ReportWindow(window_date, close - DAY, close - SECOND)


def window_for_run(as_of: dt.datetime, rules: ReportRules = DEFAULT_RULES) -> ReportWindow:
    """The window a run at ``as_of`` reports.

    A run before the switch time reports the window closing that day, a later run
    the window closing the next day. Orders are not capped at ``as_of``.
    """
    shift = DAY - dt.timedelta(seconds=seconds_of_day(rules.window_switch_utc))
    return window_closing_on((as_of + shift).date(), rules)


def format_to_second(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a wall-clock time, fractions of a second dropped.

    Built from the zone-free text form of ``TIMESTAMP_NTZ``; ``date_format`` would
    pass through the session time zone and shift times that fall in its DST gaps.
    """
    return F.substring(ts.cast("string"), 1, 19)


def to_local_time(ts: Column, zone: str) -> Column:
    """UTC wall-clock time as wall-clock time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)


def shift_days(ts: Column, days: int) -> Column:
    """The same wall-clock time ``days`` days later (earlier when negative)."""
    return F.timestamp_add("DAY", F.lit(days), ts)


def shift_seconds(ts: Column, seconds: int) -> Column:
    """The time ``seconds`` seconds later (earlier when negative)."""
    return F.timestamp_add("SECOND", F.lit(seconds), ts)


def day_start(day: Column) -> Column:
    """Midnight of a date, or of the date of a timestamp, as ``TIMESTAMP_NTZ``."""
    return day.cast("date").cast("timestamp_ntz")


def anchor_time_of_day(ts: Column, time_of_day: dt.time) -> Column:
    """The given wall-clock time on the date of ``ts``."""
    return shift_seconds(day_start(ts), seconds_of_day(time_of_day))


def business_date(ts: Column, rules: ReportRules = DEFAULT_RULES) -> Column:
    """Trading day of an order time: the local date, less one day before the local day start.

    With the defaults this equals the date of ``ts`` plus 6 hours.
    """
    local = to_local_time(ts, rules.local_zone)
    return shift_seconds(local, -seconds_of_day(rules.business_day_start_local)).cast("date")


def window_date(ts: Column, rules: ReportRules = DEFAULT_RULES) -> Column:
    """Closing date of the window holding ``ts``; NULL for times in no window.

    With the defaults a time belongs to the window closing on the date of ``ts``
    plus 7 hours, unless it falls after the window's last whole second.
    """
    lead = 86400 - seconds_of_day(rules.window_close_utc)
    day = shift_seconds(ts, lead).cast("date")
    last = shift_seconds(day_start(day), seconds_of_day(rules.window_close_utc) - 1)
    return F.when(ts <= last, day)


def run_time_of_window(window_day: Column, rules: ReportRules = DEFAULT_RULES) -> Column:
    """The run time a backfill stamps on the report of the window closing on ``window_day``."""
    return shift_seconds(day_start(window_day), seconds_of_day(rules.backfill_run_time_utc))
