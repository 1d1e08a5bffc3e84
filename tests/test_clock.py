"""Window and trading-day rules at their boundaries, in two session time zones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dailyflash.functions.clock import (
    business_date,
    format_to_second,
    to_local_time,
    window_closing_on,
    window_date,
    window_for_run,
)

# (UTC time, trading day as an order time, window as a run time)
BOUNDARIES = [
    ("2024-01-15 00:00:00", "2024-01-15", ("2024-01-14 17:00:00", "2024-01-15 16:59:59")),
    ("2024-01-15 14:59:59", "2024-01-15", ("2024-01-14 17:00:00", "2024-01-15 16:59:59")),
    ("2024-01-15 15:00:00", "2024-01-15", ("2024-01-14 17:00:00", "2024-01-15 16:59:59")),
    ("2024-01-15 17:59:59.500000", "2024-01-15", ("2024-01-14 17:00:00", "2024-01-15 16:59:59")),
    ("2024-01-15 18:00:00", "2024-01-16", ("2024-01-15 17:00:00", "2024-01-16 16:59:59")),
    ("2024-02-28 18:00:00", "2024-02-29", ("2024-02-28 17:00:00", "2024-02-29 16:59:59")),
    ("2024-12-31 23:59:59", "2025-01-01", ("2024-12-31 17:00:00", "2025-01-01 16:59:59")),
]


@pytest.mark.parametrize("text,day,window", BOUNDARIES)
def test_window_for_run(text, day, window):
    w = window_for_run(dt.datetime.fromisoformat(text))
    assert (str(w.start), str(w.end)) == window


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_business_date_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in BOUNDARIES] + [(None,)], "t string")
        ts = F.col("t").cast("timestamp_ntz")
        got = [r.d for r in df.select(business_date(ts).alias("d")).collect()]
        want = [dt.date.fromisoformat(d) for _, d, _ in BOUNDARIES] + [None]
        assert got == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def piecewise_business_date(t: dt.datetime) -> dt.date:
    """The trading day by the report's time-of-day bands, in plain Python."""
    jst = t + dt.timedelta(hours=9)
    if dt.time(15, 0) <= t.replace(microsecond=0).time() <= dt.time(17, 59, 59):
        return (jst - dt.timedelta(days=1)).date()
    return jst.date()


def piecewise_window_date(t: dt.datetime) -> dt.date | None:
    for day in (t.date(), t.date() + dt.timedelta(days=1)):
        w = window_closing_on(day)
        if w.start <= t <= w.end:
            return day
    return None


def test_closed_forms_match_piecewise_rules_over_three_days(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        start = dt.datetime(2024, 3, 9, 0, 0)
        times = [start + dt.timedelta(seconds=s, microseconds=500000 * h)
                 for s in range(0, 3 * 86400, 97) for h in (0, 1)]
        times += [dt.datetime(2024, 3, 10, 16, 59, 59, 999999), dt.datetime(2024, 3, 10, 17, 0),
                  dt.datetime(2024, 3, 10, 16, 59, 59), dt.datetime(2024, 3, 10, 2, 30, 0, 100)]
        df = spark.createDataFrame([(t.isoformat(sep=" "),) for t in times], "t string")
        ts = F.col("t").cast("timestamp_ntz")
        rows = df.select("t", business_date(ts).alias("b"), window_date(ts).alias("w"),
                         format_to_second(ts).alias("f"), to_local_time(ts, "Asia/Tokyo").alias("j")).collect()
        for r in rows:
            t = dt.datetime.fromisoformat(r.t)
            assert r.b == piecewise_business_date(t), r.t
            assert r.w == piecewise_window_date(t), r.t
            assert r.f == t.strftime("%Y-%m-%d %H:%M:%S"), r.t
            assert r.j == t + dt.timedelta(hours=9), r.t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
