"""Properties of the report that hold for any input: it depends only on the rows, not on their layout."""

import dataclasses
import decimal
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dailyflash.operators.stock import stock_position
from dailyflash.plans.report import flash_report_item
from dailyflash.sources.tables import FeedTables

AS_OF = "2026-11-25 17:30:00"


def bag(df):
    def norm(v):
        return v.normalize() if isinstance(v, decimal.Decimal) else v
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def baseline(sf001_sources):
    return bag(flash_report_item(sf001_sources, AS_OF))


def reshuffled(df, parts, seed):
    """The same rows in another order and another number of partitions."""
    return df.repartition(parts, F.rand(seed)).sortWithinPartitions(F.rand(seed + 1))


def test_report_does_not_depend_on_row_order_or_partitioning(sf001_sources, baseline):
    s = sf001_sources
    feeds = tuple(FeedTables(ft.feed, reshuffled(ft.orders, 3, 1), reshuffled(ft.details, 11, 2),
                             reshuffled(ft.inventory, 5, 3)) for ft in s.feeds)
    moved = dataclasses.replace(
        s, feeds=feeds,
        booking_header=reshuffled(s.booking_header, 7, 4), booking_detail=reshuffled(s.booking_detail, 13, 5),
        stock_header=reshuffled(s.stock_header, 2, 6), stock_detail=reshuffled(s.stock_detail, 9, 7))
    assert bag(flash_report_item(moved, AS_OF)) == baseline


def test_splitting_stock_rows_leaves_stock_and_report_unchanged(sf001_sources, baseline):
    s = sf001_sources
    q = F.col("quantity")
    # Each quantity row becomes two rows of the same record and status that add up to it.
    halves = s.stock_detail.select(
        "stock_id", "stock_status",
        F.explode(F.array(F.floor(q / 2).cast("bigint"), (q - F.floor(q / 2)).cast("bigint"))).alias("quantity"))
    nulls = s.stock_detail.where(q.isNull())
    split = dataclasses.replace(s, stock_detail=halves.where(F.col("quantity").isNotNull()).unionByName(nulls))
    assert bag(stock_position(split.stock_header, split.stock_detail)) == \
        bag(stock_position(s.stock_header, s.stock_detail))
    assert bag(flash_report_item(split, AS_OF)) == baseline


def test_ineligible_order_rows_change_nothing(sf001_sources, baseline):
    s = sf001_sources
    extra = {}
    for ft in s.feeds:
        # Copies of every order row that the window rules or the status list leave out:
        # an unreportable status, a time just after the window, a NULL time.
        wrong_status = ft.orders.withColumn("order_status", F.lit("CANCELLED"))
        after_window = ft.orders.withColumn(
            "order_confirmed_datetime", F.lit("2026-11-25 17:00:00").cast("timestamp_ntz"))
        no_time = ft.orders.withColumn("order_confirmed_datetime", F.lit(None).cast("timestamp_ntz"))
        extra[ft.feed] = ft.orders.unionByName(wrong_status).unionByName(after_window).unionByName(no_time)
    assert bag(flash_report_item(s.with_orders(extra), AS_OF)) == baseline


def test_repeating_the_build_gives_the_same_rows(sf001_sources, baseline):
    assert bag(flash_report_item(sf001_sources, AS_OF)) == baseline


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_report_does_not_depend_on_the_session_time_zone(spark, sf001_sources, baseline, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = bag(flash_report_item(sf001_sources, AS_OF))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == baseline
