"""The report on the small golden input, against hand-derived answers."""

import datetime as dt
from decimal import Decimal

from dailyflash.operators.stock import stock_position
from dailyflash.plans.report import ReportBuild, build_for_run, flash_report_history, flash_report_item
from dailyflash.sources.schemas import REPORT_COLUMNS
from tests import fixtures

AS_OF = "2024-01-15 17:30:00"


def report_rows(df):
    assert tuple(df.columns) == REPORT_COLUMNS
    return [tuple(r)[:10] for r in df.collect()]


def test_report_matches_hand_derived_rows_in_order(golden):
    df = flash_report_item(golden, AS_OF)
    rows = df.collect()
    assert [tuple(r)[:10] for r in rows] == fixtures.GOLDEN_REPORT
    assert {r.updated_datetime for r in rows} == {dt.datetime(2024, 1, 15, 17, 30)}


def test_eligible_orders_and_booked_units(golden):
    _, build = build_for_run(golden, AS_OF)
    eligible = sorted((r.feed, r.order_no, r.copies) for r in build.order_set.collect())
    # U4 is in the sub-second gap, U5 has another status, U6 and U7 are outside the window.
    assert eligible == [("GU", "G1", 1), ("UQ", "U1", 1), ("UQ", "U2", 1), ("UQ", "U3", 1)]
    booked = sorted((r.feed, r.order_no, r.l3_item_code, r.item_quantity) for r in build.booked.collect())
    assert booked == [("GU", "G1", "SKU-A", 2), ("GU", "G1", "SKU-E", 1), ("UQ", "U1", "SKU-A", 1),
                      ("UQ", "U2", "SKU-A", 2), ("UQ", "U3", "SKU-B", 3)]


def test_stock_position(golden):
    got = sorted(tuple(r) for r in stock_position(golden.stock_header, golden.stock_detail).collect())
    assert got == [("SKU-A", 15, 20), ("SKU-B", 0, 0), ("SKU-D", 0, 6)]


def test_run_at_switch_time_reports_next_window(golden):
    rows = report_rows(flash_report_item(golden, "2024-01-15 18:00:00"))
    assert rows == [(dt.date(2024, 1, 15), "JP", "UQ", "10", "A-01-M-000", "SKU-A", "Tee", Decimal("10.00"), 7, 28)]


def test_window_without_orders_gives_no_rows(golden):
    assert flash_report_item(golden, "2024-01-20 00:00:00").count() == 0


def test_repeated_order_row_multiplies_its_lines_and_bookings(golden):
    sources = fixtures.golden_sources(golden.booking_header.sparkSession,
                                      uq_orders=fixtures.UQ_ORDERS + [fixtures.UQ_ORDERS[0]])
    rows = report_rows(flash_report_item(sources, AS_OF))
    assert rows[0] == (dt.date(2024, 1, 14), "JP", "UQ", "10", "A-01-M-000", "SKU-A", "Tee",
                       Decimal("20.00"), 4, 31)
    assert rows[1:] == fixtures.GOLDEN_REPORT[1:]


def test_order_number_eligible_in_both_feeds_gives_bookings_to_both(spark):
    def rename(rows):
        return [("U1",) + tuple(r[1:]) for r in rows]

    sources = fixtures.golden_sources(spark, gu_orders=rename(fixtures.GU_ORDERS),
                                      gu_details=rename(fixtures.GU_DETAILS),
                                      gu_inventory=rename(fixtures.GU_INVENTORY))
    rows = report_rows(flash_report_item(sources, AS_OF))
    gu = [r for r in rows if r[2] == "GU"]
    assert sorted(gu, key=lambda r: r[3]) == [
        (dt.date(2024, 1, 15), "JP", "GU", "10", "A-01-M-000", "SKU-A", "Tee", Decimal("7.00"), 1, 34),
        (dt.date(2024, 1, 15), "JP", "GU", "50", "E-05-M-000", "SKU-E", "Sock", Decimal("3.00"), 0, None),
    ]
    assert [r for r in rows if r[2] == "UQ"] == [r for r in fixtures.GOLDEN_REPORT if r[2] == "UQ"]


def test_feeds_are_never_merged(spark):
    gu = [tuple(fixtures.GU_ORDERS[0][:4]) + ("uq",)]
    rows = report_rows(flash_report_item(fixtures.golden_sources(spark, gu_orders=gu), AS_OF))
    assert len(rows) == 7
    tees = [r for r in rows if r[0] == dt.date(2024, 1, 15) and r[5] == "SKU-A"]
    assert sorted(r[7] for r in tees) == [Decimal("7.00"), Decimal("30.01")]


def test_backfill_window_equals_single_run_at_noon(golden):
    history = flash_report_history(golden, [dt.date(2024, 1, 15), dt.date(2024, 1, 16)])
    for day in (dt.date(2024, 1, 15), dt.date(2024, 1, 16)):
        single = flash_report_item(golden, dt.datetime.combine(day, dt.time(12, 0)))
        want = sorted(tuple(r) for r in single.collect())
        got = sorted(tuple(r)[1:] for r in history.where(history.window_date == day).collect())
        assert got == want


def test_build_reuses_one_counted_order_set(golden):
    build = ReportBuild(golden, None)
    assert build.order_set is build.order_set


def test_expanding_copies_of_hot_rows_gives_every_copy(spark):
    from dailyflash.operators.orders import expand_copies
    counted = spark.createDataFrame([("A", 1), ("B", 5), ("C", 2), ("D", 7)], "order_no string, copies bigint")
    # A chunk of 2 sends B and D through the split-and-spread branch.
    got = sorted(r.order_no for r in expand_copies(counted, chunk=2).collect())
    assert got == ["A"] + ["B"] * 5 + ["C"] * 2 + ["D"] * 7
