"""Every job against its reference SQL run by DuckDB over the same files.

Two inputs: the sf0.01 tables, and the small odd tables whose NULLs, repeated
rows and repeated keys reach every branch of the rules.
"""

import datetime as dt
import decimal
import math
from collections import Counter
from functools import partial

import pytest

from dailyflash.plans import jobs, summaries
from dailyflash.plans.reference_sql import reference_sql

AS_OF = "2026-11-25 17:30:00"
PARAMS = {"as_of": AS_OF, "range_start": "2026-11-24 17:00:00", "range_end": "2026-11-25 16:59:59",
          "first_window": "2026-11-16", "last_window": "2026-11-30"}

JOBS = {
    "upper_codes": jobs.upper_codes,
    "concat_item_code": jobs.concat_item_code,
    "format_timestamp": jobs.format_timestamp,
    "convert_timezone": jobs.convert_timezone,
    "business_date": jobs.business_date,
    "anchor_time_of_day": jobs.anchor_time_of_day,
    "shift_days": jobs.shift_days,
    "timestamp_to_date": jobs.timestamp_to_date,
    "scan_table": partial(jobs.scan_table, table="oms_core_order_detail"),
    "check_source_schema": jobs.check_source_schema,
    "filter_in_list": jobs.filter_in_list,
    "filter_equals": jobs.filter_equals,
    "filter_is_null": jobs.filter_is_null,
    "filter_time_range": partial(jobs.filter_time_range, start=PARAMS["range_start"], end=PARAMS["range_end"]),
    "join_booking_detail": jobs.join_booking_detail,
    "join_stock_detail": jobs.join_stock_detail,
    "case_bucket": jobs.case_bucket,
    "stock_position": jobs.stock_position,
    "agg_conditional_sum": jobs.agg_conditional_sum,
    "left_join_inventory": jobs.left_join_inventory,
    "eligible_orders": partial(jobs.eligible_orders, as_of=AS_OF),
    "join_eligible_orders": partial(jobs.join_eligible_orders, as_of=AS_OF),
    "booked_quantity": partial(jobs.booked_quantity, as_of=AS_OF),
    "join_order_detail": partial(jobs.join_order_detail, as_of=AS_OF),
    "order_lines": partial(jobs.order_lines, as_of=AS_OF),
    "left_join_booked": partial(jobs.left_join_booked, as_of=AS_OF),
    "item_sales": partial(jobs.item_sales, as_of=AS_OF),
    "left_join_stock": partial(jobs.left_join_stock, as_of=AS_OF),
    "flash_report_item": partial(jobs.flash_report_item, as_of=AS_OF),
    "flash_report_totals": partial(summaries.flash_report_totals, as_of=AS_OF),
    "reconcile_report": summaries.reconcile_report,
    "stock_cover": partial(summaries.stock_cover, as_of=AS_OF),
    "report_coverage": summaries.report_coverage,
    "sales_week_on_week": partial(summaries.sales_week_on_week, as_of=AS_OF),
    "allot_stock": partial(summaries.allot_stock, as_of=AS_OF),
    "sort_report": partial(jobs.sort_report, as_of=AS_OF),
    "flash_report_history": partial(jobs.flash_report_history,
                                    window_dates=jobs.dates_between("2026-11-16", "2026-11-30")),
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf001_dir, duck_sf001, name):
    check_job(spark, sf001_dir, duck_sf001, name)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    check_job(spark, odd_dir, duck_odd, name)


def check_job(spark, folder, duck, name):
    result = JOBS[name](spark, folder)
    cursor = duck.execute(reference_sql(name, **PARAMS))
    assert result.columns == [c[0] for c in cursor.description]
    want = bag(cursor.fetchall())
    got = bag(tuple(r) for r in result.collect())
    assert sum(got.values()) == sum(want.values())
    assert got == want


# A run after the 18:00 switch reports the window that closes the next day.
SWITCHED_AS_OF = "2026-11-25 18:30:00"


@pytest.mark.parametrize("name", ["eligible_orders", "flash_report_item"])
def test_run_after_the_switch_matches_reference_sql(spark, sf001_dir, duck_sf001, name):
    result = getattr(jobs, name)(spark, sf001_dir, as_of=SWITCHED_AS_OF)
    cursor = duck_sf001.execute(reference_sql(name, **{**PARAMS, "as_of": SWITCHED_AS_OF}))
    want = bag(cursor.fetchall())
    assert sum(want.values()) > 0
    got = bag(tuple(r) for r in result.collect())
    assert got == want
    # The run reports the next window, not the one a run earlier the same day reports.
    assert got != bag(tuple(r) for r in getattr(jobs, name)(spark, sf001_dir, as_of=AS_OF).collect())


def test_rank_follows_the_sorted_report(spark, sf001_dir):
    ranked = jobs.sort_report(spark, sf001_dir, AS_OF)
    in_order = [r.report_rank for r in ranked.orderBy("report_rank").collect()]
    assert in_order[0] == 1
    # A rank repeats only for ties and then skips ahead by the size of the tie.
    for prev, cur, i in zip(in_order, in_order[1:], range(2, len(in_order) + 1)):
        assert cur == prev or cur == i


def test_report_keeps_reading_order(spark, sf001_dir, duck_sf001):
    rows = jobs.flash_report_item(spark, sf001_dir, AS_OF).collect()
    keys = [(r.business_date, r.region_code, r.brand_code, -r.item_price, r.g_department_code, r.l3_item_code)
            for r in rows]
    big = "\U0010ffff"
    sortable = [(k[0] or dt.date.max, k[1] or big, k[2] or big, k[3], k[4] or big, k[5] or big) for k in keys]
    assert sortable == sorted(sortable)
    want = duck_sf001.execute(reference_sql("flash_report_item", **PARAMS)).fetchall()
    assert len(rows) == len(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_over_every_window_matches_reference_sql(spark, data_root, folder):
    from tests.conftest import duck_over

    source = f"{data_root}/{folder}"
    result = jobs.flash_report_history(spark, source, None)
    # A date range wide enough to hold every window of the data, placeholder 1970 times included.
    sql = reference_sql("flash_report_history", **{**PARAMS, "first_window": "1969-12-31", "last_window": "2027-01-01"})
    want = bag(duck_over(source).execute(sql).fetchall())
    assert {r[0] for r in want} - {dt.date(2026, 11, d) for d in range(16, 31)}
    assert bag(tuple(r) for r in result.collect()) == want
