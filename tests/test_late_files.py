"""Results in a running session follow the files: rows that arrive between two calls count in the second."""

import uuid

import pytest
from pyspark.sql import functions as F

from dailyflash.functions.clock import business_date, ntz, to_local_time
from dailyflash.plans import jobs
from dailyflash.rules import DEFAULT_RULES

AS_OF = "2026-11-25 17:30:00"


def test_late_orders_count_in_the_next_call(spark, sf001_sources, tmp_path, monkeypatch):
    folder, table = str(tmp_path), f"report_{uuid.uuid4().hex[:8]}"
    late = F.pmod(F.xxhash64("order_no"), F.lit(3)) == 0
    for name, df in sf001_sources.tables().items():
        df = df.where(~late) if name.startswith("oms_core_order") and "detail" not in name else df
        df.write.parquet(f"{folder}/{name}.parquet")

    def totals():
        report = jobs.flash_report_item(spark, folder, AS_OF)
        return jobs.eligible_orders(spark, folder, AS_OF).count(), report.agg(F.sum("item_price")).first()[0]

    before = totals()
    # A refresh that fails part-way must leave nothing behind that a later one would use.
    with monkeypatch.context() as broken:
        broken.setattr(jobs, "publish", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.refresh_report(spark, folder, AS_OF, table=table)
    for name in ("oms_core_order", "oms_core_order_gu"):
        sf001_sources.tables()[name].where(late).write.mode("append").parquet(f"{folder}/{name}.parquet")
    after = totals()
    assert after[0] > before[0] and after[1] > before[1]
    refreshed = jobs.refresh_report(spark, folder, AS_OF, table=table)
    assert refreshed.agg(F.sum("item_price")).first()[0] == after[1]


def test_a_job_needs_only_its_own_tables(spark, sf001_sources, tmp_path):
    sf001_sources.booking_detail.write.parquet(f"{tmp_path}/oms_booking_detail.parquet")
    assert jobs.filter_equals(spark, str(tmp_path)).count() > 0


@pytest.mark.parametrize("text", ["1949-07-01 00:00:00", "0001-01-02 00:00:00", "2026-07-01 00:00:00"])
def test_local_time_is_nine_hours_later_at_any_date(spark, text):
    ts = ntz(text)
    row = spark.range(1).select(to_local_time(ts, DEFAULT_RULES.local_zone).cast("string").alias("local"), business_date(ts).cast("string").alias("day")).first()
    assert (row.local, row.day) == (text.replace("00:00:00", "09:00:00"), text[:10])
