"""Order tables stored partitioned by UTC confirmation date: same results, fewer partitions read."""

import decimal
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dailyflash.plans import jobs
from dailyflash.sources.schemas import ORDER_DATE_COLUMN

AS_OF = "2026-11-25 17:30:00"


def bag(df):
    return Counter(tuple(v.normalize() if isinstance(v, decimal.Decimal) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def partitioned_dir(sf001_sources, tmp_path_factory):
    # The UQ order table partitioned by date, the GU one left as one table, the rest copied.
    folder = str(tmp_path_factory.mktemp("partitioned") / "oms")
    for name, df in sf001_sources.tables().items():
        if name == "oms_core_order":
            (df.withColumn(ORDER_DATE_COLUMN, F.col("order_confirmed_datetime").cast("date"))
             .write.partitionBy(ORDER_DATE_COLUMN).parquet(f"{folder}/{name}.parquet"))
        else:
            df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", ["eligible_orders", "flash_report_item", "filter_time_range",
                                  "flash_report_history", "filter_in_list"])
def test_partitioned_orders_give_the_same_rows(spark, sf001_dir, partitioned_dir, name):
    kwargs = {
        "eligible_orders": {"as_of": AS_OF},
        "flash_report_item": {"as_of": AS_OF},
        "filter_time_range": {"start": "2026-11-24 17:00:00", "end": "2026-11-25 16:59:59"},
        "flash_report_history": {"window_dates": jobs.dates_between("2026-11-20", "2026-11-22")},
        "filter_in_list": {},
    }[name]
    job = getattr(jobs, name)
    plain = job(spark, sf001_dir, **kwargs)
    pruned = job(spark, partitioned_dir, **kwargs)
    assert pruned.columns == plain.columns
    assert bag(pruned) == bag(plain)


def test_window_filter_prunes_date_partitions(spark, partitioned_dir):
    plan = jobs.filter_time_range(spark, partitioned_dir, "2026-11-24 17:00:00", "2026-11-25 16:59:59")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in text
    partition_filters = [line for line in text.splitlines() if "PartitionFilters: [" in line]
    assert any(ORDER_DATE_COLUMN in line for line in partition_filters)


def test_report_stream_reads_date_partitioned_orders(spark, partitioned_dir):
    from dailyflash.streaming.report_stream import flash_report_stream

    live = flash_report_stream(spark, partitioned_dir, AS_OF, table="flash_report_item_partitioned_live")
    assert bag(live) == bag(jobs.flash_report_item(spark, partitioned_dir, AS_OF))
