"""Streaming report and stock position: final result, late rows and restarts."""

import uuid

import pytest
from pyspark.sql import functions as F

from dailyflash.operators.stock import stock_position
from dailyflash.plans import jobs
from dailyflash.plans.report import flash_report_item
from dailyflash.sources.schemas import ORDER_SCHEMA, STOCK_DETAIL_SCHEMA
from dailyflash.streaming.report_stream import flash_report_stream, start_report_stream
from dailyflash.streaming.sources import stream_files
from dailyflash.streaming.stock_stream import start_stock_stream, stock_position_stream
from tests import fixtures

AS_OF = "2024-01-15 17:30:00"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def write_part(spark, rows_, schema, folder):
    spark.createDataFrame(rows_, schema).coalesce(1).write.mode("append").parquet(folder)


def order_streams(spark, base):
    from functools import reduce

    from pyspark.sql import DataFrame
    from pyspark.sql import functions as F

    parts = [stream_files(spark, f"{base}/{feed}", ORDER_SCHEMA).select(F.lit(feed).alias("feed"), "*")
             for feed in ("UQ", "GU")]
    return reduce(DataFrame.unionByName, parts)


def test_report_stream_restarts_without_loss_or_double_counting(spark, tmp_path):
    base, checkpoint, table = str(tmp_path / "orders"), str(tmp_path / "ck"), f"live_{uuid.uuid4().hex[:8]}"
    static = fixtures.golden_sources(spark)
    late_copy = fixtures.UQ_ORDERS[0]
    write_part(spark, fixtures.UQ_ORDERS[:3], ORDER_SCHEMA, f"{base}/UQ")
    write_part(spark, fixtures.GU_ORDERS, ORDER_SCHEMA, f"{base}/GU")

    start_report_stream(spark, lambda: static, order_streams(spark, base), AS_OF, table, checkpoint).awaitTermination()
    partial = fixtures.golden_sources(spark, uq_orders=fixtures.UQ_ORDERS[:3])
    assert rows(spark.table(table)) == rows(flash_report_item(partial, AS_OF))

    # The rest arrives later, including a repeated row that is late but inside the window.
    write_part(spark, fixtures.UQ_ORDERS[3:] + [late_copy], ORDER_SCHEMA, f"{base}/UQ")
    start_report_stream(spark, lambda: static, order_streams(spark, base), AS_OF, table, checkpoint).awaitTermination()
    full = fixtures.golden_sources(spark, uq_orders=fixtures.UQ_ORDERS + [late_copy])
    assert rows(spark.table(table)) == rows(flash_report_item(full, AS_OF))

    # A restart with nothing new changes nothing.
    start_report_stream(spark, lambda: static, order_streams(spark, base), AS_OF, table, checkpoint).awaitTermination()
    assert rows(spark.table(table)) == rows(flash_report_item(full, AS_OF))


def test_report_stream_refuses_another_run_time_and_sees_late_static_files(spark, tmp_path):
    base, checkpoint, table = str(tmp_path / "orders"), str(tmp_path / "ck"), f"live_{uuid.uuid4().hex[:8]}"
    write_part(spark, fixtures.UQ_ORDERS, ORDER_SCHEMA, f"{base}/UQ")
    write_part(spark, fixtures.GU_ORDERS[:1], ORDER_SCHEMA, f"{base}/GU")
    static = {"now": fixtures.golden_sources(spark, gu_details=fixtures.GU_DETAILS[:1], gu_orders=fixtures.GU_ORDERS)}

    def run(as_of):
        start_report_stream(spark, lambda: static["now"], order_streams(spark, base), as_of, table, checkpoint).awaitTermination()

    run(AS_OF)
    with pytest.raises(ValueError, match="another checkpoint"):
        run("2024-01-15 18:30:00")
    # Order lines that arrive after the start count from the next micro-batch on; the run time is remembered.
    static["now"] = fixtures.golden_sources(spark)
    write_part(spark, fixtures.GU_ORDERS[1:], ORDER_SCHEMA, f"{base}/GU")
    run(None)
    assert rows(spark.table(table)) == rows(flash_report_item(fixtures.golden_sources(spark), AS_OF))


def test_stock_stream_restarts_without_loss_or_double_counting(spark, tmp_path):
    folder, checkpoint, table = str(tmp_path / "stock"), str(tmp_path / "ck"), f"stock_{uuid.uuid4().hex[:8]}"
    golden = fixtures.golden_sources(spark)
    extra = [(1, "AVAILABLE_STOCK", 10), (9, "AVAILABLE_STOCK", 4), (2, None, 3), (5, "AVAILABLE_STOCK", None)]
    write_part(spark, fixtures.STOCK_DETAIL[:3], STOCK_DETAIL_SCHEMA, folder)

    def run():
        detail = stream_files(spark, folder, STOCK_DETAIL_SCHEMA)
        start_stock_stream(spark, golden.stock_header, detail, table, checkpoint).awaitTermination()

    run()
    write_part(spark, fixtures.STOCK_DETAIL[3:] + extra, STOCK_DETAIL_SCHEMA, folder)
    run()
    run()
    all_detail = spark.createDataFrame(fixtures.STOCK_DETAIL + extra, STOCK_DETAIL_SCHEMA)
    assert rows(spark.table(table)) == rows(stock_position(golden.stock_header, all_detail))


def test_streams_read_tables_stored_as_folders_of_files(spark, sf001_sources, tmp_path):
    # Every source table stored as a folder; the streamed tables in several files, ordered by arrival.
    source_dir = str(tmp_path / "oms")
    streamed = {"oms_core_order", "oms_core_order_gu", "oms_stock_detail"}
    for name, df in sf001_sources.tables().items():
        folder = f"{source_dir}/{name}.parquet"
        if name in streamed:
            df.repartitionByRange(4, F.monotonically_increasing_id()).write.parquet(folder)
        else:
            df.write.parquet(folder)
    as_of = "2026-11-25 17:30:00"
    checkpoint = tmp_path / "ck"
    live = flash_report_stream(spark, source_dir, as_of, table=f"live_{uuid.uuid4().hex[:8]}",
                               checkpoint=str(checkpoint), files_per_trigger=1)
    assert rows(live) == rows(jobs.flash_report_item(spark, source_dir, as_of))
    # Every micro-batch removed its intermediate order set once the table was refreshed.
    assert (checkpoint / "window_orders").is_dir()
    assert not any((checkpoint / "window_orders").glob("batch-*"))
    position = stock_position_stream(spark, source_dir, table=f"stock_{uuid.uuid4().hex[:8]}", files_per_trigger=1)
    assert rows(position) == rows(jobs.stock_position(spark, source_dir))
