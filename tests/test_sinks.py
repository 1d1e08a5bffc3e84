"""Publishing the report: full refresh, positional append, truncation and schema checks."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from dailyflash.plans.report import flash_report_item
from dailyflash.sources.schemas import REPORT_COLUMNS, SourceSchemaError
from dailyflash.sources.sinks import (
    TargetSchemaError,
    insert_select,
    refresh_report,
    truncate_report,
)
from dailyflash.sources.tables import read_sources, table_path
from tests import fixtures


def fresh_table():
    return f"report_{uuid.uuid4().hex[:10]}"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_replaces_every_row_and_is_repeatable(spark, golden):
    table = fresh_table()
    first = flash_report_item(golden, "2024-01-15 17:30:00")
    second = flash_report_item(golden, "2024-01-15 18:00:00")
    assert rows(refresh_report(spark, first, table)) == rows(first)
    assert rows(refresh_report(spark, second, table)) == rows(second)
    again = refresh_report(spark, second, table)
    assert rows(again) == rows(second)
    assert tuple(again.columns) == REPORT_COLUMNS
    assert {r.business_date for r in again.collect()} == {dt.date(2024, 1, 15)}


def test_empty_report_empties_the_table(spark, golden):
    table = fresh_table()
    refresh_report(spark, flash_report_item(golden, "2024-01-15 17:30:00"), table)
    assert refresh_report(spark, flash_report_item(golden, "2024-01-20 00:00:00"), table).count() == 0
    assert truncate_report(spark, table).count() == 0
    assert tuple(spark.table(table).columns) == REPORT_COLUMNS


def test_failed_refresh_keeps_the_old_rows(spark, golden):
    table = fresh_table()
    good = flash_report_item(golden, "2024-01-15 17:30:00")
    refresh_report(spark, good, table)
    failing = good.withColumn("item_name", F.raise_error(F.lit("made-up failure")).cast("string"))
    failing = failing.select(*REPORT_COLUMNS)
    with pytest.raises(Exception):
        refresh_report(spark, failing, table)
    assert rows(spark.table(table)) == rows(good)


@pytest.mark.parametrize("storage", ["USING orc", "USING parquet PARTITIONED BY (business_date)"])
def test_refresh_refuses_targets_it_cannot_replace_and_leaves_them_readable(spark, golden, storage):
    table, report = fresh_table(), flash_report_item(golden, "2024-01-15 17:30:00")
    columns = ", ".join(f"{name} {kind}" for name, kind in report.dtypes)
    spark.sql(f"CREATE TABLE {table} ({columns}) {storage}")
    report.write.insertInto(table) if "orc" in storage else None
    before = rows(spark.table(table))
    with pytest.raises(TargetSchemaError):
        refresh_report(spark, report, table)
    assert rows(spark.table(table)) == before


def test_refresh_refuses_rows_of_another_shape(spark, golden):
    table = fresh_table()
    report = flash_report_item(golden, "2024-01-15 17:30:00")
    with pytest.raises(TargetSchemaError):
        refresh_report(spark, report.drop("updated_datetime"), table)
    assert not spark.catalog.tableExists(table)


def test_insert_select_binds_by_position(spark, golden):
    table = fresh_table()
    before = flash_report_item(golden, "2024-01-15 17:30:00")
    refresh_report(spark, before, table)
    added = flash_report_item(golden, "2024-01-15 18:00:00")
    renamed = added.toDF(*reversed(added.columns))
    insert_select(renamed, table)
    assert rows(spark.table(table)) == sorted(rows(before) + rows(added), key=repr)


def test_missing_source_column_stops_before_any_job(spark, golden, tmp_path):
    for name, df in golden.tables().items():
        if name == "oms_booking_detail":
            df = df.drop("novelty_item_flag")
        df.write.parquet(table_path(str(tmp_path), name))
    with pytest.raises(SourceSchemaError, match="novelty_item_flag"):
        read_sources(spark, str(tmp_path))


def test_source_tables_keep_declared_columns_only(spark, golden, tmp_path):
    for name, df in golden.tables().items():
        df.withColumn("extra", F.lit(1)).write.parquet(table_path(str(tmp_path), name))
    sources = read_sources(spark, str(tmp_path))
    assert "extra" not in sources.booking_detail.columns
    assert rows(flash_report_item(sources, "2024-01-15 17:30:00")) == rows(
        flash_report_item(fixtures.golden_sources(spark), "2024-01-15 17:30:00"))


def test_backfill_rerun_replaces_only_its_windows(spark, sf001_dir, tmp_path):
    from dailyflash.plans import jobs
    from dailyflash.sources.sinks import write_history

    def rows_of(df, day=None, other=False):
        if day is not None:
            df = df.where((F.col("window_date") != F.lit(day)) if other else (F.col("window_date") == F.lit(day)))
        return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=repr)

    out = str(tmp_path / "history")
    day = dt.date(2026, 11, 21)
    first = jobs.flash_report_history(spark, sf001_dir, jobs.dates_between("2026-11-20", "2026-11-22"))
    write_history(first, out)
    # Rerun one day with fewer rows, as after a correction: only that window's partition is rewritten.
    again = jobs.flash_report_history(spark, sf001_dir, [day]).where(F.col("region_code") == "JP")
    write_history(again, out, replace_windows=True)
    stored = spark.read.parquet(out)
    assert rows_of(stored, day) == rows_of(again)
    assert rows_of(stored, day, other=True) == rows_of(first, day, other=True)
    assert len(rows_of(again)) < len(rows_of(first, day))
    with pytest.raises(Exception):
        write_history(first, out)
