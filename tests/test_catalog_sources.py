"""Source tables read from a catalog database give the same report as the same tables read from files."""

import decimal
import uuid
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dailyflash.plans import jobs
from dailyflash.plans.report import flash_report_item
from dailyflash.sources.schemas import ORDER_DATE_COLUMN
from dailyflash.sources.tables import read_catalog_sources

AS_OF = "2026-11-25 17:30:00"


def bag(df):
    return Counter(tuple(v.normalize() if isinstance(v, decimal.Decimal) else v for v in r) for r in df.collect())


def test_daily_job_from_one_database_into_another(spark, sf001_sources, sf001_dir):
    source, target = (f"{kind}_{uuid.uuid4().hex[:8]}" for kind in ("oms", "mart"))
    for database in (source, target):
        spark.sql(f"CREATE DATABASE {database}")
    for name, df in sf001_sources.tables().items():
        df.select(F.lit(1).alias("more"), *reversed(df.columns)).write.saveAsTable(f"{source}.{name}")
    table = f"{target}.flash_report_item"
    got = jobs.refresh_report_catalog(spark, source, AS_OF, table=table)
    assert bag(got) == bag(spark.table(table)) == bag(jobs.flash_report_item(spark, sf001_dir, AS_OF))
    # A missing source table stops the run; the old rows stay.
    spark.sql(f"DROP TABLE {source}.oms_stock_detail")
    with pytest.raises(AnalysisException):
        jobs.refresh_report_catalog(spark, source, AS_OF, table=table)
    assert spark.table(table).count() == got.count() > 0


def test_catalog_tables_give_the_same_report(spark, sf001_sources):
    database = f"oms_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database}")
    for name, df in sf001_sources.tables().items():
        if name == "oms_core_order":
            # One order table stored partitioned by confirmation date, as a long history would be.
            dated = df.withColumn(ORDER_DATE_COLUMN, F.col("order_confirmed_datetime").cast("date"))
            dated.write.format("parquet").partitionBy(ORDER_DATE_COLUMN).saveAsTable(f"{database}.{name}")
        else:
            df.write.format("parquet").saveAsTable(f"{database}.{name}")
    catalog_sources = read_catalog_sources(spark, database)
    assert ORDER_DATE_COLUMN in catalog_sources.feeds[0].orders.columns
    assert bag(flash_report_item(catalog_sources, AS_OF)) == bag(flash_report_item(sf001_sources, AS_OF))
