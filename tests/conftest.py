import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from dailyflash.sources.tables import read_sources
from tests import fixtures

SOURCE_TABLES = [
    "oms_core_order", "oms_core_order_gu", "oms_core_order_detail", "oms_core_order_detail_gu",
    "oms_core_inventory_booking", "oms_core_inventory_booking_gu", "oms_booking_header",
    "oms_booking_detail", "oms_stock_header", "oms_stock_detail",
]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dailyflash-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("dailyflash-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf001_sources(spark, sf001_dir):
    return read_sources(spark, sf001_dir)


def duck_over(folder):
    """A DuckDB connection with one view per source table of ``folder``."""
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_sf001(sf001_dir):
    return duck_over(sf001_dir)


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """The small tables with NULLs, repeated rows and repeated keys."""
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_over(odd_dir)


@pytest.fixture(scope="session")
def golden(spark):
    return fixtures.golden_sources(spark)
