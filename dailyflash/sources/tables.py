"""Reading the source tables of the report.

Tables are read either from Parquet files laid out as ``<dir>/<table>.parquet``
or from a catalog database. Each table is checked against its declared schema on
the driver (from file footers or the catalog, no data scan) and reduced to the
declared columns, so column pruning reaches the scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import (
    BOOKING_DETAIL_SCHEMA,
    BOOKING_HEADER_SCHEMA,
    FEED_TABLE_SCHEMAS,
    INVENTORY_BOOKING_SCHEMA,
    ORDER_DATE_COLUMN,
    ORDER_DETAIL_SCHEMA,
    ORDER_SCHEMA,
    STOCK_DETAIL_SCHEMA,
    STOCK_HEADER_SCHEMA,
    require_schema,
    source_table_schemas,
)


@dataclass(frozen=True)
class Feed:
    """A brand feed: its label in results and the suffix of its three order tables."""

    name: str
    suffix: str


# The two brand feeds of the report: UQ reads the unsuffixed tables, GU the ``_gu`` tables.
DEFAULT_FEEDS = (Feed("UQ", ""), Feed("GU", "_gu"))


@dataclass(frozen=True)
class FeedTables:
    """The order, order detail and inventory booking tables of one feed."""

    feed: str
    orders: DataFrame
    details: DataFrame
    inventory: DataFrame


@dataclass(frozen=True)
class SourceTables:
    """All inputs of the report: per-feed order tables plus the shared booking and stock tables."""

    feeds: tuple[FeedTables, ...]
    booking_header: DataFrame
    booking_detail: DataFrame
    stock_header: DataFrame
    stock_detail: DataFrame

    def tables(self, feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> dict[str, DataFrame]:
        """The tables by source table name."""
        suffix = {f.name: f.suffix for f in feeds}
        out: dict[str, DataFrame] = {}
        for ft in self.feeds:
            s = suffix[ft.feed]
            out["oms_core_order" + s] = ft.orders
            out["oms_core_order_detail" + s] = ft.details
            out["oms_core_inventory_booking" + s] = ft.inventory
        out["oms_booking_header"] = self.booking_header
        out["oms_booking_detail"] = self.booking_detail
        out["oms_stock_header"] = self.stock_header
        out["oms_stock_detail"] = self.stock_detail
        return out

    def with_orders(self, orders_by_feed: dict[str, DataFrame]) -> SourceTables:
        """The same inputs with other order tables for the named feeds."""
        feeds = tuple(
            FeedTables(ft.feed, orders_by_feed.get(ft.feed, ft.orders), ft.details, ft.inventory)
            for ft in self.feeds
        )
        return SourceTables(feeds, self.booking_header, self.booking_detail,
                            self.stock_header, self.stock_detail)


def table_path(source_dir: str, table: str) -> str:
    """Location of a source table stored as Parquet under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def declared_schema(table: str):
    """Declared schema of a source table, by name (per-feed tables with any suffix)."""
    schemas = source_table_schemas()
    if table in schemas:
        return schemas[table]
    for base in sorted(FEED_TABLE_SCHEMAS, key=len, reverse=True):
        if table.startswith(base + "_"):
            return FEED_TABLE_SCHEMAS[base]
    raise KeyError(f"not a source table of the report: {table}")


def conform(df: DataFrame, table: str, schema=None) -> DataFrame:
    """Check a stored table against its declared schema and keep only the declared columns."""
    schema = schema or declared_schema(table)
    require_schema(table, df.schema, schema)
    return df.select(*[F.col(f.name) for f in schema.fields])


def conform_orders(df: DataFrame, table: str) -> DataFrame:
    """Like :func:`conform` for an order table, also keeping its date partition column if it has one.

    The column (:data:`ORDER_DATE_COLUMN`, a date) lets window filters prune
    partitions; every other step ignores it.
    """
    rows = conform(df, table, ORDER_SCHEMA)
    stored = {f.name: f.dataType for f in df.schema.fields}
    if isinstance(stored.get(ORDER_DATE_COLUMN), T.DateType):
        return df.select(*rows.columns, ORDER_DATE_COLUMN)
    return rows


def scan_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Every row of one Parquet source table, with exactly its declared columns, in declared order.

    Values are returned as stored: nothing is trimmed, re-cased or rounded.
    """
    return conform(spark.read.parquet(table_path(source_dir, table)), table)


def scan_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Like :func:`scan_table`, for a table of a catalog database."""
    return conform(spark.table(f"{database}.{table}"), table)


def stored_tables(spark: SparkSession, source_dir: str,
                  feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> dict[str, DataFrame]:
    """The source tables as stored (all their columns), by name, for schema checks."""
    names = source_table_schemas(tuple(f.suffix for f in feeds))
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = {name: pool.submit(spark.read.parquet, table_path(source_dir, name)) for name in names}
        return {name: future.result() for name, future in futures.items()}


def _assemble(read, feeds: tuple[Feed, ...]) -> SourceTables:
    """Read every table with ``read(name, schema)``.

    The reads only list files and check schemas on the driver; they are issued
    together so that their latencies overlap instead of adding up.
    """
    wanted = {}
    for f in feeds:
        wanted["oms_core_order" + f.suffix] = ORDER_SCHEMA
        wanted["oms_core_order_detail" + f.suffix] = ORDER_DETAIL_SCHEMA
        wanted["oms_core_inventory_booking" + f.suffix] = INVENTORY_BOOKING_SCHEMA
    wanted.update({
        "oms_booking_header": BOOKING_HEADER_SCHEMA,
        "oms_booking_detail": BOOKING_DETAIL_SCHEMA,
        "oms_stock_header": STOCK_HEADER_SCHEMA,
        "oms_stock_detail": STOCK_DETAIL_SCHEMA,
    })
    with ThreadPoolExecutor(max_workers=len(wanted)) as pool:
        futures = {name: pool.submit(read, name, schema) for name, schema in wanted.items()}
        got = {name: future.result() for name, future in futures.items()}
    feed_tables = tuple(
        FeedTables(f.name, got["oms_core_order" + f.suffix], got["oms_core_order_detail" + f.suffix],
                   got["oms_core_inventory_booking" + f.suffix])
        for f in feeds
    )
    return SourceTables(feed_tables, got["oms_booking_header"], got["oms_booking_detail"],
                        got["oms_stock_header"], got["oms_stock_detail"])


def read_sources(spark: SparkSession, source_dir: str,
                 feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> SourceTables:
    """Read and check the ten source tables stored as Parquet under ``source_dir``.

    Raises :class:`~dailyflash.sources.schemas.SourceSchemaError` before any job runs
    when a required column is missing or has another type.
    """
    def read(name, schema):
        stored = spark.read.parquet(table_path(source_dir, name))
        return conform_orders(stored, name) if schema is ORDER_SCHEMA else conform(stored, name, schema)

    return _assemble(read, feeds)


def read_catalog_sources(spark: SparkSession, database: str,
                         feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> SourceTables:
    """Read and check the ten source tables of a catalog database."""
    def read(name, schema):
        stored = spark.table(f"{database}.{name}")
        return conform_orders(stored, name) if schema is ORDER_SCHEMA else conform(stored, name, schema)

    return _assemble(read, feeds)
