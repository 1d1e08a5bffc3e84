"""Declared schemas of the source tables and of the report target.

The report reads only these columns. Every field is nullable and no key is
assumed unique; times are UTC wall-clock times without a zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_no", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_confirmed_datetime", T.TimestampNTZType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("brand_code", T.StringType()),
    ]
)

# Optional partition column of the order tables: the UTC date of
# order_confirmed_datetime. A long order history stored partitioned by it lets a
# window filter read only the two dates the window touches.
ORDER_DATE_COLUMN = "order_confirmed_date"

ORDER_DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("order_no", T.StringType()),
        T.StructField("order_detail_no", T.LongType()),
        T.StructField("g_department_code", T.StringType()),
        T.StructField("l1_item_code", T.StringType()),
        T.StructField("display_color_code", T.StringType()),
        T.StructField("display_size_code", T.StringType()),
        T.StructField("display_pattern_length_code", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("applied_detail_retail_price_tax_excluded", T.DecimalType(18, 4)),
    ]
)

INVENTORY_BOOKING_SCHEMA = T.StructType(
    [
        T.StructField("order_no", T.StringType()),
        T.StructField("order_detail_no", T.LongType()),
        T.StructField("l3_item_code", T.StringType()),
    ]
)

BOOKING_HEADER_SCHEMA = T.StructType(
    [
        T.StructField("booking_header_id", T.LongType()),
        T.StructField("order_no", T.StringType()),
        T.StructField("order_cancel_status", T.StringType()),
    ]
)

BOOKING_DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("booking_header_id", T.LongType()),
        T.StructField("l3_item_code", T.StringType()),
        T.StructField("stock_type", T.StringType()),
        T.StructField("booking_quantity", T.LongType()),
        T.StructField("novelty_item_flag", T.StringType()),
    ]
)

STOCK_HEADER_SCHEMA = T.StructType(
    [
        T.StructField("stock_id", T.LongType()),
        T.StructField("l3_item_code", T.StringType()),
        T.StructField("stock_type", T.StringType()),
    ]
)

STOCK_DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("stock_id", T.LongType()),
        T.StructField("stock_status", T.StringType()),
        T.StructField("quantity", T.LongType()),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("business_date", T.DateType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("brand_code", T.StringType()),
        T.StructField("g_department_code", T.StringType()),
        T.StructField("item_code", T.StringType()),
        T.StructField("l3_item_code", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_price", T.DecimalType(18, 2)),
        T.StructField("item_quantity", T.LongType()),
        T.StructField("stock_quantity", T.LongType()),
        T.StructField("updated_datetime", T.TimestampNTZType()),
    ]
)

REPORT_COLUMNS = tuple(REPORT_SCHEMA.fieldNames())

# Per-feed tables are named with the feed's suffix; the shared tables have none.
FEED_TABLE_SCHEMAS = {
    "oms_core_order": ORDER_SCHEMA,
    "oms_core_order_detail": ORDER_DETAIL_SCHEMA,
    "oms_core_inventory_booking": INVENTORY_BOOKING_SCHEMA,
}
SHARED_TABLE_SCHEMAS = {
    "oms_booking_header": BOOKING_HEADER_SCHEMA,
    "oms_booking_detail": BOOKING_DETAIL_SCHEMA,
    "oms_stock_header": STOCK_HEADER_SCHEMA,
    "oms_stock_detail": STOCK_DETAIL_SCHEMA,
}


def source_table_schemas(feed_suffixes: tuple[str, ...] = ("", "_gu")) -> dict[str, T.StructType]:
    """Declared schema of every source table, per-feed tables first, in reading order."""
    out: dict[str, T.StructType] = {}
    for suffix in feed_suffixes:
        for base, schema in FEED_TABLE_SCHEMAS.items():
            out[base + suffix] = schema
    out.update(SHARED_TABLE_SCHEMAS)
    return out


def type_name(data_type: T.DataType) -> str:
    """Type in SQL notation, e.g. ``bigint``, ``decimal(18,4)``, ``timestamp_ntz``."""
    return data_type.simpleString()


class SourceSchemaError(ValueError):
    """A source table lacks a required column or stores it with another type."""


CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("found_type", T.StringType()),
        T.StructField("ok", T.BooleanType()),
    ]
)


def schema_findings(stored: dict[str, T.StructType], declared: dict[str, T.StructType]) -> list[tuple]:
    """One (table, column, expected, found, ok) tuple per required column.

    Works on schemas only, so it costs no scan of the data.
    """
    rows = []
    for table, schema in declared.items():
        have = {f.name: f.dataType for f in stored[table].fields} if table in stored else {}
        for field in schema.fields:
            expected = type_name(field.dataType)
            found = type_name(have[field.name]) if field.name in have else None
            rows.append((table, field.name, expected, found, found == expected))
    return rows


def check_source_schema(spark: SparkSession, tables: dict[str, DataFrame],
                        declared: dict[str, T.StructType] | None = None) -> DataFrame:
    """Required columns of every source table with their declared and stored types."""
    declared = declared or source_table_schemas()
    stored = {name: df.schema for name, df in tables.items()}
    return spark.createDataFrame(schema_findings(stored, declared), CHECK_SCHEMA)


def require_schema(table: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SourceSchemaError` unless ``stored`` holds every declared column and type."""
    bad = [r for r in schema_findings({table: stored}, {table: declared}) if not r[4]]
    if bad:
        detail = ", ".join(f"{c} (expected {e}, found {f or 'nothing'})" for _, c, e, f, _ in bad)
        raise SourceSchemaError(f"table {table}: {detail}")
