"""Sales amount and booked units per item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import money, null_to_zero

ITEM_KEYS = ("business_date", "region_code", "brand_code", "g_department_code",
             "item_code", "l3_item_code", "item_name")


def lines_with_booked(lines: DataFrame, booked: DataFrame) -> DataFrame:
    """Each line with the whole booked quantity of its feed, order and SKU, NULL if there is none.

    Two lines of one order with the same SKU both carry it; a NULL SKU matches nothing.
    """
    return lines.join(booked, ["feed", "window_date", "order_no", "l3_item_code"], "left")


def item_sales(lines: DataFrame) -> DataFrame:
    """Per feed, window and item keys: the rounded sum of line prices and the sum of booked units.

    NULL keys form groups. Prices are summed (never multiplied by quantity) and
    rounded once; ``copies`` weights both sums by the number of repeated order rows.
    The feeds are never merged.
    """
    w = F.col("copies")
    return lines.groupBy("feed", "window_date", *ITEM_KEYS).agg(
        money(F.sum(F.col("price") * w)).alias("item_price"),
        null_to_zero(F.sum(F.col("item_quantity") * w)).cast("bigint").alias("item_quantity"),
    )
