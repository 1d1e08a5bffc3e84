"""Order lines of the window's orders, with their SKU allocation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import business_date
from ..functions.codes import item_code, upper_code
from ..rules import DEFAULT_RULES, ReportRules
from ..sources.tables import SourceTables

LINE_COLUMNS = (
    "order_detail_no", "g_department_code", "l1_item_code", "display_color_code",
    "display_size_code", "display_pattern_length_code", "item_name",
    "applied_detail_retail_price_tax_excluded",
)


def allocated_lines(details: DataFrame, inventory: DataFrame, *keys: str) -> DataFrame:
    """Every order line with the SKU allocated to it; a line without allocation keeps a NULL SKU.

    A line with two allocation rows appears twice. ``keys`` are columns that must
    also agree, such as the feed when several are stacked.
    """
    columns = [*details.columns, *(c for c in inventory.columns if c not in details.columns)]
    return details.join(inventory, [*keys, "order_no", "order_detail_no"], "left").select(*columns)


def window_line_pairs(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Order rows of the window paired with the lines of the same feed with exactly equal order number."""
    return orders.join(details, "order_no", "inner")


def _allocations_of(inventory: DataFrame, orders: DataFrame) -> DataFrame:
    """Allocation rows of the given orders only.

    A semi join with the (stored, usually broadcast) window orders filters the
    large allocation table while it is scanned, before any shuffle.
    """
    return inventory.join(orders.select("order_no"), "order_no", "left_semi")


def order_lines(order_set: DataFrame, sources: SourceTables, rules: ReportRules = DEFAULT_RULES, of_most_orders: bool = False) -> DataFrame:
    """Lines of the window's orders per feed, one row per line and allocation, weighted by ``copies``.

    ``order_set`` is the window's counted set of distinct order rows (see
    :func:`~dailyflash.operators.orders.window_order_set`). Region and brand are
    upper-cased and the confirmation time becomes the trading day after the
    joins, row by row. Columns: feed, window_date, order_no, order_detail_no,
    region_code, brand_code, g_department_code, business_date, item_code,
    l3_item_code, item_name, price and copies, and order_copies where the set has it.
    With ``of_most_orders``, allocations of other orders are not left out before the join.
    """
    per_feed, weights = [], [c for c in ("copies", "order_copies") if c in order_set.columns]
    for ft in sources.feeds:
        orders = order_set.where(F.col("feed") == F.lit(ft.feed)).select(
            "feed", "window_date", "order_no", "order_confirmed_datetime", "region_code", "brand_code", *weights)
        lines = window_line_pairs(orders, ft.details.select("order_no", *LINE_COLUMNS))
        inventory = ft.inventory if of_most_orders else _allocations_of(ft.inventory, orders)
        lines = lines.join(inventory, ["order_no", "order_detail_no"], "left")
        per_feed.append(lines.select(
            "feed", "window_date", "order_no", "order_detail_no",
            upper_code(F.col("region_code")).alias("region_code"),
            upper_code(F.col("brand_code")).alias("brand_code"),
            "g_department_code",
            business_date(F.col("order_confirmed_datetime"), rules).alias("business_date"),
            item_code(F.col("l1_item_code"), F.col("display_color_code"), F.col("display_size_code"),
                      F.col("display_pattern_length_code")).alias("item_code"),
            "l3_item_code", "item_name",
            F.col("applied_detail_retail_price_tax_excluded").alias("price"),
            *weights,
        ))
    return reduce(DataFrame.unionByName, per_feed)


def eligible_order_line_pairs(order_set: DataFrame, sources: SourceTables) -> DataFrame:
    """Per feed, the window's order rows (as stored) with their lines, weighted by ``copies``."""
    per_feed = []
    for ft in sources.feeds:
        orders = order_set.where(F.col("feed") == F.lit(ft.feed))
        per_feed.append(window_line_pairs(orders, ft.details.select("order_no", *LINE_COLUMNS)))
    return reduce(DataFrame.unionByName, per_feed)
