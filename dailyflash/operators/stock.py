"""Stock position per SKU from the stock tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import backordered_stock, null_to_zero, real_stock
from ..rules import DEFAULT_RULES, ReportRules


def stock_rows(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Stock quantities with the SKU and stock type of their record; rows without a partner drop out."""
    return header.join(detail, "stock_id", "inner").select(
        "stock_id", "l3_item_code", "stock_type", "stock_status", "quantity")


def stock_buckets(rows: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Stock rows with the part of their quantity that is real and backordered stock."""
    q, t, s = F.col("quantity"), F.col("stock_type"), F.col("stock_status")
    return rows.select(
        "*",
        real_stock(q, t, s, rules).alias("real_stock_qty"),
        backordered_stock(q, t, s, rules).alias("backordered_stock_qty"),
    )


def stock_position(header: DataFrame, detail: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Real and backordered stock per SKU over the whole stock tables.

    Quantities are first summed per stock record and status group, so the join
    with the header sees one row per record however many locations it has. Each
    bucket is a condition on the status times a condition on the type, so the
    per-record sums give exactly the per-row buckets. NULL quantities add nothing,
    an empty sum is 0, and a SKU appears only if it has at least one paired row.
    """
    status = F.col("stock_status")
    per_record = detail.groupBy("stock_id").agg(
        F.sum(F.when(status.isin(*rules.real_stock_statuses), F.col("quantity"))).alias("real_part"),
        F.sum(F.when(status.isin(*rules.backordered_stock_statuses), F.col("quantity"))).alias("back_part"),
    )
    stype = F.col("stock_type")
    paired = header.select("stock_id", "l3_item_code", "stock_type").join(per_record, "stock_id", "inner")
    return paired.groupBy("l3_item_code").agg(
        null_to_zero(F.sum(F.when(stype.isin(*rules.real_stock_types), F.col("real_part")))).alias("real_stock_qty"),
        null_to_zero(F.sum(F.when(stype.isin(*rules.backordered_stock_types), F.col("back_part"))))
        .alias("backordered_stock_qty"),
    )
