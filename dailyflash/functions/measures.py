"""Measure expressions of the report: conditional quantities, money and stock."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..rules import DEFAULT_RULES, ReportRules

MONEY_TYPE = "decimal(18,2)"


def counted_quantity(quantity: Column, stock_type: Column, counted_types: tuple[str, ...]) -> Column:
    """The booked quantity when its stock type counts, else 0 (a NULL quantity stays NULL)."""
    return F.when(stock_type.isin(*counted_types), quantity).otherwise(F.lit(0))


def real_stock(quantity: Column, stock_type: Column, stock_status: Column,
               rules: ReportRules = DEFAULT_RULES) -> Column:
    """The part of a stock quantity that is real stock, else 0."""
    cond = stock_status.isin(*rules.real_stock_statuses) & stock_type.isin(*rules.real_stock_types)
    return F.when(cond, quantity).otherwise(F.lit(0))


def backordered_stock(quantity: Column, stock_type: Column, stock_status: Column,
                      rules: ReportRules = DEFAULT_RULES) -> Column:
    """The part of a stock quantity that is backordered stock, else 0."""
    cond = (stock_status.isin(*rules.backordered_stock_statuses)
            & stock_type.isin(*rules.backordered_stock_types))
    return F.when(cond, quantity).otherwise(F.lit(0))


def null_to_zero(value: Column, zero: int | Decimal = 0) -> Column:
    """0 in place of NULL, keeping the value's type (use a ``Decimal`` zero for money)."""
    return F.coalesce(value, F.lit(zero))


def money(total: Column) -> Column:
    """A summed amount rounded once to 2 places, halves away from zero, 0.00 when NULL.

    ``round`` on a decimal rounds half up; ``bround`` would round half to even.
    """
    return null_to_zero(F.round(total, 2), Decimal("0.00")).cast(MONEY_TYPE)


def remaining_stock(real: Column, backordered: Column, booked: Column) -> Column:
    """Real plus backordered stock minus the booked units; NULL stock stays NULL, never clamped."""
    return real + backordered - booked
