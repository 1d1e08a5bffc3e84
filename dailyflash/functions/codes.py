"""Code derivations of the report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_code(code: Column) -> Column:
    """A region or brand code in upper case; spaces are kept and NULL stays NULL."""
    return F.upper(code)


def item_code(l1_item_code: Column, color: Column, size: Column, pattern_length: Column) -> Column:
    """Display item code ``<l1>-<colour>-<size>-<length>``; NULL if any part is NULL.

    ``concat`` rather than ``concat_ws``, which would skip NULL parts and give a
    shorter code for accessories without a length.
    """
    dash = F.lit("-")
    return F.concat(l1_item_code, dash, color, dash, size, dash, pattern_length)
