"""Daily retail flash report on Spark.

From the order, booking and stock tables of any number of brand feeds, select
the orders of the current reporting window, assign them to trading days, total
sales and booked units per item, work out the remaining stock and publish the
result as a fully refreshed table.
"""

from .plans.report import ReportBuild, flash_report_history, flash_report_item, rank_in_reading_order, sort_report
from .rules import DEFAULT_RULES, ReportRules
from .sources.tables import DEFAULT_FEEDS, Feed, SourceTables, read_catalog_sources, read_sources

__all__ = [
    "ReportBuild", "flash_report_history", "flash_report_item", "rank_in_reading_order", "sort_report",
    "DEFAULT_RULES", "ReportRules", "DEFAULT_FEEDS", "Feed", "SourceTables",
    "read_catalog_sources", "read_sources",
]
