"""Column expressions of the report (time rules, codes, measures)."""

from .clock import (
    ReportWindow,
    anchor_time_of_day,
    business_date,
    format_to_second,
    ntz,
    parse_wall_time,
    run_time_of_window,
    shift_days,
    to_local_time,
    window_closing_on,
    window_date,
    window_for_run,
)
from .codes import item_code, upper_code
from .measures import (
    backordered_stock,
    counted_quantity,
    money,
    null_to_zero,
    real_stock,
    remaining_stock,
)

__all__ = [
    "ReportWindow", "anchor_time_of_day", "business_date", "format_to_second", "ntz",
    "parse_wall_time", "run_time_of_window", "shift_days", "to_local_time",
    "window_closing_on", "window_date", "window_for_run", "item_code", "upper_code",
    "backordered_stock", "counted_quantity", "money", "null_to_zero", "real_stock",
    "remaining_stock",
]
