"""Column expressions shared by the operators. All are built-in Spark functions."""

from ridelens.functions.dates import (
    align_to_year,
    day_of_week,
    hour_floor,
    is_month_text,
    month_name,
    parse_month,
    ts_literal,
    weekday_name,
)
from ridelens.functions.numbers import (
    classify_breaks,
    format_count,
    format_dollars,
    format_percent,
    label_order,
    power_of_ten_class,
    row_sum,
    safe_div,
)

__all__ = [
    "align_to_year",
    "day_of_week",
    "hour_floor",
    "is_month_text",
    "month_name",
    "parse_month",
    "ts_literal",
    "weekday_name",
    "classify_breaks",
    "format_count",
    "format_dollars",
    "format_percent",
    "label_order",
    "power_of_ten_class",
    "row_sum",
    "safe_div",
]
