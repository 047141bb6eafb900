"""Column expressions shared by the operators: parsing, rounding, growth and labels."""

from apotheca.functions.calendar import (
    month_label,
    parse_us_date,
    quarter_label,
    us_date_text,
    weekday_name,
    whole_number,
)
from apotheca.functions.numeric import pct_change, round_half_up, share_pct
from apotheca.functions.labels import money_label, percent_label, period_label, two_decimal_text

__all__ = [
    "month_label",
    "money_label",
    "parse_us_date",
    "pct_change",
    "percent_label",
    "period_label",
    "quarter_label",
    "round_half_up",
    "share_pct",
    "two_decimal_text",
    "us_date_text",
    "weekday_name",
    "whole_number",
]
