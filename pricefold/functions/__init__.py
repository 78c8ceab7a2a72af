"""Column-level helpers: pure expressions that stay inside whole-stage codegen."""

from pricefold.functions.columns import (
    calendar_columns,
    delay_days,
    is_nan,
    month_name,
    nan_to_null,
    title_case,
)
from pricefold.functions.text import fill_template, template_parts

__all__ = [
    "calendar_columns",
    "delay_days",
    "fill_template",
    "is_nan",
    "month_name",
    "nan_to_null",
    "template_parts",
    "title_case",
]
