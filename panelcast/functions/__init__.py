"""Column-to-column functions: calendar features, numeric parsing, labels, bounds.

Each returns a Spark ``Column`` built from native expressions, so it stays inside
whole-stage code generation wherever it is used.
"""

from panelcast.functions.bounds import clip_lower, constrain_columns, wrap_degrees
from panelcast.functions.calendar import (
    approx_day_of_year,
    cyclical,
    date_key,
    month_day_key,
    pseudo_weekday,
    season,
)
from panelcast.functions.labels import category_string
from panelcast.functions.numeric import nan_to_null, parse_decimal_text, truncate_to_int_column

__all__ = [
    "approx_day_of_year",
    "category_string",
    "constrain_columns",
    "cyclical",
    "date_key",
    "month_day_key",
    "nan_to_null",
    "parse_decimal_text",
    "pseudo_weekday",
    "season",
    "truncate_to_int_column",
]
