"""Column expressions for the cleaning rules of the loads."""

from saleslake.functions.dates import (
    YMD_PATTERN,
    calendar_year_age,
    day_of,
    month_start,
    parse_trimmed_ymd,
    parse_ymd,
)
from saleslake.functions.prices import (
    DECIMAL_PATTERN,
    price_is_number,
    strict_price,
    strip_currency,
    try_price,
)
from saleslake.functions.text import (
    col_of,
    digits_only,
    first_name_of,
    is_blank,
    keyed_digest,
    last_name_of,
    name_tokens,
    normal_form,
    trim_text,
)

__all__ = [
    "DECIMAL_PATTERN",
    "YMD_PATTERN",
    "calendar_year_age",
    "col_of",
    "day_of",
    "digits_only",
    "first_name_of",
    "is_blank",
    "keyed_digest",
    "last_name_of",
    "month_start",
    "name_tokens",
    "normal_form",
    "parse_trimmed_ymd",
    "parse_ymd",
    "price_is_number",
    "strict_price",
    "strip_currency",
    "trim_text",
    "try_price",
]
