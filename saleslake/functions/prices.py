"""Price expressions.

A price is text in dollars with or without '$' and 'USD' markers. Every '$'
is removed, then every 'USD' (case-sensitive, in that order), and the rest,
with surrounding spaces, must be a decimal number with an optional exponent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from saleslake.functions.text import col_of

# A decimal number with optional sign and exponent, surrounding spaces allowed.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def strip_currency(c) -> Column:
    """Remove every '$', then every 'USD'."""
    return F.replace(F.replace(col_of(c), F.lit("$"), F.lit("")), F.lit("USD"), F.lit(""))


def price_is_number(c) -> Column:
    """True when the stripped text is a decimal number; NULL for NULL input."""
    return strip_currency(c).rlike(DECIMAL_PATTERN)


def try_price(c) -> Column:
    """The price as a double, or NULL when the text is not a number."""
    stripped = strip_currency(c)
    return F.when(stripped.rlike(DECIMAL_PATTERN), F.trim(stripped).cast("double"))


def strict_price(c) -> Column:
    """The price as a double; a non-NULL text that is not a number fails the job.

    Spark's own cast would also accept Java literals such as '12d' or
    '0x1p3', so the shape is checked before casting.
    """
    c = col_of(c)
    stripped = strip_currency(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(stripped.rlike(DECIMAL_PATTERN), F.trim(stripped).cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit("price is not a number: "), c)).cast("double"))
    )
