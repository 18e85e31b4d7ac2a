"""Date expressions: the one accepted date format and calendar-year ages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from saleslake.functions.text import col_of, trim_text

# Year-month-day with a four-digit year from 0001, a one- or two-digit month
# and day, separated by dashes, and nothing else.
YMD_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_ymd(c) -> Column:
    """Read text as year-month-day; anything else, an impossible day or NULL gives NULL.

    The shape is checked first so that ``try_to_date`` never sees a time of
    day, a signed or five-digit year or a bare year, all of which it would
    otherwise accept.
    """
    c = col_of(c)
    return F.when(c.rlike(YMD_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def parse_trimmed_ymd(c) -> Column:
    """Trim surrounding Unicode whitespace, then read as year-month-day."""
    return parse_ymd(trim_text(c))


def calendar_year_age(on_date, birth_date) -> Column:
    """Difference of calendar years, so someone born 2002-12-31 is 20 on 2022-09-05."""
    return F.year(col_of(on_date)) - F.year(col_of(birth_date))


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(col_of(c), "month")


def day_of(ts) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(col_of(ts))
