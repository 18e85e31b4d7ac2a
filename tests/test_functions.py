import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from saleslake.functions import (
    calendar_year_age,
    first_name_of,
    last_name_of,
    parse_trimmed_ymd,
    strict_price,
    trim_text,
    try_price,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_session_defaults_the_rules_rely_on(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    assert spark.conf.get("spark.sql.legacy.timeParserPolicy") == "CORRECTED"


def test_dates_in_the_accepted_shape(spark):
    got = one_column(spark, ["2022-09-01", "2022-9-1", " 2022-09-1 ", "\t2022-09-01\n"], parse_trimmed_ymd)
    assert got == [dt.date(2022, 9, 1)] * 4


@pytest.mark.parametrize(
    "text",
    ["2022/09/01", "2022-Sep-01", "2022-02-30", "2022-09", "2022", "2022-09-01 10:00:00", "22-09-01", "",
     "0000-01-01", "+12022-01-01", "01.09.2022", "N/A", "2022-09-31", None],
)
def test_dates_that_give_null(spark, text):
    assert one_column(spark, [text], parse_trimmed_ymd) == [None]


def test_prices_that_parse(spark):
    values = ["$12", "12$", "12USD", "12 USD", "1.2e1", "$ 12", " 12 ", "$12USD"]
    assert one_column(spark, values, strict_price) == [12.0] * len(values)
    assert one_column(spark, [None], strict_price) == [None]


@pytest.mark.parametrize("text", ["$", "1,200", "12usd", "12d", "12f", "0x1p3", "Infinity", "NaN"])
def test_prices_that_fail_the_load(spark, text):
    with pytest.raises((PySparkException, Py4JJavaError)):
        one_column(spark, [text], strict_price)
    assert one_column(spark, [text], try_price) == [None]


def test_trim_removes_unicode_whitespace(spark):
    wrapped = ["\ta b\t", "\ra b\r", "\na b\n", " a b ", " a b "]
    assert one_column(spark, wrapped, trim_text) == ["a b"] * len(wrapped)
    assert one_column(spark, [" ", None, "a  b"], trim_text) == ["", None, "a  b"]


def test_name_tokens(spark):
    names = ["Ann Lee", "Ann", "Dr. Ann Lee", "Ann  Lee", " Ann", "", None]
    firsts = one_column(spark, names, first_name_of)
    lasts = one_column(spark, names, last_name_of)
    assert list(zip(firsts, lasts)) == [
        ("Ann", "Lee"), ("Ann", None), ("Dr.", "Ann"), ("Ann", ""), ("", "Ann"), ("", None), (None, None),
    ]


def test_calendar_year_age(spark):
    df = spark.createDataFrame(
        [(dt.date(2002, 12, 31),), (dt.date(1991, 12, 31),), (None,)], "b date"
    )
    got = [r[0] for r in df.select(calendar_year_age(F.lit(dt.date(2022, 9, 5)), F.col("b"))).collect()]
    assert got == [20, 31, None]
