"""The gold refresh and the repair of quarantined sales, against SQL and on made-up rows."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from saleslake.plans import gold_refresh, pipelines, repairs
from saleslake.plans.cleaning import type_profiles
from saleslake.schemas import LANDED_CUSTOMERS, LANDED_SALES
from saleslake.sources import Lakehouse, customer_rows, profile_lines, purchase_rows
from tests.oracle import assert_same_rows, rows_of_spark, rows_of_sql


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path), prefix=f"u{uuid.uuid4().hex[:8]}_")


@pytest.mark.parametrize("feeds", ["odd", "sf0001"])
def test_gold_changes(spark, lake, feeds, request):
    folder = request.getfixturevalue(feeds)
    rows, profiles = customer_rows(spark, folder), type_profiles(profile_lines(spark, folder))
    early = F.col("src_dir") < "2022-10-01"
    gold_refresh.refresh_gold(lake, rows.where(early), profiles, parts=4)
    changes = gold_refresh.refresh_gold(lake, rows.where(~early), profiles, parts=4)
    assert_same_rows(rows_of_spark(changes), rows_of_sql(folder, gold_refresh.GOLD_CHANGES_SQL))
    columns = ["client_id", *gold_refresh.RECORD]
    want = rows_of_spark(gold_refresh.gold_records(rows, profiles).select(*columns))
    assert_same_rows(rows_of_spark(lake.read("gold", "customers").select(*columns)), want)
    assert gold_refresh.refresh_gold(lake, rows, profiles, parts=4).count() == 0
    assert_same_rows(rows_of_spark(lake.read("gold", "customers").select(*columns)), want)


def test_late_old_rows_change_nothing(spark, lake):
    def rows(*given):
        return spark.createDataFrame([(i, "A", None, None, None, state, "d", "f", 2, dt.datetime(2022, 9, day)) for i, state, day in given], LANDED_CUSTOMERS)

    def refresh(*given):
        changes = gold_refresh.refresh_gold(lake, rows(*given), spark.createDataFrame([], "email string, birth_date date, phone_number string"), parts=2)
        return sorted((r.client_id, r.change, r.changed_fields, r.state) for r in changes.collect())

    assert refresh(("1", "Ohio", 1), ("2", None, 1), (None, "Utah", 1)) == [("1", "insert", [], "Ohio"), ("2", "insert", [], None)]
    assert refresh(("1", "Ohio", 9), ("2", "Utah", 2)) == [("2", "update", ["state"], "Utah")]
    assert refresh(("1", "Iowa", 5), ("2", None, 1)) == []
    assert refresh() == []
    assert sorted((r.client_id, r.state) for r in lake.read("gold", "customers").collect()) == [("1", "Ohio"), ("2", "Utah")]


@pytest.mark.parametrize("feeds", ["odd", "sf0001"])
def test_repairs(spark, lake, feeds, request):
    folder = request.getfixturevalue(feeds)
    sales, customers = purchase_rows(spark, folder), customer_rows(spark, folder)
    pipelines.quarantine_sales(lake, sales, customers)
    got = rows_of_spark(repairs.repair_quarantine(lake, sales, customers))
    assert_same_rows(got, rows_of_sql(folder, repairs.REPAIRED_SALES_SQL))
    released = sum(r[-1] for r in got)
    assert lake.read("quarantine", "released_sales").count() == released
    assert lake.read("quarantine", "sales").count() == len(got) - released
    assert not any(r.released for r in repairs.repair_quarantine(lake, sales, customers).collect())


def test_repairs_of_each_kind(spark, lake):
    day = dt.date(2022, 9, 5)
    lines = {
        ("7", "2022/9/05", "1"): ("7", day, True),
        ("7", " 5.9.2022 ", "1"): ("7", day, True),
        ("7", "2022-09-05 23:59:00", "1"): ("7", day, True),
        ("7", "2022-09-05 24:00:00", "1"): ("7", None, False),
        ("7", "2022-09-05  10:00:00", "1"): ("7", None, False),
        ("7", "30.2.2022", "1"): ("7", None, False),
        ("7", "5.9.22", "1"): ("7", None, False),
        (" 007\t", "2022-09-05", "1"): ("7", day, True),
        ("07", "2022-09-05", None): ("7", day, False),
        ("08", "2022-09-05", "1"): ("08", day, False),
        ("000", "2022-09-05", "1"): ("000", day, False),
        (None, None, "1"): (None, None, False),
    }
    at = dt.datetime(2022, 9, 6)
    sales = spark.createDataFrame([(i, d, "TV", p, "d", "f", n, at) for n, (i, d, p) in enumerate(lines)] * 2, LANDED_SALES)
    customers = spark.createDataFrame([(i, *[None] * 5, "d", "f", 2, at) for i in ("7", "7", None)], LANDED_CUSTOMERS)
    pipelines.quarantine_sales(lake, sales, customers)
    got = {r.line_no: (r.client_id, r.purchase_date, r.released) for r in repairs.repair_quarantine(lake, sales, customers).collect()}
    assert got == dict(enumerate(lines.values()))
