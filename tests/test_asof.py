"""The as-of join against a search over all rows, and buyers' states at purchase."""

import datetime as dt
import random

import pytest

from saleslake.operators import asof
from saleslake.operators.asof import join_last_before
from saleslake.plans.residence import with_state_at_purchase
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_equals_a_search_over_all_rows(spark, partitions):
    rng = random.Random(partitions)
    keys = ["a"] * 6 + ["b", "c", "d", None]
    rows = [(rng.choice(keys), rng.choice([None, *range(30)]), i, [i]) for i in range(400)]
    rows += rows[:20]
    reference = [(rng.choice(["a", "b", "d", "e", None]), rng.choice([None, *range(30)]), i, rng.choice([None, "x", "y", "z"])) for i in range(60)]

    def found(key, time):
        earlier = [r for r in reference if key is not None and time is not None and r[0] == key and r[1] is not None and r[1] <= time]
        return max(earlier, key=lambda r: (r[1], r[2]))[3] if earlier else None

    left = spark.createDataFrame(rows, "key string, time int, _time int, list array<int>")
    right = spark.createDataFrame(reference, "key string, time int, number int, value string")
    got = join_last_before(left, right, "key", "time", ["number"], ["value"], partitions).collect()
    assert_same_rows([(*r[:3], tuple(r[3]), r[4]) for r in got], [(*r[:3], tuple(r[3]), found(r[0], r[1])) for r in rows])


def test_empty_sides(spark):
    left = spark.createDataFrame([("a", 1)], "key string, time int")
    right = spark.createDataFrame([("a", 1, 1, "x")], "key string, time int, number int, value string")
    assert [tuple(r) for r in join_last_before(left, right.limit(0), "key", "time", ["number"], ["value"]).collect()] == [("a", 1, None)]
    assert join_last_before(left.limit(0), right, "key", "time", ["number"], ["value"]).count() == 0


def test_state_of_the_purchase_day(spark):
    def at(day, hour=12):
        return dt.datetime(2022, 9, day, hour)

    customers = spark.createDataFrame(
        [("1", "Ohio", at(3), "d1", "a", 2), ("1", "Ohio", at(3), "d1", "a", 2), ("1", None, at(5, 23), "d2", "a", 2), ("1", "Utah", at(5, 23), "d2", "a", 3), ("2", None, at(8), "d3", "a", 2), ("2", "Iowa", at(9), "d4", "a", 2)],
        "client_id string, state string, landed_at timestamp_ntz, src_dir string, src_file string, line_no long",
    )
    sales = [("1", 1, "Ohio"), ("1", 4, "Ohio"), ("1", 4, "Ohio"), ("1", 5, "Utah"), ("2", 1, None), ("2", 30, "Iowa"), ("3", 5, None), (None, 5, None), ("1", None, None)]
    rows = [(client, day and dt.date(2022, 9, day), "TV", 5.0) for client, day, _ in sales]
    table = spark.createDataFrame(rows, "client_id string, purchase_date date, product_name string, price double")
    got = [tuple(r) for r in with_state_at_purchase(table, customers).collect()]
    assert_same_rows(got, [(*row, sale[2]) for row, sale in zip(rows, sales)])


def test_large_tables_are_sorted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(asof, "ROWS_PER_TASK", 100)
    left = spark.range(2000).selectExpr("'a' AS key", "id AS time")
    right = spark.range(0, 2000, 100).selectExpr("'a' AS key", "id AS time", "id AS value")
    joined = join_last_before(left, right, "key", "time", ["value"], ["value"])
    assert joined.rdd.getNumPartitions() > 20
    assert all(r.value == r.time // 100 * 100 for r in joined.collect())
