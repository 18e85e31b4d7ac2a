"""The TV report kept current against a full count after every run."""

import datetime as dt
import uuid

import pytest

from saleslake.plans import kept_report
from saleslake.plans.cleaning import type_profiles
from saleslake.sources import Lakehouse, customer_rows, profile_lines, purchase_rows
from tests.oracle import assert_same_rows, rows_of_spark, rows_of_sql


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path), prefix=f"k{uuid.uuid4().hex[:8]}_")


def test_equals_a_full_count_after_every_run(spark, odd, lake):
    feeds = purchase_rows(spark, odd), customer_rows(spark, odd), type_profiles(profile_lines(spark, odd))
    want = rows_of_sql(odd, kept_report.KEPT_REPORT_SQL)
    assert_same_rows(rows_of_spark(kept_report.keep_report(lake, *feeds)), want)


def test_buyers_who_move_or_become_known(spark, lake):
    def sales(*clients):
        return spark.createDataFrame([(c, "2022-09-05", "TV", "5") for c in clients], "CustomerId string, PurchaseDate string, Product string, Price string")

    def customers(*rows):
        all_rows = [(i, None, None, email, None, state, "d", "f", 2, dt.datetime(2022, 9, day)) for i, email, state, day in rows]
        return spark.createDataFrame(all_rows, "Id string, FirstName string, LastName string, Email string, RegistrationDate string, State string, src_dir string, src_file string, line_no long, landed_at timestamp_ntz")

    def counts(run):
        rows = lake.read("report", "state_counts").where(f"run = '{run}'").collect()
        return {r.state: (r.total_sales, r.change) for r in rows}

    born = dt.date(2000, 1, 1)
    kept_report.start_report(lake, spark.createDataFrame([("a@x", born), ("b@x", born), ("old@x", dt.date(1950, 1, 1))], "email string, birth_date date"))
    runs = {
        "2022-08": (sales("1", "1", "2"), customers(("1", "a@x", "Ohio", 1)), {"Ohio": (2, 2)}),
        "2022-09": (sales("1"), customers(("1", "a@x", None, 2), ("2", "b@x", "Ohio", 2), ("1", "a@x", "Utah", 1)), {None: (3, 3), "Ohio": (1, -1)}),
        "2022-10": (sales(), customers(("2", "old@x", "Ohio", 3)), {None: (3, 0)}),
        "2022-11": (sales("2", None, "9"), customers(), {None: (3, 0)}),
    }
    for run in [*runs, "2022-09", "2022-11"]:
        kept_report.update_report(lake, run, *runs[run][:2])
        assert counts(run) == runs[run][2]
    assert all(counts(run) == want for run, (_, _, want) in runs.items())
