"""End-to-end runs of the load chain on small hand-written files.

All rows below are made up for the tests: ten sales, five customers and five
profiles chosen so that each cleaning and matching rule decides one row.
"""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from saleslake.operators.merge import MergeConflictError
from saleslake.plans import pipelines
from saleslake.sources.files import scan_landing
from saleslake.sources.lakehouse import Lakehouse

SALES = """CustomerId,PurchaseDate,Product,Price
1,2022-09-01,TV,$500
1," 2022-9-10 ",TV,450USD
2,2022-09-05,TV,300.5$
2,2022-09-11,TV,300
3,2022-09-05,TV,200 USD
4,2022-09-05,TV,100
5,2022-09-05,TV,
5,2022/09/05,TV,100
5,2022-09-05,tv,100
9,2022-09-05,TV,100
"""

CUSTOMERS = """Id,FirstName,LastName,Email,RegistrationDate,State
1," Ann ",Lee,ann@example.com,2022-08-1,Idaho
2,,,bo@example.com,2022-08-02,
3," ",Ray," cy@example.com ",2022/08/03,Iowa
4,Di,Fox,di@example.com,2022-08-04,Iowa
5,,,ed@example.com,2022-08-05,Utah
"""

PROFILES = """{"email":"ann@example.com","full_name":"Anna Li","state":"Ohio","birth_date":"2002-12-31","phone_number":"555-0101"}
{"email":"bo@example.com","full_name":"Dr. Bo Kim","state":"Idaho","birth_date":"1992-01-01","phone_number":"555-0102"}
{"email":"cy@example.com","full_name":"Cy Ray","state":"Iowa","birth_date":"1991-12-31","phone_number":"555-0103"}
{"email":"DI@example.com","full_name":"Di Fox","state":"Iowa","birth_date":"1997-05-05","phone_number":"555-0104"}
{"email":"ed@example.com","full_name":"Ed","state":"Utah","birth_date":"1998-03-03","phone_number":"555-0105"}
"""

# A failed Spark job surfaces either as a PySpark error or as the raw JVM error.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

REPORT = {"start": dt.date(2022, 9, 1), "end": dt.date(2022, 9, 10)}


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.fixture()
def files():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(f"{root}/sales/2022-09-12/sales.csv", SALES)
    write(f"{root}/customers/2022-09-12/customers.csv", CUSTOMERS)
    write(f"{root}/profiles/users.json", PROFILES)
    return {
        "root": root,
        "sales": f"{root}/sales/*/*.csv",
        "customers": f"{root}/customers/*/*.csv",
        "profiles": f"{root}/profiles/*.json",
    }


@pytest.fixture()
def lake(spark, scratch):
    return Lakehouse(spark, f"{scratch}/lake-{uuid.uuid4().hex[:8]}", prefix=f"t{uuid.uuid4().hex[:8]}_")


def report(lake):
    return [tuple(r) for r in pipelines.top_state_report(lake, **REPORT).collect()]


def run_chain(lake, files):
    return pipelines.daily_refresh(lake, files["sales"], files["customers"], files["profiles"], **REPORT)


def test_golden_run(lake, files):
    assert [tuple(r) for r in run_chain(lake, files).collect()] == [("Idaho", 3)]
    sales = [tuple(r) for r in lake.read("silver", "sales").collect()]
    assert len(sales) == 10
    assert ("5", None, "TV", 100.0) in sales and ("5", dt.date(2022, 9, 5), "TV", None) in sales
    gold = {r["client_id"]: r for r in lake.read("gold", "customers").collect()}
    assert lake.read("gold", "customers").columns == [
        "client_id", "first_name", "last_name", "birth_date", "email", "registration_date", "state", "phone_number",
    ]
    assert (gold["1"]["first_name"], gold["1"]["birth_date"]) == ("Ann", dt.date(2002, 12, 31))
    assert (gold["2"]["first_name"], gold["2"]["last_name"], gold["2"]["state"]) == ("Dr.", "Bo", "Idaho")
    assert (gold["3"]["first_name"], gold["3"]["registration_date"], gold["3"]["email"]) == ("", None, "cy@example.com")
    assert (gold["4"]["birth_date"], gold["4"]["phone_number"]) == (None, None)
    assert (gold["5"]["first_name"], gold["5"]["last_name"]) == ("Ed", None)


def test_rerunning_sales_doubles_the_report(lake, files):
    run_chain(lake, files)
    pipelines.sales_to_silver(lake, files["sales"])
    assert lake.read("silver", "sales").count() == 20
    assert report(lake) == [("Idaho", 6)]


def test_rerunning_gold_squares_the_count(lake, files):
    run_chain(lake, files)
    pipelines.customers_to_gold(lake)
    assert lake.read("gold", "customers").count() == 10
    assert report(lake) == [("Idaho", 12)]


def test_rerunning_customers_reinserts_null_states_and_erases_fills(lake, files):
    run_chain(lake, files)
    pipelines.customers_to_silver(lake, files["customers"])
    rows = lake.read("silver", "customers").collect()
    assert len(rows) == 6
    assert sorted((r["state"] or "") for r in rows if r["client_id"] == "2") == ["", "Idaho"]
    assert [r["first_name"] for r in rows if r["client_id"] == "5"] == [None]


def test_customers_and_profiles_again_then_fresh_gold(spark, files, scratch):
    lake = Lakehouse(spark, f"{scratch}/lake-{uuid.uuid4().hex[:8]}", prefix=f"t{uuid.uuid4().hex[:8]}_")
    run_chain(lake, files)
    pipelines.customers_to_silver(lake, files["customers"])
    pipelines.profiles_to_silver(lake, files["profiles"])
    pipelines.profiles_backfill(lake)
    fresh = Lakehouse(spark, lake.root, prefix=lake.prefix)
    spark.sql(f"DROP TABLE {fresh.name('gold', 'customers')}")
    pipelines.customers_to_gold(fresh)
    assert report(fresh) == [("Idaho", 6)]


def test_matched_duplicates_fail_and_leave_the_table(lake, files):
    pipelines.customers_to_silver(lake, files["customers"])
    before = sorted((tuple(r) for r in lake.read("silver", "customers").collect()), key=repr)
    write(files["root"] + "/customers/2022-09-13/again.csv", CUSTOMERS)
    with pytest.raises(MergeConflictError):
        pipelines.customers_to_silver(lake, files["customers"])
    assert sorted((tuple(r) for r in lake.read("silver", "customers").collect()), key=repr) == before


def test_bad_price_fails_the_append_and_adds_nothing(lake, files):
    pipelines.sales_to_silver(lake, files["sales"])
    write(files["root"] + "/sales/2022-09-13/bad.csv", "CustomerId,PurchaseDate,Product,Price\n1,2022-09-01,TV,12usd\n")
    with pytest.raises(SPARK_ERRORS):
        pipelines.sales_to_silver(lake, files["sales"])
    assert lake.read("silver", "sales").count() == 10


def test_headers_differ_columns_bind_by_position(lake, files):
    write(files["root"] + "/sales/2022-09-13/other.csv", "a,b,c,d\n7,2022-09-02,Radio,\"1\"\"2\"\n")
    pipelines.sales_to_bronze(lake, files["sales"])
    rows = [tuple(r) for r in lake.read("bronze", "sales").where("CustomerId = '7'").collect()]
    assert rows == [("7", "2022-09-02", "Radio", '1"2')]


@pytest.mark.parametrize("line", ["1,2022-09-01,TV", "1,2022-09-01,TV,5,extra"])
def test_ragged_line_fails_and_keeps_old_bronze(lake, files, line):
    pipelines.sales_to_bronze(lake, files["sales"])
    write(files["root"] + "/sales/2022-09-13/ragged.csv", "CustomerId,PurchaseDate,Product,Price\n" + line + "\n")
    with pytest.raises(SPARK_ERRORS):
        pipelines.sales_to_bronze(lake, files["sales"])
    assert lake.read("bronze", "sales").count() == 10


def test_replace_twice_keeps_one_copy_and_append_adds(lake, files):
    pipelines.sales_to_bronze(lake, files["sales"])
    pipelines.sales_to_bronze(lake, files["sales"])
    assert lake.read("bronze", "sales").count() == 10
    pipelines.sales_to_silver(lake, files["sales"])
    pipelines.sales_to_silver(lake, files["sales"])
    assert lake.read("silver", "sales").count() == 20


def test_create_keeps_existing_rows(lake, files):
    from saleslake.schemas import SILVER_SALES

    pipelines.sales_to_silver(lake, files["sales"])
    lake.ensure("silver", "sales", SILVER_SALES)
    assert lake.read("silver", "sales").count() == 10


def test_profile_quarantine_and_json_rules(lake, files):
    write(
        files["root"] + "/profiles/more.json",
        '{"email":"zz@example.com","birth_date":"1990-13-01","extra":1}\n'
        '{"email":"yy@example.com","full_name":"Y Y","birth_date":"31/12/1990"}\n',
    )
    pipelines.profiles_to_silver(lake, files["profiles"])
    rows = {r["email"]: r for r in lake.read("silver", "user_profiles").collect()}
    assert len(rows) == 7 and rows["zz@example.com"]["full_name"] is None
    assert rows["zz@example.com"]["birth_date"] is None
    bad = sorted(tuple(r) for r in lake.read("quarantine", "user_profiles").collect())
    assert bad == [("more.json", 1, "1990-13-01"), ("more.json", 2, "31/12/1990")]


def test_glob_without_match_fails(lake, files):
    with pytest.raises(SPARK_ERRORS):
        pipelines.sales_to_bronze(lake, files["root"] + "/nothing/*/*.csv")


def test_same_file_name_in_two_folders_is_read_twice(spark, files):
    write(files["root"] + "/sales/2022-09-13/sales.csv", SALES)
    rows = scan_landing(spark, files["root"] + "/sales").groupBy("src_dir", "src_file").count().collect()
    assert sorted((r["src_dir"], r["src_file"], r["count"]) for r in rows) == [
        ("2022-09-12", "sales.csv", 10), ("2022-09-13", "sales.csv", 10),
    ]


def test_month_layout_reads_one_folder_per_month(lake, files):
    pipelines.sales_to_silver(lake, files["sales"])
    pipelines.layout_sales_by_month(lake)
    pipelines.layout_sales_by_month(lake)
    table = lake.read("silver", "sales_by_month")
    assert table.count() == 10
    plan = table.where("purchase_month = DATE'2022-09-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in plan


def test_dumps_one_at_a_time_equal_the_one_pass_result(spark, files, scratch):
    write(files["root"] + "/customers/2022-09-13/customers.csv",
          "Id,FirstName,LastName,Email,RegistrationDate,State\n1,Anne,Lee,ann@example.com,2022-08-01,Idaho\n"
          "1,Anna,Lee,ann@example.com,2022-08-01,Idaho\n4,Di,Fox,di@example.com,2022-08-04,Ohio\n")
    results = []
    for one in (True, False):
        lake = Lakehouse(spark, f"{scratch}/lake-{uuid.uuid4().hex[:8]}", prefix=f"t{uuid.uuid4().hex[:8]}_")
        pipelines.customer_dumps_in_order(lake, files["root"] + "/customers", one_at_a_time=one)
        results.append(sorted((tuple(r) for r in lake.read("silver", "customers").collect()), key=repr))
    assert results[0] == results[1]
    assert [r[1] for r in results[0] if r[0] == "1"] == ["Anna"]


def test_replacing_a_partitioned_table_leaves_no_old_partition(lake):
    from pyspark.sql.types import IntegerType, StructField, StructType

    schema = StructType([StructField("n", IntegerType()), StructField("month", IntegerType())])
    for rows in ([(1, 9), (2, None)], [(3, 10)], [(4, 10)]):
        lake.replace("silver", "by_month", lake.spark.createDataFrame(rows, schema), schema, partition_by=("month",))
        assert [tuple(r) for r in lake.read("silver", "by_month").orderBy("n").collect()] == rows


def test_only_whole_resent_files_are_dropped(spark):
    # Made-up lines: the second file repeats a purchase beside a new one, the third only resends the first.
    from saleslake.plans.corrections import first_deliveries

    lines = [("a.csv", "TV"), ("a.csv", "PC"), ("b.csv", "TV"), ("b.csv", "Radio"), ("c.csv", "PC"), ("c.csv", "TV")]
    rows = [("1", "2022-09-01", product, None, "d", file, i, f"2022-09-01 0{'abc'.index(file[0])}:00:00") for i, (file, product) in enumerate(lines)]
    frame = spark.createDataFrame(rows, "CustomerId string, PurchaseDate string, Product string, Price string, src_dir string, src_file string, line_no long, landed_at string")
    assert sorted(r.line_no for r in first_deliveries(frame).collect()) == [0, 1, 2, 3]
