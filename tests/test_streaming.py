"""Streams over files that arrive in two waves, stopped and resumed, against the batch jobs."""

import datetime as dt
import os
import tempfile
import uuid
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from saleslake.plans.analytics import silver_sales
from saleslake.plans.customers import latest_customer_snapshot
from saleslake.sources.lakehouse import Lakehouse
from saleslake.streaming import customers as cs
from saleslake.streaming import sales as ss


def arrivals(spark, feeds_dir, table):
    """One Parquet file of landed rows per landing folder, named and timed by arrival."""
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pdf = spark.read.parquet(f"{feeds_dir}/{table}.parquet").toPandas()
    files = []
    for folder, group in pdf.groupby("src_dir"):
        first = group["landed_at"].min()
        path = os.path.join(staging, f"{first:%Y%m%dT%H%M%S}-{folder}.parquet")
        fields = [pa.field(c, pa.int64() if c == "line_no" else pa.timestamp("us") if c == "landed_at" else pa.string())
                  for c in group.columns]
        pq.write_table(pa.Table.from_pandas(group, schema=pa.schema(fields), preserve_index=False), path)
        os.utime(path, (first.timestamp(), first.timestamp()))
        files.append(path)
    return sorted(files)


def run_in_two_waves(files, source, start):
    os.makedirs(source, exist_ok=True)
    half = len(files) // 2
    for wave in (files[:half], files[half:]):
        for path in wave:
            os.link(path, os.path.join(source, os.path.basename(path)))
        for q in start():
            q.awaitTermination()
            assert q.exception() is None


@pytest.fixture(scope="module")
def sales_files(spark, sf0001):
    return arrivals(spark, sf0001, "purchase_rows")


def test_stream_to_silver_equals_one_batch_load(spark, sf0001, sales_files, scratch):
    base = f"{scratch}/stream-{uuid.uuid4().hex[:8]}"
    run_in_two_waves(
        sales_files, f"{base}/src",
        lambda: [ss.start_sales_to_silver(ss.landed_sales_stream(spark, f"{base}/src", 5), f"{base}/out", f"{base}/cp")],
    )
    got = Counter(map(tuple, spark.read.parquet(f"{base}/out").collect()))
    assert got == Counter(map(tuple, silver_sales(spark, sf0001).collect()))


def test_stream_dedup_keeps_one_copy_per_line(spark, sf0001, sales_files, scratch):
    base = f"{scratch}/stream-{uuid.uuid4().hex[:8]}"
    run_in_two_waves(
        sales_files, f"{base}/src",
        lambda: [ss.start_dedup_lines(ss.landed_sales_stream(spark, f"{base}/src", 5), f"{base}/out", f"{base}/cp")],
    )
    got = spark.read.parquet(f"{base}/out")
    want = spark.read.parquet(f"{sf0001}/purchase_rows.parquet").distinct()
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_seen_line_ids_are_kept_on_disk(spark, sales_files, scratch):
    base = f"{scratch}/stream-{uuid.uuid4().hex[:8]}"
    os.makedirs(f"{base}/src")
    os.link(sales_files[0], f"{base}/src/a.parquet")
    for name, start in (("lines", ss.start_dedup_lines), ("alerts", ss.start_late_line_alerts)):
        query = start(ss.landed_sales_stream(spark, f"{base}/src"), f"{base}/{name}", f"{base}/{name}-cp")
        query.awaitTermination()
        assert "rocksdbCommitFlushLatency" in query.recentProgress[0]["stateOperators"][0]["customMetrics"]
    assert spark.conf.get(ss.STATE_STORE, None) is None


def test_dedup_begun_with_ids_in_memory_resumes(spark, sales_files, scratch):
    base = f"{scratch}/stream-{uuid.uuid4().hex[:8]}"
    os.makedirs(f"{base}/src")
    memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    for name, store in (("a", memory), ("b", None)):
        os.link(sales_files[0], f"{base}/src/{name}.parquet")
        if store:
            spark.conf.set(ss.STATE_STORE, store)
        try:
            ss.start_dedup_lines(ss.landed_sales_stream(spark, f"{base}/src"), f"{base}/out", f"{base}/cp").awaitTermination()
        finally:
            spark.conf.unset(ss.STATE_STORE)
    assert spark.read.parquet(f"{base}/out").count() == spark.read.parquet(sales_files[0]).distinct().count()


def test_stream_totals_and_daily_counts(spark, sf0001, sales_files, scratch):
    base = f"{scratch}/stream-{uuid.uuid4().hex[:8]}"
    lake = Lakehouse(spark, f"{base}/lake", prefix=f"s{uuid.uuid4().hex[:8]}_")

    def start():
        stream = ss.landed_sales_stream(spark, f"{base}/src", 5)
        return [ss.start_product_totals(stream, lake, f"{base}/cp1"), ss.start_daily_product_counts(stream, f"{base}/daily", f"{base}/cp2")]

    run_in_two_waves(sales_files, f"{base}/src", start)
    totals = {r[0]: (r[1], r[2]) for r in lake.read("gold", "product_totals").collect()}
    sales = silver_sales(spark, sf0001)
    per_product = sales.groupBy("product_name").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("r"))
    want = {r[0]: (r[1], r[2]) for r in per_product.collect()}
    assert totals.keys() == want.keys()
    assert all(totals[k][0] == want[k][0] and abs((totals[k][1] or 0) - (want[k][1] or 0)) < 1e-6 for k in want)
    counts = ss.daily_product_counts(spark, f"{base}/daily")
    dropped = ss.dropped_late_lines(spark, f"{base}/daily").first()["dropped_late"]
    assert counts.agg({"sales": "sum"}).first()[0] + dropped == sales.where("purchase_date IS NOT NULL").count()
    closed, last = ss.closed_days(spark, f"{base}/daily"), spark.read.parquet(f"{sf0001}/purchase_rows.parquet").agg({"landed_at": "max"}).first()[0]
    final = counts.where(F.date_add("purchase_date", 4) <= F.lit(last.date()))
    key = ["purchase_date", "product_name", "sales"]
    assert 0 < closed.count() and Counter(map(tuple, closed.select(key).collect())) == Counter(map(tuple, final.select(key).collect()))


def test_a_future_purchase_date_changes_no_other_day(spark, scratch):
    # Made-up landed lines, one file a day; the first one holds a mistyped year.
    base = f"{scratch}/future-{uuid.uuid4().hex[:8]}"
    for day, dates in ((1, ["2032-09-01", "2022-09-01"]), (2, ["2022-09-02"]), (3, ["2022-09-03", "2022-08-01"])):
        rows = [("1", date, "TV", "5", f"d{day}", "a.csv", i, f"2022-09-0{day} 12:00:00") for i, date in enumerate(dates)]
        frame = spark.createDataFrame(rows, "CustomerId string, PurchaseDate string, Product string, Price string, src_dir string, src_file string, line_no long, landed_at string")
        frame.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(f"{base}/src")
        query = ss.start_daily_product_counts(ss.landed_sales_stream(spark, f"{base}/src"), f"{base}/daily", f"{base}/cp")
        query.awaitTermination()
    got = {str(r.purchase_date): (r.sales, r.revenue) for r in ss.daily_product_counts(spark, f"{base}/daily").collect()}
    assert got == dict.fromkeys(["2022-09-01", "2022-09-02", "2022-09-03", "2032-09-01"], (1, 5.0))
    assert ss.dropped_late_lines(spark, f"{base}/daily").first()[0] == 1
    assert ss.closed_days(spark, f"{base}/daily").count() == 0


def test_stream_customer_snapshot_equals_batch(spark, sf0001, scratch):
    base = f"{scratch}/stream-{uuid.uuid4().hex[:8]}"
    files = arrivals(spark, sf0001, "customer_rows")
    run_in_two_waves(
        files, f"{base}/src",
        lambda: [cs.start_customer_snapshot(cs.landed_customers_stream(spark, f"{base}/src", 3), f"{base}/snap", f"{base}/cp")],
    )
    got = Counter(map(tuple, cs.snapshot_view(spark, f"{base}/snap").collect()))
    assert got == Counter(map(tuple, latest_customer_snapshot(spark, sf0001).collect()))


def test_incremental_load_takes_each_file_once(spark, scratch):
    # Made-up sales files arriving in three runs; the third run's file has a bad price at first.
    base = f"{scratch}/incr-{uuid.uuid4().hex[:8]}"
    header = "CustomerId,PurchaseDate,Product,Price\n"

    def land(folder, name, body):
        os.makedirs(f"{base}/land/{folder}", exist_ok=True)
        with open(f"{base}/land/{folder}/{name}", "w") as f:
            f.write(header + body)

    def run():
        ss.load_new_sales_files(spark, f"{base}/land/*/*.csv", f"{base}/silver", f"{base}/loaded")
        return Counter(map(tuple, spark.read.parquet(f"{base}/silver").collect()))

    land("d1", "a.csv", "1,2022-09-01,TV,$5\n1,2022-09-01,TV,$5\n")
    land("d2", "a.csv", "2,2022-09-02,TV,6USD\n")
    first = run()
    assert sum(first.values()) == 3
    assert run() == first
    land("d3", "b.csv", "3,2022-09-03,TV,7usd\n")
    with pytest.raises(Exception):
        run()
    assert Counter(map(tuple, spark.read.parquet(f"{base}/silver").collect())) == first


def test_bad_price_stops_the_stream_without_committing(spark, scratch):
    # Made-up landed lines: the second file carries a price that is not a number.
    base = f"{scratch}/badprice-{uuid.uuid4().hex[:8]}"
    os.makedirs(f"{base}/src", exist_ok=True)
    schema = pa.schema([pa.field(c, pa.int64() if c == "line_no" else pa.timestamp("us") if c == "landed_at" else pa.string())
                        for c in ["CustomerId", "PurchaseDate", "Product", "Price", "src_dir", "src_file", "line_no", "landed_at"]])
    import pandas as pd

    def land(name, price, when):
        pdf = pd.DataFrame([{"CustomerId": "1", "PurchaseDate": "2022-09-01", "Product": "TV", "Price": price,
                             "src_dir": name, "src_file": f"{name}.csv", "line_no": 2, "landed_at": pd.Timestamp(when)}])
        path = f"{base}/src/{name}.parquet"
        pq.write_table(pa.Table.from_pandas(pdf, schema=schema, preserve_index=False), path)
        os.utime(path, (pd.Timestamp(when).timestamp(),) * 2)

    def run():
        q = ss.start_sales_to_silver(ss.landed_sales_stream(spark, f"{base}/src", 1), f"{base}/out", f"{base}/cp")
        try:
            q.awaitTermination()
        except StreamingQueryException as error:
            return error
        return q.exception()

    land("d1", "$5", "2022-09-01")
    assert run() is None
    land("d2", "5 dollars", "2022-09-02")
    assert run() is not None
    assert [tuple(r) for r in spark.read.parquet(f"{base}/out").select("price").collect()] == [(5.0,)]


def test_old_files_are_loaded_in_later_runs(spark, tmp_path):
    import os
    import time

    from saleslake.streaming.sales import load_new_sales_files

    (tmp_path / "in" / "d").mkdir(parents=True)
    for name, days in (("new", 0), ("old", 30)):
        path = tmp_path / "in" / "d" / f"{name}.csv"
        path.write_text(f"CustomerId,PurchaseDate,Product,Price\n{name},2022-09-01,TV,5\n")
        os.utime(path, (time.time() - days * 86400,) * 2)
        load_new_sales_files(spark, f"{tmp_path}/in/*/*.csv", f"{tmp_path}/out", f"{tmp_path}/progress")
    assert sorted(r.client_id for r in spark.read.parquet(f"{tmp_path}/out").collect()) == ["new", "old"]


def test_held_sales_are_released_in_any_order_of_arrival(spark, scratch):
    # Made-up landed lines. Buyer 1 is known before the sale, 2 after it, 3 never; 2's line is read twice.
    from saleslake.schemas import LANDED_CUSTOMERS, LANDED_SALES
    from saleslake.streaming import held

    def at(day):
        return dt.datetime(2022, 9, day)

    sales = [[("1", "2022-09-02", "TV", "5", "d", "a.csv", 2, at(3)), ("2", "2022-09-02", "TV", "$6", "d", "a.csv", 3, at(3))],
             [("2", "2022-09-02", "TV", "$6", "d", "a.csv", 3, at(3)), ("3", "x", None, None, "d", "a.csv", 4, at(3)), (None, None, None, None, "d", "a.csv", 5, at(3))]]
    customers = [[("2", "A", "B", None, None, None, "c", "c.csv", 2, at(9))], [("1", "A", "B", None, None, None, "b", "b.csv", 2, at(1)), ("2", "A", "B", None, None, None, "b", "b.csv", 3, at(7))]]
    want = {(2, "1", at(3), False), (3, "2", at(7), True)}
    for order in ("sscc", "ccss", "scsc"):
        base = f"{scratch}/held-{uuid.uuid4().hex[:8]}"
        spark.createDataFrame([], LANDED_SALES).write.parquet(f"{base}/s")
        spark.createDataFrame([], LANDED_CUSTOMERS).write.parquet(f"{base}/c")
        waiting = {"s": list(sales), "c": list(customers)}
        for side in order:
            rows = spark.createDataFrame(waiting[side].pop(0), LANDED_SALES if side == "s" else LANDED_CUSTOMERS)
            rows.coalesce(1).write.mode("append").parquet(f"{base}/{side}")
            query = held.start_releasing_sales(ss.landed_sales_stream(spark, f"{base}/s"), cs.landed_customers_stream(spark, f"{base}/c"), f"{base}/out", f"{base}/cp")
            query.awaitTermination()
        got = held.released_sales(spark, f"{base}/out").collect()
        assert len(got) == 2 and {(r.line_no, r.client_id, r.released_at, r.was_held) for r in got} == want


def test_held_lines_are_read_again_only_while_held(spark, scratch):
    # Made-up landed lines of buyers 0 to 9; buyer 0 to 4 become known first, then 5; the others stay unknown.
    from saleslake.schemas import LANDED_CUSTOMERS, LANDED_SALES
    from saleslake.streaming import held

    base, day = f"{scratch}/held-{uuid.uuid4().hex[:8]}", dt.datetime(2022, 9, 3)
    spark.createDataFrame([(str(i), "2022-09-02", "TV", "5", "d", "a.csv", i, day) for i in range(10)], LANDED_SALES).write.parquet(f"{base}/s")
    spark.createDataFrame([], LANDED_CUSTOMERS).write.parquet(f"{base}/c")
    for known in ([], range(5), [5]):
        people = [(str(i), None, None, None, None, None, "c", "c.csv", i, day) for i in known]
        spark.createDataFrame(people, LANDED_CUSTOMERS).coalesce(1).write.mode("append").parquet(f"{base}/c")
        held.start_releasing_sales(ss.landed_sales_stream(spark, f"{base}/s"), cs.landed_customers_stream(spark, f"{base}/c"), f"{base}/out", f"{base}/cp").awaitTermination()
    stored = spark.read.parquet(f"{base}/out/lines").where("not released").groupBy("batch_id").count().orderBy("batch_id").collect()
    assert [r["count"] for r in stored if r["count"]][-2:] == [5, 4]
    assert sorted(r.line_no for r in held.released_sales(spark, f"{base}/out").collect()) == list(range(6))
