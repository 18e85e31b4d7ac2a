"""Golden records row by row, and the anonymised extract against SQL and Python's own HMAC."""

import datetime as dt
import hashlib
import hmac
import uuid
from collections import defaultdict

from pyspark.sql import functions as F

from saleslake.functions import keyed_digest
from saleslake.plans import customers, golden, sharing
from saleslake.plans.analytics import silver_sales
from saleslake.plans.cleaning import type_profiles
from saleslake.plans.identity import customer_identity_clusters
from saleslake.sources import Lakehouse, profile_lines
from tests.oracle import assert_same_rows, rows_of_spark, rows_of_sql


def test_golden_records_one_by_one(spark, odd):
    cluster = {r.client_id: r.cluster for r in customer_identity_clusters(spark, odd).collect()}
    best, ids, owner, sales = defaultdict(dict), defaultdict(set), {}, defaultdict(int)

    def offer(person, field, value, position):
        if value is not None and str(value).strip():
            best[person][field] = max(best[person].get(field, (position, value)), (position, value))

    for r in customers.clean_customer_rows(spark, odd).where("client_id is not null").collect():
        person = cluster[r.client_id]
        ids[person].add(r.client_id)
        if r.email is not None:
            owner[r.email.lower()] = person
        for field in customers.FIELDS:
            offer(person, field, r[field], (r.landed_at, r.src_dir, r.src_file, r.line_no))
    for r in type_profiles(profile_lines(spark, odd)).where("email is not null").collect():
        for field in ("birth_date", "phone_number"):
            if r.email.lower() in owner:
                offer(owner[r.email.lower()], field, r[field], (r.landed_at, r.src_file, r.line_no))
    for r in silver_sales(spark, odd).groupBy("client_id").count().collect():
        if r.client_id in cluster:
            sales[cluster[r.client_id]] += r["count"]
    fields = [*customers.FIELDS, "birth_date", "phone_number"]
    want = [(p, len(ids[p]), *[best[p].get(f, (None, None))[1] for f in fields], sales[p]) for p in ids]
    assert_same_rows([tuple(r) for r in golden.customer_golden_records(spark, odd).collect()], want)


def test_keyed_digest_is_hmac(spark):
    texts = ["", "1", "é ü", "x" * 500, None]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    for secret in (b"made-up key", b"k" * 64, b"long" * 40):
        want = [None if t is None else hmac.new(secret, t.encode(), hashlib.sha256).hexdigest() for t in texts]
        assert [r[0] for r in table.select(keyed_digest("t", secret)).collect()] == want


def test_extract_equals_sql_and_hides_ids(spark, odd, tmp_path):
    lake = Lakehouse(spark, str(tmp_path), prefix=f"x{uuid.uuid4().hex[:8]}_")
    sales, snapshot, profiles = silver_sales(spark, odd), customers.latest_customer_snapshot(spark, odd), type_profiles(profile_lines(spark, odd))
    sharing.write_extract(lake, sales, snapshot, profiles)
    extract = lake.read("shared", "sales")
    assert_same_rows(rows_of_spark(extract.drop("buyer")), rows_of_sql(odd, sharing.EXTRACT_SQL))
    assert extract.groupBy("state", "birth_decade").agg(F.count_distinct("buyer").alias("n")).where("n < 10").count() == 0
    assert extract.where("length(buyer) != 64").count() == 0
    first = {r[0] for r in extract.select("buyer").distinct().collect()}
    sharing.write_extract(lake, sales, snapshot, profiles)
    assert not first & {r[0] for r in lake.read("shared", "sales").select("buyer").distinct().collect()}


def test_groups_are_counted_by_buyers_with_sales(spark):
    day = dt.date(2022, 9, 1)
    sales = spark.createDataFrame([(c, day, "TV", 1.0) for c in "aaabbcde"], "client_id string, purchase_date date, product_name string, price double")
    people = [("a", "OHIO", "a@x"), ("b", "ohio", None), ("c", None, "c@x"), ("d", None, "d@x"), ("f", "Ohio", None)]
    snapshot = spark.createDataFrame(people, "client_id string, state string, email string")
    profiles = spark.createDataFrame([("a@x", day), ("a@x", dt.date(1990, 1, 1)), ("c@x", dt.date(1989, 1, 1)), ("d@x", None)], "email string, birth_date date")

    def groups(smallest):
        return {tuple(r) for r in sharing.buyer_groups(sales, snapshot, profiles, smallest).collect()}

    assert groups(1) == {("a", "ohio", None), ("b", "ohio", None), ("c", None, 1980), ("d", None, None)}
    assert groups(2) == {("a", "ohio", None), ("b", "ohio", None)}
    assert groups(3) == set()
