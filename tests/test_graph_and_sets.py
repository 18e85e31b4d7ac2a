"""Identity clusters and item sets against brute-force answers."""

import itertools
import re
from collections import defaultdict

from pyspark.sql import functions as F

from saleslake.operators.itemsets import frequent_itemsets
from saleslake.plans.analytics import silver_sales
from saleslake.plans.baskets import frequent_product_sets
from saleslake.plans.identity import customer_identity_clusters, identity_clusters
from saleslake.sources.feeds import customer_rows, profile_lines


def union_find_clusters(customers, profiles):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        parent[find(a)] = find(b)

    ids = set()
    for cid, email in customers:
        if cid is None:
            continue
        ids.add(cid)
        find(("i", cid))
        if email is not None:
            e = re.sub(r"(?u)^\s+|\s+$", "", email).lower()
            union(("i", cid), ("e", e))
    for email, phone in profiles:
        digits = re.sub(r"[^0-9]", "", phone or "")
        if email is not None and digits:
            union(("e", email.lower()), ("p", digits))
    members = defaultdict(list)
    for cid in ids:
        members[find(("i", cid))].append(cid)
    out = {}
    for group in members.values():
        for cid in group:
            out[cid] = (min(group), len(group))
    return out


def test_identity_clusters_match_union_find(spark, sf001):
    got = {r[0]: (r[1], r[2]) for r in customer_identity_clusters(spark, sf001).collect()}
    cust = [(r[0], r[1]) for r in customer_rows(spark, sf001).select("Id", "Email").collect()]
    prof = [(r[0], r[1]) for r in profile_lines(spark, sf001).select("email", "phone_number").collect()]
    assert got == union_find_clusters(cust, prof)


def test_identity_chain_through_phone(spark):
    # Made-up customers: 3 and 1 share a phone through their profiles, 2 shares 1's e-mail, 4 is alone.
    customers = spark.createDataFrame(
        [("3", "c@x.io"), ("1", " A@x.io "), ("2", "a@x.io"), ("4", None), (None, "a@x.io")], "Id string, Email string"
    )
    profiles = spark.createDataFrame(
        [("c@x.io", "555-01"), ("a@x.io", "(555) 01"), ("q@x.io", None)], "email string, phone_number string"
    )
    got = {r[0]: (r[1], r[2]) for r in identity_clusters(customers, profiles).collect()}
    assert got == {"1": ("1", 3), "2": ("1", 3), "3": ("1", 3), "4": ("4", 1)}


def brute_force_sets(baskets, min_share):
    total = len(baskets)
    counts = defaultdict(int)
    for items in baskets.values():
        s = sorted(items)
        for size in (1, 2, 3):
            for combo in itertools.combinations(s, size):
                counts[combo] += 1
    return {c: n for c, n in counts.items() if n >= min_share * total}


def test_itemsets_small(spark):
    # Made-up baskets.
    rows = [("a", "x"), ("a", "y"), ("a", "z"), ("b", "x"), ("b", "y"), ("c", "x"), ("c", "z"), ("c", "y"), ("d", "w")]
    df = spark.createDataFrame(rows, "b string, i string")
    got = {tuple(r[0]): r[1] for r in frequent_itemsets(df, "b", "i", 0.5).collect()}
    baskets = defaultdict(set)
    for b, i in rows:
        baskets[b].add(i)
    assert got == brute_force_sets(baskets, 0.5)


def test_frequent_product_sets_match_brute_force(spark, sf001):
    got = {tuple(r[0]): (r[1], r[2]) for r in frequent_product_sets(spark, sf001).collect()}
    baskets = defaultdict(set)
    sales = silver_sales(spark, sf001).where(F.col("client_id").isNotNull() & F.col("product_name").isNotNull())
    for r in sales.select("client_id", "product_name").distinct().collect():
        baskets[r[0]].add(r[1])
    want = brute_force_sets(baskets, 0.01)
    assert {k: v[0] for k, v in got.items()} == want
    assert all(abs(v[1] - v[0] / len(baskets)) < 1e-12 for v in got.values())
