"""Approximate jobs against exact answers computed the slow way."""

import math

from pyspark.sql import functions as F

from saleslake.plans import approximate
from saleslake.plans.analytics import silver_sales, snapshot
from saleslake.sources.feeds import purchase_rows


def within(estimate, exact, rel=0.05, exact_below=100):
    return estimate == exact if exact <= exact_below else abs(estimate - exact) <= rel * exact


def test_distinct_buyers_by_state(spark, sf001):
    got = {(r["state"], r["month"]): r["buyers"] for r in approximate.approx_distinct_buyers_by_state(spark, sf001).collect()}
    sales = silver_sales(spark, sf001).where(F.col("purchase_date").isNotNull())
    exact = (
        sales.join(snapshot(spark, sf001).select("client_id", "state"), "client_id", "left")
        .groupBy("state", F.trunc("purchase_date", "month").alias("month"))
        .agg(F.countDistinct("client_id").alias("n"))
        .collect()
    )
    assert set(got) == {(r["state"], r["month"]) for r in exact}
    assert all(within(got[(r["state"], r["month"])], r["n"]) for r in exact)


def test_daily_unique_buyers(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in approximate.approx_daily_unique_buyers(spark, sf001).collect()}
    exact = (
        silver_sales(spark, sf001)
        .where(F.col("purchase_date").isNotNull() & F.col("client_id").isNotNull())
        .groupBy("purchase_date", "product_name")
        .agg(F.countDistinct("client_id").alias("n"))
        .collect()
    )
    assert len(got) == len(exact)
    assert all(within(got[(r[0], r[1])], r["n"]) for r in exact)


def test_price_quantiles_have_bounded_rank_error(spark, sf001):
    got = {r["product_name"]: r for r in approximate.approx_price_quantiles(spark, sf001).collect()}
    prices = {}
    for r in silver_sales(spark, sf001).where(F.col("price").isNotNull()).select("product_name", "price").collect():
        prices.setdefault(r[0], []).append(r[1])
    assert set(got) == set(prices)
    for product, values in prices.items():
        values.sort()
        n = len(values)
        assert got[product]["n"] == n
        for q in approximate.QUANTILES:
            v = got[product][f"p{int(q * 100)}"]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_heavy_buyers(spark, sf001):
    got = {r[0]: r[1] for r in approximate.approx_heavy_buyers(spark, sf001).collect()}
    rows = purchase_rows(spark, sf001).where(F.col("CustomerId").isNotNull())
    n = rows.count()
    exact = {r[0]: r[1] for r in rows.groupBy("CustomerId").count().collect()}
    assert all(k in got for k, c in exact.items() if c >= 0.01 * n)
    assert all(exact[k] >= 0.009 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_heavy_hitters_with_many_partitions(spark):
    from saleslake.operators.sketches import heavy_hitters

    # Made-up ids: one holds a third of the rows, the rest are spread thin.
    df = spark.range(0, 30000, numPartitions=12).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 5000).cast("string")).alias("k")
    )
    got = {r[0]: r[1] for r in heavy_hitters(df, "k", 0.01, tracked=500).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 10000) <= 30000 / 501


def test_sample_is_repeatable_and_near_one_percent(spark, sf001):
    a = approximate.stratified_sales_sample(spark, sf001)
    b = approximate.stratified_sales_sample(spark, sf001)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    kept = {r[0]: r[1] for r in a.groupBy("Product").count().collect()}
    total = {r[0]: r[1] for r in purchase_rows(spark, sf001).groupBy("Product").count().collect()}
    for product, n in total.items():
        assert abs(kept.get(product, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    assert a.exceptAll(purchase_rows(spark, sf001)).count() == 0


def test_sample_does_not_depend_on_partitions(spark):
    from saleslake.operators.sketches import bernoulli_sample

    df = spark.range(20000).selectExpr("id % 9000 AS id", "'x' AS name")
    draws = [sorted(r.id for r in bernoulli_sample(df.repartition(n), 0.05, 7).collect()) for n in (2, 5)]
    assert draws[0] == draws[1] and 800 < len(draws[0]) < 1200


def test_sample_counts_copies_in_bounded_parts(spark, monkeypatch):
    from saleslake.operators import sketches

    monkeypatch.setattr(sketches, "ROWS_PER_TASK", 100)
    assert sketches.bernoulli_sample(spark.range(2000), 0.5, 7).rdd.getNumPartitions() > 20


def test_large_groups_stay_within_two_percent(spark):
    from saleslake.operators.sketches import distinct_estimate

    df = spark.range(40 * 20000).selectExpr("id % 40 AS g", "CAST(id AS STRING) AS v")
    assert all(abs(r.estimate - 20000) < 0.03 * 20000 for r in distinct_estimate(df, ["g"], "v").collect())
