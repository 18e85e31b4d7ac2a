"""Ranking and salted joins against plain Spark and brute force."""

import random
from collections import Counter

from pyspark.sql import functions as F

from saleslake.operators.joins import skew_join
from saleslake.operators.ranking import value_order_counts


def test_value_order_counts_brute_force(spark):
    rng = random.Random(3)
    values = [rng.choice([None, 1.0, 2.5, 2.5, 3.0]) if i % 7 else rng.random() for i in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r["v"]: (r["n_equal"], r["n_below"], r["n_above"]) for r in value_order_counts(df, "v", ranges=16).collect()}
    present = [v for v in values if v is not None]
    for v, (eq, below, above) in got.items():
        assert eq == present.count(v)
        assert below == sum(1 for x in present if x < v)
        assert above == sum(1 for x in present if x > v)
    assert set(got) == set(present)


def test_skew_join_equals_plain_join(spark):
    # Made-up rows: key 'hot' holds half of the large side; the small side repeats one key.
    large = spark.range(0, 4000).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("k"),
        F.col("id").alias("v"),
    ).unionByName(spark.createDataFrame([(None, -1)], "k string, v long"))
    small = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("3", "c"), ("99", "d")], "k string, w string")
    for how in ("inner", "left"):
        want = Counter(map(tuple, large.join(small, "k", how).select("k", "v", "w").collect()))
        got = Counter(map(tuple, skew_join(large, small, ["k"], how, salts=8, hot_share=0.1).select("k", "v", "w").collect()))
        assert got == want


def test_neighbour_rows_across_partitions(spark):
    from saleslake.operators.sequence import with_neighbour

    # Made-up rows: key 'a' holds most rows so that it spans several partitions; values repeat and include NULLs.
    rows = [("a", i, None if i % 5 == 0 else f"v{i % 3}") for i in range(400)] + [("b", i, f"w{i}") for i in range(7)]
    df = spark.createDataFrame(rows, "k string, pos int, v string")
    prev = {(r["k"], r["pos"]): (r["_prev_exists"], r["_prev_v"]) for r in with_neighbour(df, "k", ["pos"], ["v"], partitions=6).collect()}
    nxt = {(r["k"], r["pos"]): (r["_next_exists"], r["_next_v"]) for r in
           with_neighbour(df, "k", ["pos"], ["v"], prefix="_next_", following=True, partitions=6).collect()}
    by_key = {}
    for k, pos, v in rows:
        by_key.setdefault(k, []).append((pos, v))
    for k, seq in by_key.items():
        seq.sort()
        for i, (pos, _) in enumerate(seq):
            assert prev[(k, pos)] == ((True, seq[i - 1][1]) if i else (False, None))
            assert nxt[(k, pos)] == ((True, seq[i + 1][1]) if i + 1 < len(seq) else (False, None))


def test_null_keys_bypass_the_join(spark):
    from saleslake.operators.joins import join_keyed_rows

    # Made-up rows: many NULL keys on the left, one NULL key on the right that must match nothing.
    left = spark.createDataFrame([(None, i) for i in range(50)] + [("x", 1), ("y", 2), ("x", 3)], "k string, v int")
    right = spark.createDataFrame([("x", "a"), (None, "n"), ("z", "b")], "k string, w string")
    for how in ("left", "left_anti"):
        want = Counter(map(tuple, left.join(right, "k", how).collect()))
        got = Counter(map(tuple, join_keyed_rows(left, right, ["k"], how).select(*left.join(right, "k", how).columns).collect()))
        assert got == want
