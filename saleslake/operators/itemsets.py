"""Frequent item sets of up to three items (Apriori with DataFrame joins).

Baskets are distinct (basket, item) rows. Level 1 counts items; level 2
pairs only frequent items inside a basket; level 3 extends frequent pairs
by a frequent item and keeps a triple only when all three of its pairs are
frequent. A basket of d frequent items yields at most d*(d-1)/2 pairs and
d*(d-1)*(d-2)/6 triples, whatever the number of lines behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_itemsets(baskets: DataFrame, basket: str, item: str, min_share: float, max_size: int = 3) -> DataFrame:
    """Item sets in at least ``min_share`` of baskets: ``items`` (sorted), ``buyers``, ``support``."""
    pairs = baskets.select(F.col(basket).alias("b"), F.col(item).alias("i")).distinct().cache()
    total = pairs.select("b").distinct().count()
    if total == 0:
        return pairs.select(F.array().cast("array<string>").alias("items"), F.lit(0).cast("bigint").alias("buyers"), F.lit(0.0).alias("support")).limit(0)
    need = min_share * total
    l1 = pairs.groupBy("i").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= need)
    kept = pairs.join(l1.select("i"), "i")
    results = [l1.select(F.array("i").alias("items"), "n")]
    if max_size >= 2:
        a = kept.select("b", F.col("i").alias("i1"))
        c = kept.select("b", F.col("i").alias("i2"))
        l2 = (
            a.join(c, "b")
            .where(F.col("i1") < F.col("i2"))
            .groupBy("i1", "i2")
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= need)
        ).cache()
        results.append(l2.select(F.array("i1", "i2").alias("items"), "n"))
        if max_size >= 3:
            basket_pairs = a.join(c, "b").where(F.col("i1") < F.col("i2")).join(l2.select("i1", "i2"), ["i1", "i2"])
            third = kept.select("b", F.col("i").alias("i3"))
            candidates = basket_pairs.join(third, "b").where(F.col("i2") < F.col("i3"))
            l2_13 = l2.select(F.col("i1"), F.col("i2").alias("i3"))
            l2_23 = l2.select(F.col("i1").alias("i2"), F.col("i2").alias("i3"))
            l3 = (
                candidates.join(l2_13, ["i1", "i3"], "left_semi")
                .join(l2_23, ["i2", "i3"], "left_semi")
                .groupBy("i1", "i2", "i3")
                .agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= need)
            )
            results.append(l3.select(F.array("i1", "i2", "i3").alias("items"), "n"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("items", F.col("n").cast("bigint").alias("buyers"), (F.col("n") / F.lit(total)).alias("support"))
