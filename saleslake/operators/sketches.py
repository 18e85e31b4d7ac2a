"""Approximate aggregates with bounded memory per group.

* Distinct counts use Apache DataSketches Theta sketches
  (``theta_sketch_agg``): mergeable (``theta_union_agg``), exact while a
  group has fewer distinct values than the sketch's nominal size (16384
  at lg 14), and within about 0.8% (one standard error) beyond it. HLL
  sketches use less memory but are not exact for small groups.
* Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary),
  which returns values of the data with a bounded rank error.
* Heavy hitters use a frequent-items sketch (``approx_top_k``) with a fixed
  number of counters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000


def distinct_sketch(col, lg_k: int = 14) -> Column:
    """Aggregate: a Theta sketch of the distinct non-NULL values of ``col``."""
    return F.theta_sketch_agg(col, lg_k)


def distinct_estimate(df: DataFrame, keys: Sequence[str], value: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct ``value`` per group, from one sketch per group."""
    return df.groupBy(*keys).agg(F.theta_sketch_estimate(distinct_sketch(value, lg_k)).alias("estimate"))


def merged_distinct_estimate(
    df: DataFrame, keys: Sequence[str], parts: Sequence[str], value: str, lg_k: int = 14
) -> DataFrame:
    """Estimated distinct ``value`` per group from sketches built per (group, part) and merged.

    Parts can be built at different times (one per landing folder, say) and
    stored; merging them gives the same estimate as one sketch over all rows.
    """
    partial = df.groupBy(*keys, *parts).agg(distinct_sketch(value, lg_k).alias("_sk"))
    return partial.groupBy(*keys).agg(F.theta_sketch_estimate(F.theta_union_agg("_sk", lg_k)).alias("estimate"))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], accuracy: int = 10000):
    """Per group: the row count of non-NULL ``value`` and approximate quantiles, one pass."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(probs), accuracy).alias("_q"),
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float, tracked: int = 20_000) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-NULL rows, with estimated counts.

    One frequent-items sketch of at most ``tracked`` counters per task is
    built and merged; choose it well above ``1 / min_share``, as errors are
    below a few rows in ``tracked``. Returns ``key`` and ``count``.
    """
    most = int(2 / min_share)
    top = df.where(F.col(key).isNotNull()).agg(
        F.count(F.lit(1)).alias("rows"), F.call_function("approx_top_k", F.col(key), F.lit(most), F.lit(tracked)).alias("top")
    )
    return top.select("rows", F.inline("top")).where(F.col("count") >= min_share * F.col("rows")).select(F.col("item").alias("key"), "count")


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    A hash of the seed, the row's values and the number of its copy decides,
    so the same seed and rows give the same sample however they are split.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    # Equal rows meet in parts of bounded size before they are counted.
    parts = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK + 1)
    copies = df.repartition(parts, *columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col("_copy"), *columns), F.lit(1 << 40))
    return copies.where(drawn < int(fraction * (1 << 40))).select(*columns)
