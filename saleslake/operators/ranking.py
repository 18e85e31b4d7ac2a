"""Ranks over whole tables without funnelling the table through one task.

A window with an ORDER BY and no PARTITION BY moves every row into a single
task. Ranks here are computed on the distinct values instead: values are
counted, cut into ranges at approximate quantiles (a bounded list of cut
points), prefix sums are taken over the ranges (a bounded table) and within
each range (a window partitioned by range), and the result is joined back.
The ranks are exact; only the range boundaries are approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def range_cuts(df: DataFrame, values: list[str], ranges: int = 256) -> tuple[int, dict[str, list[float]]]:
    """Row count and approximate quantile cut points of several columns, in one pass.

    The cut points split each column's values into about ``ranges`` ranges
    of similar size; there are at most ``ranges - 1`` of them per column.
    """
    fractions = [i / ranges for i in range(1, ranges)]
    row = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.percentile_approx(F.col(v).cast("double"), fractions, 10000).alias(v) for v in values],
    ).first()
    return row["_n"], {v: sorted(set(float(c) for c in (row[v] or []) if c is not None)) for v in values}


def value_order_counts(df: DataFrame, value: str, ranges: int = 256, cuts: list[float] | None = None) -> DataFrame:
    """Per distinct non-NULL ``value``: rows equal to it, below it and above it.

    Returns columns ``value``, ``n_equal``, ``n_below``, ``n_above``.
    ``cuts`` are range boundaries from :func:`range_cuts`; they are computed
    here when not given.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n_equal"))
    if cuts is None:
        cuts = range_cuts(df.where(F.col(value).isNotNull()), [value], ranges)[1][value]
    if cuts:
        cut_array = F.array(*[F.lit(c) for c in cuts])
        part = F.size(F.filter(cut_array, lambda c: c < F.col(value).cast("double")))
    else:
        part = F.lit(0)
    with_part = counts.withColumn("_range", part)
    per_range = with_part.groupBy("_range").agg(F.sum("n_equal").alias("_range_rows"))
    # At most `ranges` rows: a single-task window is fine here.
    everything = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    range_offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_range_rows").over(before), F.lit(0)).alias("_before_range"),
        F.sum("_range_rows").over(everything).alias("_total"),
    )
    inside = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = with_part.join(F.broadcast(range_offsets), "_range").select(
        value,
        "n_equal",
        (F.col("_before_range") + F.coalesce(F.sum("n_equal").over(inside), F.lit(0))).alias("n_below"),
        "_total",
    )
    return ranked.select(
        value,
        "n_equal",
        "n_below",
        (F.col("_total") - F.col("n_below") - F.col("n_equal")).alias("n_above"),
    )


def with_order_counts(df: DataFrame, value: str, ranges: int = 256) -> DataFrame:
    """Add ``n_below`` and ``n_above``: rows of ``df`` with a smaller / larger ``value``."""
    counts = value_order_counts(df, value, ranges).select(value, "n_below", "n_above")
    return df.join(counts, value, "left")


def bucket_score(n_worse, n_rows, buckets: int = 5):
    """Score 1..buckets from the number of strictly worse rows: 1 + floor(buckets * r0 / n)."""
    return (F.lit(1) + F.floor(F.lit(buckets) * n_worse / n_rows)).cast("int")
