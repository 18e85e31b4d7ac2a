"""Joins that stay balanced when one key holds a large share of the rows.

One buyer id can hold a tenth or more of all sales. In a sort-merge join all
rows of a key go to one task, so that task would read a tenth of the data.
:func:`skew_join` finds the hot keys of the large side first (a bounded set:
at most ``1 / hot_share`` keys can each hold ``hot_share`` of the rows),
spreads their rows over ``salts`` sub-keys and copies only the matching rows
of the other side once per sub-key. All other keys join as usual, and the
join algorithm is left to Spark, which broadcasts a side only when its
measured size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _all_keys_set(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def join_keyed_rows(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, spread: int = 64) -> DataFrame:
    """``left.join(right, keys, how)`` for 'left' or 'left_anti', with NULL-key rows spread out.

    A NULL key never matches, but an outer or anti join still hashes all
    NULL-key rows into one partition, so many customers without an e-mail
    would land in one task. The join also matches on a salt that is a hash
    of the row for NULL-key rows and 0 for every other row on both sides:
    matches are unchanged, and NULL-key rows are spread over ``spread``
    partitions in the same single pass.
    """
    if how not in ("left", "left_anti"):
        raise ValueError("join_keyed_rows supports 'left' and 'left_anti'")
    keys = list(keys)
    salt = F.when(~_all_keys_set(keys), F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(spread))).otherwise(
        F.lit(0)
    )
    joined = left.withColumn("_null_salt", salt).join(right.withColumn("_null_salt", F.lit(0)), keys + ["_null_salt"], how)
    return joined.drop("_null_salt")


def hot_keys(df: DataFrame, keys: Sequence[str], hot_share: float) -> DataFrame:
    """Non-NULL keys holding at least ``hot_share`` of the rows of ``df``.

    At most ``1 / hot_share`` keys qualify, so the list is small by
    construction: it is collected once (two short jobs over the key
    columns) and returned as a local DataFrame that is safe to broadcast.
    """
    keys = list(keys)
    counts = df.select(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).persist()
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    threshold = max(1, int(hot_share * total))
    cond = F.col("_rows") >= threshold
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    hot = counts.where(cond).select(*keys)
    rows = hot.limit(int(1 / hot_share) + 1).collect()
    counts.unpersist()
    return df.sparkSession.createDataFrame(rows, hot.schema)


def skew_join(
    large: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salts: int = 32,
    hot_share: float = 0.002,
) -> DataFrame:
    """Equi-join ``large`` to ``small`` on ``keys`` with hot keys salted.

    ``how`` is 'inner' or 'left' (all rows of ``large`` kept). The result is
    the same as ``large.join(small, keys, how)``. The salt of a large-side
    row is a hash of its own values, so a recomputed partition gets the same
    salts.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports 'inner' and 'left'")
    keys = list(keys)
    hot = F.broadcast(hot_keys(large, keys, hot_share).withColumn("_hot", F.lit(True)))
    # Hot keys and NULL keys (which match nothing) are spread by a hash of the row.
    row_salt = F.pmod(F.xxhash64(*[F.col(c) for c in large.columns]), F.lit(salts))
    salted_large = large.join(hot, keys, "left").withColumn(
        "_salt",
        F.when(F.col("_hot") | ~_all_keys_set(keys), row_salt).otherwise(F.lit(0)),
    ).drop("_hot")
    salted_small = small.join(hot, keys, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_hot")
    return salted_large.join(salted_small, keys + ["_salt"], how).drop("_salt")
