"""Row-level merges of a source into a target table, without MERGE INTO.

Keys never match when NULL (plain equality), like SQL's ``ON t.k = s.k``.

Both merges refuse a source in which one target row would match several
source rows: the conflict check runs as its own Spark action before anything
is written, because a lazy check could be pruned from the plan.

Neither merge uses a full outer join. The target is left-joined to the
source rows that match it (unique per key once the check has passed), and
unmatched source rows are found with an anti join. Rows with a NULL key
bypass those joins (they can never match), so they do not pile up in one
partition; left outer, semi and anti joins on the remaining keys can be
split by adaptive execution when a key is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.operators.joins import join_keyed_rows


class MergeConflictError(RuntimeError):
    """Several source rows match one target row."""


def _non_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def merge_conflicts(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys with two or more source rows that match at least one target row.

    Returns the keys and ``source_rows``, the number of source rows with the
    key (repeats counted).
    """
    keys = list(keys)
    repeated = (
        _non_null(source.select(*keys), keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("source_rows"))
        .where(F.col("source_rows") > 1)
    )
    return repeated.join(_non_null(target.select(*keys), keys), keys, "left_semi")


def _check(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    sample = merge_conflicts(target, source, keys).limit(5).collect()
    if sample:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in sample)
        raise MergeConflictError(f"several source rows match one target row for keys {shown}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Update matched target rows from the source and insert unmatched source rows.

    Matched target rows take every non-key column of the source, NULLs
    included (the source wins). Unmatched source rows are inserted, repeats
    and NULL keys included; other target rows are kept. Raises
    :class:`MergeConflictError` when a target row matches several source rows.
    """
    keys = list(keys)
    columns = list(columns) if columns is not None else list(target.columns)
    updates = [c for c in columns if c not in keys]
    _check(target, source, keys)

    matching = source.join(_non_null(target.select(*keys), keys), keys, "left_semi")
    matched = matching.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in updates], F.lit(True).alias("_matched"))
    updated = join_keyed_rows(target, matched, keys, "left").select(
        *[
            F.when(F.col("_matched"), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) if c in updates else F.col(c)
            for c in columns
        ]
    )
    inserted = join_keyed_rows(source, _non_null(target.select(*keys), keys), keys, "left_anti").select(*columns)
    return updated.unionByName(inserted)


def fill_nulls(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    fills: dict[str, str],
) -> DataFrame:
    """Fill NULL target columns from the matching source row; never insert.

    ``fills`` maps a target column to the source column that fills it. A
    non-NULL target value, '' included, is kept. Row count is unchanged.
    Raises :class:`MergeConflictError` when a target row matches several
    source rows.
    """
    keys = list(keys)
    _check(target, source, keys)
    matching = source.join(_non_null(target.select(*keys), keys), keys, "left_semi")
    lookup = matching.select(*keys, *[F.col(s).alias(f"_s_{t}") for t, s in fills.items()])
    return join_keyed_rows(target, lookup, keys, "left").select(
        *[F.coalesce(F.col(c), F.col(f"_s_{c}")).alias(c) if c in fills else F.col(c) for c in target.columns]
    )
