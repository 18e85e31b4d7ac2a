"""The neighbouring row of the same key in a given order, without one task per key.

A window ``PARTITION BY key ORDER BY ...`` sends all rows of a key to one
task, so a key holding a third of the rows makes one task read a third of
the data. Here the rows are sorted globally by (key, order) with range
partitioning, which splits a large key over several partitions in order;
each partition shifts its rows (pandas, vectorized) and takes the row before
its first row from a table of every partition's last row. That table has
one row per partition, so it is small by construction. The sorted rows are
checkpointed so that both passes see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from saleslake.session import ensure_checkpoint_dir


def _same(a: pd.Series, b: pd.Series) -> pd.Series:
    return (a == b) | (a.isna() & b.isna())


def with_neighbour(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "_prev_",
    following: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``<prefix><v>`` for each of ``values`` from the previous row of the same ``key`` in ``order``.

    With ``following`` the next row is used instead. ``<prefix>exists``
    tells whether there is such a row. ``key`` must not be NULL; rows that
    tie on (key, order) come in an arbitrary order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order, values = list(order), list(values)
    slots = partitions or max(spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions())
    sort_cols = [F.col(key)] + [F.col(c).desc() if following else F.col(c) for c in order]
    ordered = df.repartitionByRange(slots, *sort_cols).sortWithinPartitions(*sort_cols).checkpoint()

    edge_fields = [ordered.schema[key]] + [ordered.schema[v] for v in values]
    edge_schema = StructType([StructField("_part", LongType(), False)] + edge_fields)
    cols = [key] + values

    def last_rows(batches):
        part = TaskContext.get().partitionId()
        last = None
        for pdf in batches:
            if len(pdf):
                last = pdf[cols].iloc[[-1]]
        if last is not None:
            yield last.assign(_part=part)[["_part"] + cols]

    edges = {r["_part"]: tuple(r[c] for c in cols) for r in ordered.mapInPandas(last_rows, edge_schema).collect()}

    out_fields = list(ordered.schema.fields) + [
        StructField(f"{prefix}{v}", ordered.schema[v].dataType, True) for v in values
    ] + [StructField(f"{prefix}exists", BooleanType(), False)]

    def attach(batches):
        part = TaskContext.get().partitionId()
        earlier = [p for p in edges if p < part]
        carry = edges[max(earlier)] if earlier else None
        for pdf in batches:
            if not len(pdf):
                continue
            head = pd.DataFrame([carry], columns=cols) if carry is not None else pd.DataFrame([[None] * len(cols)], columns=cols)
            shifted = pd.concat([head, pdf[cols].iloc[:-1]], ignore_index=True)
            shifted.index = pdf.index
            same_key = (shifted[key] == pdf[key]).fillna(False).astype(bool)
            for v in values:
                pdf[f"{prefix}{v}"] = shifted[v].where(same_key, None)
            pdf[f"{prefix}exists"] = same_key
            carry = tuple(pdf[cols].iloc[-1])
            yield pdf

    return ordered.mapInPandas(attach, StructType(out_fields))
