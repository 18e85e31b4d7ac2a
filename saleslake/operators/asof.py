"""As-of join: every row with the last earlier row of the same key in another table.

A window per key would send all rows of a key to one task. Here both tables
are sorted together by key and time with range partitioning, which splits a
key with very many rows over several tasks. Every task carries the last
reference row along as it reads; the reference row before its first row
comes from a table with one row per task. The sorted rows are checkpointed,
so that both passes see the same partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saleslake.session import ensure_checkpoint_dir

# About as many rows are sorted by one task, however large the tables are.
ROWS_PER_TASK = 500_000

def join_last_before(
    rows: DataFrame, reference: DataFrame, key: str, time: str, order: Sequence[str], values: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """``rows`` with ``values`` of the last row of ``reference`` that has the same ``key`` and is not later.

    Both tables have ``key`` and ``time``; ``order`` names further columns of
    ``reference`` that decide between its rows of equal time. Where there is
    no such row, or ``key`` or ``time`` is NULL, the values are NULL. Every
    input row comes out once.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    found = [f"_found_{v}" for v in values]
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    kept = F.struct(*rows.columns)
    empty = F.lit(None)
    right = reference.where(known).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(0).alias("_side"), F.struct(*order).alias("_order"), F.lit(0).cast("long").alias("_tie"),
        *[F.col(v).alias(f) for v, f in zip(values, found)], empty.cast(_struct_of(rows)).alias("_row"),
    )
    left = rows.where(known).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(1).alias("_side"), empty.cast(right.schema["_order"].dataType).alias("_order"),
        # Spreads equal keys and times over tasks.
        F.xxhash64(*rows.columns).alias("_tie"),
        *[empty.cast(reference.schema[v].dataType).alias(f) for v, f in zip(values, found)], kept.alias("_row"),
    )
    place = ["_key", "_time", "_side", "_order", "_tie"]
    both = left.unionByName(right)
    slots = partitions or max(spark.sparkContext.defaultParallelism, both.count() // ROWS_PER_TASK + 1)
    ordered = both.repartitionByRange(slots, *place).sortWithinPartitions(*place).select("_key", "_side", *found, "_row").checkpoint()
    carried = ["_key", *found]

    def last_reference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            at = np.flatnonzero(batch.column("_side").to_numpy() == 0)
            if len(at):
                last = batch.select(carried).slice(int(at[-1]), 1)
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), *last.columns], names=["_part", *carried])

    fields = ordered.select(carried).schema.fields
    edges = ordered.mapInArrow(last_reference, StructType(fields=[*spark.range(0).toDF("_part").schema.fields, *fields])).toArrow().combine_chunks()

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = edges["_part"].to_numpy()
        earlier = np.flatnonzero(parts < TaskContext.get().partitionId())
        carry = None
        if len(earlier):
            before = edges.slice(int(earlier[np.argmax(parts[earlier])]), 1)
            carry = [before[c].combine_chunks() for c in carried]
        for batch in batches:
            columns = [batch.column(c) for c in carried]
            # Place 0 is the row carried along; without one it is NULL.
            with_carry = [pa.concat_arrays([(carry[i].cast(c.type) if carry else pa.nulls(1, c.type)), c]) for i, c in enumerate(columns)]
            side = batch.column("_side").to_numpy()
            last = np.maximum.accumulate(np.where(side == 0, np.arange(1, len(side) + 1), 0))
            wanted = pa.array(np.flatnonzero(side == 1))
            source = pa.array(last[side == 1])
            same = pc.fill_null(pc.equal(with_carry[0].take(source), columns[0].take(wanted)), False)
            matched = [pc.if_else(same, c.take(source), pa.nulls(len(source), c.type)) for c in with_carry[1:]]
            if len(side):
                carry = [c.slice(int(last[-1]), 1) for c in with_carry]
            yield pa.RecordBatch.from_arrays([batch.column("_row").take(wanted), *matched], names=["_row", *found])

    joined = ordered.mapInArrow(attach, ordered.select("_row", *found).schema)
    out = joined.select("_row.*", *[F.col(f).alias(v) for v, f in zip(values, found)])
    unmatched = rows.where(~known).select("*", *[empty.cast(reference.schema[v].dataType).alias(v) for v in values])
    return out.unionByName(unmatched)


def _struct_of(table: DataFrame) -> StructType:
    return StructType(table.schema.fields)
