"""Groups of vectors under one label whose cosine is at least 0.93.

Cross-polytope hashing finds the candidates: a vector is turned by random
signs and fast Hadamard transforms, and the axis it then lies nearest to is
its hash. Several hashes make a bucket, and each vector also enters the
buckets it only just missed. At 0.93 two vectors share no bucket with a
chance of about 3 in 100,000, at 0.95 of about 1 in a million. The number
of hashes grows with the table, so that buckets stay small.

Equal vectors are one node. Nodes gather in classes around the smallest node
that shares a bucket with them and is similar; a class is cut into blocks of
about 512. Classes that share a bucket are compared block by block: the
angle between two block centres and the blocks' reach often settle all
their pairs at once, otherwise the blocks' vectors are multiplied. So every
link is counted, but pairs of vectors are never written out.

A vector links with nothing when its label is NULL, or when it is NULL, empty
or zero, or holds a NULL or non-finite entry; so do vectors of different
lengths. Rows that repeat a vector link with each other. A NULL vec_id is
never the name of a group.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import sieve
from saleslake.llm.vectors import matrices
from saleslake.llm.words import mix
from saleslake.operators.graph import component_roots
from saleslake.session import ensure_checkpoint_dir

LIMIT = 0.93
TABLES = 6
NEXT_AXES = 3
BLOCK = 512
MARGIN = 1e-7


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of every row; the row length is a power of two."""
    n, length = rows.shape
    step = 1
    while step < length:
        halves = rows.reshape(n, -1, 2, step)
        rows = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(n, length)
        step *= 2
    return rows


def hashes_per_bucket(rows: int, length: int) -> int:
    """Enough hashes for some 32 possible buckets a row."""
    return max(2, math.ceil(math.log(32 * max(rows, 1)) / math.log(2 * _padded(length))))


def _padded(length: int) -> int:
    return max(16, 1 << (length - 1).bit_length())


def buckets(unit: np.ndarray, labels: np.ndarray, hashes: int) -> np.ndarray:
    """Bucket keys of unit vectors, one row each: the nearest ``2 ** hashes`` buckets of every table."""
    length = _padded(unit.shape[1])
    padded = np.zeros((len(unit), length), np.float32)
    padded[:, : unit.shape[1]] = unit
    choices = np.array(list(itertools.product(range(NEXT_AXES), repeat=hashes)))
    every, keys = np.arange(len(unit))[:, None], []
    seed = mix(labels.astype(np.int64).view(np.uint64) * np.uint64(1 << 20) + np.uint64(unit.shape[1]))
    for table in range(TABLES):
        miss, code = np.zeros((len(unit), len(choices)), np.float32), np.zeros((len(unit), len(choices)), np.uint64)
        for number in range(hashes):
            turned = padded
            for signs in np.random.default_rng([table, number]).choice(np.array([-1, 1], np.float32), (3, length)):
                turned = hadamard(turned * signs) * np.float32(length**-0.5)
            size = np.abs(turned)
            near = np.argpartition(-size, NEXT_AXES, axis=1)[:, :NEXT_AXES]
            near = near[every, np.argsort(-size[every, near], axis=1, kind="stable")]
            gap = (size[every, near[:, :1]] - size[every, near]) ** 2
            axis = (2 * near + (turned[every, near] < 0)).astype(np.uint64)
            miss += gap[:, choices[:, number]]
            code = code * np.uint64(2 * length) + axis[:, choices[:, number]]
        nearest = np.argpartition(miss, 2**hashes - 1, axis=1)[:, : 2**hashes]
        keys.append(mix(mix(code[every, nearest] + np.uint64(table << 58)) ^ seed[:, None]))
    return np.concatenate(keys, axis=1)


def _nodes(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(row numbers, node ids, labels, unit vectors) for the comparable vectors of each length."""
    label = batch.column(1)
    labelled = label.is_valid().to_numpy(zero_copy_only=False)
    for rows, matrix in matrices(batch.column(2)):
        largest = np.abs(matrix).max(axis=1)
        used = labelled[rows] & (largest > 0)
        rows, matrix = rows[used], matrix[used] + 0.0
        if len(rows):
            labels = label.take(pa.array(rows)).to_numpy(zero_copy_only=False).astype(np.int64)
            ids = [xxhash.xxh3_64_intdigest(row.tobytes(), int(one) & (2**64 - 1)) for row, one in zip(matrix, labels)]
            matrix = matrix / largest[used][:, None]
            yield rows, np.array(ids, np.uint64).view(np.int64), labels, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _active_nodes(vectors: DataFrame, rows: int) -> DataFrame:
    """``node, unit, buckets, weight, vec_id`` of the nodes that may share a bucket; ``weight`` counts equal rows."""

    def all_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, labels, unit in _nodes(batch):
                keys = buckets(unit, labels, hashes_per_bucket(rows, unit.shape[1]))
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64))], names=["bucket"])

    counted = vectors.mapInArrow(all_buckets, "bucket long").groupBy("bucket").agg(F.count(F.lit(1)).alias("uses"))
    bitmap = vectors.sparkSession.sparkContext.broadcast(sieve.build(counted.where("uses > 1").select("bucket")))

    def shared_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, nodes, labels, unit in _nodes(batch):
                keys = buckets(unit, labels, hashes_per_bucket(rows, unit.shape[1]))
                shared = sieve.holds(bitmap.value, keys)
                active = np.flatnonzero(shared.any(axis=1))
                ends = np.concatenate([[0], np.cumsum(shared[active].sum(axis=1))]).astype(np.int32)
                sides = np.arange(len(active) + 1, dtype=np.int32) * unit.shape[1]
                columns = [
                    batch.column(0).take(pa.array(at[active])),
                    pa.array(nodes[active]),
                    pa.ListArray.from_arrays(pa.array(sides), pa.array(unit[active].ravel())),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[active][shared[active]].view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "node", "unit", "buckets"])

    active = vectors.mapInArrow(shared_buckets, "vec_id long, node long, unit array<double>, buckets array<long>")
    first = [F.first(c).alias(c) for c in ("unit", "buckets")]
    return active.groupBy("node").agg(*first, F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("vec_id")).checkpoint()


def _with_classes(nodes: DataFrame, shared: DataFrame) -> DataFrame:
    """Nodes with their ``class``: the smallest node found with them in a bucket if it is similar, else themselves."""
    leads = shared.groupBy("node").agg(F.min("lead").alias("lead"))
    centres = nodes.select(F.col("node").alias("lead"), F.col("unit").alias("centre")).join(leads.select("lead").distinct(), "lead", "left_semi")
    near = nodes.join(leads, "node", "left").join(centres, "lead", "left")
    return near.withColumn("class", F.when(_dot("unit", "centre") >= LIMIT, F.col("lead")).otherwise(F.col("node"))).select("node", "class", "unit", "weight", "vec_id")


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with the direction of their mean and the largest angle to it."""
    for batch in batches:
        centres, reach = [], []
        for units in batch.column(batch.schema.get_field_index("units")):
            matrix = np.array(units.as_py())
            mean = matrix.sum(axis=0)
            size = np.linalg.norm(mean)
            centre = matrix[0] if len(matrix) == 1 or size == 0 else mean / size
            centres.append(centre)
            reach.append(0.0 if len(matrix) == 1 else float(np.arccos(np.clip(matrix @ centre, -1, 1)).max()) + MARGIN)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(centres, pa.list_(pa.float64())), pa.array(reach)], names=[*batch.schema.names, "centre", "reach"])


def _blocks(members: DataFrame) -> DataFrame:
    """Classes cut into blocks of about ``BLOCK`` nodes: ``block, class, nodes, weights, units, weight, centre, reach``."""
    sizes = members.groupBy("class").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    lists = F.collect_list(F.struct("node", "weight", "unit")).alias("all")
    dealt = members.join(sizes, "class").groupBy("class", part.alias("part")).agg(lists, F.sum("weight").alias("weight"))
    cut = dealt.select(F.monotonically_increasing_id().alias("block"), "class", F.col("all.node").alias("nodes"), F.col("all.weight").alias("weights"), F.col("all.unit").alias("units"), "weight")
    schema = "block long, class long, nodes array<long>, weights array<long>, units array<array<double>>, weight long, centre array<double>, reach double"
    return cut.mapInArrow(_summaries, schema).checkpoint()


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every node of two blocks, the weight of the nodes it links with in the other one."""
    for batch in batches:
        for row in batch.to_pylist():
            linked = np.array(row["units"]) @ np.array(row["other_units"]).T >= LIMIT
            sides = [(row["nodes"], linked @ np.array(row["other_weights"]))]
            if row["block"] != row["other_block"]:
                sides.append((row["other_nodes"], np.array(row["weights"]) @ linked))
            for nodes, links in sides:
                found = np.flatnonzero(links)
                ends = [pa.array(np.full(len(found), row[c])) for c in ("class", "other_class")]
                yield pa.RecordBatch.from_arrays([pa.array(np.array(nodes)[found]), pa.array(links[found]), *ends], names=["node", "links", "class", "other_class"])


def _links(blocks: DataFrame, shared: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node, links`` with the weight each node links with, itself included, and the linked classes ``src, dst``."""
    found_in = shared.select("bucket", "node").join(members.select("node", "class"), "node").select("bucket", "class").distinct()
    crossing = found_in.join(found_in.withColumnRenamed("class", "other_class"), "bucket").where("class < other_class").select("class", "other_class").distinct()
    pairs = crossing.unionByName(members.select("class", F.col("class").alias("other_class")).distinct())
    side = blocks.select("class", "block", "weight", "centre", "reach")
    other = side.toDF(*[f"other_{c}" for c in side.columns])
    once = (F.col("class") != F.col("other_class")) | (F.col("block") <= F.col("other_block"))
    met = pairs.join(side, "class").join(other, "other_class").where(once)
    cosine, reach, limit = F.col("cosine"), F.col("reach") + F.col("other_reach"), math.acos(LIMIT)
    turn = F.acos(F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0)))
    verdict = F.when(reach == 0, F.when(cosine >= LIMIT, "all").otherwise("none")).when(turn + reach <= limit - MARGIN, "all").when(turn - reach > limit + MARGIN, "none").otherwise("some")
    judged = met.withColumn("cosine", _dot("centre", "other_centre")).withColumn("verdict", verdict).where("verdict != 'none'")
    judged = judged.select("class", "other_class", "block", "other_block", "weight", "other_weight", "verdict").checkpoint()

    settled = judged.where("verdict = 'all'")
    per_block = settled.select("block", F.col("other_weight").alias("links")).unionByName(
        settled.where("block != other_block").select(F.col("other_block").alias("block"), F.col("weight").alias("links"))
    )
    of_blocks = per_block.groupBy("block").agg(F.sum("links").alias("links")).join(blocks.select("block", F.explode("nodes").alias("node")), "block")
    full = blocks.select("block", "nodes", "weights", "units")
    open_pairs = judged.where("verdict = 'some'").select("class", "other_class", "block", "other_block")
    matched = open_pairs.join(full, "block").join(full.toDF(*[f"other_{c}" for c in full.columns]), "other_block")
    compared = matched.mapInArrow(_compared, "node long, links long, class long, other_class long").checkpoint()
    links = of_blocks.select("node", "links").unionByName(compared.select("node", "links")).groupBy("node").agg(F.sum("links").alias("links"))
    classes = settled.select("class", "other_class").unionByName(compared.select("class", "other_class")).where("class != other_class").distinct()
    return links, classes.toDF("src", "dst")


def _groups(members: DataFrame, linked: DataFrame) -> DataFrame:
    """``class, component_id``: the smallest vec_id that the class reaches."""
    least = members.groupBy("class").agg(F.min("vec_id").alias("vec_id"))
    # The node a class is named after may itself belong to another class.
    named = members.join(least.select(F.col("class").alias("node")), "node", "left_semi").select(F.col("node").alias("src"), F.col("class").alias("dst"))
    roots = component_roots(linked.unionByName(named)).withColumnRenamed("node", "class")
    rooted = least.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    return rooted.join(rooted.groupBy("root").agg(F.min("vec_id").alias("component_id")), "root").select("class", "component_id")


def similar_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """Per row of ``table`` (``vec_id, label`` and ``vector``): direct links, group, and whether it names the group."""
    ensure_checkpoint_dir(table.sparkSession)
    vectors = table.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col(vector).cast("array<double>"))
    nodes = _active_nodes(vectors, vectors.count())
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    leads = entries.groupBy("bucket").agg(F.min("node").alias("lead"), F.max("node").alias("last")).where("lead != last")
    shared = entries.join(leads.select("bucket", "lead"), "bucket").checkpoint()
    members = _with_classes(nodes, shared).checkpoint()
    links, linked = _links(_blocks(members), shared, members)
    found = members.select("node", "class").join(links, "node").join(_groups(members, linked), "class").select(F.col("node").alias("key"), "links", "component_id")

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, known = np.zeros(len(batch), np.int64), np.zeros(len(batch), bool)
            for rows, ids, _, _ in _nodes(batch):
                node[rows], known[rows] = ids, True
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(node, mask=~known)], names=["vec_id", "node"])

    # Rows that link with nothing get keys of their own, so that they spread over the tasks.
    keyed = vectors.mapInArrow(named, "vec_id long, node long").withColumn("key", F.coalesce("node", F.xxhash64("vec_id")))
    component = F.when(F.col("node").isNull() | F.col("links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    n_links = F.when(F.col("node").isNull(), 0).otherwise(F.coalesce(F.col("links") - 1, F.lit(0))).cast("long")
    return keyed.join(found, "key", "left").select("vec_id", n_links.alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all rows of ``embeddings``."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
