"""Near-duplicate groups by one-permutation MinHash, confirmed on full shingle sets.

A text's set is its distinct five-word shingles. Each set is split by hash
into 128 bins and keeps the least hash of each; empty bins borrow from a
filled bin by a fixed random probe order (optimal densification). Four bins
make a band, and texts with an equal band share a bucket.

Texts with equal sets are one node. Within a bucket, nodes are first compared
only with two centres, its smallest and its largest node, so pairs grow with
the bucket's size, not its square. Buckets whose nodes are then still in different groups may
hide further links. For their nodes, all pairs across groups that can reach
the threshold are found exactly: such sets share one of their rarest
shingles. Every link is confirmed by the exact overlap of both sets.

NULL, empty and blank texts have no set and form a group of their own. Texts
of fewer than five words have one shingle, the whole text. Rows that repeat
a doc_id are judged by their own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import sieve
from saleslake.llm.words import LOWER, NOT_SPACE, Words, mix, slices
from saleslake.operators.graph import component_roots
from saleslake.session import ensure_checkpoint_dir

SHINGLE = 5
PERCENT = 75
BINS = 128
ROWS_PER_BAND = 4
PARITY_BITS = 256
_PROBES = (mix(np.arange(1, 64 * BINS + 1, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64).reshape(64, BINS)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text."""
    words = Words(texts, NOT_SPACE, LOWER)
    full = words.grams(SHINGLE)
    short = {k: words.grams(k) for k in range(1, SHINGLE) if (words.count == k).any()}
    return [
        np.unique(full[a : b - SHINGLE + 1]) if b - a >= SHINGLE else short[b - a][a : a + 1] if b > a else full[:0]
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())
    ]


def bands(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys of a sorted, non-empty set."""
    bins = (shingles >> np.uint64(57)).astype(np.int64)
    least = np.flatnonzero(np.diff(bins, prepend=-1))
    sketch, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    sketch[bins[least]], filled[bins[least]] = shingles[least], True
    empty, source = np.flatnonzero(~filled), filled.copy()
    for probe in _PROBES:
        if not len(empty):
            break
        donor = probe[empty]
        found = source[donor]
        sketch[empty[found]] = sketch[donor[found]]
        empty = empty[~found]
    sketch[empty] = shingles[0]
    keys = np.arange(BINS // ROWS_PER_BAND, dtype=np.uint64)
    for column in sketch.reshape(-1, ROWS_PER_BAND).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def parity(shingles: np.ndarray) -> np.ndarray:
    """For every slot of the hash range, whether it holds an odd number of the shingles, as bits of 64-bit numbers.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    counts = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def node_of(shingles: np.ndarray) -> int | None:
    """Signed 64-bit id of a set; None for the empty set."""
    if not len(shingles):
        return None
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(batch.column(1)):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([node_of(s) for s in sets], pa.int64()),
                    pa.array([bands(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "node", "bands"],
            )


def _similar_size(n: str, other: str) -> Column:
    return 100 * F.least(n, other) >= PERCENT * F.greatest(n, other)


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Every node of every bucket with two or more, with the bucket's two centres."""
    buckets = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    node = F.struct("node", "n")
    centres = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.array(F.min(node), F.max(node)).alias("centres"))
    return buckets.join(centres.where("members > 1"), "bucket")


def _centre_pairs(shared: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of a bucket's centres and its other nodes."""
    pairs = shared.select("node", "n", F.explode("centres").alias("centre")).where((F.col("node") != F.col("centre.node")) & _similar_size("n", "centre.n"))
    return pairs.select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct()


def _open_nodes(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """``node, n, root`` of the buckets that hold several groups and nodes not compared with each other."""
    rooted = shared.where("members > 3").select("bucket", "node", "n").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return rooted.join(mixed, "bucket", "left_semi").select("node", "n", "root").distinct()


def _pairs_across_groups(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs ``a, b`` of ``nodes`` in different groups whose sets can overlap enough.

    With every set in one order, rarest shingles first, two similar sets share
    a shingle near the start of both: at their first common shingle, enough of
    either set must still follow. Sets whose parities differ in too many bits
    cannot overlap enough either.
    """
    shingles = sets.join(nodes, "node", "left_semi").select("node", F.explode("shingles").alias("shingle"))
    counts = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses"))
    ordered = shingles.join(counts, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("all"))
    start = F.slice("all", F.lit(1), (F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1).cast("int"))
    known = ordered.join(nodes, "node").join(sets.select("node", "parity"), "node")
    starts = known.select("node", "n", "root", "parity", F.posexplode(start).alias("at", "s")).where("s.uses > 1").select("s.shingle", "node", "n", "root", "parity", "at").checkpoint()
    sizes = F.col("a.n") + F.col("b.n")
    left = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    differ = sum(F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i])) for i in range(PARITY_BITS // 64))
    enough = ((100 + PERCENT) * left >= PERCENT * sizes) & ((100 + PERCENT) * differ <= (100 - PERCENT) * sizes)
    across = (F.col("a.node") < F.col("b.node")) & (F.col("a.root") != F.col("b.root"))
    same = F.col("a.shingle") == F.col("b.shingle")
    return starts.alias("a").join(starts.alias("b"), same & across & enough).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def _sets_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Full shingle sets, with their parities, of the nodes in ``wanted`` (``node, doc_id``), read from one document each."""
    keys = wanted.select(F.col("node").bitwiseXOR(F.coalesce("doc_id", F.lit(0))).alias("key"))
    bitmap = documents.sparkSession.sparkContext.broadcast(sieve.build(keys))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                sets = shingle_sets(texts)
                nodes = np.array([node_of(s) or 0 for s in sets], np.int64)
                ids = batch.column(0).slice(first, len(texts)).fill_null(0).to_numpy(zero_copy_only=False)
                picked = np.flatnonzero(sieve.holds(bitmap.value, (nodes ^ ids).view(np.uint64))).tolist()
                lists = [pa.array([f(sets[i]) for i in picked], pa.list_(pa.int64())) for f in (lambda s: s.view(np.int64), parity)]
                yield pa.RecordBatch.from_arrays([pa.array(nodes[picked]), *lists], names=["node", "shingles", "parity"])

    found = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "node long, shingles array<long>, parity array<long>")
    return found.join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets overlap enough, as edges."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - both
    return pairs.join(left, "a").join(right, "b").where(100 * both >= PERCENT * union).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Per document: set size, the smallest doc_id of its group, and whether it is that one."""
    ensure_checkpoint_dir(documents.sparkSession)
    sketched = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sketches, "doc_id long, n_shingles long, node long, bands array<long>").checkpoint()
    nodes = sketched.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"), F.first("bands").alias("bands")).checkpoint()
    shared = _shared_buckets(nodes).checkpoint()
    sets = _sets_of(documents, nodes.select("node", "doc_id").join(shared, "node", "left_semi")).checkpoint()
    edges = _confirmed(_centre_pairs(shared), sets).checkpoint()
    first = component_roots(edges)
    open_nodes = _open_nodes(shared, first).checkpoint()
    across = _confirmed(_pairs_across_groups(open_nodes, sets), sets)
    roots = component_roots(first.toDF("src", "dst").unionByName(across))
    grouped = nodes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_node = grouped.join(least, "root").select(F.col("node").alias("key"), "component_id")
    # Texts without a set get keys of their own, so that they spread over the tasks.
    keyed = sketched.drop("bands").withColumn("key", F.coalesce("node", F.xxhash64("doc_id")))
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return keyed.join(of_node, "key", "left").select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
