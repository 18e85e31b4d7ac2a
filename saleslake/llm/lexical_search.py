"""The ten best documents for every query text, ranked by words in common.

Documents are first reduced to their bags: how often each word of the
queries occurs in them, and their length factor. Documents with equal bags
have equal scores for every query, so each distinct bag is scored once, and
its documents follow in order of doc_id. Spark groups the bags by a hash
and by the bag itself, so a hash collision can't merge two of them.

Queries are scored in blocks of bounded size; every block is compared with
all bags, as one matrix product per batch. A document or query that is NULL,
empty or without words has no results. Query rows that repeat exactly count
once; different texts under one item_id each get ranks of their own. Rows
that repeat a doc_id are ranked each by their own text, NULL ids last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.llm import sieve
from saleslake.llm.words import LETTERS_AND_DIGITS, LOWER, Words, slices
from saleslake.session import ensure_checkpoint_dir

BEST = 10
BLOCK_TERMS = 1 << 14
CELLS = 1 << 21


def _bags(batches: Iterator[pa.RecordBatch], keep=None) -> Iterator[pa.RecordBatch]:
    """Per text: its id, number of words, and the distinct words that ``keep`` admits with their counts."""
    for batch in batches:
        for first, texts in slices(batch.column(1)):
            words = Words(texts, LETTERS_AND_DIGITS, LOWER)
            picked = slice(None) if keep is None else keep(words.hash)
            text, term = words.text[picked], words.hash[picked]
            order = np.lexsort((term, text))
            text, term = text[order], term[order]
            starts = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(term, prepend=np.uint64(0)) != 0))
            counts = np.diff(starts, append=len(text)).astype(np.int32)
            ends = pa.array(np.searchsorted(text[starts], np.arange(len(texts) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (term[starts].view(np.int64), counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(words.count), *lists], names=["id", "n", "terms", "times"])


BAG = "id long, n long, terms array<long>, times array<int>"


def _query_terms(queries: DataFrame) -> DataFrame:
    """``query, item_id, term, times`` for every word of every distinct query."""
    numbered = queries.select(F.col("item_id").cast("long"), "text").distinct().select("item_id", "text", F.monotonically_increasing_id().alias("query")).checkpoint()
    bags = numbered.select("query", "text").mapInArrow(_bags, BAG).select(F.col("id").alias("query"), F.explode(F.arrays_zip("terms", "times")).alias("w"))
    return numbered.select("query", "item_id").join(bags, "query").select("query", "item_id", F.col("w.terms").alias("term"), F.col("w.times").alias("times")).checkpoint()


def _classes(bags: DataFrame, documents: int, words: int) -> DataFrame:
    """Distinct bags with their length factor ``m`` and their first documents, in order of doc_id."""
    m = F.lit(25) + F.expr(f"(75 * n * {documents}L) div {words}L")
    bag = ["m", "terms", "times"]
    keyed = bags.where("size(terms) > 0").select("id", m.alias("m"), "terms", "times").withColumn("key", F.xxhash64(*bag))
    # Spark applies this limit before the shuffle too, so a bag of very many documents stays small.
    place = F.row_number().over(Window.partitionBy("key", *bag).orderBy(F.asc_nulls_last("id")))
    first = keyed.withColumn("place", place).where(F.col("place") <= BEST)
    return first.groupBy("key", *bag).agg(F.sort_array(F.collect_list(F.struct("place", "id"))).alias("ids")).select(*bag, F.col("ids.id").alias("ids"))


def _scorer(block: pa.Table):
    """A function from batches of classes to the best documents of each query in ``block`` (``query, term, times, weight``)."""
    vocabulary, column = np.unique(block["term"].to_numpy(), return_inverse=True)
    queries, row = np.unique(block["query"].to_numpy(), return_inverse=True)
    times, weight = block["times"].to_numpy(), np.zeros(len(vocabulary), np.int64)
    weight[column] = block["weight"].to_numpy()
    # Doubles add these integers exactly as long as no sum can pass 2^53.
    exact = float(np.bincount(row, weights=times * block["weight"].to_numpy()).max()) * 1e6 < 2**53
    number = np.float64 if exact else np.int64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros((len(vocabulary), len(queries)), number)
        matrix[column, row] = times
        best = [np.zeros((0, 3), np.int64)] * len(queries)
        for batch in batches:
            step = max(1, CELLS // max(matrix.shape))
            for part in (batch.slice(i, step) for i in range(0, len(batch), step)):
                m, terms, tf, ids = (part.column(c) for c in ("m", "terms", "times", "ids"))
                sizes = np.diff(terms.offsets.to_numpy())
                term, tf = terms.flatten().to_numpy(), tf.flatten().to_numpy().astype(np.int64)
                at = np.minimum(np.searchsorted(vocabulary, term), len(vocabulary) - 1)
                known = vocabulary[at] == term
                owner = np.repeat(np.arange(len(part)), sizes)[known]
                at, tf = at[known], tf[known]
                values = np.zeros((len(part), len(vocabulary)), number)
                values[owner, at] = weight[at] * (1000000000 * tf // (1000 * tf + 8 * m.to_numpy()[owner]))
                scores = (values @ matrix).astype(np.int64)
                offsets, members = ids.offsets.to_numpy() - ids.offsets[0].as_py(), ids.flatten()
                missing, members = members.is_null().to_numpy(zero_copy_only=False), members.fill_null(0).to_numpy()
                for q in range(len(queries)):
                    least = best[q][-1, 0] if len(best[q]) == BEST else 1
                    hits = np.flatnonzero(scores[:, q] >= least)
                    if len(hits):
                        places = np.concatenate([np.arange(offsets[h], offsets[h + 1]) for h in hits])
                        scored = np.repeat(scores[hits, q], np.diff(offsets)[hits])
                        rows = np.concatenate([best[q], np.column_stack([scored, missing[places], members[places]])])
                        best[q] = rows[np.lexsort((rows[:, 2], rows[:, 1], -rows[:, 0]))][:BEST]
        found = np.concatenate(best)
        owner = np.repeat(queries, [len(b) for b in best])
        yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(found[:, 2], mask=found[:, 1] == 1), pa.array(found[:, 0])], names=["query", "doc_id", "score"])

    return run


def search(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ten best documents for every row of ``queries`` (``item_id, text``)."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    asked = _query_terms(queries)
    bitmap = spark.sparkContext.broadcast(sieve.build(asked.select("term")))
    bags = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _bags(batches, lambda h: sieve.holds(bitmap.value, h)), BAG).checkpoint()
    n_documents, n_words = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    result = "item_id long, rank int, doc_id long, score long"
    total = asked.count()
    if not n_words or not total:
        return spark.createDataFrame([], result)
    uses = bags.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2 * n_documents + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = asked.join(uses, "term").withColumn("weight", weight)
    # A query stays in one block, so blocks are bounded by their expected size and the longest query.
    blocks = math.ceil(total / BLOCK_TERMS)
    dealt = weighted.select("query", "term", "times", "weight", F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block")).checkpoint()
    classes = _classes(bags, n_documents, n_words)
    if blocks > 1:
        classes = classes.checkpoint()
    found = None
    for number in range(blocks):
        block = dealt.where(F.col("block") == number).drop("block").toArrow()
        if block.num_rows:
            part = classes.mapInArrow(_scorer(block), "query long, doc_id long, score long")
            found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], result)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= BEST)
    return ranked.join(asked.select("query", "item_id").distinct(), "query").select("item_id", "rank", "doc_id", "score")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best rows of ``documents`` for every ``benchmark`` item."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
