"""Find benchmark items inside training documents by winnowing.

A window is ten consecutive words of an item. Of the five-word runs in each
window only the last with the least hash is kept, with its position, so a
document and an item that share a window have kept the same run in it. Kept
runs are joined, and each pair is extended word by word to both sides: where
ten words or more agree, they are hit. An item of fewer than ten words is one
run, looked up as it is.

NULL and empty texts have no words. Repeated rows are judged one by one.
An item without words is never found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import sieve
from saleslake.llm.words import LETTERS_AND_DIGITS, LOWER, Words, sliding_min, slices
from saleslake.session import ensure_checkpoint_dir

WINDOW = 10
GRAM = 5
#: Words that a window can reach beyond a run, on either side.
REACH = WINDOW - GRAM
_RUNS = "fingerprint long, length int, at int, around array<long>"


def _selected(words: Words, bitmap: np.ndarray | None = None) -> np.ndarray:
    """Where the last least ``GRAM``-word run of any window starts; with ``bitmap``, only runs that it may hold."""
    if not len(words.hash):
        return np.zeros(0, np.int64)
    runs, at = words.grams(GRAM), np.flatnonzero(words.left >= WINDOW)
    least = sliding_min(runs, REACH + 1)[at]
    if bitmap is not None:
        maybe = sieve.holds(bitmap, least)
        at, least = at[maybe], least[maybe]
    last = np.zeros(len(at), np.int64)
    for step in range(REACH + 1):
        last = np.where(runs[at + step] == least, at + step, last)
    return np.unique(last)


def _around(words: Words, at: np.ndarray, beyond: int) -> np.ndarray:
    """Hashes of the ``REACH`` words before each run and after it; ``beyond`` where the text has ended."""
    places = at[:, None] + np.r_[-REACH:0, GRAM:WINDOW]
    text = words.text[at][:, None]
    inside = (places >= words.first[text]) & (places < words.first[text + 1])
    return np.where(inside, words.hash[np.where(inside, places, 0)].view(np.int64), beyond)


def _runs(words: Words, at: np.ndarray, fingerprint: np.ndarray, length: int, beyond: int) -> list[pa.Array]:
    """Columns of ``_RUNS`` for the runs that start ``at`` the given words; only those of windows have words around them."""
    around = _around(words, at, beyond) if length == WINDOW else np.zeros((len(at), 0), np.int64)
    bounds = np.arange(len(at) + 1, dtype=np.int32) * around.shape[1]
    return [
        pa.array(fingerprint.view(np.int64)), pa.array(np.full(len(at), length, np.int32)), pa.array((at - words.first[words.text[at]]).astype(np.int32)),
        pa.ListArray.from_arrays(pa.array(bounds), pa.array(around.ravel())),
    ]


def item_runs(items: DataFrame) -> DataFrame:
    """Selected runs of ``item_id, text`` rows, each with the ids of the items that have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                words, ids = Words(texts, LETTERS_AND_DIGITS, LOWER), batch.column(0).slice(first, len(texts))
                for length in range(1, WINDOW + 1):
                    whole = words.first[:-1][words.count == length]
                    at = _selected(words) if length == WINDOW else whole
                    columns = _runs(words, at, words.grams(GRAM if length == WINDOW else length)[at], length, beyond=1)
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(words.text[at])), *columns], names=["item_id", "fingerprint", "length", "at", "around"])

    found = items.select(F.col("item_id").cast("long"), "text").mapInArrow(run, f"item_id long, {_RUNS}")
    return found.groupBy("fingerprint", "length", F.col("around").alias("item_around")).agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))


def _agreeing(places: list[int]) -> Column:
    """How many of the words at ``places``, from the first on, are the same in both texts."""
    differs = [F.when(F.get("around", F.lit(p)) != F.get("item_around", F.lit(p)), n) for n, p in enumerate(places)]
    return F.coalesce(*differs, F.lit(len(places)))


def contamination(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, words inside item windows, and the items found."""
    return _judged(documents, items).drop("text_key")


def _judged(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The result of :func:`contamination` with a hash of each text."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    wanted = item_runs(items).checkpoint()
    lengths = sorted(r["length"] for r in wanted.select("length").distinct().collect())
    bitmap = spark.sparkContext.broadcast(sieve.build(wanted.select("fingerprint")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                words = Words(texts, LETTERS_AND_DIGITS, LOWER)
                none = np.zeros(0, np.int64)
                text, found = [none], [_runs(words, none, none.view(np.uint64), WINDOW, beyond=0)]
                for length in lengths:
                    at = _selected(words, bitmap.value) if length == WINDOW else np.flatnonzero(words.left >= length)
                    fingerprint = words.grams(GRAM if length == WINDOW else length)[at]
                    maybe = sieve.holds(bitmap.value, fingerprint)
                    text.append(words.text[at[maybe]])
                    found.append(_runs(words, at[maybe], fingerprint[maybe], length, beyond=0))
                text = np.concatenate(text)
                runs = pa.StructArray.from_arrays([pa.concat_arrays(c) for c in zip(*found)], names=["fingerprint", "length", "at", "around"])
                order = np.argsort(text, kind="stable")
                bounds = pa.array(np.searchsorted(text[order], np.arange(len(texts) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, len(texts)) for c in (batch.column(0), batch.column(2))), pa.array(words.count, pa.int64()), pa.ListArray.from_arrays(bounds, runs.take(pa.array(order)))],
                    names=["doc_id", "text_key", "n_words", "runs"],
                )

    keyed = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    scanned = keyed.mapInArrow(run, "doc_id long, text_key long, n_words long, runs array<struct<fingerprint:long,length:int,at:int,around:array<long>>>")
    scanned = scanned.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    pairs = scanned.select("row", F.inline("runs")).join(wanted, ["fingerprint", "length"])
    whole = F.col("length") < WINDOW
    before = F.when(whole, 0).otherwise(_agreeing(list(range(REACH - 1, -1, -1))))
    after = F.when(whole, F.col("length") - GRAM).otherwise(_agreeing(list(range(REACH, 2 * REACH))))
    extended = pairs.select("row", "item_ids", "length", (F.col("at") - before).alias("start"), (F.col("at") + GRAM + after).alias("end")).where("end - start >= length")
    per_row = extended.groupBy("row").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("items")
    )
    covered = F.aggregate(
        F.sort_array("spans"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["to"]))).alias("n"), F.greatest(a["to"], s["end"]).alias("to")
        ),
        lambda a: a["n"].cast("long"),
    )
    per_row = per_row.select("row", covered.alias("n_hit"), "items")
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return scanned.join(per_row, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items_found), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        "text_key",
    )


def without_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no part of an item; others with the same doc_id don't matter."""
    found = _judged(documents, items).where("contaminated").select(F.col("doc_id").alias("_found"), F.col("text_key").alias("_key")).distinct()
    same = documents["doc_id"].cast("long").eqNullSafe(found["_found"]) & (F.xxhash64(documents["text"]) == found["_key"])
    return documents.join(found, same, "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of the whole ``documents`` table by ``benchmark``."""
    return contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
