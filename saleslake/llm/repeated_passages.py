"""Remove passages that already occurred earlier, located by Aho-Corasick automata.

A window is 20 consecutive words. A word goes if a window over it also starts
earlier: in a document with a smaller doc_id, or earlier in the same one.

Neighbouring windows that share their least eight-word hash form a passage of
at most 32 words, and equal windows always have equal such hashes. That keeps
the search in proportion to what recurs:

1. Count the hashes and keep the recurring ones.
2. Find the first place of every distinct passage with a recurring hash.
   Where passages with one hash differ, look at their windows one by one.
3. Spread the documents that hold a recurring phrase over blocks of bounded size. Each block gets one
   instance of every recurring phrase in it, compiles them into an automaton
   and streams its documents through to find every occurrence. Those after the
   phrase's first place are removed.

So no automaton grows with the corpus, every document is streamed once, and a
phrase in a third of all documents costs one row per block.

NULL and empty texts have no words. Rows with the same doc_id and text are one
document: neither is earlier. Different texts with one doc_id are ordered by
hash, and a NULL doc_id comes before all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import sieve
from saleslake.llm.words import Words, mix, slices, sliding_min
from saleslake.session import ensure_checkpoint_dir

WINDOW = 20
GRAM = 8
REACH = WINDOW - GRAM + 1
BLOCK_BYTES = 4 << 20
_PLACE = "doc_id long, text_key long, start int"


class Passages:
    """Runs of at most ``REACH`` neighbouring windows with one least hash."""

    def __init__(self, words: Words):
        at = np.flatnonzero(words.left >= WINDOW)
        grams = words.grams(GRAM)
        least = sliding_min(grams, REACH)[at]
        new = np.ones(len(at), bool)
        new[1:] = (least[1:] != least[:-1]) | (np.diff(words.text[at]) != 0)
        since = np.arange(len(at)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        begin = np.flatnonzero(since % REACH == 0)
        ties = np.zeros(len(at), np.int8)
        for j in range(REACH if len(at) else 0):
            ties += grams[at + j] == least
        self.first = at[begin]
        self.size = np.diff(begin, append=len(at)).astype(np.int32)
        self.hash = least[begin]
        self.text = words.text[self.first]
        self.start = (self.first - words.first[self.text]).astype(np.int32)
        # The least hash twice in a passage: its windows may repeat one another.
        self.folded = np.logical_or.reduceat(ties > 1, begin) if len(begin) else np.zeros(0, bool)


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")


def _scan(documents: DataFrame, pick, schema: str) -> DataFrame:
    """Rows that ``pick(words, passages, doc_ids, text_keys)`` makes of every slice."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(2)):
                words = Words(texts)
                ids, keys = (batch.column(i).slice(first, len(texts)) for i in (0, 1))
                yield pa.RecordBatch.from_arrays(pick(words, Passages(words), ids, keys), names=names)

    return _keyed(documents).mapInArrow(run, schema)


def recurring_phrases(documents: DataFrame) -> DataFrame:
    """Places of phrases that occurred earlier, their ``size`` in words, and an earlier place of each."""
    context = documents.sparkSession.sparkContext

    def hashes(words, passages, ids, keys):
        return [pa.array(np.concatenate([passages.hash, passages.hash[passages.folded]]).view(np.int64))]

    counts = _scan(documents, hashes, "hash long").groupBy("hash").count().where("count > 1")
    known = context.broadcast(sieve.build(counts.select("hash")))

    def found(words, passages, ids, keys):
        hit = np.flatnonzero(sieve.holds(known.value, passages.hash))
        first, size, text = passages.first[hit], passages.size[hit], pa.array(passages.text[hit])
        whole = words.grams(WINDOW)
        phrase = mix(whole[first] + mix(whole[first + size - 1] + size.astype(np.uint64)))
        columns = [pa.array(passages.hash[hit].view(np.int64)), pa.array(phrase.view(np.int64)), pa.array(size), pa.array(passages.folded[hit])]
        return [*columns, ids.take(text), keys.take(text), pa.array(passages.start[hit])]

    rows = _scan(documents, found, f"hash long, phrase long, size int, folded boolean, {_PLACE}")
    place = F.struct("doc_id", "text_key", "start")
    rows = rows.select("hash", "phrase", "size", "folded", place.alias("place")).checkpoint()
    firsts = rows.groupBy("hash", "phrase").agg(F.min("place").alias("first"), F.max("folded").alias("folded"), F.count(F.lit(1)).alias("n")).checkpoint()
    later = rows.join(firsts.where("n > 1").select("hash", "phrase", "first"), ["hash", "phrase"]).where("place != first")

    mixed = firsts.groupBy("hash").agg(F.count(F.lit(1)).alias("kinds"), F.max("folded").alias("folded")).where("kinds > 1 or folded").select("hash")
    doc = F.shiftleft(F.coalesce("first.doc_id", F.lit(0)), 24)
    edges = firsts.join(mixed, "hash", "left_semi").select(F.col("first.text_key").bitwiseXOR(doc).bitwiseXOR(F.col("first.start").cast("long")))
    wanted = context.broadcast(sieve.build(edges))

    def windows(words, passages, ids, keys):
        own = keys.to_numpy() ^ (ids.fill_null(0).to_numpy(zero_copy_only=False) << 24)
        own = own[passages.text] ^ passages.start
        hit = np.flatnonzero(sieve.holds(wanted.value, own.view(np.uint64)))
        size = passages.size[hit]
        at = np.repeat(passages.first[hit] - np.cumsum(size) + size, size) + np.arange(size.sum())
        text = words.text[at]
        return [pa.array(words.grams(WINDOW)[at].view(np.int64)), ids.take(pa.array(text)), keys.take(pa.array(text)), pa.array((at - words.first[text]).astype(np.int32))]

    single = _scan(documents, windows, f"phrase long, {_PLACE}").select("phrase", place.alias("place")).checkpoint()
    first = single.groupBy("phrase").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    again = single.join(first, "phrase").where("place != first")
    later = later.select("place", "first", (F.col("size") + (WINDOW - 1)).alias("size"))
    return _joined(later.unionByName(again.select("place", "first", F.lit(WINDOW).alias("size"))))


def _joined(repeats: DataFrame) -> DataFrame:
    """Repeats of one earlier document that follow one another there too become one phrase."""
    span = F.struct(F.col("place.start").alias("start"), (F.col("place.start") + F.col("size")).alias("end"))
    together = repeats.groupBy(
        "place.doc_id", "place.text_key", F.col("first.doc_id").alias("first_doc"), F.col("first.text_key").alias("first_key"), (F.col("place.start") - F.col("first.start")).alias("shift")
    ).agg(F.sort_array(F.collect_set(span)).alias("spans"))

    def add(a: Column, s: Column) -> Column:
        follows = s["start"] <= a["end"] - (WINDOW - 1)
        return F.struct(
            F.when(follows | (a["end"] < 0), a["done"]).otherwise(F.concat(a["done"], F.array(F.struct(a["start"], a["end"])))).alias("done"),
            F.when(follows, a["start"]).otherwise(s["start"]).alias("start"),
            F.when(follows, F.greatest(a["end"], s["end"])).otherwise(s["end"]).alias("end"),
        )

    none = F.struct(F.array().cast("array<struct<start:int,end:int>>").alias("done"), F.lit(-1).alias("start"), F.lit(-1).alias("end"))
    phrases = F.aggregate("spans", none, add, lambda a: F.concat(a["done"], F.array(F.struct(a["start"], a["end"]))))
    return together.select("doc_id", "text_key", "first_doc", "first_key", "shift", F.inline(phrases)).select(
        "doc_id", "text_key", "start", (F.col("end") - F.col("start")).alias("size"), "first_doc", "first_key", (F.col("start") - F.col("shift")).alias("first_start")
    )


def _order(doc_id: int | None, text_key: int, start: int) -> tuple[bool, int, int, int]:
    """Sorts places as Spark does, a NULL doc_id first."""
    return doc_id is not None, doc_id or 0, text_key, start


def _remove(documents: pa.Table, phrases: pa.Table) -> pa.Table:
    """Stream a block's documents through the automaton of its phrases."""
    texts = documents["text"].combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
    ids, keys = documents["doc_id"].to_pylist(), documents["text_key"].to_pylist()
    parts = [Words(part) for _, part in slices(texts)]
    first_word = np.concatenate([[0], *(words.count for words in parts)]).cumsum().tolist()
    codes = np.unique(np.concatenate([words.hash for words in parts]), return_inverse=True)[1].tolist()
    row_of = {place: i for i, place in enumerate(zip(ids, keys))}
    automaton, first, size = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE), [], []
    for doc_id, key, start, n, *earlier in zip(*(phrases[c].to_pylist() for c in ("doc_id", "text_key", "start", "size", "first_doc", "first_key", "first_start"))):
        at = first_word[row_of[doc_id, key]] + start
        phrase = tuple(codes[at : at + n])
        known = automaton.get(phrase, None)
        if known is None:
            automaton.add_word(phrase, len(first))
            first.append(_order(*earlier))
            size.append(n)
        else:
            first[known] = min(first[known], _order(*earlier))
    if first:
        automaton.make_automaton()
    removed, kept = [], []
    for i, (words, data, row) in enumerate((words, data, row) for words in parts for data in [words.data.tobytes()] for row in range(len(words.count))):
        a, b = first_word[i : i + 2]
        change = np.zeros(b - a + 1, np.int32)
        for end, k in automaton.iter(tuple(codes[a:b])) if first and b - a >= WINDOW else ():
            start = end - size[k] + 1
            if first[k] < _order(ids[i], keys[i], start):
                change[start] += 1
                change[end + 1] -= 1
        gone = np.cumsum(change[:-1]) > 0
        removed.append(int(gone.sum()))
        if removed[-1]:
            left = np.flatnonzero(~gone) + words.first[row]
            kept.append(b" ".join([data[s:e] for s, e in zip(words.start[left].tolist(), words.end[left].tolist())]))
        else:
            kept.append(b" ".join(data[words.offsets[row] : words.offsets[row + 1]].split()))
    return pa.table(
        {"doc_id": documents["doc_id"], "n_words": pa.array(np.diff(first_word), pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())}
    )


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that lose nothing, with their words joined by one space."""
    for batch in batches:
        kept = [b" ".join((text.as_py() or b"").split()) for text in batch.column(1).cast(pa.binary())]
        counts = [text.count(b" ") + 1 if text else 0 for text in kept]
        columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array([0] * len(kept), pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept"])


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document: words, removed words, and the ``kept`` words joined by one space."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    result = "doc_id long, n_words long, n_removed long, kept string"
    phrases = recurring_phrases(documents).checkpoint()
    key = F.xxhash64("doc_id", "text_key")
    known = spark.sparkContext.broadcast(sieve.build(phrases.select(key)))

    def chosen(batches: Iterator[pa.RecordBatch], repeat: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(sieve.holds(known.value, batch.column("key").to_numpy().view(np.uint64)) == repeat))

    # One Python step for choosing and joining words: two would need twice the worker processes.
    texts = _keyed(documents).withColumn("key", key)
    # Documents without a recurring phrase stay where they are.
    whole = texts.select("doc_id", "text", "key").mapInArrow(lambda batches: _whole(chosen(batches, False)), result)
    searched = texts.mapInArrow(lambda batches: chosen(batches, True), texts.schema)
    total = searched.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(key, F.lit(total // BLOCK_BYTES + 1)).alias("block")
    place = F.min(F.struct("doc_id", "text_key", "start")).alias("place")
    one_each = phrases.groupBy(block, "size", "first_doc", "first_key", "first_start").agg(place).select("*", "place.*")
    searched = searched.select("doc_id", "text_key", "text", block)
    return searched.groupBy("block").cogroup(one_each.groupBy("block")).applyInArrow(_remove, result).unionByName(whole)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages removed from the whole ``documents`` table, as counts and a digest."""
    left = without_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
