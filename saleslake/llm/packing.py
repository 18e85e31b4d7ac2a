"""Pack token sequences of whole documents into as few fixed-size sequences as possible.

Documents become token ids plus an end-of-document id. Only documents longer
than the capacity are cut: the first piece takes the remainder, the others
are full. Pieces are packed by bulk-synchronous best fit: pieces and gaps are
in order of size, and each round matches a whole run of equal pieces to the
smallest gaps that hold them. Sizes are whole numbers up to the capacity, so
the sorted runs are at most ``capacity`` counts, whatever the corpus size;
ranks within a run decide which piece gets which gap, and the gaps shrink
before the next round. Ranks and places are worked out by Spark for all rows.

NULL and empty texts are one piece that holds the end id alone.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.session import ensure_checkpoint_dir

CAPACITY = 1024
END_ID = 2
CACHE_WORDS = 1_000_000
MIXED_SPACE = re.compile(r" \s|\s |^ | $")


class Encoder:
    """Token ids of texts as little-endian 32-bit bytes, with repeated words looked up.

    A single space between two visible characters always begins a token, so
    texts are encoded word by word. Texts where a space meets other white
    space, such as a tab, a line end or a no-break space, go in whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Look up new words in one go; each begins at the only token that opens with a space."""
        ids = self._encode([" " + " ".join(words)])[0]
        starts = np.flatnonzero(self.opens[np.frombuffer(ids, "<u4")]) * 4
        for word, a, b in zip(words, starts.tolist(), [*starts[1:].tolist(), len(ids)], strict=True):
            self.known[word] = ids[a:b]

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if MIXED_SPACE.search(text):
            return self._encode([text])[0]
        first, *rest = text.split(" ")
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        new = list({w for w in rest if w not in self.known})
        if new:
            self._learn(new)
        return self._encode([first])[0] + b"".join(map(self.known.__getitem__, rest))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this Python worker; later tasks find the words that earlier ones looked up."""
    return Encoder(path)


def pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of every document, numbered within their task and length."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = encoder(tokenizer_path), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                total = len(ids) // 4
                start, number = 0, 0
                while start < total:
                    length = (total - 1) % capacity + 1 if number == 0 else capacity
                    rows.append((doc_id, number, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), task, seen[length]))
                    seen[length] += 1
                    start, number = start + length, number + 1
            columns = list(zip(*rows)) if rows else [[] for _ in range(7)]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
    )


def match_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank, first sequence, offset) of every matched run.

    Rounds go from the longest pieces to the shortest. Within a round, the
    next run of gaps is always the smallest that still fits.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    placed, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, todo = 0, counts[length]
        while todo:
            gap = next((g for g in range(length, capacity) if gaps[g]), None)
            if gap is None:
                gap, low, free = capacity, sequences, -(-todo // (capacity // length))
                sequences += free
            else:
                low, free = gaps[gap].pop()
            taken = min(free, todo)
            placed.append((length, rank, rank + taken - 1, low, capacity - gap))
            if free > taken:
                gaps[gap].append((low + taken, free - taken))
            gaps[gap - length].append((low, taken))
            rank, todo = rank + taken, todo - taken
    return placed


def pack(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every piece of ``documents`` with its sequence and its offset there."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    cut = pieces(documents, tokenizer_path, capacity, end_id).checkpoint()
    per_task = cut.groupBy("length", "task").count().checkpoint()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_task.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = spark.createDataFrame(match_runs(counts, capacity), "length long, low long, high long, sequence long, offset long")
    runs = runs.groupBy("length").agg(F.collect_list(F.struct("low", "high", "sequence", "offset")).alias("runs"))
    ranked = cut.join(bases, ["length", "task"]).withColumn("rank", F.col("base") + F.col("nth"))
    run = F.filter("runs", lambda r: (r["low"] <= F.col("rank")) & (F.col("rank") <= r["high"]))[0]
    return ranked.join(runs, "length").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (run["sequence"] + F.col("rank") - run["low"]).alias("sequence_id"), run["offset"].alias("offset"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table packed with the tokenizer in ``TOKENIZER_DIR``."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
