"""Rule-based quality filter: a short-circuit cascade ordered by measured worth.

Each rule looks at word statistics of a text and rejects it or not. On a
sample, every rule's time and share of rejections are measured; rules then
run in order of rejections per second, each only on the texts that all
earlier rules kept. The order changes the cost, never the verdict.

NULL and empty texts have no words and are rejected as too short.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.words import Words, slices

MIN_WORDS = 50
SAMPLE_ROWS = 2000
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LOWER = (np.arange(256) >= 97) & (np.arange(256) <= 122)


class Statistics:
    """Per-text counts of a slice, each computed when first asked for."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.words = Words(texts)

    def _per_text(self, flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(total[self.words.offsets])

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words.count

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self._per_text(self.words.is_word & ((self.words.data & 0xC0) != 0x80))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._per_text(_SYMBOL[self.words.data])

    @cached_property
    def n_upper(self) -> np.ndarray:
        return self._per_text(_UPPER[self.words.data])

    @cached_property
    def n_lower(self) -> np.ndarray:
        return self._per_text(_LOWER[self.words.data])

    @cached_property
    def lines(self) -> np.ndarray:
        """Lines with a word, and those among them that equal an earlier one."""
        counts = np.zeros((len(self.texts), 2), np.int64)
        data = self.words.data.tobytes()
        for i, (a, b) in enumerate(zip(self.words.offsets[:-1], self.words.offsets[1:])):
            lines = [x for x in data[a:b].split(b"\n") if x and not x.isspace()]
            counts[i] = len(lines), len(lines) - len(set(lines))
        return counts

    @property
    def n_dup_lines(self) -> np.ndarray:
        return self.lines[:, 1]

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        grams, counts = self.words.grams(3), np.zeros(len(self.texts), np.int64)
        for i, (a, b) in enumerate(zip(self.words.first[:-1], self.words.first[1:])):
            if b - a > 3:
                _, back, seen = np.unique(grams[a : b - 2], return_inverse=True, return_counts=True)
                again = np.flatnonzero(seen[back] > 1)
                covered = np.zeros(b - a, bool)
                for j in range(3):
                    covered[again + j] = True
                counts[i] = covered.sum()
        return counts


#: Each rule tells for every text whether it is rejected.
RULES: dict[str, Callable[[Statistics], np.ndarray]] = {
    "too short": lambda s: s.n_words < MIN_WORDS,
    "repeats itself": lambda s: 100 * s.n_repeat_words > 50 * s.n_words,
    "many symbols": lambda s: 100 * s.n_symbols > 10 * s.word_chars,
    "shouting": lambda s: s.n_upper > s.n_lower,
    "repeated lines": lambda s: 100 * s.n_dup_lines > 30 * s.lines[:, 0],
    "odd word length": lambda s: (s.word_chars > 20 * s.n_words) | (s.word_chars < 2 * s.n_words),
}


def rule_order(documents: DataFrame, rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second, measured on at most ``rows`` texts."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                for name, rule in RULES.items():
                    fresh = Statistics(texts)
                    began = time.process_time()
                    rejected = int(rule(fresh).sum())
                    yield pa.RecordBatch.from_pydict({"rule": [name], "rejected": [rejected], "seconds": [time.process_time() - began]})

    sample = documents.select("text").limit(rows).mapInArrow(measure, "rule string, rejected long, seconds double")
    worth = {r["rule"]: r["w"] for r in sample.groupBy("rule").agg((F.sum("rejected") / (F.sum("seconds") + 1e-6)).alias("w")).collect()}
    return sorted(RULES, key=lambda name: -worth.get(name, 0.0))


def passes(texts: pa.Array, order: list[str]) -> np.ndarray:
    """Which texts every rule keeps; a rule sees only what earlier rules kept."""
    alive = np.arange(len(texts))
    stats = Statistics(texts)
    for name in order:
        if not len(alive):
            break
        rejected = RULES[name](stats)
        if rejected.any():
            alive = alive[~rejected]
            stats = Statistics(texts.take(pa.array(alive)))
    kept = np.zeros(len(texts), bool)
    kept[alive] = True
    return kept


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` (all columns) whose ``text`` passes every rule."""
    order, at = rule_order(documents), documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(at)):
                yield batch.slice(first, len(texts)).filter(pa.array(passes(texts, order)))

    return documents.mapInArrow(run, documents.schema)


def rule_report(documents: DataFrame) -> DataFrame:
    """Word statistics and the cascade's verdict for every row of ``doc_id, text``."""
    order = rule_order(documents)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                stats = Statistics(texts)
                failed = RULES["too short"](stats) | RULES["repeats itself"](stats)
                rest = passes(texts, order)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), *(pa.array(getattr(stats, c), pa.int64()) for c in counts), pa.array(failed), pa.array(rest & ~failed)],
                    names=["doc_id", *counts, "base_failed", "kept"],
                )

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in counts) + ", base_failed boolean, kept boolean"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule report of the whole ``documents`` table."""
    return rule_report(spark.read.parquet(f"{folder}/documents.parquet"))
