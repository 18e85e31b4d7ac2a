"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a vector of transformed statistics. Both classes get a mean
and a covariance shrunk towards its diagonal; the score compares their log
densities, from Mahalanobis distances with Cholesky factors computed once.

Spark adds up the sums the model needs over all labelled rows, so there is no
limit on their number. Documents whose labels disagree are not learnt from.
NULL and empty texts are scored as texts of no words. Without both classes
among the labels, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.quality_rules import Statistics
from saleslake.llm.words import slices
from saleslake.session import ensure_checkpoint_dir

SHRINKAGE = 0.1
FLOOR = 0.05
THRESHOLD = 0.7
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_STOP = np.isin(np.arange(256), np.frombuffer(b".,;:!?", np.uint8))


def features(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text."""
    s = Statistics(texts)
    words, chars = np.maximum(s.n_words, 1), np.maximum(s.word_chars, 1)
    hashes, distinct = s.words.hash, np.zeros(len(texts))
    for i, (a, b) in enumerate(zip(s.words.first[:-1], s.words.first[1:])):
        distinct[i] = len(np.unique(hashes[a:b]))
    shares = [
        s.n_symbols / chars, s.n_upper / chars, s._per_text(_DIGIT[s.words.data]) / chars, s._per_text(_STOP[s.words.data]) / words,
        s.n_repeat_words / words, s.n_dup_lines / np.maximum(s.lines[:, 0], 1), distinct / np.maximum(words, 1) ** 0.8,
    ]
    sizes = [s.n_words, s.word_chars / words, s.n_words / np.maximum(s.lines[:, 0], 1)]
    return np.column_stack([*map(np.sqrt, shares), *map(np.log1p, sizes)])


class Discriminant:
    """Class densities from counts, sums and sums of products."""

    def __init__(self, count: np.ndarray, total: np.ndarray, products: np.ndarray):
        self.known = bool((count > 1).all())
        if not self.known:
            return
        self.prior = np.log(count / count.sum())
        self.mean = total / count[:, None]
        self.factor, self.volume = [], []
        for n, mean, p in zip(count, self.mean, products):
            covariance = p / n - np.outer(mean, mean)
            target = np.diag(np.maximum(np.diag(covariance), 0) + FLOOR**2)
            root = np.linalg.cholesky((1 - SHRINKAGE) * covariance + SHRINKAGE * target + 1e-6 * np.eye(len(mean)))
            self.factor.append(np.linalg.inv(root))
            self.volume.append(np.log(np.diag(root)).sum())

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of class 1."""
        if not self.known:
            return np.full(len(x), 0.5)
        density = [self.prior[c] - self.volume[c] - 0.5 * (((x - self.mean[c]) @ self.factor[c].T) ** 2).sum(axis=1) for c in (0, 1)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(batch.column(1)):
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(list(features(texts)), pa.list_(pa.float64()))], names=["doc_id", "x"])


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, sums and sums of products of each class, as numbered values."""
    for batch in batches:
        label, x = batch.column(0).to_numpy(), np.array(batch.column(1).to_pylist())
        for c in np.unique(label):
            own = x[label == c]
            values = np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), c)), pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], names=["label", "nth", "value"])


def fit(labelled: DataFrame) -> Discriminant:
    """Model of the ``label`` (0 or 1) and vector ``x`` of every row."""
    sums = labelled.select(F.col("label").cast("int"), "x").mapInArrow(_moments, "label int, nth int, value double").groupBy("label", "nth").agg(F.sum("value").alias("value"))
    size = features(pa.array([""])).shape[1]
    moments = np.zeros((2, 1 + size + size * size))
    for r in sums.collect():
        moments[r["label"], r["nth"]] = r["value"]
    return Discriminant(moments[:, 0], moments[:, 1 : 1 + size], moments[:, 1 + size :].reshape(2, size, size))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``doc_id, text``; a quarter of the ids, chosen by hash, is never learnt from."""
    ensure_checkpoint_dir(documents.sparkSession)
    vectors = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_vectors, "doc_id long, x array<double>")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    vectors = vectors.withColumn("held_out", held_out).checkpoint()
    agreed = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("other")).where("label = other").drop("other")
    model = fit(vectors.where(~F.col("held_out")).join(agreed, "doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = model.score(np.array(batch.column(2).to_pylist()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])

    return vectors.select("doc_id", "held_out", "x").mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learnt from ``labels``."""
    return quality_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
