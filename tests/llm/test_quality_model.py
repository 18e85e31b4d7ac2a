"""Held-out accuracy of the quality model, and rows without text or labels."""

import os

from pyspark.sql import functions as F

from saleslake.llm.quality_model import quality_scores


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_scores(documents, labels).where("held_out").join(labels, "doc_id")
    r = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right"), F.avg(F.when(F.col("quality") == 1, F.col("predicted"))).alias("kept")).first()
    assert r.right > 0.95 and r.kept > 0.97


def test_odd_rows(spark, texts):
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)], "doc_id long, quality int")
    rows = texts([(1, "a b"), (1, "a b"), (2, None), (None, ""), (3, "x" * 3_000_000)])
    assert [r.score for r in quality_scores(rows, labels).collect()] == [0.5] * 5
    assert quality_scores(texts([]), labels).count() == 0
