"""Find the documents in flat token files that have no index.

A token file is one run of unsigned 16-bit ids in which a separator id ends
every document. Files are cut into blocks; each block is searched for
separators with one vectorised comparison. A prefix scan over the counts and last
borders of a file's blocks then numbers the documents, so a document may span
any number of blocks. Every task reads only the byte ranges of its own blocks,
so files may have any size. They can lie in any store that ``pyarrow.fs``
opens: mounted folders, S3, Google Cloud Storage, Azure or HDFS.

An empty file has no documents. Ids after the last separator are a document
that was cut off: it is returned with ``ended`` false. An odd last byte is
half an id and is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.session import ensure_checkpoint_dir

BLOCK_BYTES = 1 << 20
TASK_BYTES = 128 << 20
MOST_TASKS = 100_000


@lru_cache(maxsize=8)
def _opened(file: str) -> pa.NativeFile:
    """A file by the name that Spark gives it."""
    scheme, _, place = file.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem().open_input_file("/" + place.lstrip("/"))
    host, _, path = place.lstrip("/").partition("/")
    store, root = fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{host}/")
    return store.open_input_file(f"{root.rstrip('/')}/{path}")


def separators(blocks: DataFrame, separator: int) -> DataFrame:
    """Positions of ``separator`` in every row of ``file, block``, counted in ids from the file's start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = _opened(file).read_at(BLOCK_BYTES, block * BLOCK_BYTES)
                ids = np.frombuffer(data, "<u2", len(data) // 2)
                first = block * (BLOCK_BYTES // 2)
                ends = np.flatnonzero(ids == separator) + first
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([block], pa.int64()), pa.array([first + len(ids)], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                    names=["file", "block", "upto", "ends"],
                )

    return blocks.mapInArrow(run, "file string, block long, upto long, ends array<long>")


def document_lengths(spark: SparkSession, path: str, separator: int) -> DataFrame:
    """``file, nth, start, n_tokens, ended`` of every document in the token files under ``path``."""
    ensure_checkpoint_dir(spark)
    files = spark.read.format("binaryFile").load(path).where("length > 1").select(F.col("path").alias("file"), "length")
    size = files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = min(MOST_TASKS, max(spark.sparkContext.defaultParallelism, size // TASK_BYTES))
    blocks = files.select("file", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(length - 1) div {BLOCK_BYTES}"))).alias("block"))
    found = separators(blocks.repartition(tasks, "file", "block"), separator).checkpoint()
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    borders = found.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("border"))
    scanned = borders.select(
        "file",
        "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        (F.coalesce(F.max("border").over(earlier), F.lit(-1)) + 1).alias("open"),
        F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull().alias("last"),
    )
    scanned = found.join(scanned, ["file", "block"])
    starts = F.concat(F.array("open"), F.transform("ends", lambda e: e + 1))
    ends = F.when(F.col("last"), F.concat("ends", F.array("upto"))).otherwise(F.col("ends"))
    documents = scanned.select("file", "before", F.size("ends").alias("whole"), starts.alias("starts"), F.posexplode(ends).alias("i", "end"))
    result = documents.select(
        "file", (F.col("before") + F.col("i")).alias("nth"), F.get("starts", F.col("i")).alias("start"),
        (F.col("end") - F.get("starts", F.col("i"))).alias("n_tokens"), (F.col("i") < F.col("whole")).alias("ended"),
    )
    return result.where("ended or n_tokens > 0")
