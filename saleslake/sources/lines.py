"""Text lines with their file and line number.

JSON-lines files carry no line numbers, and a split read in parallel does not
know how many lines precede it. Each split (file block) is counted, the
counts are summed per file in block order, and every line gets its block's
offset plus its index inside the block. The per-block table has one row per
file split, far smaller than the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.sources.files import origin_names


def read_numbered_lines(spark: SparkSession, paths) -> DataFrame:
    """Every line of the text files with its file and 1-based line number.

    Columns: ``value``, ``src_dir`` (parent folder name), ``src_file``,
    ``file_time`` (modification time of the file) and ``line_no``.
    """
    raw = spark.read.text(paths).select(
        "value",
        F.col("_metadata.file_path").alias("_path"),
        *origin_names(),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    blocks = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_path", "_block", "_first_id", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # One row per file split: Spark broadcasts it only if its measured size allows.
    return raw.join(offsets, ["_path", "_block"]).select(
        "value",
        "src_dir",
        "src_file",
        "file_time",
        (F.col("_offset") + F.col("_id") - F.col("_first_id") + 1).alias("line_no"),
    )


def read_numbered_csv(spark: SparkSession, paths, schema) -> DataFrame:
    """CSV files with one header line parsed into ``schema``, with their landing position.

    A malformed line fails the read, as the bronze loads do.
    """
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    lines = read_numbered_lines(spark, paths).where(F.col("line_no") > 1)
    parsed = lines.select(
        F.from_csv("value", ddl, {"escape": '"', "mode": "FAILFAST"}).alias("_r"),
        "src_dir",
        "src_file",
        "file_time",
        "line_no",
    )
    return parsed.select("_r.*", "src_dir", "src_file", "file_time", "line_no")
