"""Delete runs of lines that already occurred earlier in the corpus.

A window is ``RUN`` consecutive non-blank lines, or fewer that together hold
``WORDS`` words. Its least line hash is its fingerprint, so two texts that share a window share a fingerprint: only
windows whose fingerprint recurs take part in the search. A window that also
starts earlier (smaller doc_id, or earlier in the same text) is deleted; all
deleted windows of a text together are the repeated runs, extended both ways
as far as they match. A run of fewer than ``LEAST`` words stays, such as the
closing braces of a function. Lines are compared without outer spaces, on the input,
not on what is left. Everything is DataFrame expressions.

NULL texts have no lines and stay NULL. Texts without a window are unchanged.
Rows with the same doc_id and text are one
text: neither is earlier than the other. A NULL doc_id comes first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.session import ensure_checkpoint_dir

RUN = 3
WORDS = 50
LEAST = 10
#: A line's number and words are kept as one value: number * _PACK + words.
_PACK = 64
#: Between words; scripts written without spaces (Thai to Khmer, kana, Han) count every character as one.
_BORDER = r" +|(?<=[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])(?! |$)"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(line: Column) -> Column:
    """Number of words, ``WORDS`` at most; the plain border is faster and enough for ASCII."""
    return F.size(F.when(F.octet_length(line) == F.length(line), F.split(line, " +", WORDS)).otherwise(F.split(line, _BORDER, WORDS)))


def _full_lines(text: Column) -> Column:
    """Hash, number and words (``WORDS`` at most) of every non-blank line."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(F.trim(F.translate(line, "\r\t", "  ")).alias("line"), i.alias("i")))
    return F.transform(F.filter(lines, lambda x: x["line"] != ""), lambda x: F.struct(F.xxhash64(x["line"]).alias("h"), x["i"].alias("i"), _words(x["line"]).alias("words")))


def _windows(full: Column) -> Column:
    """First line, fingerprint, its line, hash and lines of every window."""

    def of_length(n: int) -> Column:
        def lines(at: Column) -> list[Column]:
            return [F.get(full, at + j) for j in range(n)]

        def window(at: Column) -> Column:
            run = lines(at)
            least = F.array_min(F.array(*[x["h"] for x in run]))
            line = F.coalesce(*[F.when(x["h"] == least, x["i"]) for x in run])
            return F.struct(
                at.alias("at"), least.alias("fingerprint"), line.alias("line"), F.xxhash64(*[x["h"] for x in run]).alias("window"), F.array(*[x["i"].cast("long") * _PACK + x["words"] for x in run]).alias("lines")
            )

        starts = F.when(F.size(full) >= n, F.sequence(F.lit(0), F.size(full) - n)).otherwise(F.array().cast("array<int>"))
        if n < RUN:
            starts = F.filter(starts, lambda at: sum((x["words"] for x in lines(at)), F.lit(0)) >= WORDS)
        return F.transform(starts, window)

    return F.concat(*[of_length(n) for n in range(1, RUN + 1)])


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc, text_key, repeated``: numbers of the lines to delete, for texts that have any."""
    found = documents.where(F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc"), F.xxhash64("text").alias("text_key"), _with(_full_lines(F.col("text")), _windows).alias("windows")
    )
    rows = found.select("doc", "text_key", F.explode("windows").alias("w")).select("doc", "text_key", "w.*")
    rows = rows.checkpoint()
    chosen = rows.select("doc", "text_key", "fingerprint", "line").distinct()
    recurring = chosen.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    place = F.struct("doc", "text_key", "at")
    candidates = rows.join(recurring, "fingerprint", "left_semi").select("window", "lines", place.alias("place"))
    first = candidates.groupBy("window").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    later = candidates.join(first, "window").where("place > first")
    lines = later.select("place.doc", "place.text_key", "place.at", F.posexplode("lines").alias("j", "line"))
    lines = lines.select("doc", "text_key", (F.col("at") + F.col("j")).alias("nth"), F.expr(f"int(line div {_PACK})").alias("i"), (F.col("line") % _PACK).alias("words")).distinct()
    text = Window.partitionBy("doc", "text_key")
    runs = lines.withColumn("run", F.col("nth") - F.row_number().over(text.orderBy("nth")))
    long = runs.withColumn("words", F.sum("words").over(Window.partitionBy("doc", "text_key", "run"))).where(F.col("words") >= LEAST)
    return long.groupBy("doc", "text_key").agg(F.collect_list("i").alias("repeated"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated runs of lines deleted from ``text``, and how many in ``_deleted_lines``."""
    ensure_checkpoint_dir(documents.sparkSession)
    repeated = repeated_lines(documents).select(F.col("doc").alias("_doc"), F.col("text_key").alias("_key"), F.col("repeated").alias("_repeated"))

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_repeated"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(_with(F.split("text", "\n"), rest))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_key"))
    columns = [text.alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns]
    return documents.join(repeated, same, "left").select(*columns, F.coalesce(F.size("_repeated"), F.lit(0)).cast("long").alias("_deleted_lines"))


def line_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table without repeated runs of lines."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return without_repeated_lines(documents).select("doc_id", "text", F.col("_deleted_lines").alias("n_deleted_lines"))
