"""Keep the current record of every customer as customer dumps stream in.

The snapshot is kept merge-on-read: each micro-batch writes the latest row
of every client it saw to its own ``batch_id`` partition (dynamic overwrite,
so a replayed batch replaces its own output), and the current snapshot is
the latest row per client over all partitions. A batch therefore costs in
proportion to its own rows, not to the size of the customer table, and the
read is an aggregation that Spark combines on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslake.plans.cleaning import clean_customers
from saleslake.plans.customers import FIELDS, POSITION
from saleslake.schemas import LANDED_CUSTOMERS
from saleslake.session import ANY_FILE_AGE


def landed_customers_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of landed customer lines in ``source_dir`` in landing order."""
    reader = spark.readStream.schema(LANDED_CUSTOMERS).option("maxFileAge", ANY_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _latest(df: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*[F.col(c) for c in POSITION], *[F.col(c) for c in FIELDS])).alias("_r")
    return df.groupBy("client_id").agg(latest).select(
        "client_id", *[F.col(f"_r.{c}").alias(c) for c in FIELDS], *[F.col(f"_r.{c}").alias(c) for c in POSITION]
    )


def start_customer_snapshot(
    stream: DataFrame, table_path: str, checkpoint: str, until_caught_up: bool = True
) -> StreamingQuery:
    """Record each batch's latest row per client under ``table_path``; read with :func:`snapshot_view`.

    A row replaces the stored record when its landing position (landed_at,
    src_dir, src_file, line_no) is later; NULL ids are ignored.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = _latest(clean_customers(batch).where(F.col("client_id").isNotNull()))
        (
            latest.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table_path)
        )

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
    return writer.start()


def snapshot_view(spark: SparkSession, table_path: str) -> DataFrame:
    """The current record of every customer: its latest row over all recorded batches."""
    return _latest(spark.read.parquet(table_path).drop("batch_id")).select("client_id", *FIELDS, "landed_at")
