"""Structured Streaming jobs over landed sales lines.

The source is a folder of files of landed lines (the four raw sales fields
plus folder, file, line number and arrival time), picked up in the order
they land. Every job keeps its progress in a checkpoint folder, so a stopped
job resumes where it left off, and every sink is exactly-once:

* append-only results go to Spark's file sink, whose commit log makes each
  micro-batch visible once;
* running aggregates are written with ``foreachBatch`` as the full current
  values of the groups a batch changed, so replaying a batch rewrites the
  same values;
* per-batch partial results are written to their own ``batch_id`` partition
  with dynamic overwrite, so a replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslake.functions import parse_trimmed_ymd
from saleslake.plans.cleaning import clean_sales
from saleslake.schemas import LANDED_SALES, SILVER_SALES
from saleslake.session import ANY_FILE_AGE, RECOMMENDED_CONF
from saleslake.sources.lakehouse import Lakehouse

LINE_ID = ["src_dir", "src_file", "line_no"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def landed_sales_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of landed sales lines in ``source_dir`` in landing order."""
    reader = spark.readStream.schema(LANDED_SALES).option("maxFileAge", ANY_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _trigger(writer, until_caught_up: bool):
    return writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")


def _start_with_state_on_disk(writer, spark: SparkSession, until_caught_up: bool) -> StreamingQuery:
    """Start a stream with its state in RocksDB, unless the session names a state store.

    A query keeps the settings it started with, and a resumed one those of its checkpoint.
    """
    if spark.conf.get(STATE_STORE, None):
        return _trigger(writer, until_caught_up).start()
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        return _trigger(writer, until_caught_up).start()
    finally:
        spark.conf.unset(STATE_STORE)


def start_sales_to_silver(
    stream: DataFrame, table_path: str, checkpoint: str, until_caught_up: bool = True
) -> StreamingQuery:
    """Clean landed lines as the silver load does and append them to silver sales exactly once.

    A price that does not parse fails the micro-batch, which is then not
    committed; after the input is fixed the job resumes from that batch.
    """
    silver = clean_sales(stream).select(*[f.name for f in SILVER_SALES.fields])
    writer = silver.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), until_caught_up).start()


def start_dedup_lines(stream: DataFrame, table_path: str, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Drop repeated ingestions of one file line; the seen line ids live in checkpointed state.

    Repeats may arrive at any time, so ids are kept for the life of the job,
    on disk rather than in the executors' memory.
    """
    unique = stream.dropDuplicates(LINE_ID)
    writer = unique.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    return _start_with_state_on_disk(writer.outputMode("append"), stream.sparkSession, until_caught_up)


def start_late_line_alerts(
    stream: DataFrame, table_path: str, checkpoint: str, max_lag_days: int = 7, until_caught_up: bool = True
) -> StreamingQuery:
    """Append one alert per line id that lands more than ``max_lag_days`` after its purchase day."""
    dated = stream.select(*LINE_ID, parse_trimmed_ymd("PurchaseDate").alias("purchase_date"), "landed_at")
    lag = F.datediff(F.to_date("landed_at"), F.col("purchase_date")).cast("int")
    alerts = (
        dated.where(F.col("purchase_date").isNotNull())
        .select(*LINE_ID, "purchase_date", "landed_at", lag.alias("lag_days"))
        .where(F.col("lag_days") > max_lag_days)
        .dropDuplicates(LINE_ID)
    )
    writer = alerts.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    return _start_with_state_on_disk(writer.outputMode("append"), stream.sparkSession, until_caught_up)


def _upsert_groups(lake: Lakehouse, layer: str, table: str, keys: list[str], schema):
    """foreachBatch sink: replace the rows of the batch's groups with their new values."""

    def write(batch: DataFrame, batch_id: int) -> None:
        lake.ensure(layer, table, schema)
        current = lake.read(layer, table)
        cond = None
        for k in keys:
            c = current[k].eqNullSafe(batch[k])
            cond = c if cond is None else cond & c
        kept = current.join(batch.select(*keys), cond, "left_anti")
        lake.replace(layer, table, kept.unionByName(batch.select(*current.columns)), schema)

    return write


def start_product_totals(
    stream: DataFrame, lake: Lakehouse, checkpoint: str, until_caught_up: bool = True
) -> StreamingQuery:
    """Running sales, revenue and latest arrival per product in gold.product_totals."""
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

    schema = StructType(
        [
            StructField("product_name", StringType(), True),
            StructField("sales", LongType(), True),
            StructField("revenue", DoubleType(), True),
            StructField("last_landed", TimestampNTZType(), True),
        ]
    )
    totals = (
        clean_sales(stream)
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("revenue"), F.max("landed_at").alias("last_landed"))
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_groups(lake, "gold", "product_totals", ["product_name"], schema))
    )
    return _trigger(writer, until_caught_up).start()


DAILY_PARTS = (
    "purchase_date date, product_name string, sales long, revenue double, dropped_late long, last_landed timestamp_ntz, batch_id long"
)


def _closes(late_days: int) -> Column:
    """When a purchase day stops accepting lines."""
    return F.to_timestamp(F.date_add("purchase_date", late_days + 1)).cast("timestamp_ntz")


def write_batch(rows: DataFrame, batch_id: int, path: str, *parts: str) -> None:
    """Write a batch's rows to a partition of its own, divided by ``parts``, which a replay replaces."""
    numbered = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *parts).parquet(path)


def start_daily_product_counts(
    stream: DataFrame, table_path: str, checkpoint: str, late_days: int = 3, until_caught_up: bool = True
) -> StreamingQuery:
    """Per purchase day and product counts, accepting lines up to ``late_days`` days late.

    A line counts when it lands before the start of day purchase_date +
    late_days + 1, whatever dates other lines carry; later lines are dropped
    and counted. Every batch adds its partial counts under
    ``table_path``/parts, which :func:`daily_product_counts` sums. A day is
    appended to ``table_path``/closed once an arrival reaches its cut-off
    and it can no longer change, as files are read in landing order.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = clean_sales(batch).withColumn("on_time", F.col("landed_at") < _closes(late_days))
        partial = lines.groupBy("purchase_date", "product_name").agg(
            F.count_if("on_time").alias("sales"),
            F.sum(F.when(F.col("on_time"), F.col("price"))).alias("revenue"),
            F.count_if(~F.col("on_time")).alias("dropped_late"),
            F.max("landed_at").alias("last_landed"),
        )
        write_batch(partial, batch_id, f"{table_path}/parts")
        parts = _daily_parts(batch.sparkSession, table_path).where(F.col("batch_id") <= batch_id)
        earlier = F.when(F.col("batch_id") < batch_id, F.col("last_landed"))
        now, before = parts.agg(F.max("last_landed").cast("string"), F.max(earlier).cast("string")).first()
        closed = F.col("closes") <= F.lit(now).cast("timestamp_ntz")
        if before:
            closed &= F.col("closes") > F.lit(before).cast("timestamp_ntz")
        days = parts.withColumn("closes", _closes(late_days)).where(closed)
        write_batch(_daily_totals(days), batch_id, f"{table_path}/closed")

    return _trigger(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), until_caught_up).start()


def _daily_parts(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(DAILY_PARTS).parquet(f"{table_path}/parts")


def _daily_totals(parts: DataFrame) -> DataFrame:
    totals = parts.where("sales > 0").groupBy("purchase_date", "product_name")
    return totals.agg(F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"))


def daily_product_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Sales and revenue per purchase day and product over all batches so far."""
    return _daily_totals(_daily_parts(spark, table_path))


def dropped_late_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """One row: how many dated lines came too late to count (``dropped_late``)."""
    return _daily_parts(spark, table_path).agg(F.coalesce(F.sum("dropped_late"), F.lit(0)).alias("dropped_late"))


def closed_days(spark: SparkSession, table_path: str) -> DataFrame:
    """Counts of the days that can no longer change, each appended once."""
    columns = "purchase_date date, product_name string, sales long, revenue double"
    return spark.read.schema(columns).parquet(f"{table_path}/closed")


def start_state_tv_counts(
    stream: DataFrame,
    customers,
    table_path: str,
    checkpoint: str,
    product: str = "TV",
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Count sales of ``product`` per buyer's current state, joining each batch to the customer table as it stands.

    ``customers`` is a function returning the customer table at the moment
    it is called, one row per client_id with its state (for example
    :func:`saleslake.streaming.customers.snapshot_view` over the snapshot
    stream's table); sales of clients it does not know count under NULL.

    Each micro-batch is counted per state against the table read at that
    moment and written to its own ``batch_id`` partition of
    ``table_path``; :func:`state_tv_totals` sums the partitions.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        sales = clean_sales(batch).where(F.col("product_name") == F.lit(product))
        per_client = sales.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
        current = customers().select("client_id", "state")
        counts = per_client.join(current, "client_id", "left").groupBy("state").agg(F.sum("n").cast("bigint").alias("sales"))
        write_batch(counts, batch_id, table_path)

    return _trigger(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), until_caught_up).start()


def state_tv_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Running TV sales per state: the sum over all committed batches."""
    return spark.read.parquet(table_path).groupBy("state").agg(F.sum("sales").cast("bigint").alias("total_sales"))


def load_new_sales_files(spark: SparkSession, sales_files: str, table_path: str, checkpoint: str) -> None:
    """Append the cleaned rows of every sales CSV file not loaded before, then stop.

    The stream's checkpoint is the durable record of loaded files, and the
    file sink commits a batch's rows together with that record, so after
    any sequence of runs (stopped ones included) every file's rows are in
    ``table_path`` exactly once. A file with an unparseable price fails its
    run and stays unrecorded. ``sales_files`` is a glob such as
    ``<root>/*/*.csv``.
    """
    from saleslake.schemas import BRONZE_SALES

    raw = (
        spark.readStream.schema(BRONZE_SALES)
        .option("maxFileAge", ANY_FILE_AGE)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(sales_files)
    )
    query = start_sales_to_silver(raw, table_path, checkpoint, until_caught_up=True)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
