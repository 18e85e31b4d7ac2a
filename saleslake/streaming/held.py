"""Hold sales lines of buyers not yet known, and release each once its buyer is.

Sales lines and customer rows are read as one stream. Every batch joins its
lines to the buyers known so far and stores them as released or held. A batch
that brings customer rows also looks at the lines held until then and stores
those still held anew, so the next batch reads only these. A line waits for
its buyer however long that takes, and a stopped job resumes with every held
line.

A buyer's rows can land in any order, and a file can be read twice.
:func:`released_sales` therefore takes the earliest arrival of a buyer known
by then and one copy of each line, which makes the result independent of the
order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslake.plans.cleaning import SILVER_SALES_SQL, clean_sales
from saleslake.streaming.sales import LINE_ID, write_batch

RELEASED = ["client_id", "purchase_date", "product_name", "price", "landed_at"]
_KNOWN = "client_id string, known_at timestamp_ntz, batch_id long"
_LINES = (
    "src_dir string, src_file string, line_no long, client_id string, purchase_date date, product_name string, price double, "
    "landed_at timestamp_ntz, known_at timestamp_ntz, batch_id long, released boolean"
)


def start_releasing_sales(
    sales: DataFrame, customers: DataFrame, table_path: str, checkpoint: str, until_caught_up: bool = True
) -> StreamingQuery:
    """Append landed sales lines to ``table_path`` once a row of their buyer has landed.

    Ids match as exact text. Every batch writes to partitions of its own, which a replay replaces.
    """
    arrivals = customers.where(F.col("Id").isNotNull()).select("Id", F.col("landed_at").alias("known_at"))
    both = sales.where(F.col("CustomerId").isNotNull()).unionByName(arrivals, allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        came = batch.where(F.col("Id").isNotNull()).groupBy(F.col("Id").alias("client_id")).agg(F.min("known_at").alias("known_at"))
        write_batch(came, batch_id, f"{table_path}/known")
        lines = clean_sales(batch.where(F.col("Id").isNull()).drop("Id", "known_at")).select(*LINE_ID, *RELEASED)
        known = spark.read.schema(_KNOWN).parquet(f"{table_path}/known").where(F.col("batch_id") <= batch_id)
        earlier = F.when(F.col("batch_id") < batch_id, F.col("batch_id"))
        last, before = known.agg(F.max("batch_id"), F.max(earlier)).first()
        if batch_id and last == batch_id:
            # The last batch with customer rows stored all lines held by then.
            held = _lines(spark, table_path).where(~F.col("released") & F.col("batch_id").between(before or 0, batch_id - 1))
            lines = lines.unionByName(held.select(*lines.columns))
        matched = lines.join(_first_arrivals(known), "client_id", "left")
        write_batch(matched.withColumn("released", F.col("known_at").isNotNull()), batch_id, f"{table_path}/lines", "released")

    writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")).start()


def _first_arrivals(known: DataFrame) -> DataFrame:
    return known.groupBy("client_id").agg(F.min("known_at").alias("known_at"))


def _lines(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(_LINES).parquet(f"{table_path}/lines")


def released_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per released line; ``was_held`` tells whether it landed before its buyer was known."""
    rows = _lines(spark, table_path).where("released").select(*LINE_ID, *RELEASED, "known_at")
    waited = F.col("known_at") > F.col("landed_at")
    # An earlier arrival read later can only change lines that waited.
    known = _first_arrivals(spark.read.schema(_KNOWN).parquet(f"{table_path}/known"))
    rows = rows.where(~waited).unionByName(rows.where(waited).drop("known_at").join(known, "client_id"))
    first = F.min(F.struct("known_at", *RELEASED)).alias("r")
    lines = rows.repartition(*LINE_ID).groupBy(*LINE_ID).agg(first).select(*LINE_ID, "r.*")
    released = F.greatest("landed_at", "known_at")
    return lines.select(*LINE_ID, *RELEASED, released.alias("released_at"), (released > F.col("landed_at")).alias("was_held"))


LANDED_SALES_SQL = SILVER_SALES_SQL.replace("FROM purchase_rows", ", src_dir, src_file, line_no, landed_at FROM purchase_rows")

RELEASED_SALES_SQL = f"""
WITH {LANDED_SALES_SQL},
known AS (SELECT Id, min(landed_at) AS known_at FROM customer_rows WHERE Id IS NOT NULL GROUP BY Id)
SELECT DISTINCT s.src_dir, s.src_file, s.line_no, s.client_id, s.purchase_date, s.product_name, s.price, s.landed_at,
       greatest(s.landed_at, k.known_at) AS released_at, k.known_at > s.landed_at AS was_held
FROM silver_sales s JOIN known k ON s.client_id = k.Id
"""
