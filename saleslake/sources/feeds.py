"""The raw feeds as landed tables.

Each feed holds the text of every landed line together with where it landed
(folder, file, line number, arrival time). They are stored as Parquet, one
table per feed, in a feeds folder.
"""

from pyspark.sql import DataFrame, SparkSession

PURCHASE_ROWS = "purchase_rows"
CUSTOMER_ROWS = "customer_rows"
PROFILE_LINES = "profile_lines"
WEB_ORDERS = "web_orders"


def read_feed(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """Read one feed table ``<feeds_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{feeds_dir.rstrip('/')}/{name}.parquet")


def purchase_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return read_feed(spark, feeds_dir, PURCHASE_ROWS)


def customer_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return read_feed(spark, feeds_dir, CUSTOMER_ROWS)


def profile_lines(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return read_feed(spark, feeds_dir, PROFILE_LINES)


def web_orders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return read_feed(spark, feeds_dir, WEB_ORDERS)
