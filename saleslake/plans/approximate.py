"""Approximate reports: distinct buyers, price quantiles, heavy buyers and samples.

At full scale exact distinct counts and exact quantiles need every value of
a group in one place; these jobs keep a small, fixed-size summary per group
instead, built on the map side and merged after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions import month_start
from saleslake.operators.sketches import (
    approx_quantiles,
    bernoulli_sample,
    distinct_estimate,
    heavy_hitters,
    merged_distinct_estimate,
)
from saleslake.plans.analytics import silver_sales, snapshot
from saleslake.plans.cleaning import clean_sales
from saleslake.sources.feeds import purchase_rows

QUANTILES = (0.1, 0.5, 0.9, 0.99)


def approx_distinct_buyers_by_state(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated distinct buyers per buyer's current state and purchase month."""
    sales = silver_sales(spark, feeds_dir).where(F.col("purchase_date").isNotNull())
    # One row per (client, month) before the join: the join then sees each client once per month.
    per_client = sales.select("client_id", month_start("purchase_date").alias("month")).distinct()
    states = snapshot(spark, feeds_dir).select("client_id", "state")
    joined = per_client.join(states, "client_id", "left")
    return distinct_estimate(joined, ["state", "month"], "client_id").select(
        "state", "month", F.col("estimate").cast("bigint").alias("buyers")
    )


def approx_daily_unique_buyers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated distinct buyers per purchase day and product, merged from per-folder sketches."""
    rows = purchase_rows(spark, feeds_dir)
    sales = clean_sales(rows.select("CustomerId", "PurchaseDate", "Product", "Price", "src_dir"))
    valid = sales.where(F.col("purchase_date").isNotNull() & F.col("client_id").isNotNull())
    return merged_distinct_estimate(valid, ["purchase_date", "product_name"], ["src_dir"], "client_id").select(
        "purchase_date", "product_name", F.col("estimate").cast("bigint").alias("buyers")
    )


def approx_price_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Approximate 10th, 50th, 90th and 99th price percentiles per product."""
    q = approx_quantiles(silver_sales(spark, feeds_dir), ["product_name"], "price", QUANTILES)
    return q.select(
        "product_name",
        "n",
        *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILES)],
    )


def approx_heavy_buyers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Buyer ids holding at least one percent of all sales lines."""
    rows = purchase_rows(spark, feeds_dir)
    return heavy_hitters(rows, "CustomerId", 0.01).select(
        F.col("key").alias("CustomerId"), F.col("count").cast("bigint").alias("lines")
    )


def stratified_sales_sample(spark: SparkSession, feeds_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A one percent Bernoulli sample of landed sales lines, so each product keeps about one percent."""
    return bernoulli_sample(purchase_rows(spark, feeds_dir), fraction, seed)
