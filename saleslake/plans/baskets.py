"""Product sets bought by many buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators.itemsets import frequent_itemsets
from saleslake.plans.analytics import silver_sales


def frequent_product_sets(spark: SparkSession, feeds_dir: str, min_share: float = 0.01) -> DataFrame:
    """Sets of one to three products that at least ``min_share`` of buyers have bought."""
    sales = silver_sales(spark, feeds_dir).where(F.col("client_id").isNotNull() & F.col("product_name").isNotNull())
    return frequent_itemsets(sales, "client_id", "product_name", min_share)
