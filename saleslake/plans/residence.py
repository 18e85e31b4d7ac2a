"""Where buyers lived when they bought, from the history of customer dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators.asof import join_last_before
from saleslake.plans.cleaning import CLEAN_CUSTOMERS_SQL, SILVER_SALES_SQL, bronze_sales_of, clean_customers, clean_sales
from saleslake.plans.customers import POSITION
from saleslake.sources.feeds import customer_rows, purchase_rows


def with_state_at_purchase(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver sales with ``state_at_purchase``, one row per sale.

    The state comes from the last customer row that had landed by the end of
    the purchase day. A client whose rows all landed later had the state of
    the first of them.
    """
    known = customers.where(F.col("client_id").isNotNull()).select("client_id", F.col("state").alias("state_at_purchase"), *POSITION)
    history = known.withColumn("purchase_date", F.to_date("landed_at"))
    first = known.groupBy("client_id").agg(F.min(F.struct(*POSITION, "state_at_purchase")).alias("r")).select("client_id", "r.*")
    # The first row also stands for all time before it.
    always = first.withColumn("purchase_date", F.lit("0001-01-01").cast("date"))
    return join_last_before(sales, history.unionByName(always), "client_id", "purchase_date", POSITION, ["state_at_purchase"])


def sales_state_at_purchase(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every silver sale with the state its buyer lived in on the purchase day."""
    sales = clean_sales(bronze_sales_of(purchase_rows(spark, feeds_dir)))
    return with_state_at_purchase(sales, clean_customers(customer_rows(spark, feeds_dir)))


SALES_STATE_AT_PURCHASE_SQL = f"""
WITH {SILVER_SALES_SQL}, {CLEAN_CUSTOMERS_SQL},
known AS (
  SELECT client_id, state, CAST(landed_at AS DATE) AS landed,
         row_number() OVER (PARTITION BY client_id ORDER BY landed_at, src_dir, src_file, line_no) AS number
  FROM clean_customers WHERE client_id IS NOT NULL
),
days AS (SELECT DISTINCT client_id, purchase_date FROM silver_sales),
last_known AS (
  SELECT d.client_id, d.purchase_date, greatest(1, count(*) FILTER (k.landed <= d.purchase_date)) AS number
  FROM days d JOIN known k ON d.client_id = k.client_id
  WHERE d.purchase_date IS NOT NULL GROUP BY ALL
)
SELECT s.client_id, s.purchase_date, s.product_name, s.price, k.state AS state_at_purchase
FROM silver_sales s
LEFT JOIN last_known l ON s.client_id = l.client_id AND s.purchase_date = l.purchase_date
LEFT JOIN known k ON l.client_id = k.client_id AND l.number = k.number
"""
