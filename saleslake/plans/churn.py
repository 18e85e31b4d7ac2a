"""Buyers who have stayed away for long against their own habit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.plans.cleaning import SILVER_SALES_SQL, bronze_sales_of, clean_sales
from saleslake.sources.feeds import purchase_rows

AS_OF = dt.date(2022, 11, 1)


def churn_risks(sales: DataFrame, as_of: dt.date = AS_OF, least_days: int = 3, least_ratio: float = 3.0) -> DataFrame:
    """Clients whose gap since their last purchase day is at least ``least_ratio`` times their median gap.

    Only days before ``as_of`` count, and clients with ``least_days`` of them
    or more. A client's days are gathered once each, so the list is bounded
    by the length of the sales history, not by the client's sales.
    """
    days = sales.where(F.col("client_id").isNotNull() & (F.col("purchase_date") < F.lit(as_of)))
    gathered = days.groupBy("client_id").agg(F.sort_array(F.collect_set("purchase_date")).alias("days"))
    number = F.size("days")
    gaps = F.array_sort(F.zip_with(F.slice("days", F.lit(2), number - 1), F.slice("days", F.lit(1), number - 1), F.date_diff))
    measured = gathered.where(number >= least_days).withColumn("gaps", gaps)
    low, high = F.floor((F.size("gaps") - 1) / 2).cast("int"), F.floor(F.size("gaps") / 2).cast("int")
    known = measured.select(
        "client_id",
        number.cast("long").alias("purchase_days"),
        F.element_at("days", -1).alias("last_purchase"),
        ((F.get("gaps", low) + F.get("gaps", high)) / 2).alias("usual_gap"),
    ).withColumn("current_gap", F.date_diff(F.lit(as_of), F.col("last_purchase")))
    return known.withColumn("gap_ratio", F.col("current_gap") / F.col("usual_gap")).where(F.col("current_gap") >= least_ratio * F.col("usual_gap"))


def churn_risk(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Buyers at risk of churning as of 2022-11-01."""
    return churn_risks(clean_sales(bronze_sales_of(purchase_rows(spark, feeds_dir))))


CHURN_RISK_SQL = f"""
WITH {SILVER_SALES_SQL},
days AS (
  SELECT DISTINCT client_id, purchase_date FROM silver_sales
  WHERE client_id IS NOT NULL AND purchase_date < DATE '2022-11-01'
),
gaps AS (
  SELECT *, purchase_date - lag(purchase_date) OVER (PARTITION BY client_id ORDER BY purchase_date) AS gap FROM days
),
clients AS (
  SELECT client_id, count(*) AS purchase_days, max(purchase_date) AS last_purchase, median(gap) AS usual_gap,
         CAST(DATE '2022-11-01' - max(purchase_date) AS INTEGER) AS current_gap
  FROM gaps GROUP BY client_id HAVING count(*) >= 3
)
SELECT *, current_gap / usual_gap AS gap_ratio FROM clients WHERE current_gap >= 3 * usual_gap
"""
