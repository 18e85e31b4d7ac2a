"""One golden record per person: the newest known value of every field over all their ids, dump rows and profiles.

A person is a cluster of customer ids. Every field is picked on its own by a
maximum over (position, value), which Spark combines before the shuffle, so a
person with very many rows does not fill a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions import normal_form, trim_text
from saleslake.plans.cleaning import bronze_sales_of, clean_customers, clean_sales, type_profiles
from saleslake.plans.customers import FIELDS, POSITION
from saleslake.plans.identity import identity_clusters
from saleslake.session import ensure_checkpoint_dir
from saleslake.sources.feeds import customer_rows, profile_lines, purchase_rows

PROFILE_POSITION = ("landed_at", "src_file", "line_no")


def _newest(field: str, position: Sequence[str]) -> Column:
    """Aggregate: the value of ``field`` in the newest row where it is neither NULL nor blank."""
    filled = F.col(field).isNotNull() & (trim_text(F.col(field).cast("string")) != "")
    return F.max(F.when(filled, F.struct(*position, F.col(field).alias("value"))))["value"].alias(field)


def golden_records(clusters: DataFrame, customers: DataFrame, profiles: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per cluster of ``clusters`` (``client_id, cluster``).

    ``customers`` are cleaned rows and ``profiles`` typed lines, both with
    their landing position. A profile belongs to the person who has its
    e-mail in any customer row, whatever the case.
    """
    members = clusters.select("client_id", "cluster")
    rows = customers.join(members, "client_id")
    of_customers = rows.groupBy("cluster").agg(F.count_distinct("client_id").alias("ids"), *[_newest(f, POSITION) for f in FIELDS])
    emails = rows.select(normal_form("email").alias("address"), "cluster").distinct()
    known = profiles.withColumn("address", F.lower("email")).join(emails, "address")
    of_profiles = known.groupBy("cluster").agg(*[_newest(f, PROFILE_POSITION) for f in ("birth_date", "phone_number")])
    per_client = sales.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
    of_sales = per_client.join(members, "client_id").groupBy("cluster").agg(F.sum("n").alias("n"))
    joined = of_customers.join(of_profiles, "cluster", "left").join(of_sales, "cluster", "left")
    return joined.select("cluster", "ids", *FIELDS, "birth_date", "phone_number", F.coalesce("n", F.lit(0)).alias("sales"))


def customer_golden_records(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The golden record of every person in the customer dumps."""
    ensure_checkpoint_dir(spark)
    customers, profiles = customer_rows(spark, feeds_dir), profile_lines(spark, feeds_dir)
    clusters = identity_clusters(customers, profiles).checkpoint()
    sales = clean_sales(bronze_sales_of(purchase_rows(spark, feeds_dir)))
    return golden_records(clusters, clean_customers(customers), type_profiles(profiles), sales)
