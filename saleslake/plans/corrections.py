"""Corrected views of the silver data: resent content counted once, state spellings merged.

Resent files deliver lines that an earlier file already carried, and the
same state is spelled with different case or padding across dumps. Both
inflate or split the reports; these jobs give the corrected figures.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.functions import normal_form, trim_text
from saleslake.plans.cleaning import CHAIN_SQL, SILVER_SALES_SQL, clean_sales, trim_sql
from saleslake.plans.reports import TV_REPORT, _PAIRS_SQL, _gold, _silver_sales, state_counts
from saleslake.sources.feeds import customer_rows, purchase_rows

CONTENT = ["CustomerId", "PurchaseDate", "Product", "Price"]
FILE_ORDER = ["landed_at", "src_dir", "src_file"]


def first_deliveries(rows: DataFrame) -> DataFrame:
    """Landed sales lines without the files that are resends.

    A file is a resend when earlier files already delivered the content (the
    four raw fields, NULLs equal) of every one of its lines. All other files
    stay whole, so a repeat purchase in a file with new sales is kept.
    """
    firsts = rows.groupBy(*CONTENT).agg(F.min(F.struct(*FILE_ORDER)).alias("first"))
    with_news = firsts.select(*[F.col(f"first.{c}").alias(f"_{c}") for c in FILE_ORDER]).distinct()
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FILE_ORDER])
    return rows.join(with_news, same, "left_semi")


def canonical_states(customers: DataFrame) -> DataFrame:
    """Each trimmed state spelling with the canonical spelling of its normal form.

    The canonical spelling is the most frequent trimmed spelling of the
    same normal form (trimmed, lower-cased); ties go to the smaller text.
    """
    spellings = (
        customers.where(F.col("State").isNotNull())
        .groupBy(trim_text("State").alias("state"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_form", normal_form("state"))
    )
    # Window per normal form: one row per spelling of that form.
    w = Window.partitionBy("_form").orderBy(F.desc("_n"), F.asc("state"))
    return spellings.select(
        "state", F.first("state").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("canonical")
    )


def sales_without_resends(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Silver sales without the files that only resend lines of earlier files."""
    return clean_sales(first_deliveries(purchase_rows(spark, feeds_dir)).select(*CONTENT))


def canonical_state_tv_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The TV report's count per state with spellings of one state merged under its canonical spelling."""
    p = TV_REPORT
    counts = state_counts(
        _silver_sales(spark, feeds_dir), _gold(spark, feeds_dir), p["product"], p["start"], p["end"], p["min_age"], p["max_age"]
    )
    mapping = canonical_states(customer_rows(spark, feeds_dir))
    return (
        counts.join(mapping, "state", "left")
        .select(F.coalesce(F.col("canonical"), F.col("state")).alias("state"), "total_sales")
        .groupBy("state")
        .agg(F.sum("total_sales").cast("bigint").alias("total_sales"))
    )


SALES_WITHOUT_RESENDS_SQL = "WITH " + SILVER_SALES_SQL.replace(
    "FROM purchase_rows",
    """FROM (
    SELECT * FROM purchase_rows WHERE (landed_at, src_dir, src_file) IN (
      SELECT min((landed_at, src_dir, src_file)) FROM purchase_rows GROUP BY CustomerId, PurchaseDate, Product, Price
    )
  )""",
) + " SELECT * FROM silver_sales"

CANONICAL_STATE_TV_COUNTS_SQL = f"""
WITH {CHAIN_SQL}, {_PAIRS_SQL},
spellings AS (
  SELECT {trim_sql('State')} AS state,
         count(*) AS n
  FROM customer_rows WHERE State IS NOT NULL GROUP BY 1
),
mapping AS (
  SELECT state, first(state ORDER BY n DESC, state ASC) OVER (PARTITION BY lower(state)) AS canonical FROM spellings
)
SELECT coalesce(m.canonical, c.state) AS state, CAST(sum(c.total_sales) AS BIGINT) AS total_sales
FROM state_counts c LEFT JOIN mapping m ON c.state = m.state
GROUP BY 1
"""
