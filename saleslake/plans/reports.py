"""The TV report and its variants.

The report finds, for one product, a date range and an age band, the state
whose buyers bought most. A qualifying pair is a sale and a gold customer
row of the same client where the product matches exactly, the day is in the
range and the calendar-year age is in the band; each pair is then counted
once for every gold row of that client, under that row's state. A client
with n gold rows therefore counts n * n per sale, as in the original
two-join SQL.

Plan: the sales are filtered and counted per (client, purchase year) and
the gold rows per (client, birth year) and per (client, state) before any
join, so every join sees at most a few rows per client however many sales a
single client has. The result is exactly the two-join count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions import calendar_year_age
from saleslake.operators.joins import skew_join
from saleslake.plans.cleaning import CHAIN_SQL, bronze_sales_of, clean_sales, gold_from_feeds
from saleslake.sources.feeds import customer_rows, profile_lines, purchase_rows

TV_REPORT = {
    "product": "TV",
    "start": dt.date(2022, 9, 1),
    "end": dt.date(2022, 9, 10),
    "min_age": 20,
    "max_age": 30,
}


def state_counts(
    sales: DataFrame,
    gold: DataFrame,
    product: str,
    start: dt.date,
    end: dt.date,
    min_age: int,
    max_age: int,
) -> DataFrame:
    """Twice-joined count of qualifying sales per state (NULL state is a group)."""
    per_year = (
        sales.where(
            (F.col("product_name") == F.lit(product))
            & F.col("purchase_date").between(F.lit(start), F.lit(end))
            & F.col("client_id").isNotNull()
        )
        .groupBy("client_id", F.year("purchase_date").alias("purchase_year"))
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    # One aggregate of gold feeds both the birth-year and the state counts.
    per_client = (
        gold.where(F.col("client_id").isNotNull())
        .groupBy("client_id", F.year("birth_date").alias("birth_year"), "state")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    births = (
        per_client.where(F.col("birth_year").isNotNull())
        .groupBy("client_id", "birth_year")
        .agg(F.sum("rows").alias("gold_rows"))
    )
    age = F.col("purchase_year") - F.col("birth_year")
    pairs = (
        per_year.join(births, "client_id")
        .where(age.between(min_age, max_age))
        .groupBy("client_id")
        .agg(F.sum(F.col("sales") * F.col("gold_rows")).alias("pairs"))
    )
    states = per_client.groupBy("client_id", "state").agg(F.sum("rows").alias("rows"))
    return (
        pairs.join(states, "client_id")
        .groupBy("state")
        .agg(F.sum(F.col("pairs") * F.col("rows")).cast("bigint").alias("total_sales"))
    )


def top_states(sales: DataFrame, gold: DataFrame, k: int = 1, **params) -> DataFrame:
    """The k states with the largest count; ties go to the smaller state, NULL last."""
    p = {**TV_REPORT, **params}
    return (
        state_counts(sales, gold, p["product"], p["start"], p["end"], p["min_age"], p["max_age"])
        .orderBy(F.desc("total_sales"), F.asc_nulls_last("state"))
        .limit(k)
    )


def state_ranking(sales: DataFrame, gold: DataFrame, **params) -> DataFrame:
    """Every state with a positive count and its position (ties by state, NULL last).

    position = 1 + states with a larger count + states with the same count
    that sort first. The first term comes from distributed order counts, the
    second from a window over the states that share one count.
    """
    from pyspark.sql import Window

    from saleslake.operators.ranking import with_order_counts

    from saleslake.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(sales.sparkSession)
    p = {**TV_REPORT, **params}
    # One row per state, read by three jobs: computed once.
    counts = (
        state_counts(sales, gold, p["product"], p["start"], p["end"], p["min_age"], p["max_age"])
        .where(F.col("total_sales") > 0)
        .checkpoint()
    )
    tied = Window.partitionBy("total_sales").orderBy(F.asc_nulls_last("state"))
    return with_order_counts(counts, "total_sales").select(
        "state", "total_sales", (F.col("n_above") + F.row_number().over(tied)).cast("int").alias("position")
    )


def sales_with_age(sales: DataFrame, gold: DataFrame) -> DataFrame:
    """Each sale paired with every gold row of its client, with calendar-year age at purchase.

    Sales of clients without a gold row are dropped. The join is salted for
    clients that hold a large share of the sales.
    """
    g = gold.where(F.col("client_id").isNotNull()).select("client_id", "birth_date", "state")
    s = sales.where(F.col("client_id").isNotNull()).select("client_id", "purchase_date", "product_name", "price")
    joined = skew_join(s, g, ["client_id"], "inner")
    return joined.select(
        "client_id",
        "purchase_date",
        "product_name",
        "price",
        "birth_date",
        "state",
        calendar_year_age("purchase_date", "birth_date").cast("int").alias("age"),
    )


def age_band_mix(sales_age: DataFrame) -> DataFrame:
    """Sales per ten-year age band and product, with the product's share of its band."""
    from pyspark.sql import Window

    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    counts = sales_age.groupBy(band.alias("band"), "product_name").agg(F.count(F.lit(1)).alias("sales"))
    # Window per band over (band, product) counts: bands are few and so are products per band.
    w = Window.partitionBy("band")
    return counts.select("band", "product_name", "sales", (F.col("sales") / F.sum("sales").over(w)).alias("share"))


# Jobs over the landed feeds -------------------------------------------------


def _silver_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return clean_sales(bronze_sales_of(purchase_rows(spark, feeds_dir)))


def _gold(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return gold_from_feeds(customer_rows(spark, feeds_dir), profile_lines(spark, feeds_dir))


def tv_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The state whose buyers aged 20 to 30 bought most TVs from 2022-09-01 to 2022-09-10."""
    return top_states(_silver_sales(spark, feeds_dir), _gold(spark, feeds_dir), k=1)


def tv_state_ranking(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """All states ranked by the TV report's count."""
    return state_ranking(_silver_sales(spark, feeds_dir), _gold(spark, feeds_dir))


def buyer_ages(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Silver sales joined to gold customers with the buyer's calendar-year age."""
    return sales_with_age(_silver_sales(spark, feeds_dir), _gold(spark, feeds_dir))


def age_band_product_mix(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales per ten-year buyer age band and product."""
    return age_band_mix(buyer_ages(spark, feeds_dir))


# Expected results in DuckDB SQL over the landed feeds ------------------------


_PAIRS_SQL = """
pairs AS (
  SELECT s.client_id
  FROM silver_sales s JOIN gold g ON s.client_id = g.client_id
  WHERE s.product_name = 'TV'
    AND s.purchase_date BETWEEN DATE '2022-09-01' AND DATE '2022-09-10'
    AND year(s.purchase_date) - year(g.birth_date) BETWEEN 20 AND 30
),
state_counts AS (
  SELECT g.state, CAST(count(*) AS BIGINT) AS total_sales
  FROM pairs p JOIN gold g ON p.client_id = g.client_id
  GROUP BY g.state
)"""

TV_REPORT_SQL = f"""
WITH {CHAIN_SQL}, {_PAIRS_SQL}
SELECT state, total_sales FROM state_counts
ORDER BY total_sales DESC, state ASC NULLS LAST
LIMIT 1
"""

TV_STATE_RANKING_SQL = f"""
WITH {CHAIN_SQL}, {_PAIRS_SQL}
SELECT state, total_sales,
       CAST(row_number() OVER (ORDER BY total_sales DESC, state ASC NULLS LAST) AS INTEGER) AS position
FROM state_counts WHERE total_sales > 0
"""

BUYER_AGES_SQL = f"""
WITH {CHAIN_SQL}
SELECT s.client_id, s.purchase_date, s.product_name, s.price, g.birth_date, g.state,
       CAST(year(s.purchase_date) - year(g.birth_date) AS INTEGER) AS age
FROM silver_sales s JOIN gold g ON s.client_id = g.client_id
"""

AGE_BAND_PRODUCT_MIX_SQL = f"""
WITH {CHAIN_SQL},
aged AS (
  SELECT s.product_name, CAST(year(s.purchase_date) - year(g.birth_date) AS INTEGER) AS age
  FROM silver_sales s JOIN gold g ON s.client_id = g.client_id
),
counts AS (
  SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS band, product_name, count(*) AS sales
  FROM aged GROUP BY 1, 2
)
SELECT band, product_name, sales, sales / sum(sales) OVER (PARTITION BY band) AS share FROM counts
"""


# Building blocks of the report as jobs of their own --------------------------


def product_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Silver sales of the report's product, matched exactly (case-sensitive)."""
    return _silver_sales(spark, feeds_dir).where(F.col("product_name") == F.lit(TV_REPORT["product"]))


def sales_in_report_days(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Silver sales dated within the report's days, both ends included."""
    return _silver_sales(spark, feeds_dir).where(
        F.col("purchase_date").between(F.lit(TV_REPORT["start"]), F.lit(TV_REPORT["end"]))
    )


def buyers_in_age_band(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sale and gold-row pairs whose calendar-year age is within the report's band."""
    return buyer_ages(spark, feeds_dir).where(F.col("age").between(TV_REPORT["min_age"], TV_REPORT["max_age"]))


def qualifying_purchases(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The report's qualifying (sale, gold row) pairs: client, product and day of each."""
    p = TV_REPORT
    return (
        buyer_ages(spark, feeds_dir)
        .where(
            (F.col("product_name") == F.lit(p["product"]))
            & F.col("purchase_date").between(F.lit(p["start"]), F.lit(p["end"]))
            & F.col("age").between(p["min_age"], p["max_age"])
        )
        .select("client_id", "product_name", "purchase_date")
    )


def tv_state_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The report's twice-joined count for every state, before ordering and the limit."""
    p = TV_REPORT
    return state_counts(
        _silver_sales(spark, feeds_dir), _gold(spark, feeds_dir), p["product"], p["start"], p["end"], p["min_age"], p["max_age"]
    )


def gold_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Gold customers after one run of the chain from empty tables."""
    return _gold(spark, feeds_dir)


PRODUCT_SALES_SQL = f"WITH {CHAIN_SQL} SELECT * FROM silver_sales WHERE product_name = 'TV'"

SALES_IN_REPORT_DAYS_SQL = f"""
WITH {CHAIN_SQL} SELECT * FROM silver_sales WHERE purchase_date BETWEEN DATE '2022-09-01' AND DATE '2022-09-10'
"""

BUYERS_IN_AGE_BAND_SQL = f"SELECT * FROM ({BUYER_AGES_SQL}) WHERE age BETWEEN 20 AND 30"

QUALIFYING_PURCHASES_SQL = f"""
WITH {CHAIN_SQL}
SELECT s.client_id, s.product_name, s.purchase_date
FROM silver_sales s JOIN gold g ON s.client_id = g.client_id
WHERE s.product_name = 'TV'
  AND s.purchase_date BETWEEN DATE '2022-09-01' AND DATE '2022-09-10'
  AND year(s.purchase_date) - year(g.birth_date) BETWEEN 20 AND 30
"""

TV_STATE_COUNTS_SQL = f"WITH {CHAIN_SQL}, {_PAIRS_SQL} SELECT state, total_sales FROM state_counts"

GOLD_CUSTOMERS_SQL = f"WITH {CHAIN_SQL} SELECT * FROM gold"


def agreed_births(profiles: DataFrame) -> DataFrame:
    """``email, birth_date`` per profile e-mail; NULL where its profiles disagree or one lacks a date."""
    dates = profiles.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.min("birth_date").alias("_lo"),
        F.max("birth_date").alias("_hi"),
        F.count(F.lit(1)).alias("_n"),
        F.count("birth_date").alias("_dated"),
    )
    agreed = (F.col("_lo") == F.col("_hi")) & (F.col("_n") == F.col("_dated"))
    return dates.select("email", F.when(agreed, F.col("_lo")).alias("birth_date"))


def once_per_sale_counts(
    sales: DataFrame, snapshot: DataFrame, profiles: DataFrame, **params
) -> DataFrame:
    """Qualifying sales counted once each, under the buyer's current state, sorted by count.

    The buyer's birth date comes from the profiles whose e-mail equals the
    current record's e-mail exactly; when they disagree (or one lacks a
    date) the birth date is unknown and the sale cannot qualify.
    """
    p = {**TV_REPORT, **params}
    births = agreed_births(profiles)
    buyers = snapshot.select("client_id", "email", "state").join(births, "email").where(F.col("birth_date").isNotNull())
    per_year = (
        sales.where(
            (F.col("product_name") == F.lit(p["product"]))
            & F.col("purchase_date").between(F.lit(p["start"]), F.lit(p["end"]))
            & F.col("client_id").isNotNull()
        )
        .groupBy("client_id", F.year("purchase_date").alias("purchase_year"))
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    age = F.col("purchase_year") - F.year("birth_date")
    return (
        per_year.join(buyers, "client_id")
        .where(age.between(p["min_age"], p["max_age"]))
        .groupBy("state")
        .agg(F.sum("sales").cast("bigint").alias("total_sales"))
        .orderBy(F.desc("total_sales"), F.asc_nulls_last("state"))
    )


def tv_report_once_per_sale(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """TV sales of buyers aged 20 to 30 per current state, each sale counted once."""
    from saleslake.plans.cleaning import type_profiles
    from saleslake.plans.customers import cleaned_rows, latest_snapshot

    snapshot = latest_snapshot(cleaned_rows(customer_rows(spark, feeds_dir)))
    profiles = type_profiles(profile_lines(spark, feeds_dir))
    return once_per_sale_counts(_silver_sales(spark, feeds_dir), snapshot, profiles)


TV_REPORT_ONCE_PER_SALE_SQL = f"""
WITH {CHAIN_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client_id
           ORDER BY landed_at DESC, src_dir DESC, src_file DESC, line_no DESC) AS _rn
  FROM clean_customers WHERE client_id IS NOT NULL
),
snap AS (SELECT client_id, email, state FROM ranked WHERE _rn = 1),
births AS (
  SELECT email, CASE WHEN min(birth_date) = max(birth_date) AND count(*) = count(birth_date) THEN min(birth_date) END AS birth_date
  FROM profiles WHERE email IS NOT NULL GROUP BY email
)
SELECT n.state, CAST(count(*) AS BIGINT) AS total_sales
FROM silver_sales s JOIN snap n ON s.client_id = n.client_id JOIN births b ON n.email = b.email
WHERE s.product_name = 'TV' AND s.purchase_date BETWEEN DATE '2022-09-01' AND DATE '2022-09-10'
  AND year(s.purchase_date) - year(b.birth_date) BETWEEN 20 AND 30
GROUP BY n.state
"""
