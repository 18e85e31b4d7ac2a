"""Sales analytics over silver sales.

Every job reads the landed sales feed and cleans it exactly as the silver
load does, so the numbers are those of one load into an empty silver table.
Aggregations rely on Spark's map-side partial aggregation: a buyer that holds
a large share of the sales adds rows to many tasks, not to one. Joins to the
customer snapshot happen after the sales are reduced to one row per client
and period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.functions import month_start
from saleslake.operators.ranking import bucket_score, range_cuts, value_order_counts, with_order_counts
from saleslake.plans.cleaning import SILVER_SALES_SQL, bronze_sales_of, clean_sales, trim_sql, ymd_sql
from saleslake.plans.customers import SNAPSHOT_SQL, cleaned_rows, latest_snapshot
from saleslake.sources.feeds import customer_rows, purchase_rows

RFM_AS_OF = dt.date(2022, 11, 1)


def silver_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales cleaned as one silver load would store them."""
    return clean_sales(bronze_sales_of(purchase_rows(spark, feeds_dir)))


def snapshot(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return latest_snapshot(cleaned_rows(customer_rows(spark, feeds_dir)))


def _count():
    return F.count(F.lit(1))


def _weekday(d):
    """1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(d) + 5) % 7 + 1).cast("int")


# DataFrame operators ---------------------------------------------------------


def daily_sales(sales: DataFrame) -> DataFrame:
    return (
        sales.where(F.col("purchase_date").isNotNull())
        .groupBy("purchase_date", "product_name")
        .agg(
            _count().alias("sales"),
            F.sum("price").alias("revenue"),
            F.countDistinct("client_id").alias("buyers"),
        )
    )


def by_state_month(sales: DataFrame, snap: DataFrame) -> DataFrame:
    per_client = (
        sales.where(F.col("purchase_date").isNotNull())
        .groupBy("client_id", month_start("purchase_date").alias("month"))
        .agg(_count().alias("sales"), F.sum("price").alias("revenue"))
    )
    states = snap.select("client_id", "state")
    return (
        per_client.join(states, "client_id", "left")
        .groupBy("state", "month")
        .agg(F.sum("sales").cast("bigint").alias("sales"), F.sum("revenue").alias("revenue"))
    )


def top_products_by_state(sales: DataFrame, snap: DataFrame, k: int = 3) -> DataFrame:
    per_client = (
        sales.where(F.col("product_name").isNotNull()).groupBy("client_id", "product_name").agg(_count().alias("n"))
    )
    counts = (
        per_client.join(snap.select("client_id", "state"), "client_id", "left")
        .groupBy("state", "product_name")
        .agg(F.sum("n").cast("bigint").alias("sales"))
    )
    # Dense rank inside a state: the window holds one state's products.
    w = Window.partitionBy("state").orderBy(F.desc("sales"))
    return counts.select("state", "product_name", "sales", F.dense_rank().over(w).cast("int").alias("rank")).where(
        F.col("rank") <= k
    )


def spend_summary(sales: DataFrame) -> DataFrame:
    return (
        sales.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            _count().alias("sales"),
            F.sum("price").alias("spend"),
            F.min("purchase_date").alias("first_purchase"),
            F.max("purchase_date").alias("last_purchase"),
            F.countDistinct("product_name").alias("products"),
        )
    )


def rfm(summary: DataFrame, as_of: dt.date = RFM_AS_OF, buckets: int = 5) -> DataFrame:
    """Recency, frequency and spend scores 1..5 from rank buckets; higher is better.

    The per-buyer table is checkpointed (written to the shared checkpoint
    folder) because four jobs read it: one for the counts and cut points of
    all three measures, one per measure for the ranks.
    """
    from saleslake.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(summary.sparkSession)
    base = summary.where(F.col("last_purchase").isNotNull()).select(
        "client_id",
        F.datediff(F.lit(as_of), F.col("last_purchase")).cast("int").alias("recency_days"),
        F.col("sales").alias("frequency"),
        F.coalesce(F.col("spend"), F.lit(0.0)).alias("monetary"),
    )
    base = base.checkpoint()
    n, cuts = range_cuts(base, ["recency_days", "frequency", "monetary"])
    if n == 0:
        return base.select("*", *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")])
    rec = value_order_counts(base, "recency_days", cuts=cuts["recency_days"]).select(
        "recency_days", F.col("n_above").alias("_r")
    )
    freq = value_order_counts(base, "frequency", cuts=cuts["frequency"]).select("frequency", F.col("n_below").alias("_f"))
    mon = value_order_counts(base, "monetary", cuts=cuts["monetary"]).select("monetary", F.col("n_below").alias("_m"))
    scored = base.join(rec, "recency_days", "left").join(freq, "frequency", "left").join(mon, "monetary", "left")
    return scored.select(
        "client_id",
        "recency_days",
        "frequency",
        "monetary",
        bucket_score(F.col("_r"), F.lit(n), buckets).alias("r_score"),
        bucket_score(F.col("_f"), F.lit(n), buckets).alias("f_score"),
        bucket_score(F.col("_m"), F.lit(n), buckets).alias("m_score"),
    )


def cohort_activity(sales: DataFrame, snap: DataFrame) -> DataFrame:
    regs = snap.where(F.col("registration_date").isNotNull()).select(
        "client_id", month_start("registration_date").alias("cohort")
    )
    sizes = regs.groupBy("cohort").agg(_count().alias("cohort_size"))
    per_client = (
        sales.where(F.col("purchase_date").isNotNull() & F.col("client_id").isNotNull())
        .groupBy("client_id", month_start("purchase_date").alias("month"))
        .agg(_count().alias("n"))
    )
    return (
        per_client.join(regs, "client_id")
        .groupBy("cohort", "month")
        .agg(_count().alias("buyers"), F.sum("n").cast("bigint").alias("sales"))
        .join(sizes, "cohort")
        .select("cohort", "month", "buyers", "sales", "cohort_size")
    )


def first_purchase_delay(sales: DataFrame, snap: DataFrame) -> DataFrame:
    firsts = (
        sales.where(F.col("purchase_date").isNotNull() & F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.min("purchase_date").alias("first_purchase"))
    )
    return (
        snap.where(F.col("registration_date").isNotNull())
        .select("client_id", "registration_date")
        .join(firsts, "client_id")
        .select(
            "client_id",
            "registration_date",
            "first_purchase",
            F.datediff("first_purchase", "registration_date").cast("int").alias("days"),
        )
    )


def weekday_sales(sales: DataFrame) -> DataFrame:
    return (
        sales.where(F.col("purchase_date").isNotNull())
        .groupBy(_weekday(F.col("purchase_date")).alias("weekday"), "product_name")
        .agg(_count().alias("sales"), F.sum("price").alias("revenue"))
    )


def rolling_seven_days(sales: DataFrame) -> DataFrame:
    """Per product and calendar day from its first sale to the last day overall: 7-day sums."""
    valid = sales.where(F.col("purchase_date").isNotNull() & F.col("product_name").isNotNull())
    daily = valid.groupBy("product_name", F.col("purchase_date").alias("day")).agg(
        _count().alias("day_sales"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("day_revenue")
    )
    last_day = valid.agg(F.max("purchase_date")).first()[0]
    if last_day is None:
        return daily.select("product_name", "day", "day_sales", F.col("day_sales").alias("sales_7d"), F.col("day_revenue").alias("revenue_7d"))
    calendar = daily.groupBy("product_name").agg(F.min("day").alias("_first")).select(
        "product_name", F.explode(F.sequence(F.col("_first"), F.lit(last_day))).alias("day")
    )
    filled = calendar.join(daily, ["product_name", "day"], "left").select(
        "product_name",
        "day",
        F.coalesce(F.col("day_sales"), F.lit(0)).cast("bigint").alias("day_sales"),
        F.coalesce(F.col("day_revenue"), F.lit(0.0)).alias("day_revenue"),
    )
    # One product's days per window partition: bounded by the calendar.
    w = Window.partitionBy("product_name").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return filled.select(
        "product_name",
        "day",
        "day_sales",
        F.sum("day_sales").over(w).cast("bigint").alias("sales_7d"),
        F.sum("day_revenue").over(w).alias("revenue_7d"),
    )


def co_purchases(sales: DataFrame) -> DataFrame:
    """Pairs of distinct products bought by one client on one day.

    A basket holds distinct products, so a basket of d products yields
    d * (d - 1) / 2 pairs however many lines the client bought.
    """
    baskets = (
        sales.where(F.col("client_id").isNotNull() & F.col("purchase_date").isNotNull() & F.col("product_name").isNotNull())
        .select("client_id", "purchase_date", "product_name")
        .distinct()
    )
    a = baskets.select("client_id", "purchase_date", F.col("product_name").alias("product_a"))
    b = baskets.select("client_id", "purchase_date", F.col("product_name").alias("product_b"))
    pairs = a.join(b, ["client_id", "purchase_date"]).where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(
        _count().alias("baskets"), F.countDistinct("client_id").alias("clients")
    )


def repeat_buyers(sales: DataFrame) -> DataFrame:
    buyers = (
        sales.where(F.col("client_id").isNotNull() & F.col("purchase_date").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("product_name", "client_id")
        .agg((F.min("purchase_date") < F.max("purchase_date")).alias("_again"))
    )
    return (
        buyers.groupBy("product_name")
        .agg(_count().alias("buyers"), F.sum(F.col("_again").cast("long")).alias("repeat_buyers"))
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
    )


def revenue_shares(sales: DataFrame) -> DataFrame:
    per_product = sales.groupBy("product_name").agg(
        _count().alias("sales"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue")
    )
    totals = sales.agg(_count().alias("n"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("r")).first()
    return per_product.select(
        "product_name",
        "sales",
        "revenue",
        F.try_divide("sales", F.lit(totals["n"])).alias("sales_share"),
        F.try_divide("revenue", F.lit(totals["r"])).alias("revenue_share"),
    )


def top_clients(sales: DataFrame, k: int = 10) -> DataFrame:
    """Clients whose position (1 + clients with more sales) is at most k; ties at the cut kept."""
    from saleslake.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(sales.sparkSession)
    # One row per client, read by several jobs: computed once.
    per_client = (
        sales.groupBy("client_id")
        .agg(_count().alias("sales"), F.sum("price").alias("spend"))
        .checkpoint()
    )
    total = per_client.agg(F.sum("sales")).first()[0] or 0
    per_client = per_client.where(F.col("client_id").isNotNull())
    leaders = per_client.orderBy(F.desc("sales")).limit(k).collect()
    if not leaders:
        return per_client.select("*", F.lit(None).cast("int").alias("position"), F.lit(None).cast("double").alias("share"))
    cut = leaders[-1]["sales"]
    top = per_client.where(F.col("sales") >= F.lit(cut))
    ranked = with_order_counts(top, "sales")
    return ranked.select(
        "client_id",
        "sales",
        "spend",
        (F.col("n_above") + 1).cast("int").alias("position"),
        (F.col("sales") / F.lit(total)).alias("share"),
    )


def median_fill(sales: DataFrame) -> DataFrame:
    medians = sales.groupBy("product_name").agg(F.median("price").alias("_median"))
    joined = sales.join(medians, sales["product_name"].eqNullSafe(medians["product_name"]), "left").drop(
        medians["product_name"]
    )
    return joined.select(
        "client_id",
        "purchase_date",
        "product_name",
        "price",
        F.coalesce(F.col("price"), F.col("_median")).alias("filled_price"),
        F.col("price").isNull().alias("filled"),
    )


def iqr_outliers(sales: DataFrame, k: float = 3.0) -> DataFrame:
    valid = sales.where(F.col("price").isNotNull() & F.col("product_name").isNotNull())
    quartiles = valid.groupBy("product_name").agg(
        F.percentile("price", F.array(F.lit(0.25), F.lit(0.75))).alias("_q")
    ).select("product_name", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    spread = F.col("q3") - F.col("q1")
    return (
        valid.join(quartiles, "product_name")
        .where((F.col("price") < F.col("q1") - k * spread) | (F.col("price") > F.col("q3") + k * spread))
        .select("client_id", "purchase_date", "product_name", "price", "q1", "q3")
    )


def landing_lag(rows: DataFrame) -> DataFrame:
    from saleslake.functions import parse_trimmed_ymd

    dated = rows.select("src_dir", "src_file", "landed_at", parse_trimmed_ymd("PurchaseDate").alias("_d")).where(
        F.col("_d").isNotNull()
    )
    return dated.groupBy(F.datediff(F.to_date("landed_at"), F.col("_d")).cast("int").alias("lag_days")).agg(
        _count().alias("lines"), F.countDistinct("src_dir", "src_file").alias("files")
    )


# Jobs over the landed feeds --------------------------------------------------


def daily_product_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales, revenue and distinct buyers per purchase day and product."""
    return daily_sales(silver_sales(spark, feeds_dir))


def monthly_state_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales and revenue per buyer's current state and purchase month."""
    return by_state_month(silver_sales(spark, feeds_dir), snapshot(spark, feeds_dir))


def top_products_per_state(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The three best-selling products of each buyer state, ties kept."""
    return top_products_by_state(silver_sales(spark, feeds_dir), snapshot(spark, feeds_dir))


def customer_spend_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each buyer's sales count, spend, first and last purchase day and distinct products."""
    return spend_summary(silver_sales(spark, feeds_dir))


def rfm_scores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores as of 2022-11-01."""
    return rfm(spend_summary(silver_sales(spark, feeds_dir)))


def registration_cohort_activity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Active buyers and sales per registration-month cohort and purchase month."""
    return cohort_activity(silver_sales(spark, feeds_dir), snapshot(spark, feeds_dir))


def days_to_first_purchase(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Days from registration to first purchase per customer."""
    return first_purchase_delay(silver_sales(spark, feeds_dir), snapshot(spark, feeds_dir))


def sales_by_weekday(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales and revenue per weekday (Monday = 1) and product."""
    return weekday_sales(silver_sales(spark, feeds_dir))


def rolling_7day_product_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Seven-day sales and revenue per product and day."""
    return rolling_seven_days(silver_sales(spark, feeds_dir))


def co_purchased_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Product pairs bought by one client on one day."""
    return co_purchases(silver_sales(spark, feeds_dir))


def repeat_buyers_by_product(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Buyers of each product on two or more different days."""
    return repeat_buyers(silver_sales(spark, feeds_dir))


def revenue_share_by_product(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each product's share of total revenue and of the sales count."""
    return revenue_shares(silver_sales(spark, feeds_dir))


def top_customers_by_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten clients with the most sales, ties at the cut kept."""
    return top_clients(silver_sales(spark, feeds_dir))


def price_fill_by_product_median(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Missing prices filled with the product's median price."""
    return median_fill(silver_sales(spark, feeds_dir))


def price_outliers_per_product(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales priced outside three interquartile ranges of their product's quartiles."""
    return iqr_outliers(silver_sales(spark, feeds_dir))


def late_arriving_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Histogram of days between purchase and landing."""
    return landing_lag(purchase_rows(spark, feeds_dir))


# Expected results in DuckDB SQL over the landed feeds ------------------------

DAILY_PRODUCT_SALES_SQL = f"""
WITH {SILVER_SALES_SQL}
SELECT purchase_date, product_name, count(*) AS sales, sum(price) AS revenue, count(DISTINCT client_id) AS buyers
FROM silver_sales WHERE purchase_date IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_STATE_REVENUE_SQL = f"""
WITH {SILVER_SALES_SQL}, {SNAPSHOT_SQL}
SELECT n.state, CAST(date_trunc('month', s.purchase_date) AS DATE) AS month, count(*) AS sales, sum(s.price) AS revenue
FROM silver_sales s LEFT JOIN snapshot n ON s.client_id = n.client_id
WHERE s.purchase_date IS NOT NULL GROUP BY 1, 2
"""

TOP_PRODUCTS_PER_STATE_SQL = f"""
WITH {SILVER_SALES_SQL}, {SNAPSHOT_SQL},
counts AS (
  SELECT n.state, s.product_name, count(*) AS sales
  FROM silver_sales s LEFT JOIN snapshot n ON s.client_id = n.client_id
  WHERE s.product_name IS NOT NULL GROUP BY 1, 2
),
ranked AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY state ORDER BY sales DESC) AS INTEGER) AS rank FROM counts)
SELECT * FROM ranked WHERE rank <= 3
"""

SPEND_SUMMARY_SQL = f"""
{SILVER_SALES_SQL},
summary AS (
  SELECT client_id, count(*) AS sales, sum(price) AS spend, min(purchase_date) AS first_purchase,
         max(purchase_date) AS last_purchase, count(DISTINCT product_name) AS products
  FROM silver_sales WHERE client_id IS NOT NULL GROUP BY client_id
)"""

CUSTOMER_SPEND_SUMMARY_SQL = f"WITH {SPEND_SUMMARY_SQL} SELECT * FROM summary"

RFM_SCORES_SQL = f"""
WITH {SPEND_SUMMARY_SQL},
base AS (
  SELECT client_id, CAST(DATE '2022-11-01' - last_purchase AS INTEGER) AS recency_days,
         sales AS frequency, coalesce(spend, 0.0) AS monetary
  FROM summary WHERE last_purchase IS NOT NULL
),
n AS (SELECT count(*) AS n FROM base)
SELECT client_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (count(*) OVER (ORDER BY recency_days DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       - count(*) OVER (PARTITION BY recency_days)) / n.n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (count(*) OVER (ORDER BY frequency RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       - count(*) OVER (PARTITION BY frequency)) / n.n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (count(*) OVER (ORDER BY monetary RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       - count(*) OVER (PARTITION BY monetary)) / n.n) AS INTEGER) AS m_score
FROM base, n
"""

REGISTRATION_COHORT_ACTIVITY_SQL = f"""
WITH {SILVER_SALES_SQL}, {SNAPSHOT_SQL},
regs AS (SELECT client_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort
         FROM snapshot WHERE registration_date IS NOT NULL),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM regs GROUP BY cohort)
SELECT r.cohort, CAST(date_trunc('month', s.purchase_date) AS DATE) AS month,
       count(DISTINCT s.client_id) AS buyers, count(*) AS sales, any_value(z.cohort_size) AS cohort_size
FROM silver_sales s JOIN regs r ON s.client_id = r.client_id JOIN sizes z ON z.cohort = r.cohort
WHERE s.purchase_date IS NOT NULL GROUP BY 1, 2
"""

DAYS_TO_FIRST_PURCHASE_SQL = f"""
WITH {SILVER_SALES_SQL}, {SNAPSHOT_SQL},
firsts AS (SELECT client_id, min(purchase_date) AS first_purchase FROM silver_sales
           WHERE purchase_date IS NOT NULL AND client_id IS NOT NULL GROUP BY client_id)
SELECT n.client_id, n.registration_date, f.first_purchase,
       CAST(f.first_purchase - n.registration_date AS INTEGER) AS days
FROM snapshot n JOIN firsts f ON n.client_id = f.client_id WHERE n.registration_date IS NOT NULL
"""

SALES_BY_WEEKDAY_SQL = f"""
WITH {SILVER_SALES_SQL}
SELECT CAST(isodow(purchase_date) AS INTEGER) AS weekday, product_name, count(*) AS sales, sum(price) AS revenue
FROM silver_sales WHERE purchase_date IS NOT NULL GROUP BY 1, 2
"""

ROLLING_7DAY_PRODUCT_SALES_SQL = f"""
WITH {SILVER_SALES_SQL},
valid AS (SELECT * FROM silver_sales WHERE purchase_date IS NOT NULL AND product_name IS NOT NULL),
daily AS (SELECT product_name, purchase_date AS day, count(*) AS n, coalesce(sum(price), 0.0) AS r FROM valid GROUP BY 1, 2),
firsts AS (SELECT product_name, min(day) AS first_day FROM daily GROUP BY 1),
days AS (SELECT f.product_name, CAST(g.day AS DATE) AS day
         FROM firsts f, LATERAL generate_series(f.first_day, (SELECT max(purchase_date) FROM valid), INTERVAL 1 DAY) g(day))
SELECT d.product_name, d.day,
       CAST(coalesce(y.n, 0) AS BIGINT) AS day_sales,
       CAST(sum(coalesce(y.n, 0)) OVER w AS BIGINT) AS sales_7d,
       sum(coalesce(y.r, 0.0)) OVER w AS revenue_7d
FROM days d LEFT JOIN daily y ON d.product_name = y.product_name AND d.day = y.day
WINDOW w AS (PARTITION BY d.product_name ORDER BY d.day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

CO_PURCHASED_PRODUCTS_SQL = f"""
WITH {SILVER_SALES_SQL},
b AS (SELECT DISTINCT client_id, purchase_date, product_name FROM silver_sales
      WHERE client_id IS NOT NULL AND purchase_date IS NOT NULL AND product_name IS NOT NULL)
SELECT x.product_name AS product_a, y.product_name AS product_b, count(*) AS baskets, count(DISTINCT x.client_id) AS clients
FROM b x JOIN b y ON x.client_id = y.client_id AND x.purchase_date = y.purchase_date AND x.product_name < y.product_name
GROUP BY 1, 2
"""

REPEAT_BUYERS_BY_PRODUCT_SQL = f"""
WITH {SILVER_SALES_SQL},
d AS (SELECT product_name, client_id, count(DISTINCT purchase_date) AS days FROM silver_sales
      WHERE client_id IS NOT NULL AND purchase_date IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2)
SELECT product_name, count(*) AS buyers, CAST(sum(CASE WHEN days >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_buyers,
       sum(CASE WHEN days >= 2 THEN 1 ELSE 0 END) / count(*) AS repeat_rate
FROM d GROUP BY 1
"""

REVENUE_SHARE_BY_PRODUCT_SQL = f"""
WITH {SILVER_SALES_SQL},
p AS (SELECT product_name, count(*) AS sales, coalesce(sum(price), 0.0) AS revenue FROM silver_sales GROUP BY 1),
t AS (SELECT count(*) AS n, coalesce(sum(price), 0.0) AS r FROM silver_sales)
SELECT product_name, sales, revenue, sales / t.n AS sales_share, revenue / t.r AS revenue_share FROM p, t
"""

TOP_CUSTOMERS_BY_SALES_SQL = f"""
WITH {SILVER_SALES_SQL},
c AS (SELECT client_id, count(*) AS sales, sum(price) AS spend FROM silver_sales WHERE client_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY sales DESC) AS INTEGER) AS position FROM c)
SELECT client_id, sales, spend, position, sales / (SELECT count(*) FROM silver_sales) AS share FROM r WHERE position <= 10
"""

PRICE_FILL_BY_PRODUCT_MEDIAN_SQL = f"""
WITH {SILVER_SALES_SQL},
m AS (SELECT product_name, median(price) AS med FROM silver_sales GROUP BY 1)
SELECT s.client_id, s.purchase_date, s.product_name, s.price, coalesce(s.price, m.med) AS filled_price,
       s.price IS NULL AS filled
FROM silver_sales s LEFT JOIN m ON s.product_name IS NOT DISTINCT FROM m.product_name
"""

PRICE_OUTLIERS_PER_PRODUCT_SQL = f"""
WITH {SILVER_SALES_SQL},
v AS (SELECT * FROM silver_sales WHERE price IS NOT NULL AND product_name IS NOT NULL),
q AS (SELECT product_name, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM v GROUP BY 1)
SELECT v.client_id, v.purchase_date, v.product_name, v.price, q.q1, q.q3
FROM v JOIN q USING (product_name)
WHERE v.price < q.q1 - 3 * (q.q3 - q.q1) OR v.price > q.q3 + 3 * (q.q3 - q.q1)
"""

LATE_ARRIVING_SALES_SQL = f"""
WITH d AS (
  SELECT src_dir, src_file, landed_at,
         {ymd_sql(trim_sql('PurchaseDate'))} AS pd
  FROM purchase_rows
)
SELECT CAST(CAST(landed_at AS DATE) - pd AS INTEGER) AS lag_days, count(*) AS lines,
       count(DISTINCT (src_dir, src_file)) AS files
FROM d WHERE pd IS NOT NULL GROUP BY 1
"""

SILVER_SALES_ONLY_SQL = f"WITH {SILVER_SALES_SQL} SELECT * FROM silver_sales"


def projected_value(sales: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Per buyer: purchase days, observed span, spend and projected spend over the next ``horizon_days``.

    Every buyer is observed over the same span, from the first to the last
    purchase day of all sales, so a single purchase counts once and not as a
    daily habit. The projection keeps the buyer's spend per observed day.
    """
    days = sales.agg(F.datediff(F.max("purchase_date"), F.min("purchase_date"))).first()[0] or 0
    per_client = (
        sales.where(F.col("client_id").isNotNull() & F.col("purchase_date").isNotNull())
        .groupBy("client_id")
        .agg(
            F.countDistinct("purchase_date").alias("purchase_days"),
            F.lit(days + 1).alias("span_days"),
            F.coalesce(F.sum("price"), F.lit(0.0)).alias("spend"),
        )
    )
    # (purchase_days / span_days) * horizon * (spend / purchase_days)
    projected = F.col("spend") * F.lit(horizon_days) / F.col("span_days")
    return per_client.select(
        "client_id",
        "purchase_days",
        F.col("span_days").cast("int").alias("span_days"),
        "spend",
        projected.alias("projected_spend"),
    )


def buyer_lifetime_value(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Projected spend per buyer over the next 90 days from purchase frequency and spend."""
    return projected_value(silver_sales(spark, feeds_dir))


BUYER_LIFETIME_VALUE_SQL = f"""
WITH {SILVER_SALES_SQL},
c AS (
  SELECT client_id, count(DISTINCT purchase_date) AS purchase_days,
         CAST((SELECT max(purchase_date) - min(purchase_date) + 1 FROM silver_sales) AS INTEGER) AS span_days,
         coalesce(sum(price), 0.0) AS spend
  FROM silver_sales WHERE client_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY client_id
)
SELECT client_id, purchase_days, span_days, spend,
       spend * 90 / span_days AS projected_spend
FROM c
"""
