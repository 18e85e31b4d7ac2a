"""The TV report's count per state, kept current from new sales and customer dumps alone.

Every run stores what its own files add: the report's sales per buyer and
year, and each buyer's newest customer row. Only buyers with new sales or a
new row can change a count, so a run works out their counts before and after
it, from the stored rows, and applies the difference to the previous counts.
A raw file is read in its own run only. A repeated run replaces its own
partitions with the same content.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from saleslake.plans.cleaning import CHAIN_SQL, bronze_sales_of, clean_customers, clean_sales
from saleslake.plans.customers import POSITION
from saleslake.plans.reports import TV_REPORT, agreed_births
from saleslake.schemas import LANDED_CUSTOMERS
from saleslake.session import ensure_checkpoint_dir
from saleslake.sources.lakehouse import Lakehouse

RUN = StructField("run", StringType())
BIRTHS = StructType([StructField("email", StringType()), StructField("birth_year", LongType())])
BUYER_SALES = StructType([StructField("client_id", StringType()), StructField("year", LongType()), StructField("sales", LongType()), RUN])
BUYERS = StructType([*[StructField(c, StringType()) for c in ("client_id", "email", "state")], *[LANDED_CUSTOMERS[c] for c in POSITION], RUN])
COUNTS = StructType([StructField("state", StringType()), StructField("total_sales", LongType()), StructField("change", LongType()), RUN])


def start_report(lake: Lakehouse, profiles: DataFrame) -> None:
    """Store the birth years of the profiles, which must be complete before the first run."""
    births = agreed_births(profiles).where(F.col("birth_date").isNotNull())
    lake.replace("report", "births", births.select("email", F.year("birth_date").alias("birth_year")), BIRTHS)
    for table, schema in (("buyer_sales", BUYER_SALES), ("buyers", BUYERS), ("state_counts", COUNTS)):
        lake.ensure("report", table, schema, ("run",))


def _newest(rows: DataFrame) -> DataFrame:
    last = F.max(F.struct(*POSITION, "email", "state")).alias("r")
    return rows.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(last).select("client_id", "r.*")


def _per_state(sales: DataFrame, buyers: DataFrame, births: DataFrame, params: dict) -> DataFrame:
    age = F.col("year") - F.col("birth_year")
    qualifying = sales.join(_newest(buyers), "client_id").join(births, "email").where(age.between(params["min_age"], params["max_age"]))
    return qualifying.groupBy("state").agg(F.sum("sales").alias("n"))


def update_report(lake: Lakehouse, run: str, landed_sales: DataFrame, landed_customers: DataFrame, **params) -> None:
    """Take in one run's sales lines and customer rows, and store the counts after it in ``report.state_counts``.

    Runs are named by year and month and follow in ascending order; earlier
    ones may be repeated with the same rows.
    """
    if not re.fullmatch(r"\d{4}-\d{2}", run):
        raise ValueError(f"a run is named by year and month, not {run!r}")
    ensure_checkpoint_dir(lake.spark)
    p = {**TV_REPORT, **params}
    sold = (F.col("product_name") == F.lit(p["product"])) & F.col("purchase_date").between(F.lit(p["start"]), F.lit(p["end"])) & F.col("client_id").isNotNull()
    new_sales = clean_sales(bronze_sales_of(landed_sales)).where(sold).groupBy("client_id", F.year("purchase_date").alias("year")).agg(F.count(F.lit(1)).alias("sales"))
    partition = {"run": f"'{run}'"}
    lake.replace_partition("report", "buyer_sales", partition, new_sales)
    lake.replace_partition("report", "buyers", partition, _newest(clean_customers(landed_customers)))

    sales, buyers, births = (lake.read("report", t) for t in ("buyer_sales", "buyers", "births"))
    touched = sales.where(F.col("run") == run).select("client_id").union(buyers.where(F.col("run") == run).select("client_id")).distinct().checkpoint()
    sales, buyers = (t.join(touched, "client_id", "left_semi") for t in (sales, buyers))
    upto, before = F.col("run") <= run, F.col("run") < run
    after = _per_state(sales.where(upto), buyers.where(upto), births, p)
    earlier = _per_state(sales.where(before), buyers.where(before), births, p)
    counts = lake.read("report", "state_counts").where(before)
    last = counts.agg(F.max("run")).first()[0]
    known = counts.where(F.col("run") == last).select("state", F.col("total_sales").alias("n"), F.lit(0).alias("change"))
    moved = after.select("state", "n").unionByName(earlier.select("state", (-F.col("n")).alias("n"))).withColumn("change", F.col("n"))
    total = known.unionByName(moved).groupBy("state").agg(F.sum("n").alias("total_sales"), F.sum("change").alias("change"))
    lake.replace_partition("report", "state_counts", partition, total.where("total_sales > 0").checkpoint())


def keep_report(lake: Lakehouse, landed_sales: DataFrame, landed_customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Run through the landed files month by month; the counts per state after every run, with their change."""
    start_report(lake, profiles)
    month = F.substring("src_dir", 1, 7).alias("run")
    for (run,) in landed_sales.select(month).union(landed_customers.select(month)).distinct().orderBy("run").collect():
        of_run = F.col("src_dir").startswith(run)
        update_report(lake, run, landed_sales.where(of_run), landed_customers.where(of_run))
    return lake.read("report", "state_counts").select("run", "state", "total_sales", "change")


KEPT_REPORT_SQL = f"""
WITH {CHAIN_SQL.replace("FROM purchase_rows", ", substr(src_dir, 1, 7) AS run FROM purchase_rows")},
runs AS (SELECT run FROM silver_sales UNION SELECT substr(src_dir, 1, 7) FROM clean_customers),
snapshots AS (
  SELECT r.run, c.client_id, c.email, c.state,
         row_number() OVER (PARTITION BY r.run, c.client_id ORDER BY landed_at DESC, src_dir DESC, src_file DESC, line_no DESC) AS place
  FROM runs r JOIN clean_customers c ON substr(c.src_dir, 1, 7) <= r.run WHERE c.client_id IS NOT NULL
),
births AS (
  SELECT email, min(birth_date) AS born FROM profiles WHERE email IS NOT NULL
  GROUP BY email HAVING min(birth_date) = max(birth_date) AND count(*) = count(birth_date)
),
counts AS (
  SELECT n.run, n.state, CAST(count(*) AS BIGINT) AS total_sales
  FROM snapshots n JOIN silver_sales s ON s.client_id = n.client_id AND s.run <= n.run JOIN births b ON n.email = b.email
  WHERE n.place = 1 AND s.product_name = 'TV' AND s.purchase_date BETWEEN DATE '2022-09-01' AND DATE '2022-09-10'
    AND year(s.purchase_date) - year(b.born) BETWEEN 20 AND 30
  GROUP BY ALL
),
numbered AS (SELECT run, lag(run) OVER (ORDER BY run) AS previous FROM runs)
SELECT c.run, c.state, c.total_sales, c.total_sales - coalesce(p.total_sales, 0) AS change
FROM counts c JOIN numbered n ON c.run = n.run
LEFT JOIN counts p ON p.run = n.previous AND p.state IS NOT DISTINCT FROM c.state
"""
