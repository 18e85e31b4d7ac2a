"""A sales extract for sharing: no personal data, and no group small enough to single anyone out."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from saleslake.functions import keyed_digest, month_start
from saleslake.operators.joins import skew_join
from saleslake.plans.cleaning import PROFILES_SQL, SILVER_SALES_SQL
from saleslake.plans.customers import SNAPSHOT_SQL
from saleslake.sources.lakehouse import Lakehouse

SMALLEST_GROUP = 10
EXTRACT = StructType(
    [
        StructField("buyer", StringType()),
        StructField("state", StringType()),
        StructField("birth_decade", IntegerType()),
        StructField("purchase_month", DateType()),
        StructField("product_name", StringType()),
        StructField("price", DoubleType()),
    ]
)


def buyer_groups(sales: DataFrame, snapshot: DataFrame, profiles: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """``client_id, state, birth_decade`` of the buyers whose group has at least ``smallest`` buyers.

    A group is all buyers of one state, in lower case, and birth decade; NULL
    is a value of its own. The birth date is that of the profiles with
    exactly the buyer's e-mail, and NULL if they disagree.
    """
    births = profiles.where(F.col("email").isNotNull() & F.col("birth_date").isNotNull()).groupBy("email").agg(
        F.min("birth_date").alias("low"), F.max("birth_date").alias("high")
    )
    decade = (F.floor(F.year("low") / 10) * 10).cast("int")
    buyers = snapshot.join(sales.select("client_id").distinct(), "client_id", "left_semi").select("client_id", F.lower("state").alias("state"), "email")
    described = buyers.join(births.where("low = high").select("email", decade.alias("birth_decade")), "email", "left")
    sizes = described.groupBy("state", "birth_decade").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= smallest)
    large = sizes.select(F.col("state").alias("_state"), F.col("birth_decade").alias("_decade"))
    same = F.col("state").eqNullSafe(F.col("_state")) & F.col("birth_decade").eqNullSafe(F.col("_decade"))
    return described.join(large, same, "left_semi").select("client_id", "state", "birth_decade")


def anonymised_sales(sales: DataFrame, snapshot: DataFrame, profiles: DataFrame, secret: bytes, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Silver sales of the buyers in large enough groups, one row per sale, under a keyed pseudonym.

    Without ``secret`` a pseudonym can't be traced back or computed from an
    id. The same secret gives the same pseudonyms in a later extract.
    """
    groups = buyer_groups(sales, snapshot, profiles, smallest)
    joined = skew_join(sales.where(F.col("client_id").isNotNull()), groups, ["client_id"])
    return joined.select(
        keyed_digest("client_id", secret).alias("buyer"), "state", "birth_decade", month_start("purchase_date").alias("purchase_month"), "product_name", "price"
    )


def write_extract(lake: Lakehouse, sales: DataFrame, snapshot: DataFrame, profiles: DataFrame, secret: bytes | None = None) -> None:
    """Replace ``shared.sales`` by the anonymised extract.

    By default the secret is drawn for this extract alone and then forgotten.
    """
    lake.replace("shared", "sales", anonymised_sales(sales, snapshot, profiles, secret or secrets.token_bytes(32)), EXTRACT)


# The extract without its pseudonyms, which depend on the secret.
EXTRACT_SQL = f"""
WITH {SILVER_SALES_SQL}, {SNAPSHOT_SQL}, {PROFILES_SQL},
births AS (
  SELECT email, min(birth_date) AS born FROM profiles WHERE birth_date IS NOT NULL
  GROUP BY email HAVING count(DISTINCT birth_date) = 1
),
described AS (
  SELECT s.*, lower(c.state) AS state, CAST(10 * floor(year(b.born) / 10) AS INTEGER) AS birth_decade
  FROM silver_sales s JOIN snapshot c ON s.client_id = c.client_id LEFT JOIN births b ON c.email = b.email
),
large AS (SELECT state, birth_decade FROM described GROUP BY ALL HAVING count(DISTINCT client_id) >= 10)
SELECT d.state, d.birth_decade, CAST(date_trunc('month', d.purchase_date) AS DATE) AS purchase_month, d.product_name, d.price
FROM described d JOIN large l ON d.state IS NOT DISTINCT FROM l.state AND d.birth_decade IS NOT DISTINCT FROM l.birth_decade
"""
