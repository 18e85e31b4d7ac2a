"""Repair quarantined sales lines and release those that have no defect left.

Dates in other clear notations are read, and buyer ids lose white space and
leading zeros where that gives a known customer. A missing price stays
missing. Fields without a defect keep their value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from saleslake.functions import parse_ymd, trim_text
from saleslake.operators.joins import skew_join
from saleslake.plans.cleaning import bronze_sales_of, clean_sales, trim_sql, ymd_sql
from saleslake.plans.quality import POSITION, SALES_QUARANTINE_SQL
from saleslake.schemas import LANDED_SALES, SALES_QUARANTINE, SILVER_SALES
from saleslake.session import ensure_checkpoint_dir
from saleslake.sources.lakehouse import Lakehouse

#: Other notations of a day, and how to write it as year-month-day.
NOTATIONS = {
    "^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$": "$1-$2-$3",
    "^([0-9]{1,2})[.]([0-9]{1,2})[.]([0-9]{4})$": "$3-$2-$1",
    "^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$": "$1",
}
RELEASED_SALES = StructType([*[LANDED_SALES[c] for c in POSITION], *SILVER_SALES.fields])
REPAIRED_SALES = StructType([*RELEASED_SALES.fields, StructField("released", BooleanType())])


def read_any_notation(text: Column) -> Column:
    """A day in any of the known notations; NULL for other text and impossible days."""
    text = trim_text(text)
    for notation, as_ymd in NOTATIONS.items():
        text = F.regexp_replace(text, notation, as_ymd)
    return parse_ymd(text)


def repaired_sales(defects: DataFrame, landed: DataFrame, customers: DataFrame) -> DataFrame:
    """Every line of ``defects`` (positions with a flag per defect) typed and repaired as far as possible."""
    lines = landed.dropDuplicates(POSITION).join(defects, POSITION)
    typed = clean_sales(lines.select(*bronze_sales_of(landed).columns, *POSITION, "unknown_customer", F.col("PurchaseDate").alias("date_text")), strict=False)
    bare = F.when(F.col("unknown_customer"), F.regexp_replace(trim_text("client_id"), "^0+", ""))
    known = customers.where(F.col("Id").isNotNull()).select(F.col("Id").alias("bare_id")).distinct().withColumn("found", F.lit(True))
    matched = skew_join(typed.withColumn("bare_id", bare), known, ["bare_id"], "left")
    found = F.col("found").isNotNull()
    repaired = matched.select(
        *POSITION,
        F.when(found, F.col("bare_id")).otherwise(F.col("client_id")).alias("client_id"),
        F.coalesce("purchase_date", read_any_notation(F.col("date_text"))).alias("purchase_date"),
        "product_name",
        "price",
        (found | ~F.col("unknown_customer")).alias("buyer_known"),
    )
    released = F.col("buyer_known") & F.col("purchase_date").isNotNull() & F.col("price").isNotNull()
    return repaired.withColumn("released", released).drop("buyer_known")


def repair_quarantine(lake: Lakehouse, landed: DataFrame, customers: DataFrame) -> DataFrame:
    """Move the lines of ``quarantine.sales`` that can be repaired to ``quarantine.released_sales``; returns all lines as repaired.

    A run that was stopped between the two tables can be repeated: lines
    already released are not added again.
    """
    ensure_checkpoint_dir(lake.spark)
    waiting = lake.read("quarantine", "sales")
    result = repaired_sales(waiting, landed, customers).checkpoint()
    released = result.where("released")
    lake.ensure("quarantine", "released_sales", RELEASED_SALES)
    there = lake.read("quarantine", "released_sales").select(*POSITION)
    lake.append("quarantine", "released_sales", released.join(there, POSITION, "left_anti").checkpoint(), RELEASED_SALES)
    lake.replace("quarantine", "sales", waiting.join(released.select(*POSITION), POSITION, "left_anti"), SALES_QUARANTINE)
    return result.select(*REPAIRED_SALES.names)


def _notation_sql(text: str) -> str:
    for notation, as_ymd in NOTATIONS.items():
        text = f"regexp_replace({text}, '{notation}', '{as_ymd.replace('$', chr(92))}')"
    return text


REPAIRED_SALES_SQL = f"""
WITH quarantined AS ({SALES_QUARANTINE_SQL}),
known AS (SELECT DISTINCT Id FROM customer_rows WHERE Id IS NOT NULL),
texts AS (
  SELECT DISTINCT q.*, p.CustomerId, p.Product, p.Price, {trim_sql('p.PurchaseDate')} AS day,
         regexp_replace({trim_sql('p.CustomerId')}, '^0+', '') AS bare_id
  FROM quarantined q JOIN purchase_rows p USING (src_dir, src_file, line_no)
),
days AS (SELECT *, {_notation_sql('day')} AS rewritten FROM texts),
repaired AS (
  SELECT src_dir, src_file, line_no, CASE WHEN unknown_customer AND bare_id IN (SELECT Id FROM known) THEN bare_id ELSE CustomerId END AS client_id,
         {ymd_sql('rewritten')} AS purchase_date, Product AS product_name,
         TRY_CAST(replace(replace(Price, '$', ''), 'USD', '') AS DOUBLE) AS price
  FROM days
)
SELECT *, purchase_date IS NOT NULL AND price IS NOT NULL AND coalesce(client_id IN (SELECT Id FROM known), false) AS released FROM repaired
"""
