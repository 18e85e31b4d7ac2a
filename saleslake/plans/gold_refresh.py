"""Keep ``gold.customers`` at one current record per client, writing only what new dumps change.

A client's record is its newest landed row with the birth date and phone
number of its profile. The table also keeps where that row landed, so a run
reads new rows only and an older row that arrives late changes nothing. It is
split into parts by a hash of the client id; a run rewrites just the parts of
clients that have a newer row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from saleslake.operators.joins import skew_join
from saleslake.plans.cleaning import PROFILES_SQL, clean_customers
from saleslake.plans.customers import FIELDS, POSITION, SNAPSHOT_SQL
from saleslake.schemas import GOLD_CUSTOMERS, LANDED_CUSTOMERS
from saleslake.session import ensure_checkpoint_dir
from saleslake.sources.lakehouse import Lakehouse

#: Parts of a new table; the number must stay the same for the table's whole life.
PARTS = 64
RECORD = [c for c in GOLD_CUSTOMERS.names if c != "client_id"]
GOLD_RECORDS = StructType([*GOLD_CUSTOMERS.fields, *[LANDED_CUSTOMERS[c] for c in POSITION], StructField("part", IntegerType())])
CUSTOMER_CHANGES = StructType(
    [
        StructField("client_id", StringType()),
        StructField("change", StringType()),
        StructField("changed_fields", ArrayType(StringType())),
        *[GOLD_CUSTOMERS[c] for c in ("first_name", "last_name", "birth_date", "email", "registration_date", "state", "phone_number")],
    ]
)


def _only_value(c: str):
    """The only distinct non-NULL value of a group, NULL if there are several."""
    return F.when(F.min(c) == F.max(c), F.min(c)).alias(c)


def gold_records(landed: DataFrame, profiles: DataFrame) -> DataFrame:
    """The gold record of every client among the landed customer rows, with the position of its row."""
    newest = F.max(F.struct(*POSITION, *FIELDS)).alias("r")
    current = clean_customers(landed).where(F.col("client_id").isNotNull()).groupBy("client_id").agg(newest).select("client_id", "r.*")
    known = profiles.where(F.col("email").isNotNull()).groupBy("email").agg(_only_value("birth_date"), _only_value("phone_number"))
    return skew_join(current, known, ["email"], "left")


def refresh_gold(lake: Lakehouse, landed: DataFrame, profiles: DataFrame, parts: int = PARTS) -> DataFrame:
    """Take newly landed customer rows into ``gold.customers`` and list the changes, also kept in ``gold.customer_changes``.

    The changes are stored before the table is rewritten; a run that was
    stopped in between finds the same ones again.
    """
    ensure_checkpoint_dir(lake.spark)
    lake.ensure("gold", "customers", GOLD_RECORDS, ("part",))
    table = lake.read("gold", "customers")
    stored = table.select("client_id", F.struct(*RECORD).alias("old"), F.struct(*POSITION).alias("old_position"))
    newer = F.col("old").isNull() | (F.struct(*POSITION) > F.col("old_position"))
    part = F.pmod(F.xxhash64("client_id"), F.lit(parts)).cast("int").alias("part")
    taken = gold_records(landed, profiles).join(stored, "client_id", "left").where(newer).select("*", part).checkpoint()

    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), c) for c in sorted(RECORD)]))
    is_new = F.col("old").isNull()
    changes = taken.withColumn("change", F.when(is_new, "insert").otherwise("update")).withColumn(
        "changed_fields", F.when(is_new, F.array().cast("array<string>")).otherwise(differing)
    )
    lake.replace("gold", "customer_changes", changes.where(is_new | (F.size("changed_fields") > 0)), CUSTOMER_CHANGES)

    touched = [r.part for r in taken.select("part").distinct().collect()]
    others = table.where(F.col("part").isin(touched)).join(taken.select("client_id"), "client_id", "left_anti")
    rows = others.select(*GOLD_RECORDS.names).union(taken.select(*GOLD_RECORDS.names)).repartition("part").checkpoint()
    lake.replace_given_partitions("gold", "customers", rows)
    return lake.read("gold", "customer_changes")


GOLD_CHANGES_SQL = f"""
WITH {SNAPSHOT_SQL}, {PROFILES_SQL},
known AS (
  SELECT email, CASE WHEN min(birth_date) = max(birth_date) THEN min(birth_date) END AS birth_date,
         CASE WHEN min(phone_number) = max(phone_number) THEN min(phone_number) END AS phone_number
  FROM profiles WHERE email IS NOT NULL GROUP BY email
),
earlier AS (
  SELECT client_id, first_name, last_name, email, registration_date, state
  FROM clean_customers WHERE client_id IS NOT NULL AND src_dir < '2022-10-01'
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY landed_at DESC, src_dir DESC, src_file DESC, line_no DESC) = 1
),
before AS (SELECT e.*, k.birth_date, k.phone_number FROM earlier e LEFT JOIN known k ON e.email = k.email),
now AS (SELECT s.*, k.birth_date, k.phone_number FROM snapshot s LEFT JOIN known k ON s.email = k.email),
compared AS (
  SELECT n.*, b.client_id IS NULL AS is_new,
         list_filter([{', '.join(f"CASE WHEN n.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(RECORD))}], lambda x: x IS NOT NULL) AS differing
  FROM now n LEFT JOIN before b ON n.client_id = b.client_id
)
SELECT client_id, CASE WHEN is_new THEN 'insert' ELSE 'update' END AS change, CASE WHEN is_new THEN [] ELSE differing END AS changed_fields,
       first_name, last_name, birth_date, email, registration_date, state, phone_number
FROM compared WHERE is_new OR len(differing) > 0
"""
