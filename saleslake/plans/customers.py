"""Customer history from the dumps: current snapshot, versions, moves and changes.

A customer id can appear in many dumps. The current record is the row with
the greatest landing position (landed_at, src_dir, src_file, line_no); it is
found with a max over a struct, an aggregate that Spark combines on the map
side, so no window has to hold all rows of a customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.plans.cleaning import CLEAN_CUSTOMERS_SQL, clean_customers
from saleslake.sources.feeds import customer_rows

FIELDS = ("first_name", "last_name", "email", "registration_date", "state")
POSITION = ("landed_at", "src_dir", "src_file", "line_no")


def cleaned_rows(rows: DataFrame) -> DataFrame:
    """Every landed customer row trimmed and typed, with its landing position."""
    return clean_customers(rows)


def latest_snapshot(cleaned: DataFrame) -> DataFrame:
    """One row per non-NULL client_id: its most recently landed cleaned row, taken whole."""
    latest = F.max(F.struct(*[F.col(c) for c in POSITION], *[F.col(c) for c in FIELDS])).alias("_r")
    return (
        cleaned.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(latest)
        .select("client_id", *[F.col(f"_r.{c}").alias(c) for c in FIELDS], F.col("_r.landed_at").alias("landed_at"))
    )


def _differs(a: str, b: str):
    return ~F.col(a).eqNullSafe(F.col(b))


def history_versions(cleaned: DataFrame) -> DataFrame:
    """Versioned history: a version opens at a client's first row and whenever a field changes.

    Copies of one landed line are collapsed first. The row before each row
    (and the version after each version) comes from
    :func:`saleslake.operators.sequence.with_neighbour`, which splits a
    client with very many rows over several tasks.
    """
    from saleslake.operators.sequence import with_neighbour

    rows = cleaned.where(F.col("client_id").isNotNull()).select("client_id", *FIELDS, *POSITION).dropDuplicates(
        ["client_id", *POSITION]
    )
    marked = with_neighbour(rows, "client_id", POSITION, FIELDS)
    change = ~F.col("_prev_exists")
    for c in FIELDS:
        change = change | _differs(c, f"_prev_{c}")
    opens = marked.where(change).select("client_id", *FIELDS, F.col("landed_at").alias("valid_from"), *POSITION)
    with_next = with_neighbour(opens, "client_id", POSITION, ["valid_from"], prefix="_next_", following=True)
    return with_next.select(
        "client_id",
        *FIELDS,
        "valid_from",
        F.col("_next_valid_from").alias("valid_to"),
        F.col("_next_valid_from").isNull().alias("is_current"),
    )


def moved(cleaned: DataFrame) -> DataFrame:
    """Clients with two or more distinct non-NULL states, in order of first appearance."""
    first_seen = (
        cleaned.where(F.col("client_id").isNotNull() & F.col("state").isNotNull())
        .groupBy("client_id", "state")
        .agg(F.min(F.struct(*[F.col(c) for c in POSITION])).alias("_first"))
    )
    per_client = first_seen.groupBy("client_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_first"), F.col("state")))).alias("_s")
    )
    return per_client.where(F.size("_s") >= 2).select(
        "client_id",
        F.transform("_s", lambda x: x["state"]).alias("states"),
        (F.size("_s") - 1).cast("int").alias("moves"),
    )


def change_log(cleaned: DataFrame) -> DataFrame:
    """Per dump folder, in arrival order: ids new, changed or unchanged against earlier dumps."""
    rows = cleaned.where(F.col("client_id").isNotNull())
    dump_order = rows.groupBy("src_dir").agg(F.min("landed_at").alias("_dump_at"))
    last_in_dump = (
        rows.groupBy("client_id", "src_dir")
        .agg(F.max(F.struct(*[F.col(c) for c in POSITION], *[F.col(c) for c in FIELDS])).alias("_r"))
        .join(dump_order, "src_dir")
    )
    w = Window.partitionBy("client_id").orderBy("_dump_at", "src_dir")
    compared = last_in_dump.select(
        "src_dir",
        "_r",
        F.lag("_r").over(w).alias("_prev"),
    )
    same = F.lit(True)
    for c in FIELDS:
        same = same & F.col(f"_r.{c}").eqNullSafe(F.col(f"_prev.{c}"))
    status = F.when(F.col("_prev").isNull(), "new").when(same, "unchanged").otherwise("changed")
    return (
        compared.select("src_dir", status.alias("_status"))
        .groupBy("src_dir")
        .agg(
            F.sum((F.col("_status") == "new").cast("long")).alias("new_ids"),
            F.sum((F.col("_status") == "changed").cast("long")).alias("changed_ids"),
            F.sum((F.col("_status") == "unchanged").cast("long")).alias("unchanged_ids"),
        )
    )


# Jobs over the landed feeds -------------------------------------------------


def cleaned_from_feeds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return cleaned_rows(customer_rows(spark, feeds_dir))


def clean_customer_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every customer dump row trimmed and typed, without merging, with its landing position."""
    return cleaned_from_feeds(spark, feeds_dir).select(
        "client_id", *FIELDS, "src_dir", "src_file", "line_no", "landed_at"
    )


def latest_customer_snapshot(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The most recently landed cleaned row of every customer id."""
    return latest_snapshot(cleaned_from_feeds(spark, feeds_dir))


def customer_history_versions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Versioned customer history (slowly changing dimension, type 2)."""
    return history_versions(cleaned_from_feeds(spark, feeds_dir))


def moved_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers whose state changed across dumps."""
    return moved(cleaned_from_feeds(spark, feeds_dir))


def dump_change_log(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """New, changed and unchanged ids per customer dump."""
    return change_log(cleaned_from_feeds(spark, feeds_dir))


# Expected results in DuckDB SQL ---------------------------------------------

SNAPSHOT_SQL = f"""
{CLEAN_CUSTOMERS_SQL},
ranked_customers AS (
  SELECT *, row_number() OVER (PARTITION BY client_id
           ORDER BY landed_at DESC, src_dir DESC, src_file DESC, line_no DESC) AS _rn
  FROM clean_customers WHERE client_id IS NOT NULL
),
snapshot AS (
  SELECT client_id, first_name, last_name, email, registration_date, state, landed_at
  FROM ranked_customers WHERE _rn = 1
)"""

CLEAN_CUSTOMER_ROWS_SQL = f"""
WITH {CLEAN_CUSTOMERS_SQL}
SELECT client_id, first_name, last_name, email, registration_date, state, src_dir, src_file, line_no, landed_at
FROM clean_customers
"""

LATEST_CUSTOMER_SNAPSHOT_SQL = f"WITH {SNAPSHOT_SQL} SELECT * FROM snapshot"

CUSTOMER_HISTORY_VERSIONS_SQL = f"""
WITH {CLEAN_CUSTOMERS_SQL},
rows AS (
  SELECT DISTINCT client_id, first_name, last_name, email, registration_date, state,
         landed_at, src_dir, src_file, line_no
  FROM clean_customers WHERE client_id IS NOT NULL
),
marked AS (
  SELECT *,
    row_number() OVER w = 1
    OR first_name IS DISTINCT FROM lag(first_name) OVER w
    OR last_name IS DISTINCT FROM lag(last_name) OVER w
    OR email IS DISTINCT FROM lag(email) OVER w
    OR registration_date IS DISTINCT FROM lag(registration_date) OVER w
    OR state IS DISTINCT FROM lag(state) OVER w AS opens
  FROM rows
  WINDOW w AS (PARTITION BY client_id ORDER BY landed_at, src_dir, src_file, line_no)
),
versions AS (
  SELECT client_id, first_name, last_name, email, registration_date, state, landed_at AS valid_from,
         lead(landed_at) OVER (PARTITION BY client_id ORDER BY landed_at, src_dir, src_file, line_no) AS valid_to
  FROM marked WHERE opens
)
SELECT *, valid_to IS NULL AS is_current FROM versions
"""

MOVED_CUSTOMERS_SQL = f"""
WITH {CLEAN_CUSTOMERS_SQL},
firsts AS (
  SELECT client_id, state, min((landed_at, src_dir, src_file, line_no)) AS first_pos
  FROM clean_customers WHERE client_id IS NOT NULL AND state IS NOT NULL
  GROUP BY client_id, state
)
SELECT client_id, list(state ORDER BY first_pos) AS states, CAST(count(*) - 1 AS INTEGER) AS moves
FROM firsts GROUP BY client_id HAVING count(*) >= 2
"""

DUMP_CHANGE_LOG_SQL = f"""
WITH {CLEAN_CUSTOMERS_SQL},
dumps AS (SELECT src_dir, min(landed_at) AS dump_at FROM clean_customers WHERE client_id IS NOT NULL GROUP BY src_dir),
last_rows AS (
  SELECT c.*, d.dump_at, row_number() OVER (PARTITION BY c.client_id, c.src_dir
           ORDER BY c.landed_at DESC, c.src_file DESC, c.line_no DESC) AS _rn
  FROM clean_customers c JOIN dumps d USING (src_dir) WHERE c.client_id IS NOT NULL
),
cmp AS (
  SELECT src_dir,
         lag(client_id) OVER w IS NULL AS is_new,
         first_name IS NOT DISTINCT FROM lag(first_name) OVER w
         AND last_name IS NOT DISTINCT FROM lag(last_name) OVER w
         AND email IS NOT DISTINCT FROM lag(email) OVER w
         AND registration_date IS NOT DISTINCT FROM lag(registration_date) OVER w
         AND state IS NOT DISTINCT FROM lag(state) OVER w AS same
  FROM last_rows WHERE _rn = 1
  WINDOW w AS (PARTITION BY client_id ORDER BY dump_at, src_dir)
)
SELECT src_dir,
       CAST(sum(CASE WHEN is_new THEN 1 ELSE 0 END) AS BIGINT) AS new_ids,
       CAST(sum(CASE WHEN NOT is_new AND NOT same THEN 1 ELSE 0 END) AS BIGINT) AS changed_ids,
       CAST(sum(CASE WHEN NOT is_new AND same THEN 1 ELSE 0 END) AS BIGINT) AS unchanged_ids
FROM cmp GROUP BY src_dir
"""
