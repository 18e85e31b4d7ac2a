"""Data-quality and reconciliation jobs over the landed feeds.

They size the defects that the loads would otherwise hide or trip over:
unparsed dates, missing prices, unknown buyers, repeated ingestion, resent
files, name collisions between landing folders, ambiguous merge keys and
e-mails that differ only in case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions import (
    is_blank,
    normal_form,
    parse_trimmed_ymd,
    price_is_number,
    trim_text,
    try_price,
)
from saleslake.operators.joins import skew_join
from saleslake.operators.merge import merge_conflicts
from saleslake.plans.cleaning import (
    BACKFILLED_SQL,
    CLEAN_CUSTOMERS_SQL,
    GOLD_SQL,
    PROFILES_SQL,
    backfill_customers,
    gold_from_feeds,
    price_sql,
    silver_customers_from_empty,
    trim_sql,
    type_profiles,
    ymd_sql,
)
from saleslake.plans.customers import SNAPSHOT_SQL, cleaned_rows, latest_snapshot
from saleslake.sources.feeds import customer_rows, profile_lines, purchase_rows

POSITION = ["src_dir", "src_file", "line_no"]


def _count():
    return F.count(F.lit(1))


# DataFrame operators ---------------------------------------------------------


def sales_defects(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per landed sales line with a bad date, a missing price or an unknown buyer.

    Copies of one line share a position and are whole-row equal, so the
    position is de-duplicated first. The buyer lookup is a left join to the
    distinct customer ids, salted for buyers holding a large share of lines.
    """
    lines = rows.select(*POSITION, "CustomerId", "PurchaseDate", "Price").dropDuplicates(POSITION)
    known = customers.where(F.col("Id").isNotNull()).select(F.col("Id").alias("CustomerId")).distinct().withColumn(
        "_known", F.lit(True)
    )
    flagged = skew_join(lines, known, ["CustomerId"], "left").select(
        *POSITION,
        parse_trimmed_ymd("PurchaseDate").isNull().alias("bad_date"),
        F.col("Price").isNull().alias("null_price"),
        F.col("_known").isNull().alias("unknown_customer"),
    )
    return flagged.where(F.col("bad_date") | F.col("null_price") | F.col("unknown_customer"))


def price_failures(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("Price").isNotNull() & ~price_is_number("Price"))
        .groupBy(F.col("Price").alias("price_text"))
        .agg(_count().alias("lines"))
    )


def file_audit(rows: DataFrame) -> DataFrame:
    return rows.groupBy("src_dir", "src_file").agg(
        _count().alias("lines"),
        F.sum(parse_trimmed_ymd("PurchaseDate").isNull().cast("long")).alias("bad_dates"),
        F.sum(F.col("Price").isNull().cast("long")).alias("null_prices"),
        F.min("landed_at").alias("first_landed"),
    )


def customer_fields(rows: DataFrame) -> DataFrame:
    def n(cond):
        return F.sum(cond.cast("long"))

    return rows.groupBy("src_dir").agg(
        _count().alias("lines"),
        n(F.col("FirstName").isNull()).alias("null_first"),
        n(is_blank("FirstName")).alias("blank_first"),
        n(F.col("LastName").isNull()).alias("null_last"),
        n(is_blank("LastName")).alias("blank_last"),
        n(F.col("Email").isNull()).alias("null_email"),
        n(F.col("State").isNull()).alias("null_state"),
        n(parse_trimmed_ymd("RegistrationDate").isNull()).alias("bad_registration"),
    )


def orphans(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales per raw buyer id that matches no customer id exactly (NULL is one group).

    Lines are counted per id before the anti join, so the join sees one row per id.
    """
    per_id = rows.groupBy("CustomerId").agg(_count().alias("sales"))
    ids = customers.where(F.col("Id").isNotNull()).select(F.col("Id").alias("CustomerId")).distinct()
    return per_id.join(ids, "CustomerId", "left_anti")


def emails_without_profile(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    cust = customers.select(F.col("Id").alias("client_id"), trim_text("Email").alias("email")).distinct()
    exact = profiles.where(F.col("email").isNotNull()).select(F.col("email").alias("_pe")).distinct()
    lowered = profiles.where(F.col("email").isNotNull()).select(F.lower("email").alias("_pl")).distinct()
    missing = cust.join(exact, cust["email"] == exact["_pe"], "left_anti")
    return missing.join(lowered, F.lower(missing["email"]) == lowered["_pl"], "left").select(
        "client_id", "email", F.col("_pl").isNotNull().alias("case_only")
    )


def case_only_matches(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    cust = customers.select(F.col("Id").alias("client_id"), trim_text("Email").alias("customer_email")).where(
        F.col("customer_email").isNotNull()
    ).distinct()
    prof = profiles.where(F.col("email").isNotNull()).select(F.col("email").alias("profile_email")).distinct()
    no_exact = cust.join(prof, cust["customer_email"] == prof["profile_email"], "left_anti")
    return no_exact.join(
        prof,
        (F.lower(no_exact["customer_email"]) == F.lower(prof["profile_email"]))
        & (no_exact["customer_email"] != prof["profile_email"]),
    ).select("client_id", "customer_email", "profile_email")


def spelling_variants(rows: DataFrame, customers: DataFrame) -> DataFrame:
    values = rows.select(F.lit("product").alias("field"), F.col("Product").alias("raw")).unionByName(
        customers.select(F.lit("state").alias("field"), F.col("State").alias("raw"))
    )
    return (
        values.where(F.col("raw").isNotNull())
        .groupBy("field", normal_form("raw").alias("normal_form"))
        .agg(F.array_sort(F.collect_set("raw")).alias("variants"), _count().alias("lines"))
        .where(F.size("variants") >= 2)
    )


def profile_conflicts(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    cust = customers.select(trim_text("Email").alias("email")).where(F.col("email").isNotNull())
    per_email = profiles.where(F.col("email").isNotNull()).groupBy("email").agg(_count().alias("profile_rows"))
    cust_counts = cust.groupBy("email").agg(_count().alias("customer_rows"))
    return per_email.where(F.col("profile_rows") >= 2).join(cust_counts, "email")


def state_disagreements(snap: DataFrame, profiles: DataFrame) -> DataFrame:
    p = profiles.select(F.col("email").alias("_pe"), F.col("state").alias("profile_state"))
    pairs = snap.join(p, snap["email"] == p["_pe"]).select(
        "client_id", F.col("state").alias("customer_state"), "profile_state"
    )
    return (
        pairs.where(
            F.col("customer_state").isNotNull()
            & F.col("profile_state").isNotNull()
            & (F.col("customer_state") != F.col("profile_state"))
        )
        .groupBy("customer_state", "profile_state")
        .agg(F.countDistinct("client_id").alias("customers"))
    )


def null_coverage(before: DataFrame, after: DataFrame) -> DataFrame:
    fields = ["first_name", "last_name", "state"]

    def nulls(df, tag):
        return df.select(
            F.explode(
                F.array(
                    *[F.struct(F.lit(f).alias("field"), F.col(f).isNull().cast("long").alias(tag)) for f in fields]
                )
            ).alias("_x")
        ).groupBy(F.col("_x.field").alias("field")).agg(F.sum(f"_x.{tag}").alias(tag))

    b = nulls(before, "null_before")
    a = nulls(after, "null_after")
    return b.join(a, "field").select(
        "field", "null_before", (F.col("null_before") - F.col("null_after")).alias("filled"), "null_after"
    )


def gold_duplicates(gold: DataFrame) -> DataFrame:
    return (
        gold.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(_count().alias("gold_rows"), F.countDistinct("state").alias("states"))
        .where(F.col("gold_rows") >= 2)
        .withColumn("weight", F.col("gold_rows") * F.col("gold_rows"))
    )


def repeated_positions(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*POSITION).agg(_count().alias("copies")).where(F.col("copies") >= 2)


def resent_content(rows: DataFrame) -> DataFrame:
    content = ["CustomerId", "PurchaseDate", "Product", "Price"]
    return (
        rows.groupBy(*content)
        .agg(F.countDistinct("src_dir", "src_file").alias("files"), _count().alias("lines"))
        .where(F.col("files") >= 2)
    )


def name_collisions(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("src_file")
        .agg(F.countDistinct("src_dir").alias("folders"), _count().alias("lines"))
        .where(F.col("folders") >= 2)
    )


def date_mapping(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.col("PurchaseDate").alias("raw")).agg(_count().alias("lines")).select(
        "raw", parse_trimmed_ymd("raw").alias("purchase_date"), "lines"
    )


def price_mapping(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.col("Price").alias("raw")).agg(_count().alias("lines")).select(
        "raw",
        try_price("raw").alias("price"),
        (F.col("raw").isNull() | price_is_number("raw")).alias("parses"),
        "lines",
    )


def name_split(profiles: DataFrame) -> DataFrame:
    from saleslake.functions import first_name_of, last_name_of

    names = profiles.select("full_name").distinct()
    return names.select("full_name", first_name_of("full_name").alias("first_name"), last_name_of("full_name").alias("last_name"))


# Jobs over the landed feeds --------------------------------------------------


def sales_quarantine(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Landed sales lines with a bad date, a missing price or an unknown buyer."""
    return sales_defects(purchase_rows(spark, feeds_dir), customer_rows(spark, feeds_dir))


def price_parse_failures(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Price texts that are not numbers once '$' and 'USD' are removed."""
    return price_failures(purchase_rows(spark, feeds_dir))


def load_audit_by_file(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lines, unparsed dates, missing prices and arrival per landed sales file."""
    return file_audit(purchase_rows(spark, feeds_dir))


def customer_field_quality(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Missing, blank and unparseable customer fields per dump folder."""
    return customer_fields(customer_rows(spark, feeds_dir))


def orphan_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales per raw buyer id that matches no customer."""
    return orphans(purchase_rows(spark, feeds_dir), customer_rows(spark, feeds_dir))


def customers_without_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers whose e-mail has no exactly equal profile e-mail."""
    return emails_without_profile(customer_rows(spark, feeds_dir), profile_lines(spark, feeds_dir))


def email_case_matches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customer e-mails that match a profile only when case is ignored."""
    return case_only_matches(customer_rows(spark, feeds_dir), profile_lines(spark, feeds_dir))


def name_variants(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Raw product and state spellings that agree once trimmed and lower-cased."""
    return spelling_variants(purchase_rows(spark, feeds_dir), customer_rows(spark, feeds_dir))


def customer_merge_conflicts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """(client_id, state) keys that would fail a rerun of the customer upsert."""
    cleaned = silver_customers_from_empty(customer_rows(spark, feeds_dir))
    return merge_conflicts(cleaned, cleaned, ["client_id", "state"])


def profile_merge_conflicts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """E-mails for which the profile backfill would fail."""
    return profile_conflicts(customer_rows(spark, feeds_dir), profile_lines(spark, feeds_dir))


def profile_state_disagreements(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current customers whose profile names a different state, per pair of states."""
    snap = latest_snapshot(cleaned_rows(customer_rows(spark, feeds_dir)))
    return state_disagreements(snap, profile_lines(spark, feeds_dir))


def backfill_coverage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """NULL names and states before and after the profile backfill."""
    before = silver_customers_from_empty(customer_rows(spark, feeds_dir))
    profiles = type_profiles(profile_lines(spark, feeds_dir))
    return null_coverage(before, backfill_customers(before, profiles))


def gold_duplicate_clients(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Client ids with several gold rows and the square the report counts them with."""
    return gold_duplicates(gold_from_feeds(customer_rows(spark, feeds_dir), profile_lines(spark, feeds_dir)))


def exact_duplicate_lines(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Landed sales lines ingested more than once at the same file position."""
    return repeated_positions(purchase_rows(spark, feeds_dir))


def resent_sales_content(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales content delivered in more than one file."""
    return resent_content(purchase_rows(spark, feeds_dir))


def landing_name_collisions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales file names present in more than one landing folder."""
    return name_collisions(purchase_rows(spark, feeds_dir))


def parse_purchase_dates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each distinct raw purchase-date text with the date the silver load gives it."""
    return date_mapping(purchase_rows(spark, feeds_dir))


def parse_prices(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each distinct raw price text with the number the silver load gives it."""
    return price_mapping(purchase_rows(spark, feeds_dir))


def split_profile_names(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each distinct profile full name with the first and last name the backfill uses."""
    return name_split(profile_lines(spark, feeds_dir))


# Expected results in DuckDB SQL over the landed feeds ------------------------


_BAD_DATE = f"({ymd_sql(trim_sql('PurchaseDate'))}) IS NULL"
_PRICE_OK = (
    "regexp_full_match(replace(replace(Price, '$', ''), 'USD', ''), "
    "'\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')"
)

SALES_QUARANTINE_SQL = f"""
WITH lines AS (SELECT DISTINCT src_dir, src_file, line_no, CustomerId, PurchaseDate, Price FROM purchase_rows),
ids AS (SELECT DISTINCT Id FROM customer_rows WHERE Id IS NOT NULL),
flagged AS (
  SELECT src_dir, src_file, line_no, {_BAD_DATE} AS bad_date, Price IS NULL AS null_price,
         CustomerId IS NULL OR CustomerId NOT IN (SELECT Id FROM ids) AS unknown_customer
  FROM lines
)
SELECT * FROM flagged WHERE bad_date OR null_price OR unknown_customer
"""

PRICE_PARSE_FAILURES_SQL = f"""
SELECT Price AS price_text, count(*) AS lines FROM purchase_rows
WHERE Price IS NOT NULL AND NOT {_PRICE_OK} GROUP BY 1
"""

LOAD_AUDIT_BY_FILE_SQL = f"""
SELECT src_dir, src_file, count(*) AS lines,
       CAST(sum(CASE WHEN {_BAD_DATE} THEN 1 ELSE 0 END) AS BIGINT) AS bad_dates,
       CAST(sum(CASE WHEN Price IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_prices,
       min(landed_at) AS first_landed
FROM purchase_rows GROUP BY 1, 2
"""


def _blank(c: str) -> str:
    return f"({c} IS NOT NULL AND {trim_sql(c)} = '')"


CUSTOMER_FIELD_QUALITY_SQL = f"""
SELECT src_dir, count(*) AS lines,
  CAST(sum(CASE WHEN FirstName IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_first,
  CAST(sum(CASE WHEN {_blank('FirstName')} THEN 1 ELSE 0 END) AS BIGINT) AS blank_first,
  CAST(sum(CASE WHEN LastName IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_last,
  CAST(sum(CASE WHEN {_blank('LastName')} THEN 1 ELSE 0 END) AS BIGINT) AS blank_last,
  CAST(sum(CASE WHEN Email IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_email,
  CAST(sum(CASE WHEN State IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_state,
  CAST(sum(CASE WHEN ({ymd_sql(trim_sql('RegistrationDate'))}) IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_registration
FROM customer_rows GROUP BY 1
"""

ORPHAN_SALES_SQL = """
SELECT CustomerId, count(*) AS sales FROM purchase_rows
WHERE CustomerId IS NULL OR CustomerId NOT IN (SELECT Id FROM customer_rows WHERE Id IS NOT NULL)
GROUP BY 1
"""

CUSTOMERS_WITHOUT_PROFILE_SQL = f"""
WITH c AS (SELECT DISTINCT Id AS client_id, {trim_sql('Email')} AS email FROM customer_rows)
SELECT client_id, email,
       email IS NOT NULL AND lower(email) IN (SELECT lower(email) FROM profile_lines WHERE email IS NOT NULL) AS case_only
FROM c
WHERE email IS NULL OR email NOT IN (SELECT email FROM profile_lines WHERE email IS NOT NULL)
"""

EMAIL_CASE_MATCHES_SQL = f"""
WITH c AS (SELECT DISTINCT Id AS client_id, {trim_sql('Email')} AS customer_email FROM customer_rows),
p AS (SELECT DISTINCT email AS profile_email FROM profile_lines WHERE email IS NOT NULL)
SELECT c.client_id, c.customer_email, p.profile_email
FROM c JOIN p ON lower(c.customer_email) = lower(p.profile_email) AND c.customer_email <> p.profile_email
WHERE c.customer_email NOT IN (SELECT profile_email FROM p)
"""

NAME_VARIANTS_SQL = f"""
WITH v AS (
  SELECT 'product' AS field, Product AS raw FROM purchase_rows WHERE Product IS NOT NULL
  UNION ALL SELECT 'state', State FROM customer_rows WHERE State IS NOT NULL
)
SELECT field, lower({trim_sql('raw')}) AS normal_form, list_sort(list(DISTINCT raw)) AS variants, count(*) AS lines
FROM v GROUP BY 1, 2 HAVING count(DISTINCT raw) >= 2
"""

CUSTOMER_MERGE_CONFLICTS_SQL = f"""
WITH {CLEAN_CUSTOMERS_SQL}
SELECT client_id, state, count(*) AS source_rows FROM clean_customers
WHERE client_id IS NOT NULL AND state IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""

PROFILE_MERGE_CONFLICTS_SQL = f"""
WITH p AS (SELECT email, count(*) AS profile_rows FROM profile_lines WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
c AS (SELECT {trim_sql('Email')} AS email, count(*) AS customer_rows FROM customer_rows WHERE Email IS NOT NULL GROUP BY 1)
SELECT p.email, p.profile_rows, c.customer_rows FROM p JOIN c USING (email)
"""

PROFILE_STATE_DISAGREEMENTS_SQL = f"""
WITH {SNAPSHOT_SQL}
SELECT n.state AS customer_state, p.state AS profile_state, count(DISTINCT n.client_id) AS customers
FROM snapshot n JOIN profile_lines p ON n.email = p.email
WHERE n.state IS NOT NULL AND p.state IS NOT NULL AND n.state <> p.state
GROUP BY 1, 2
"""

BACKFILL_COVERAGE_SQL = f"""
WITH {CLEAN_CUSTOMERS_SQL}, {PROFILES_SQL}, {BACKFILLED_SQL},
b AS (SELECT 'first_name' AS field, count(*) FILTER (WHERE first_name IS NULL) AS n FROM clean_customers
      UNION ALL SELECT 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM clean_customers
      UNION ALL SELECT 'state', count(*) FILTER (WHERE state IS NULL) FROM clean_customers),
a AS (SELECT 'first_name' AS field, count(*) FILTER (WHERE first_name IS NULL) AS n FROM backfilled
      UNION ALL SELECT 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM backfilled
      UNION ALL SELECT 'state', count(*) FILTER (WHERE state IS NULL) FROM backfilled)
SELECT b.field, b.n AS null_before, b.n - a.n AS filled, a.n AS null_after FROM b JOIN a USING (field)
"""

GOLD_DUPLICATE_CLIENTS_SQL = f"""
WITH {CLEAN_CUSTOMERS_SQL}, {PROFILES_SQL}, {BACKFILLED_SQL}, {GOLD_SQL}
SELECT client_id, count(*) AS gold_rows, count(DISTINCT state) AS states, count(*) * count(*) AS weight
FROM gold WHERE client_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

EXACT_DUPLICATE_LINES_SQL = """
SELECT src_dir, src_file, line_no, count(*) AS copies FROM purchase_rows GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

RESENT_SALES_CONTENT_SQL = """
SELECT CustomerId, PurchaseDate, Product, Price, count(DISTINCT (src_dir, src_file)) AS files, count(*) AS lines
FROM purchase_rows GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT (src_dir, src_file)) >= 2
"""

LANDING_NAME_COLLISIONS_SQL = """
SELECT src_file, count(DISTINCT src_dir) AS folders, count(*) AS lines FROM purchase_rows
GROUP BY 1 HAVING count(DISTINCT src_dir) >= 2
"""

PARSE_PURCHASE_DATES_SQL = f"""
SELECT PurchaseDate AS raw, {ymd_sql(trim_sql('PurchaseDate'))} AS purchase_date, count(*) AS lines
FROM purchase_rows GROUP BY 1
"""

PARSE_PRICES_SQL = f"""
SELECT Price AS raw, {price_sql('Price')} AS price, Price IS NULL OR {_PRICE_OK} AS parses, count(*) AS lines
FROM purchase_rows GROUP BY 1
"""

SPLIT_PROFILE_NAMES_SQL = """
SELECT DISTINCT full_name, string_split(full_name, ' ')[1] AS first_name, string_split(full_name, ' ')[2] AS last_name
FROM profile_lines
"""
