"""Bronze to silver to gold as DataFrame transformations.

These functions hold the cleaning rules; the pipelines in
:mod:`saleslake.plans.pipelines` add the reads and writes around them. All
of them are narrow (no shuffle) except the profile merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions import (
    first_name_of,
    last_name_of,
    parse_trimmed_ymd,
    parse_ymd,
    strict_price,
    trim_text,
)
from saleslake.operators.merge import fill_nulls, upsert
from saleslake.schemas import GOLD_CUSTOMERS, SILVER_CUSTOMERS

CUSTOMER_KEYS = ("client_id", "state")
CUSTOMER_FIELDS = ("first_name", "last_name", "email", "registration_date", "state")


def clean_sales(bronze: DataFrame, strict: bool = True) -> DataFrame:
    """Type raw sales lines; one output row per input row.

    client_id and product_name are kept as they are; the purchase date is
    trimmed and read as year-month-day (else NULL). The price loses its '$'
    and 'USD' markers and is read as a number; with ``strict`` a price that
    is still not a number fails the job. Extra input columns (landing
    position) are carried along after the four silver columns.
    """
    from saleslake.functions import try_price

    price = strict_price("Price") if strict else try_price("Price")
    extra = [c for c in bronze.columns if c not in ("CustomerId", "PurchaseDate", "Product", "Price")]
    return bronze.select(
        F.col("CustomerId").cast("string").alias("client_id"),
        parse_trimmed_ymd("PurchaseDate").alias("purchase_date"),
        F.col("Product").alias("product_name"),
        price.alias("price"),
        *extra,
    )


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Trim and type raw customer lines; one output row per input row.

    Names, e-mail and state lose surrounding Unicode whitespace (a blank
    value becomes '', NULL stays NULL, case is kept); the registration date
    is trimmed and read as year-month-day. Extra input columns (landing
    position) are carried along after the six silver columns.
    """
    extra = [c for c in bronze.columns if c not in ("Id", "FirstName", "LastName", "Email", "RegistrationDate", "State")]
    return bronze.select(
        F.col("Id").cast("string").alias("client_id"),
        trim_text("FirstName").alias("first_name"),
        trim_text("LastName").alias("last_name"),
        trim_text("Email").alias("email"),
        parse_trimmed_ymd("RegistrationDate").alias("registration_date"),
        trim_text("State").alias("state"),
        *extra,
    )


def type_profiles(lines: DataFrame) -> DataFrame:
    """Profile lines with birth_date read as year-month-day (else NULL); other fields unchanged."""
    extra = [c for c in lines.columns if c not in ("email", "full_name", "state", "birth_date", "phone_number")]
    return lines.select(
        "email",
        "full_name",
        "state",
        parse_ymd(F.col("birth_date")).alias("birth_date"),
        "phone_number",
        *extra,
    )


def malformed_birth_dates(lines: DataFrame) -> DataFrame:
    """Profile lines whose non-NULL birth date is not a valid date, with their position."""
    return lines.where(F.col("birth_date").isNotNull() & parse_ymd(F.col("birth_date")).isNull()).select(
        "src_file", "line_no", F.col("birth_date").alias("birth_date_text")
    )


def profile_names(profiles: DataFrame) -> DataFrame:
    """Profiles with the first and last name the backfill uses (tokens 1 and 2 of full_name)."""
    return profiles.select(
        "email",
        first_name_of("full_name").alias("first_name"),
        last_name_of("full_name").alias("last_name"),
        "state",
        "phone_number",
    )


def upsert_customers(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge cleaned customers on (client_id, state): the source wins, NULLs included."""
    cols = [f.name for f in SILVER_CUSTOMERS.fields]
    return upsert(target.select(*cols), source.select(*cols), CUSTOMER_KEYS, cols)


def backfill_customers(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Fill NULL first name, last name and state from the profile with the same e-mail."""
    cols = [f.name for f in SILVER_CUSTOMERS.fields]
    return fill_nulls(
        customers.select(*cols),
        profile_names(profiles),
        ["email"],
        {"first_name": "first_name", "last_name": "last_name", "state": "state"},
    )


def enrich_customers(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Gold customers: every customer row with birth date and phone of each profile of its e-mail.

    A customer with no profile keeps one row with NULL birth date and phone.
    Columns come out in the gold table's declared order.
    """
    from saleslake.operators.joins import join_keyed_rows

    p = profiles.select(
        "email", F.col("birth_date").alias("_p_birth"), F.col("phone_number").alias("_p_phone")
    )
    joined = join_keyed_rows(customers, p, ["email"], "left")
    out = {
        "client_id": F.col("client_id"),
        "first_name": F.col("first_name"),
        "last_name": F.col("last_name"),
        "birth_date": F.col("_p_birth"),
        "email": F.col("email"),
        "registration_date": F.col("registration_date"),
        "state": F.col("state"),
        "phone_number": F.col("_p_phone"),
    }
    return joined.select(*[out[f.name].alias(f.name) for f in GOLD_CUSTOMERS.fields])


def bronze_sales_of(rows: DataFrame) -> DataFrame:
    """The four raw sales columns of landed sales rows."""
    return rows.select("CustomerId", "PurchaseDate", "Product", "Price")


def bronze_customers_of(rows: DataFrame) -> DataFrame:
    """The six raw customer columns of landed customer rows."""
    return rows.select("Id", "FirstName", "LastName", "Email", "RegistrationDate", "State")


def silver_customers_from_empty(rows: DataFrame) -> DataFrame:
    """Silver customers after one upsert of cleaned rows into an empty table.

    With no target rows nothing can match, so the result is every cleaned
    source row.
    """
    cols = [f.name for f in SILVER_CUSTOMERS.fields]
    return clean_customers(bronze_customers_of(rows)).select(*cols)


def gold_from_feeds(customer_rows: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Gold customers after one run of the chain from empty tables.

    Customers are upserted into an empty silver table, backfilled from the
    profiles, then enriched with birth date and phone.
    """
    profiles = type_profiles(profile_lines).select("email", "full_name", "state", "birth_date", "phone_number")
    customers = backfill_customers(silver_customers_from_empty(customer_rows), profiles)
    return enrich_customers(customers, profiles)


def silver_chain(sales_lines: DataFrame, customer_lines: DataFrame, profile_text: DataFrame) -> dict[str, DataFrame]:
    """Silver sales, silver customers (after backfill), silver profiles and gold customers.

    The result of one run of every load on empty tables, from raw sales and
    customer lines and profile lines with text fields.
    """
    profiles = type_profiles(profile_text).select("email", "full_name", "state", "birth_date", "phone_number")
    customers = backfill_customers(silver_customers_from_empty(customer_lines), profiles)
    return {
        "sales": clean_sales(bronze_sales_of(sales_lines)),
        "customers": customers,
        "profiles": profiles,
        "gold": enrich_customers(customers, profiles),
    }


# The same cleaning rules in DuckDB SQL, over the landed feeds registered as
# views purchase_rows, customer_rows and profile_lines. Queries use these
# fragments as common table expressions to state their expected results.

# Surrounding Unicode whitespace (RE2 syntax).
WHITESPACE_SQL = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_SQL}+|{WHITESPACE_SQL}+$', '', 'g')"


def ymd_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"AND substr({expr}, 1, 4) <> '0000' THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END"
    )


def price_sql(expr: str) -> str:
    stripped = f"replace(replace({expr}, '$', ''), 'USD', '')"
    return (
        f"CASE WHEN regexp_full_match({stripped}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"THEN CAST(trim({stripped}) AS DOUBLE) END"
    )


SILVER_SALES_SQL = f"""
silver_sales AS (
  SELECT CustomerId AS client_id,
         {ymd_sql(trim_sql('PurchaseDate'))} AS purchase_date,
         Product AS product_name,
         {price_sql('Price')} AS price
  FROM purchase_rows
)"""

CLEAN_CUSTOMERS_SQL = f"""
clean_customers AS (
  SELECT Id AS client_id,
         {trim_sql('FirstName')} AS first_name,
         {trim_sql('LastName')} AS last_name,
         {trim_sql('Email')} AS email,
         {ymd_sql(trim_sql('RegistrationDate'))} AS registration_date,
         {trim_sql('State')} AS state,
         src_dir, src_file, line_no, landed_at
  FROM customer_rows
)"""

PROFILES_SQL = f"""
profiles AS (
  SELECT email, full_name, state, {ymd_sql('birth_date')} AS birth_date, phone_number
  FROM profile_lines
)"""

BACKFILLED_SQL = """
named_profiles AS (
  SELECT email,
         string_split(full_name, ' ')[1] AS first_name,
         string_split(full_name, ' ')[2] AS last_name,
         state
  FROM profiles
),
backfilled AS (
  SELECT c.client_id,
         coalesce(c.first_name, p.first_name) AS first_name,
         coalesce(c.last_name, p.last_name) AS last_name,
         c.email,
         c.registration_date,
         coalesce(c.state, p.state) AS state
  FROM clean_customers c LEFT JOIN named_profiles p ON c.email = p.email
)"""

GOLD_SQL = """
gold AS (
  SELECT c.client_id, c.first_name, c.last_name, p.birth_date, c.email,
         c.registration_date, c.state, p.phone_number
  FROM backfilled c LEFT JOIN profiles p ON c.email = p.email
)"""

# Silver sales, cleaned customers, profiles, backfilled customers and gold.
CHAIN_SQL = ",".join([SILVER_SALES_SQL, CLEAN_CUSTOMERS_SQL, PROFILES_SQL, BACKFILLED_SQL, GOLD_SQL])
