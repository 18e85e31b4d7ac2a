"""The load pipelines: raw files to bronze, silver and gold tables, and the report.

Each function is one job of the chain and takes the table store and the
input paths, so callers run them in dependency order:

    customers_to_silver -> profiles_to_silver -> profiles_backfill -> customers_to_gold
    sales_to_silver (any time before the report) -> top_state_report

Bronze loads replace their table; silver sales and gold customers are
appended to, so a rerun adds another copy, as in the original jobs. Merges
check for ambiguous matches as a separate action before anything is written,
then write the merged table to a new folder and point the table at it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions import month_start, parse_ymd
from saleslake.plans.cleaning import (
    backfill_customers,
    clean_customers,
    clean_sales,
    enrich_customers,
    upsert_customers,
)
from saleslake.plans.quality import sales_defects
from saleslake.plans.reports import TV_REPORT, top_states
from saleslake.schemas import (
    BRONZE_CUSTOMERS,
    BRONZE_SALES,
    GOLD_CUSTOMERS,
    PROFILE_QUARANTINE,
    PROFILE_TEXT,
    SALES_QUARANTINE,
    SILVER_CUSTOMERS,
    SILVER_SALES,
    SILVER_USER_PROFILES,
)
from saleslake.sources.files import read_customers_csv, read_sales_csv
from saleslake.sources.lakehouse import Lakehouse
from saleslake.sources.lines import read_numbered_lines


def sales_to_bronze(lake: Lakehouse, sales_files) -> None:
    """Replace bronze.sales with the sales CSV files, as raw text.

    Every column is written, so a line with too many or too few fields
    fails the load, and the previous table is kept.
    """
    lake.replace("bronze", "sales", read_sales_csv(lake.spark, sales_files), BRONZE_SALES)


def sales_to_silver(lake: Lakehouse, sales_files) -> None:
    """Load bronze.sales, then append its typed rows to silver.sales.

    A price that is not a number fails the append and nothing is added.
    """
    sales_to_bronze(lake, sales_files)
    lake.ensure("silver", "sales", SILVER_SALES)
    lake.append("silver", "sales", clean_sales(lake.read("bronze", "sales")), SILVER_SALES)


def customers_to_bronze(lake: Lakehouse, customer_files) -> None:
    """Replace bronze.customers with the customer dump CSV files, as raw text."""
    lake.replace("bronze", "customers", read_customers_csv(lake.spark, customer_files), BRONZE_CUSTOMERS)


def upsert_customer_source(lake: Lakehouse, source: DataFrame) -> None:
    """Upsert cleaned customers into silver.customers on (client_id, state)."""
    lake.ensure("silver", "customers", SILVER_CUSTOMERS)
    merged = upsert_customers(lake.read("silver", "customers"), source)
    lake.replace("silver", "customers", merged, SILVER_CUSTOMERS)


def customers_to_silver(lake: Lakehouse, customer_files) -> None:
    """Load bronze.customers, clean it and upsert it into silver.customers."""
    customers_to_bronze(lake, customer_files)
    upsert_customer_source(lake, clean_customers(lake.read("bronze", "customers")))


def read_profile_files(lake: Lakehouse, profile_files) -> DataFrame:
    """Profile JSON lines as text fields with their file and line number."""
    lines = read_numbered_lines(lake.spark, profile_files).where(F.trim(F.col("value")) != "")
    parsed = lines.select(
        F.from_json("value", PROFILE_TEXT, {"mode": "FAILFAST"}).alias("_p"), "src_file", "line_no"
    )
    return parsed.select("_p.*", "src_file", "line_no")


def profiles_to_silver(lake: Lakehouse, profile_files) -> None:
    """Replace silver.user_profiles with the profile files; set malformed birth dates aside.

    Lines whose birth date is not a valid date keep a NULL birth date in
    silver and are also written, with file, line number and raw text, to
    quarantine.user_profiles.
    """
    text = read_profile_files(lake, profile_files)
    typed = text.select(
        "email", "full_name", "state", parse_ymd(F.col("birth_date")).alias("birth_date"), "phone_number"
    )
    bad = text.where(F.col("birth_date").isNotNull() & parse_ymd(F.col("birth_date")).isNull()).select(
        "src_file", "line_no", F.col("birth_date").alias("birth_date_text")
    )
    lake.replace("quarantine", "user_profiles", bad, PROFILE_QUARANTINE)
    lake.replace("silver", "user_profiles", typed, SILVER_USER_PROFILES)


def profiles_backfill(lake: Lakehouse) -> None:
    """Fill NULL names and states of silver.customers from silver.user_profiles."""
    lake.ensure("silver", "customers", SILVER_CUSTOMERS)
    filled = backfill_customers(lake.read("silver", "customers"), lake.read("silver", "user_profiles"))
    lake.replace("silver", "customers", filled, SILVER_CUSTOMERS)


def customers_to_gold(lake: Lakehouse) -> None:
    """Append silver customers with birth date and phone from their profiles to gold.customers."""
    lake.ensure("gold", "customers", GOLD_CUSTOMERS)
    enriched = enrich_customers(lake.read("silver", "customers"), lake.read("silver", "user_profiles"))
    lake.append_positional("gold", "customers", enriched, GOLD_CUSTOMERS)


def top_state_report(lake: Lakehouse, k: int = 1, **params) -> DataFrame:
    """The report over silver.sales and gold.customers."""
    return top_states(lake.read("silver", "sales"), lake.read("gold", "customers"), k=k, **{**TV_REPORT, **params})


def daily_refresh(lake: Lakehouse, sales_files, customer_files, profile_files, **params) -> DataFrame:
    """Run the whole chain once, in dependency order, and return the report.

    A failing step raises and stops the chain; later steps do not run.
    """
    customers_to_silver(lake, customer_files)
    profiles_to_silver(lake, profile_files)
    profiles_backfill(lake)
    customers_to_gold(lake)
    sales_to_silver(lake, sales_files)
    return top_state_report(lake, **params)


def quarantine_sales(lake: Lakehouse, landed_sales: DataFrame, landed_customers: DataFrame) -> None:
    """Write landed sales lines with a bad date, missing price or unknown buyer to quarantine.sales."""
    lake.replace("quarantine", "sales", sales_defects(landed_sales, landed_customers), SALES_QUARANTINE)


def layout_sales_by_month(lake: Lakehouse) -> None:
    """Rewrite silver.sales into silver.sales_by_month, stored by purchase month.

    Reading one month reads only that month's folder; unparsed dates get
    their own (NULL) folder. Rewriting replaces the earlier output.
    """
    from pyspark.sql.types import DateType, StructField, StructType

    schema = StructType(SILVER_SALES.fields + [StructField("purchase_month", DateType(), True)])
    sales = lake.read("silver", "sales").withColumn("purchase_month", month_start("purchase_date"))
    # Together by month for few files; Spark splits a large month over several tasks.
    lake.replace(
        "silver", "sales_by_month", sales.hint("rebalance", "purchase_month"), schema, partition_by=("purchase_month",)
    )


def last_line_per_key(source: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """Keep, for each non-NULL key, only its last line by ``order``; NULL-key rows are all kept.

    Applying lines one after another as upserts on ``keys`` leaves the last
    line of each key in force and inserts every NULL-key line, so this is
    the net effect of the whole sequence. It is one aggregation (a max over
    a struct, combined on the map side), not a loop.
    """
    cols = [c for c in source.columns if c not in keys and c not in order]
    non_null = F.lit(True)
    for k in keys:
        non_null = non_null & F.col(k).isNotNull()
    keyed = (
        source.where(non_null)
        .groupBy(*keys)
        .agg(F.max(F.struct(*[F.col(o) for o in order], *[F.col(c) for c in cols])).alias("_last"))
        .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in cols])
    )
    return keyed.unionByName(source.where(~non_null).drop(*order))


def _numbered_dumps(lake: Lakehouse, paths) -> DataFrame:
    from saleslake.sources.lines import read_numbered_csv

    numbered = read_numbered_csv(lake.spark, paths, BRONZE_CUSTOMERS)
    return clean_customers(numbered.drop("src_file")).select(
        *[f.name for f in SILVER_CUSTOMERS.fields], "file_time", "src_dir", "line_no"
    )


def customer_dumps_in_order(lake: Lakehouse, customers_root: str, one_at_a_time: bool = False) -> None:
    """Apply the customer dumps ``<root>/<folder>/*.csv`` as upserts on (client_id, state), in arrival order.

    Dumps are ordered by file modification time, then folder name, and the
    lines of a dump by line number, so for a key that occurs several times
    the last line wins. By default the net effect of the whole sequence is
    computed in one pass and merged once; with ``one_at_a_time`` each folder
    is loaded to bronze and upserted on its own, as a daily run would.
    Both give the same table.
    """
    root = customers_root.rstrip("/")
    keys = ("client_id", "state")
    if not one_at_a_time:
        cleaned = _numbered_dumps(lake, f"{root}/*/*.csv")
        upsert_customer_source(lake, last_line_per_key(cleaned, keys, ("file_time", "src_dir", "line_no")))
        return
    from saleslake.sources.files import read_csv

    files = read_csv(lake.spark, f"{root}/*/*.csv", BRONZE_CUSTOMERS).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2).alias("src_dir"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
    )
    order = files.groupBy("src_dir").agg(F.min("_mtime").alias("_t")).orderBy("_t", "src_dir")
    for row in order.collect():
        paths = f"{root}/{row['src_dir']}/*.csv"
        customers_to_bronze(lake, paths)
        upsert_customer_source(lake, last_line_per_key(_numbered_dumps(lake, paths), keys, ("file_time", "src_dir", "line_no")))
