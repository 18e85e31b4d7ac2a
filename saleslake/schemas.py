"""Schemas of the feeds and of the bronze, silver and gold tables.

Every column is nullable. Column order is the declared order and matters:
gold customers are appended by position.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _strings(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


# Raw sales CSV line, as bronze.sales stores it.
BRONZE_SALES = _strings("CustomerId", "PurchaseDate", "Product", "Price")

# Raw customer dump CSV line, as bronze.customers stores it.
BRONZE_CUSTOMERS = _strings("Id", "FirstName", "LastName", "Email", "RegistrationDate", "State")

# Profile JSON line as text; birth_date is typed on the way to silver.
PROFILE_TEXT = _strings("email", "full_name", "state", "birth_date", "phone_number")

SILVER_SALES = StructType(
    [
        StructField("client_id", StringType(), True),
        StructField("purchase_date", DateType(), True),
        StructField("product_name", StringType(), True),
        StructField("price", DoubleType(), True),
    ]
)

SILVER_CUSTOMERS = StructType(
    [
        StructField("client_id", StringType(), True),
        StructField("first_name", StringType(), True),
        StructField("last_name", StringType(), True),
        StructField("email", StringType(), True),
        StructField("registration_date", DateType(), True),
        StructField("state", StringType(), True),
    ]
)

SILVER_USER_PROFILES = StructType(
    [
        StructField("email", StringType(), True),
        StructField("full_name", StringType(), True),
        StructField("state", StringType(), True),
        StructField("birth_date", DateType(), True),
        StructField("phone_number", StringType(), True),
    ]
)

GOLD_CUSTOMERS = StructType(
    [
        StructField("client_id", StringType(), True),
        StructField("first_name", StringType(), True),
        StructField("last_name", StringType(), True),
        StructField("birth_date", DateType(), True),
        StructField("email", StringType(), True),
        StructField("registration_date", DateType(), True),
        StructField("state", StringType(), True),
        StructField("phone_number", StringType(), True),
    ]
)

# Where a line landed: folder, file, line number (header is line 1), arrival.
LANDING_COLUMNS = ("src_dir", "src_file", "line_no", "landed_at")

LANDED_SALES = StructType(
    BRONZE_SALES.fields
    + [
        StructField("src_dir", StringType(), True),
        StructField("src_file", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("landed_at", TimestampNTZType(), True),
    ]
)

LANDED_CUSTOMERS = StructType(
    BRONZE_CUSTOMERS.fields
    + [
        StructField("src_dir", StringType(), True),
        StructField("src_file", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("landed_at", TimestampNTZType(), True),
    ]
)

# Profile lines that carry a birth date that is not a valid date.
PROFILE_QUARANTINE = StructType(
    [
        StructField("src_file", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("birth_date_text", StringType(), True),
    ]
)

SALES_QUARANTINE = StructType(
    [
        StructField("src_dir", StringType(), True),
        StructField("src_file", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("bad_date", BooleanType(), True),
        StructField("null_price", BooleanType(), True),
        StructField("unknown_customer", BooleanType(), True),
    ]
)
