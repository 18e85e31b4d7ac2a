"""File scans for the three raw inputs.

Loads are strict: a declared schema binds columns by position, each file's
header line is skipped, and a malformed record fails the whole load
(``FAILFAST``). A glob that matches nothing fails with ``PATH_NOT_FOUND``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saleslake.schemas import BRONZE_CUSTOMERS, BRONZE_SALES


def read_csv(spark: SparkSession, paths, schema: StructType) -> DataFrame:
    """Read CSV files with one header row as text columns of ``schema``.

    Fields are not trimmed; an empty field reads as NULL, a field of spaces
    stays as it is; doubled quotes inside a quoted field decode to one quote.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(paths)
    )


def read_sales_csv(spark: SparkSession, paths) -> DataFrame:
    return read_csv(spark, paths, BRONZE_SALES)


def read_customers_csv(spark: SparkSession, paths) -> DataFrame:
    return read_csv(spark, paths, BRONZE_CUSTOMERS)


def origin_names() -> tuple[Column, Column]:
    """Parent folder and base name of each row's file, as they are on disk."""
    # Paths come percent-encoded, but a literal "+" is not; url_decode would read it as a space.
    parts = F.split(F.col("_metadata.file_path"), "/")
    folder, name = (F.url_decode(F.replace(F.element_at(parts, i), F.lit("+"), F.lit("%2B"))) for i in (-2, -1))
    return folder.alias("src_dir"), name.alias("src_file")


def with_file_origin(df: DataFrame) -> DataFrame:
    """Add ``src_dir`` (parent folder name) and ``src_file`` (base name) of each row's file."""
    return df.select("*", *origin_names())


def scan_landing(spark: SparkSession, root: str, pattern: str = "*.csv", schema: StructType = BRONZE_SALES) -> DataFrame:
    """Read every file ``<root>/<folder>/<pattern>`` as one dataset, in place.

    Files with the same base name in different folders are all read, once
    each, and every row keeps its folder and file name. Files are split and
    read in parallel; nothing is copied first.
    """
    return with_file_origin(read_csv(spark, f"{root.rstrip('/')}/*/{pattern}", schema))
