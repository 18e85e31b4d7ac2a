"""Sources and sinks: feed tables, file scans and the layered table store."""

from saleslake.sources.feeds import customer_rows, profile_lines, purchase_rows, read_feed
from saleslake.sources.files import (
    read_csv,
    read_customers_csv,
    read_sales_csv,
    scan_landing,
    with_file_origin,
)
from saleslake.sources.lakehouse import Lakehouse

__all__ = [
    "Lakehouse",
    "customer_rows",
    "profile_lines",
    "purchase_rows",
    "read_csv",
    "read_customers_csv",
    "read_feed",
    "read_sales_csv",
    "scan_landing",
    "with_file_origin",
]
