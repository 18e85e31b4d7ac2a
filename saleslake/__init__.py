"""saleslake: a Spark-native retail sales lakehouse.

Raw sales CSV files, customer dump CSV files and user-profile JSON lines are
loaded into bronze (raw text), silver (cleaned and typed) and gold (enriched)
tables, and reported on with DataFrame queries that run unchanged on a laptop
or a cluster.

Subpackages:

* ``functions`` - Column expressions for the cleaning rules (trim, dates,
  prices, name tokens, calendar-year age).
* ``sources`` - file scans (CSV, JSON lines, landing folders), the raw feed
  tables and the bronze/silver/gold table store.
* ``operators`` - reusable DataFrame operators: merges, skew-safe joins,
  ranking, sketches, graph components, item sets.
* ``plans`` - the load pipelines, the TV report and the analytical jobs.
* ``streaming`` - Structured Streaming versions of the loads and counters.
"""

__version__ = "0.1.0"
