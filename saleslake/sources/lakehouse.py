"""Bronze, silver and gold tables in the Spark catalog, stored as Parquet.

Tables are catalog tables named ``<layer>.<table>`` (with an optional prefix
on the layer, so several independent stores can share one session), each
located under ``<root>/<layer>/<table>/``.

Replacing or rewriting a table never overwrites the files it is read from:
the new content is written to a fresh folder and the table is then pointed
at it. A failed write therefore leaves the previous content in place, and a
merge may read the table it rewrites. Appends go through Spark's job commit,
so a failed append adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Lakehouse:
    """A set of layered tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def name(self, layer: str, table: str) -> str:
        return f"`{self.prefix}{layer}`.`{table}`"

    def _new_location(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}/v-{uuid.uuid4().hex[:12]}"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.prefix}{layer}.{table}")

    def ensure(self, layer: str, table: str, schema: StructType, partition_by: tuple[str, ...] = ()) -> None:
        """Create the table empty if it does not exist; an existing table keeps its rows."""
        db = f"{self.prefix}{layer}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{layer}'")
        if self.exists(layer, table):
            return
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(layer, table)} ({_ddl(schema)}) USING parquet"
            f"{parts} LOCATION '{self._new_location(layer, table)}'"
        )

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def columns(self, layer: str, table: str) -> list[str]:
        return self.read(layer, table).columns

    def replace(self, layer: str, table: str, df: DataFrame, schema: StructType, partition_by: tuple[str, ...] = ()) -> None:
        """Make ``df`` the table's whole content, creating the table if needed.

        ``df`` may read the table itself. Columns are matched by name and
        cast to the declared types.
        """
        self.ensure(layer, table, schema, partition_by)
        location = self._new_location(layer, table)
        writer = _conform(df, schema).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        name = self.name(layer, table)
        if partition_by:
            # Partition entries keep the folder they were made with, so the table is declared anew; files stay.
            self.spark.sql(f"DROP TABLE {name}")
            self.spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{location}'")
            self.spark.sql(f"MSCK REPAIR TABLE {name}")
        else:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        self.spark.sql(f"REFRESH TABLE {name}")

    def replace_partition(self, layer: str, table: str, partition: dict[str, str], df: DataFrame) -> None:
        """Make ``df`` the whole content of one stored partition; others stay untouched.

        ``partition`` maps partition columns to their value as SQL text, such
        as ``DATE'2022-09-01'``. The other columns are matched by name. ``df``
        must not read this partition. A single partition keeps its old rows
        until the new ones are written. With only the leading partition
        columns given, everything below them is cleared first.
        """
        rest = [c for c in self.columns(layer, table) if c not in partition]
        parts = [c.name for c in self.spark.catalog.listColumns(f"{self.prefix}{layer}.{table}") if c.isPartition]
        view = f"rows_{uuid.uuid4().hex[:12]}"
        if len(partition) < len(parts) or df.isEmpty():
            mode, values = "static", ""
            spec = [f"`{c}` = {partition[c]}" if c in partition else f"`{c}`" for c in parts]
        else:
            mode, values = "dynamic", "".join(f", {partition[c]}" for c in parts)
            spec = [f"`{c}`" for c in parts]
        df.select(*rest).createOrReplaceTempView(view)
        before = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        try:
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(layer, table)} PARTITION ({', '.join(spec)}) SELECT *{values} FROM {view}")
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
            self.spark.catalog.dropTempView(view)

    def replace_given_partitions(self, layer: str, table: str, df: DataFrame) -> None:
        """Make ``df`` the whole content of the partitions that it has rows for; others stay untouched.

        ``df`` holds the table's columns in order and must not read these
        partitions, unless through a checkpoint.
        """
        before = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            df.write.insertInto(self.name(layer, table), overwrite=True)
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)

    def append(self, layer: str, table: str, df: DataFrame, schema: StructType) -> None:
        """Append rows matched to the table's columns by name."""
        self.ensure(layer, table, schema)
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.insertInto(
            self.name(layer, table)
        )

    def append_positional(self, layer: str, table: str, df: DataFrame, schema: StructType) -> None:
        """Append rows by column position, as ``INSERT INTO t SELECT ...`` does."""
        self.ensure(layer, table, schema)
        if len(df.columns) != len(schema.fields):
            raise ValueError(f"{len(df.columns)} columns for a table of {len(schema.fields)}")
        df.write.insertInto(self.name(layer, table))


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
