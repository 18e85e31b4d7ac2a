"""Customer identity clusters: ids that are one person.

Two customer ids are linked when they share an e-mail (trimmed and
lower-cased), or when their e-mails belong to profiles with the same phone
number (digits only). Clusters are the connected components of these
links; each is named after its smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions import digits_only, trim_text
from saleslake.operators.graph import connected_components
from saleslake.sources.feeds import customer_rows, profile_lines


def identity_clusters(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    ids = customers.where(F.col("Id").isNotNull()).select(
        F.col("Id").alias("client_id"), F.lower(trim_text("Email")).alias("email")
    )
    id_node = F.concat(F.lit("i:"), F.col("client_id"))
    email_edges = ids.where(F.col("email").isNotNull()).select(
        id_node.alias("src"), F.concat(F.lit("e:"), F.col("email")).alias("dst")
    )
    phones = profiles.select(F.lower("email").alias("email"), digits_only("phone_number").alias("phone")).where(
        F.col("email").isNotNull() & F.col("phone").isNotNull() & (F.col("phone") != "")
    )
    phone_edges = phones.select(
        F.concat(F.lit("e:"), F.col("email")).alias("src"), F.concat(F.lit("p:"), F.col("phone")).alias("dst")
    )
    labels = ids.select(id_node.alias("node"), F.col("client_id").alias("label")).distinct()
    components = connected_components(email_edges.unionByName(phone_edges), labels)
    members = components.where(F.col("node").startswith("i:")).select(
        F.expr("substring(node, 3)").alias("client_id"), F.col("label").alias("cluster")
    )
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "cluster").select("client_id", "cluster", "size")


def customer_identity_clusters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every customer id with its cluster (smallest id of the component) and the cluster size."""
    return identity_clusters(customer_rows(spark, feeds_dir), profile_lines(spark, feeds_dir))
