"""Connected components of a large graph with DataFrame joins.

Two alternating steps rewire the edges until every node points at the
smallest node of its component: each node links its larger neighbours, then
its smaller ones, to the smallest node it knows. Distances shrink by a factor
each round, so long chains take a number of rounds that grows with the
logarithm of their length. Edges are checkpointed every round in the
cluster's checkpoint folder.

Group members are linked through a hub node (a shared e-mail or phone),
never pairwise, so a value shared by many rows adds edges in proportion to
its rows, not to their square. The smallest neighbour is a map-side combined
aggregate, and it is joined back, so Spark can split a hub's edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.session import ensure_checkpoint_dir

LINKS_PER_PART = 1_000_000


def _link(pairs: DataFrame, least: DataFrame) -> DataFrame:
    """(node, least) for every neighbour of ``src`` and its smallest known node."""
    return pairs.join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst")).where("src != dst")


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with an edge.

    ``edges`` has columns ``src`` and ``dst`` of one ordered type; NULL ends
    and self-loops are ignored. Roots themselves are returned too.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    links, before = links.distinct().checkpoint(), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == before:
            break
        before = state
        # Few links in many parts would cost more in files than in data.
        parts = state[0] // LINKS_PER_PART + 1
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("least")).select("src", F.least("src", "least").alias("least"))
        large = _link(both.where("dst > src"), least).distinct()
        least = large.groupBy("src").agg(F.min("dst").alias("least"))
        own = least.select("src", F.col("least").alias("dst"))
        links = _link(large, least).unionByName(own).distinct().coalesce(parts).checkpoint()
    roots = links.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def connected_components(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Smallest reachable label of every node.

    ``edges`` has columns ``src`` and ``dst`` (undirected); ``labels`` has
    ``node`` and ``label``, NULL for nodes that carry no label of their own.
    Returns ``node`` and ``label`` (NULL when no labelled node is reachable).
    """
    roots = component_roots(edges).checkpoint()
    own = labels.groupBy("node").agg(F.min("label").alias("label"))
    known = own.join(roots, "node", "full").select("node", F.coalesce("root", "node").alias("root"), "label")
    best = known.groupBy("root").agg(F.min("label").alias("label"))
    return known.drop("label").join(best, "root").select("node", "label")
