"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The columns ``id`` and ``component`` (its smallest id) of every node in the links ``a``, ``b``.

    Each round merges every node into the neighbour with the smallest hash, or
    itself, and goes on with the merged graph.  Hashed order makes each round
    remove a constant share of the nodes, whatever the graph looks like.
    """
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    nodes = links.select(F.col("a").alias("id")).union(links.select(F.col("b").alias("id"))).distinct()
    found = nodes.withColumn("at", F.col("id"))
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = F.min(F.struct(F.xxhash64("b"), F.col("b").alias("to")))
        own = F.struct(F.xxhash64("a"), F.col("a").alias("to"))
        merged = both.groupBy("a").agg(least.alias("least")).select("a", F.least("least", own)["to"].alias("to")).checkpoint()
        found = found.join(merged.withColumnRenamed("a", "at"), "at", "left").select("id", F.coalesce("to", "at").alias("at"))
        found = found.checkpoint()
        links = links.join(merged.withColumnRenamed("to", "_a"), "a").join(merged.select(F.col("a").alias("b"), F.col("to").alias("_b")), "b")
        links = links.select(F.col("_a").alias("a"), F.col("_b").alias("b")).where("a <> b").distinct().checkpoint()
    names = found.groupBy("at").agg(F.min("id").alias("component"))
    return found.join(names, "at").select("id", "component")
