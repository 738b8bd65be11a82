"""Durable intermediate tables and connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandspark.session import work_dir


def durable(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder, so later
    reads neither recompute it nor depend on the executors that made it."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest node reachable from each node of an undirected edge table.

    Alternates two rewritings until nothing changes: each node's larger
    neighbours are attached to its smallest neighbour, then each node and its
    smaller neighbours are.  The number of passes grows with the logarithm of
    the longest path.  Minima are pre-aggregated before they are shuffled and
    the join back is an equi-join with a unique side, which adaptive execution
    splits for a node with very many edges.

    Returns (node, component).  Loops and repeated edges are ignored; edges
    with a null end take no part; no edges give no rows.
    """
    pair = lambda x, y: F.struct(F.least(x, y).alias("low"), F.greatest(x, y).alias("high"))
    current = durable(
        edges.where(F.col(a) != F.col(b)).select(pair(F.col(a), F.col(b)).alias("e"))
        .select("e.low", "e.high").distinct())
    state = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        both = current.select(F.col("low").alias("u"), F.col("high").alias("v")).unionByName(
            current.select(F.col("high").alias("u"), F.col("low").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u").where("v != m")
                 .select(F.col("m").alias("low"), F.col("v").alias("high")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(least, "high")
        small = (small.select(F.col("m").alias("low"), "high")
                 .unionByName(small.where("low != m").select(F.col("m").alias("low"), F.col("low").alias("high"))))
        current = durable(small.distinct())
    members = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionByName(current.select(F.col("low").alias("node"), F.col("low").alias("component"))).distinct()
