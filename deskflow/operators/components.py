"""Connected components of a graph of links, in rounds of joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.operators.joins import join_spread_hot_keys
from deskflow.session import fresh_work_dir


def _to_least(links: DataFrame, count: int, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them and the node.

    With ``both_ways`` only neighbours above the node are linked anew, which
    keeps the components; without it, each node's links lead downwards.
    """
    near = links.union(links.select("low", "high")) if both_ways else links
    near = near.toDF("node", "other")
    nodes = near.groupBy("node").agg(F.min("other").alias("least"), F.count("other").alias("links"))
    nodes = nodes.select("node", F.least("least", "node").alias("least"), "links")
    found = join_spread_hot_keys(near, nodes, "node", "links", count * (2 if both_ways else 1))
    if both_ways:
        moved = found.where("other > node").select("other", "least")
    else:
        moved = found.select("other", "least").union(nodes.select("node", "least"))
    return moved.toDF("high", "low").where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every linked
    node but the roots.

    ``links`` has two columns of whole numbers; links of a node to itself and
    links with a missing end count for nothing. The links may form chains and
    circles. Each round is written to the shared work folder, so a lost
    executor repeats one round at most. The number of rounds grows with the
    logarithm of the number of nodes, and a node with a large share of all
    links is spread over many tasks.
    """
    spark = links.sparkSession
    folder = fresh_work_dir(spark, "components")
    a, b = links.columns
    edges = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.greatest(a, b).cast("bigint").alias("high"), F.least(a, b).cast("bigint").alias("low"))
    edges = edges.where("high > low").distinct()
    before, number = None, 0
    while True:
        edges.write.parquet(f"{folder}/{number}")
        edges = spark.read.schema("high BIGINT, low BIGINT").parquet(f"{folder}/{number}")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before, number = state, number + 1
        edges = _to_least(edges, state[0], both_ways=True)
        edges.write.parquet(f"{folder}/{number}")
        edges = spark.read.schema("high BIGINT, low BIGINT").parquet(f"{folder}/{number}")
        edges, number = _to_least(edges, edges.count(), both_ways=False), number + 1
