"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.runtime import materialize


def _towards_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Relink each node's neighbours to the smallest node among it and them.

    ``edges`` are (a, b) with a > b. With ``larger_only`` the neighbours above
    a node are relinked, otherwise the node and its neighbours below it.
    """
    if larger_only:
        around = edges.union(edges.select("b", "a")).toDF("node", "other")
        low = around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        moved = edges.select(F.col("b").alias("node"), F.col("a").alias("other")).join(low, "node")
        out = moved.select(F.col("other").alias("a"), F.col("low").alias("b"))
        # A node above all its neighbours keeps its own link to the lowest.
        out = out.union(low.where("low < node").select(F.col("node").alias("a"), F.col("low").alias("b")))
    else:
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        out = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        out = out.union(low.select("a", F.col("low").alias("b")))
    return out.where("a != b").distinct()


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), the component being its smallest node.

    Each round relinks nodes towards the smallest one nearby and halves long
    chains, so the number of rounds grows with the logarithm of the longest
    chain. Every round is written to the shared folder, which keeps the plan
    short and lets a lost executor recompute one round only. Links to a null
    or to the node itself add nothing. Nodes may be of any type with an order.
    """
    spark = links.sparkSession
    edges = links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
    edges = materialize(edges, spark, "components")
    before = None
    for _ in range(max_rounds):
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = materialize(_towards_minimum(_towards_minimum(edges, True), False), spark, "components")
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b").distinct())
