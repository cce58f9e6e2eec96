"""Connected components of large graphs with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakwork.llm.shared import in_shared_folder


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected edges ``a, b``.

    ``component`` is the smallest node that can be reached.  Nodes may be numbers or
    text; edges with a null end and loops are ignored, so a node without any other
    edge is not in the result.

    Each round every node moves to the neighbour (or itself) that ranks first in an
    order drawn anew for the round, and edges follow.  The random order shrinks chains
    as fast as stars, so the rounds grow with the logarithm of the graph.  A hub costs
    one partial minimum per task.  Every round is written to the shared folder.
    """
    edges = in_shared_folder(edges.select("a", "b").where("a != b").distinct(), "edges")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        def rank(c: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), F.col(c)), F.col(c).alias("to"))

        ends = edges.union(edges.select("b", "a"))
        moves = in_shared_folder(
            ends.groupBy("a").agg(F.min(rank("b")).alias("near"))
            .select(F.col("a").alias("from"), F.least("near", rank("a"))["to"].alias("to")), "moves")
        nodes = in_shared_folder(
            nodes.join(moves, F.col("label") == F.col("from"), "left")
            .select("node", F.coalesce("to", "label").alias("label")), "labels")
        edges = in_shared_folder(
            edges.join(moves.toDF("a", "c"), "a").join(moves.toDF("b", "d"), "b")
            .select(F.col("c").alias("a"), F.col("d").alias("b")).where("a != b").distinct(), "edges")
        turn += 1
    smallest = nodes.groupBy("label").agg(F.min("node").alias("component"))
    return nodes.join(smallest, "label").select("node", "component")
