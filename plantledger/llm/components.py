"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.llm.tables import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, target))")).first())


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a``, ``b``): the least node that it reaches.

    Each round links every node's larger neighbours to the least one it knows,
    then does the same for the smaller neighbours.  The links turn into stars
    around the least nodes in a number of rounds that grows with the logarithm
    of the number of nodes.  A node's least neighbour is found by aggregation,
    stored, and joined back, so a node with very many neighbours is spread over
    tasks.  Self-links and NULL ends add no node.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("target"))
                   .distinct(), job)
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("target").alias("node"), F.col("node").alias("target")))
        least = stored(both.groupBy("node").agg(F.min("target").alias("least"))
                       .withColumn("least", F.least("node", "least")), job)
        larger = stored(both.join(least, "node").where("target > node")
                        .select(F.col("target").alias("node"), F.col("least").alias("target")).distinct(), job)
        least = stored(larger.groupBy("node").agg(F.min("target").alias("least")), job)
        links = stored(larger.join(least, "node").where("target <> least")
                       .select(F.col("target").alias("node"), F.col("least").alias("target"))
                       .unionByName(least.withColumnRenamed("least", "target")).distinct(), job)
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("target").alias("node")).distinct()
    return (links.select("node", F.col("target").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
