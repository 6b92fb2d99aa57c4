"""Connected components of a graph whose edges are rows.

Every round replaces each node's edges by edges to the smallest node it can see: first for larger
neighbours (the node's smallest neighbour becomes theirs), then for smaller ones. Paths shrink by a
constant factor each time, so the number of rounds grows with the logarithm of the longest chain.
Minima are combinable aggregates and reach the edges through a join, which adaptive execution can
split, so a node with a large share of all edges does not land whole in one task. The edge table is
written to the shared folder after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsledger.session import materialize


def _point_to_smallest(edges: DataFrame) -> DataFrame:
    """Edges (u, v), u > v, after one pass over larger and one over smaller neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    outward = (both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
               .distinct())
    lowest = outward.groupBy("u").agg(F.min("v").alias("low"))
    inward = outward.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return inward.unionByName(lowest.withColumnRenamed("low", "v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns u and v of one type); the component
    is its smallest node. Loops, repeated edges and either direction are fine; edges with a NULL
    end are ignored; no edges give no rows."""
    edges = materialize(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .distinct(), "edges")
    digest = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == digest or not state[0]:
            break
        digest, edges = state, materialize(_point_to_smallest(edges), "edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
