"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (a, b: long) with one vertex of its component.

    Each round maps a vertex to the smallest of itself and its neighbours and
    contracts the graph by that map, until no edge is left; then the maps are
    applied one after the other.  Vertex numbers should be hashes: along a
    chain of ascending numbers a round removes one vertex only, along a random
    one a constant share.  Nothing is collected: each round is two aggregates
    and two joins.  Returns (vertex, component); without edges, no rows.
    """
    pair = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    edges = written(edges.where("a <> b").select(*pair("a", "b")).distinct(), "components")
    result = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("up")), "components")
        if result is None:
            result = up.select(F.col("a").alias("vertex"), F.col("up").alias("component"))
        else:
            result = written(
                result.join(up, result["component"] == up["a"], "left")
                .select("vertex", F.coalesce("up", "component").alias("component")), "components")
        left, right = up.toDF("a", "x"), up.toDF("b", "y")
        edges = written(
            edges.join(left, "a").join(right, "b").where("x <> y").select(*pair("x", "y")).distinct(), "components")
    if result is None:
        return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return result
