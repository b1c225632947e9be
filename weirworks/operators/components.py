"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from weirworks.operators.drainage import trace_downstream
from weirworks.operators.joins import lookup
from weirworks.storage import materialize_with_metrics, materialize_with_cleanup


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (a, b) with its `component`, the minimum node id it is connected to.

    Each node links to its smallest neighbour, if that is smaller than the node itself. The resulting trees are
    contracted to single nodes, and the algorithm recurses on the edges between them. Every two rounds at least halve
    the node count, and pointer jumping collapses chains of any length. `edges` is read twice, so materialize it first.
    """
    a, b = col("a"), col("b")
    endpoints = edges.select(
        explode(array(a, b)).alias("node"), least(a, b).alias("lower")
    )
    links = endpoints.groupBy("node").agg(
        F.min(when(col("lower") < col("node"), col("lower"))).alias("target")
    )
    traced = materialize_with_cleanup(
        edges.sparkSession, lambda: trace_downstream(links).select("node", "terminal")
    )
    trees = traced.toDF("node", "component")

    labelled = lookup(
        lookup(edges, trees.toDF("a", "tree_a"), "a", "inner"),
        trees.toDF("b", "tree_b"),
        "b",
        "inner",
    )
    contracted = labelled.select(
        least("tree_a", "tree_b").alias("a"), greatest("tree_a", "tree_b").alias("b")
    )
    contracted, metrics = materialize_with_metrics(
        contracted.filter(a != b).distinct(), edges=count("*")
    )
    if not metrics["edges"]:
        return trees
    merged = connected_components(contracted).toDF("component", "merged")
    return lookup(trees, merged, "component").select(
        "node", coalesce("merged", "component").alias("component")
    )
