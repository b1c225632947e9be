"""Compute Strahler stream order for drainage networks of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from weirworks.operators import path_doubling
from weirworks.operators.drainage import trace_downstream
from weirworks.operators.joins import lookup
from weirworks.operators.ordering import with_window_columns
from weirworks.storage import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

MAX_NODES_PER_TASK = 500_000


def compute_strahler_orders(
    edges: DataFrame, max_nodes: int = MAX_NODES_PER_TASK
) -> DataFrame:
    """Return the `strahler` order of every `node` in `edges` (see `drainage`), or null for nodes on a cycle.

    Networks of up to `max_nodes` nodes are processed in batches of fewer than `2 * max_nodes` nodes. Larger networks
    never run in a single task and are pruned recursively with joins: unbranched headwater streams have order 1, and
    every other node has its order in the pruned network plus one. Each pass at least halves the number of sources.
    """

    def assign_networks() -> DataFrame:
        traced = trace_downstream(
            edges.select("node", "target", col("target").alias("link"))
        )
        return traced.select("node", "link", "terminal").toDF(
            "node", "target", "network"
        )

    return _compute_orders(
        materialize_with_cleanup(edges.sparkSession, assign_networks), max_nodes
    )


def _compute_orders(nodes: DataFrame, max_nodes: int) -> DataFrame:
    sizes = (
        nodes.groupBy("network")
        .agg(count("*").alias("size"))
        .withColumn("fits", col("size") <= max_nodes)
    )
    sizes, metrics = materialize_with_metrics(sizes, too_large=count_if(~col("fits")))
    # Batch by cumulative size: networks whose start offsets fall in the same `max_nodes` interval share a `pack`.
    batch_expr = f"(size_so_far - size) DIV {max_nodes} AS pack"
    batches = with_window_columns(
        sizes, ["fits"], ["network"], sums=["size"]
    ).selectExpr("network", "fits", batch_expr)
    batched_nodes = lookup(nodes, batches, "network", "inner")
    grouped = (
        batched_nodes.filter("fits").select("node", "target", "pack").groupBy("pack")
    )
    orders = grouped.applyInArrow(path_doubling.strahler, "node bigint, strahler int")
    if not metrics["too_large"]:
        return orders
    return orders.union(
        _order_by_pruning(
            batched_nodes.filter("NOT fits").select(*nodes.columns), max_nodes
        )
    )


def _order_by_pruning(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Contract unbranched paths into streams, prune the headwaters and compute the remaining orders recursively."""
    in_degrees = nodes.groupBy("target").agg(count("*").alias("inflows"))
    nodes = lookup(nodes, in_degrees.toDF("node", "inflows"), "node")
    nodes, metrics = materialize_with_metrics(
        lookup(nodes, in_degrees.toDF("target", "target_inflows"), "target"),
        sources=count_if(isnull("inflows")),
    )
    if not metrics["sources"]:
        return nodes.select("node", lit(None).cast("int").alias("strahler"))

    unbranched = nodes.select(
        "node", when(col("target_inflows") == 1, col("target")).alias("target")
    )

    def assign_streams() -> DataFrame:
        return nodes.join(
            trace_downstream(unbranched).select(
                "node", col("terminal").alias("stream")
            ),
            "node",
        )

    nodes = materialize_with_cleanup(nodes.sparkSession, assign_streams)
    headwaters = nodes.filter(isnull("inflows")).select("stream")
    outlets = nodes.filter(col("node") == col("stream")).join(
        headwaters, "stream", "left_anti"
    )
    pruned = lookup(
        outlets, nodes.select("node", "stream").toDF("target", "next_stream"), "target"
    )
    pruned = materialize(
        pruned.select("node", col("next_stream").alias("target"), "network")
    )

    remaining = (
        _compute_orders(pruned, max_nodes)
        .toDF("stream", "order")
        .withColumn("remains", lit(True))
    )
    strahler = when(col("remains"), col("order") + 1).otherwise(1)
    return lookup(nodes, remaining, "stream").select("node", strahler.alias("strahler"))
