"""Graph traversal for drainage networks, where each node has at most one downstream node.

The operators take `links`: one row per `node` with its `target`, both bigint. A null or unknown target means the
node has no outgoing link. Paths may be of any length and may end in a cycle.

Traversal uses graph contraction. Spark sorts the nodes into balanced blocks of bounded size, regardless of network,
and each task follows the paths in its blocks until they exit. Only the nodes where a path enters a block move on to
the next level, whose results are then joined back. Reaches with adjacent ids lie close together, so the second level
is typically a few percent of the first. When ids have poor locality, nodes are randomly co-located with their
targets instead, which still removes a third of them per level.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from weirworks.operators import path_doubling
from weirworks.operators.frames import union_all
from weirworks.operators.joins import lookup
from weirworks.storage import materialize_with_metrics

# Maximum number of nodes a task holds in memory at once. Levels with more nodes are not broadcast.
MAX_BLOCK_NODES = 500_000

# The Spark SQL template and Arrow function that merge the values of two consecutive spans, by aggregation type.
_COMBINERS = {
    "sum": ("try_add({own}, coalesce({ahead}, 0))", path_doubling.add_known),
    "least": ("least({own}, {ahead})", pc.min_element_wise),
    "first": ("coalesce({own}, {ahead})", pc.coalesce),
}


def trace_downstream(
    links: DataFrame,
    sums: Sequence[str] = (),
    minima: Sequence[str] = (),
    firsts: Sequence[str] = (),
    block_nodes: int | None = None,
) -> DataFrame:
    """Trace each node to its `terminal`, computing sums, minima and first non-null values over the full path.

    If the path reaches a cycle, `ends_in_loop` is true, the terminal is the cycle's minimum node id and the sums are
    null. Two nodes are therefore connected if and only if they share a terminal. Other columns pass through.
    """
    columns_by_agg = {"sum": sums, "least": minima, "first": firsts}
    level = _ContractionLevel(block_nodes or MAX_BLOCK_NODES)
    traced = _trace_spans(
        _links_to_spans(links),
        {name: agg for agg in columns_by_agg for name in columns_by_agg[agg]},
        level,
    )
    finite_sums = {name: expr(f"if(ends_in_loop, NULL, {name})") for name in sums}
    return traced.withColumns(finite_sums).drop("target", "_lowest")


def accumulate_upstream(
    links: DataFrame,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    block_nodes: int | None = None,
) -> DataFrame:
    """Compute sums and maxima over each node and all of its upstream nodes.

    For nodes on a cycle, the aggregates are null and `loop_id` is the cycle's minimum node id. For all other nodes,
    `loop_id` is null.
    """
    nodes = links.selectExpr(
        "node", "target", *sums, *maxima, "bigint(NULL) AS loop_id"
    )
    totals = _accumulate_spans(
        _links_to_spans(nodes),
        sums,
        maxima,
        _ContractionLevel(block_nodes or MAX_BLOCK_NODES),
    )
    return totals.withColumns(
        {name: expr(f"if(loop_id IS NULL, {name}, NULL)") for name in (*sums, *maxima)}
    )


def find_cycle_nodes(links: DataFrame) -> DataFrame:
    """Return the nodes that lie on a cycle, with the cycle's minimum node id as `loop_id`."""
    return accumulate_upstream(links).filter("loop_id IS NOT NULL")


def downstream_totals(links: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Compute sums over each node and all of its downstream nodes. Nodes on a cycle are counted once."""
    links = links.select("node", "target", *sums)
    cycle_nodes, metrics = materialize_with_metrics(
        links.join(find_cycle_nodes(links), "node"), nodes=count("*")
    )
    if metrics["nodes"]:
        # Replace each cycle node with an outlet that holds the totals of the whole cycle.
        cycle_totals = cycle_nodes.groupBy("loop_id").agg(
            *(F.sum(name).alias(name) for name in sums)
        )
        outlets = lookup(
            cycle_nodes.select("node", "loop_id"), cycle_totals, "loop_id"
        ).drop("loop_id")
        links = union_all([links.join(cycle_nodes, "node", "left_anti"), outlets])
    return trace_downstream(links, sums).select("node", *sums)


@dataclass(frozen=True)
class _ContractionLevel:
    """One level of graph contraction, with at most `size` nodes."""

    block_nodes: int
    size: float = math.inf
    depth: int = 0
    ids_are_local: bool = True

    @property
    def is_one_block(self) -> bool:
        return self.size <= self.block_nodes

    def lengthen(
        self, spans: DataFrame, agg_types: Mapping[str, str]
    ) -> "_Contraction":
        """Extend the spans within their blocks and plan the next level."""
        if self.is_one_block:
            return _Contraction(
                self._followed(spans.repartition(1), agg_types), tasks=1, coarser=None
            )

        # A node sorts next to its target if the target hashes lower than both its neighbours. Node ids split hot keys.
        hashes = (
            xxhash64(xxhash64(col, lit(self.depth)))
            for col in ("node", coalesce("target", "node"))
        )
        sorted_spans = (
            spans.orderBy("node")
            if self.ids_are_local
            else spans.orderBy(least(*hashes), "node")
        )
        extended, metrics = materialize_with_metrics(
            self._followed(sorted_spans, agg_types),
            nodes=count("*"),
            tasks=expr("zeroifnull(max(_task)) + 1"),
            exits=expr("if(min(_block) < max(_block), count_if(target = _link), 0)"),
        )
        num_exits = metrics["exits"]
        next_level = replace(
            self,
            size=num_exits,
            depth=self.depth + 1,
            ids_are_local=3 * num_exits <= metrics["nodes"],
        )
        return _Contraction(
            extended, metrics["tasks"], next_level if num_exits else None
        )

    def for_joining(self, results: DataFrame) -> DataFrame:
        """Add a broadcast hint to this level's results if its measured size fits in a single block."""
        return broadcast(results) if self.is_one_block else results

    def _followed(self, spans: DataFrame, agg_types: Mapping[str, str]) -> DataFrame:
        combiners = {
            name: _COMBINERS[agg][1]
            for name, agg in {**agg_types, "_lowest": "least"}.items()
        }
        linked = spans.selectExpr("*", "target AS _link")
        block_nodes = self.block_nodes

        def extend_block(block: pa.Table) -> Iterator[pa.RecordBatch]:
            for batch in _copy_batches(path_doubling.extend_paths(block, combiners)):
                yield batch.append_column(
                    "_block", pa.repeat(block["node"][0], len(batch))
                )

        def extend_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # A loop variable would keep each block in memory while the next one is read.
            return chain.from_iterable(
                map(extend_block, _iter_blocks(batches, block_nodes))
            )

        extended = linked.mapInArrow(
            extend_partition, linked.schema.toNullable().add("_block", "long")
        )
        return extended.withColumn("_task", spark_partition_id())


class _Contraction(NamedTuple):
    """Extended spans, each with its original target (`_link`), block id (`_block`) and partition id (`_task`)."""

    spans: DataFrame
    tasks: int
    coarser: _ContractionLevel | None


def _iter_blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup a partition's batches into tables of at most `rows` rows, without copying."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) > rows:
            yield pa.Table.from_batches(buffer)[:rows]
            buffer = pa.Table.from_batches(buffer)[rows:].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _copy_batches(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield a copy of each batch. Spark retains the last batch, and a slice would keep whole columns in memory."""
    for batch in table.to_batches():
        yield batch.take(np.arange(len(batch)))


def _links_to_spans(links: DataFrame) -> DataFrame:
    """Initialize single-node spans. A span is the path from `node` to `terminal`, which links to `target`."""
    return links.selectExpr(
        "*", "node AS terminal", "false AS ends_in_loop", "node AS _lowest"
    )


def _trace_spans(
    spans: DataFrame, agg_types: Mapping[str, str], level: _ContractionLevel
) -> DataFrame:
    """Extend spans to the ends of their paths, first within each block and then recursively across blocks."""
    extended, _, next_level = level.lengthen(spans, agg_types)
    if next_level is None:
        return extended.select(*spans.columns)

    templates = {name: _COMBINERS[agg][0] for name, agg in agg_types.items()}
    templates |= dict.fromkeys(("terminal", "ends_in_loop"), "coalesce({ahead}, {own})")
    entry_nodes = extended.selectExpr("target AS node").distinct()
    entry_spans = extended.select("node", "target", "_lowest", *templates).join(
        next_level.for_joining(entry_nodes), "node"
    )
    downstream = _trace_spans(entry_spans, agg_types, next_level).selectExpr(
        "node AS target", *(f"{name} AS _{name}" for name in templates)
    )
    return lookup(extended, next_level.for_joining(downstream), "target").selectExpr(
        *(
            f"{templates.get(name, name).format(own=name, ahead=f'_{name}')} AS {name}"
            for name in spans.columns
        )
    )


def _accumulate_spans(
    spans: DataFrame,
    sums: Sequence[str],
    maxima: Sequence[str],
    level: _ContractionLevel,
) -> DataFrame:
    """Add each node's inflow from other blocks, then propagate the values downstream within each block."""
    extended, num_tasks, next_level = level.lengthen(spans, {})
    max_cols = [*maxima, "loop_id"]
    if next_level is not None:
        agg_exprs = [
            *(F.sum(name).alias(name) for name in sums),
            *(F.max(name).alias(name) for name in max_cols),
        ]
        inflow = extended.groupBy(F.col("target").alias("node")).agg(*agg_exprs)
        entry_spans = (
            extended.select(*spans.columns)
            .drop(*sums, *max_cols)
            .join(next_level.for_joining(inflow), "node")
        )
        total_inflow = _accumulate_spans(
            entry_spans, sums, maxima, next_level
        ).selectExpr("node", "struct(*) AS _inflow")
        extended = extended.join(
            next_level.for_joining(total_inflow), "node", "left"
        ).withColumns(
            {
                name: expr(f"try_add(zeroifnull({name}), zeroifnull(_inflow.{name}))")
                for name in sums
            }
            | {name: greatest(name, f"_inflow.{name}") for name in max_cols}
        )

    # Reuse the balanced partition assignment. Hash partitioning would give some tasks several times their share.
    nodes = extended.selectExpr(
        "_task", "_block", "_link AS target", "_lowest", "node", *sums, *max_cols
    )
    blocks = nodes.repartitionById(num_tasks, "_task").groupBy("_task", "_block")
    output_schema = nodes.select("node", *sums, *max_cols).schema.toNullable()

    def accumulate_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _copy_batches(
            path_doubling.accumulate(pa.Table.from_batches(batches), sums, maxima)
        )

    return blocks.applyInArrow(accumulate_block, output_schema)
