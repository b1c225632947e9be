"""Pointer jumping within one block of nodes, stored as an Arrow table. `drainage` partitions nodes into blocks.

Each step doubles the length of the span that each row covers, so a path of n links takes log2(n) vectorised steps.
Steps and columns are processed one at a time, so memory usage is independent of path length.
"""

from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Combine = Callable[[pa.Array, pa.Array], pa.Array]

# Arrow's hash table is over ten times the size of its ids, so a block's nodes are hashed in chunks of this size.
_NODES_PER_LOOKUP = 60_000


def add_known(own: pa.Array, ahead: pa.Array) -> pa.Array:
    """Add the values of two spans, treating nulls in `ahead` as zero."""
    return pc.add(own, ahead.fill_null(0))


def extend_paths(block: pa.Table, combiners: Mapping[str, Combine]) -> pa.Table:
    """Extend each span until it ends, exits the block or completes a cycle, combining values along the path."""
    columns = {name: block[name] for name in block.column_names}
    end_indices = pa.array(np.arange(len(block), dtype=np.int32))
    for jump, next_jump in pairwise(_iter_pointer_jumps(_get_target_indices(block))):
        end_indices = pc.coalesce(end_indices.take(jump), end_indices)
        for name, combine in combiners.items():
            columns[name] = combine(columns[name], columns[name].take(jump))

    columns["target"] = pc.if_else(
        next_jump.is_valid(), None, block["target"].take(end_indices)
    )
    columns["terminal"] = pc.coalesce(
        columns["_lowest"].take(next_jump), block["terminal"].take(end_indices)
    )
    columns["ends_in_loop"] = pc.or_(
        next_jump.is_valid(), block["ends_in_loop"].take(end_indices)
    )
    return pa.table(columns)


def accumulate(block: pa.Table, sums: Sequence[str], maxima: Sequence[str]) -> pa.Table:
    """Aggregate values over each node and its upstream nodes. For nodes on a cycle, set `loop_id` to its `_lowest`."""
    graph = _FlowGraph(block)
    return pa.table(
        {
            "node": block["node"],
            **{
                name: graph.passed_down(block[name].fill_null(0).to_numpy(), np.add)
                for name in sums
            },
            **{name: graph.greatest_upstream(block[name]) for name in maxima},
            "loop_id": graph.greatest_upstream(
                pc.if_else(graph.on_loop, block["_lowest"], block["loop_id"])
            ),
        }
    )


def strahler(block: pa.Table) -> pa.Table:
    """Compute the Strahler stream order for a block of complete networks. Nodes on a cycle get null.

    A node's order exceeds n if and only if it is at or downstream of a confluence of two streams of order >= n.
    """
    graph = _FlowGraph(block)
    source_mask, target_indices = _get_jump_endpoints(graph.next_rows)
    order = np.zeros(len(block), np.int32)
    reaches_order = ~graph.on_loop
    while reaches_order.any():
        order += reaches_order
        tributary_counts = np.bincount(
            target_indices[reaches_order[source_mask]], minlength=len(block)
        )
        reaches_order = (
            graph.passed_down(tributary_counts, np.maximum) >= 2
        ) & ~graph.on_loop
    return pa.table(
        {"node": block["node"], "strahler": pa.array(order, mask=graph.on_loop)}
    )


class _FlowGraph:
    """A block's links stored as row indices, used to propagate values downstream."""

    def __init__(self, block: pa.Table):
        self.next_rows = _get_target_indices(block)
        [last_jump] = deque(_iter_pointer_jumps(self.next_rows), maxlen=1)
        self.on_loop = (
            np.bincount(last_jump.drop_null().to_numpy(), minlength=len(block)) > 0
        )

    def passed_down(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        totals = values.copy()
        for jump, _ in pairwise(_iter_pointer_jumps(self.next_rows)):
            source_mask, target_indices = _get_jump_endpoints(jump)
            combine.at(totals, target_indices, totals[source_mask])
        return totals

    def greatest_upstream(self, values: pa.ChunkedArray) -> pa.ChunkedArray:
        """Return each node's upstream maximum. Propagates ranks instead of values to support any type and nulls."""
        sort_indices = (
            pc.array_sort_indices(values, null_placement="at_start")
            .to_numpy()
            .astype(np.int32)
        )
        return values.take(
            sort_indices[
                self.passed_down(np.argsort(sort_indices).astype(np.int32), np.maximum)
            ]
        )


def _get_target_indices(block: pa.Table) -> pa.Array:
    """Return the row index of each row's target, or null if the target is not in the block."""
    indices = pa.nulls(len(block), pa.int32())
    for offset in range(0, len(block), _NODES_PER_LOOKUP):
        chunk_indices = pc.index_in(
            block["target"], block["node"].slice(offset, _NODES_PER_LOOKUP)
        ).combine_chunks()
        indices = pc.coalesce(
            indices, pc.add(chunk_indices, pa.scalar(offset, pa.int32()))
        )
    return indices


def _get_jump_endpoints(ahead: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the jump's source rows and the indices of their target rows."""
    return ahead.is_valid().to_numpy(zero_copy_only=False), ahead.drop_null().to_numpy()


def _iter_pointer_jumps(ahead: pa.Array) -> Iterator[pa.Array]:
    """Yield the row indices 1, 2, 4, ... links downstream of each row, or null. The last jump only hits cycle nodes."""
    yield ahead
    for doublings in count(1):
        num_finished = ahead.null_count
        ahead = ahead.take(ahead)
        yield ahead
        # Once no more paths finish, the rest all lead into cycles, and their count bounds the nodes on any one path.
        if (
            ahead.null_count == num_finished
            and 2**doublings >= len(ahead) - num_finished
        ):
            return
