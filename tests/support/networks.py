"""Naive reference graph algorithms for drainage networks, stored as dicts from node to downstream node."""

from collections.abc import Iterable

from tests.support.rows import group_rows_by

Links = dict[int, int | None]


def downstream_path(node: int, links: Links) -> list[int]:
    """Return the node and all nodes downstream of it, visiting each only once."""
    path: dict[int, None] = {}
    while node in links and node not in path:
        path[node] = None
        node = links[node]
    return list(path)


def reference_strahler_orders(links: Links) -> dict[int, int | None]:
    tributaries = group_rows_by(links, links.get)
    orders = {}
    while ready_nodes := [
        node
        for node in links
        if node not in orders
        and all(upstream in orders for upstream in tributaries[node])
    ]:
        for node in ready_nodes:
            upstream_orders = [orders[upstream] for upstream in tributaries[node]]
            orders[node] = (
                max(upstream_orders) + (upstream_orders.count(max(upstream_orders)) > 1)
                if upstream_orders
                else 1
            )
    return {node: orders.get(node) for node in links}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, set[int]]:
    """Map each node to its connected component, treating edges as undirected."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted((components[src], components[dst]), key=len)
        larger |= smaller
        components |= dict.fromkeys(smaller, larger)
    return components
