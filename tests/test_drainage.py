"""Test the drainage operators against brute-force traversal, using small blocks to force many levels."""

from random import Random

import pytest

from tests.support.networks import downstream_path, reference_strahler_orders
from tests.support.rows import (
    assert_same_rows,
    group_rows_by,
    read_raw_rows,
    write_tables,
)
from weirworks.operators.components import connected_components
from weirworks.operators.drainage import (
    accumulate_upstream,
    downstream_totals,
    trace_downstream,
)
from weirworks.operators.frames import create_small_df
from weirworks.operators.stream_order import compute_strahler_orders
from weirworks.plans.network.siting import dams_by_stream_order
from weirworks.plans.network.topology import strahler_order


def make_edge_case_network(shuffled: bool) -> dict[int, int | None]:
    """Build a long chain, a long cycle, a self-loop, a dangling link and a high fan-in node, then attach random trees."""
    rng = Random(3)
    targets = [None, *range(99), *range(101, 170), 100, 170, -1, *[50] * 130]
    targets += [rng.randrange(index) for index in range(len(targets), 400)]
    ids = rng.sample(range(10**12), len(targets)) if shuffled else range(len(targets))
    return {
        node: target if target in (None, -1) else ids[target]
        for node, target in zip(ids, targets)
    }


def weight(node: int) -> int:
    return node % 7


def mark(node: int) -> float | None:
    return float(node % 101) if node % 11 == 0 else None


def make_links_df(spark, links):
    rows = [
        (node, target, weight(node), mark(node), mark(node))
        for node, target in links.items()
    ]
    return create_small_df(
        spark,
        rows,
        "node bigint, target bigint, weight bigint, mark double, first_mark double",
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_trace_downstream_matches_brute_force(cluster_like, shuffled):
    links = make_edge_case_network(shuffled)
    expected = []
    for node in links:
        path = downstream_path(node, links)
        cycle = path[path.index(links[path[-1]]) :] if links[path[-1]] in path else []
        marks = [mark(path_node) for path_node in path if mark(path_node) is not None]
        total_weight = None if cycle else sum(map(weight, path))
        min_mark = min(marks, default=None)
        first_mark = next(iter(marks), None)
        terminal = min(cycle or path[-1:])
        expected.append(
            (node, total_weight, min_mark, first_mark, terminal, bool(cycle))
        )

    traced_df = trace_downstream(
        make_links_df(cluster_like, links),
        ["weight"],
        ["mark"],
        ["first_mark"],
        block_nodes=25,
    )
    assert_same_rows(
        traced_df.select(
            "node", "weight", "mark", "first_mark", "terminal", "ends_in_loop"
        ),
        expected,
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_accumulate_upstream_matches_brute_force(cluster_like, shuffled):
    links = make_edge_case_network(shuffled)
    expected = []
    paths = {node: downstream_path(node, links) for node in links}
    for node, path in paths.items():
        upstream = [source for source in links if node in paths[source]]
        max_mark = max(
            (mark(source) for source in upstream if mark(source) is not None),
            default=None,
        )
        if links[path[-1]] == node:
            expected.append((node, None, None, min(path)))
        else:
            expected.append((node, sum(map(weight, upstream)), max_mark, None))

    assert_same_rows(
        accumulate_upstream(
            make_links_df(cluster_like, links), ["weight"], ["mark"], block_nodes=25
        ),
        expected,
    )


def test_downstream_totals_count_cycle_nodes_once(spark):
    links = make_edge_case_network(shuffled=True)
    expected = [
        (node, sum(map(weight, downstream_path(node, links)))) for node in links
    ]
    assert_same_rows(
        downstream_totals(make_links_df(spark, links), ["weight"]), expected
    )


def test_accumulate_upstream_handles_long_chain(spark):
    num_reaches = 300_000
    links_df = spark.range(num_reaches).selectExpr(
        "id AS node", "id + 1 AS target", "1L AS reaches"
    )
    assert (
        accumulate_upstream(links_df, ["reaches"], block_nodes=20_000)
        .filter("reaches = node + 1")
        .count()
        == num_reaches
    )


def test_strahler_orders_match_reference_when_network_exceeds_max_nodes(spark):
    links = make_edge_case_network(shuffled=True)
    assert_same_rows(
        compute_strahler_orders(make_links_df(spark, links), max_nodes=20),
        reference_strahler_orders(links).items(),
    )


def test_strahler_order(spark, data_dir):
    links = {
        reach["hyriv_id"]: reach["next_down"] or None
        for reach in read_raw_rows(data_dir, "river_network")
    }
    tributaries = group_rows_by(links, links.get)
    expected = [
        (node, len(tributaries[node]), order)
        for node, order in reference_strahler_orders(links).items()
    ]
    assert_same_rows(strahler_order(spark, data_dir), expected)


def test_dams_by_stream_order(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        river_network=[
            {"hyriv_id": n, "next_down": target}
            for n, target in {1: 3, 2: 3, 3: 0, 4: 4}.items()
        ],
        reaches=[
            {"reach_id": n, "csi": csi}
            for n, csi in [(1, 40.0), (1, 60.0), (2, 100.0), (3, 90.0)]
        ],
        barriers=[
            {"dam_id": 1, "hyriv_id": 1, "cap_mcm": 5.0},
            {"dam_id": 2, "hyriv_id": 1, "cap_mcm": -99.0},
        ],
    )
    expected = [
        (1, 2, 2, 5.0, 50.0, 100.0),
        (2, 1, 0, 0.0, None, 90.0),
        (None, 1, 0, 0.0, None, None),
    ]
    assert_same_rows(dams_by_stream_order(spark, input_dir), expected)


def test_connected_components_of_shuffled_chains(spark):
    nodes = Random(5).sample(range(10_000), 300)
    chains = [nodes[:200], nodes[200:298], nodes[298:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    components_df = connected_components(
        create_small_df(spark, edges + edges[:5], "a bigint, b bigint")
    )
    assert_same_rows(
        components_df, [(node, min(chain)) for chain in chains for node in chain]
    )
