"""Tests for dam removal and selection, checked against connectivity recomputed from scratch for each scenario."""

from collections.abc import Collection

import pytest

from tests.support.networks import reference_connected_components
from tests.support.rows import (
    as_dicts,
    amount_or_zero,
    group_rows_by,
    is_finite,
    read_raw_rows,
)
from weirworks.plans.network.choices import dam_removal_gain, select_planned_dams
from weirworks.plans.spatial.planned import planned_dams_to_reach


class RiverNetworks:
    """Reference model of a data directory's river networks, keyed by minimum reach ID, and the reach of each dam."""

    def __init__(self, data_dir: str):
        reaches = read_raw_rows(data_dir, "river_network")
        self.km = {
            reach["hyriv_id"]: amount_or_zero(reach["length_km"]) for reach in reaches
        }
        self.links = {
            reach["hyriv_id"]: reach["next_down"]
            for reach in reaches
            if reach["next_down"] != 0
        }
        self.links = {
            node: target for node, target in self.links.items() if target in self.km
        }
        self.networks = {min(nodes): nodes for nodes in self.fragments(self.km, ())}
        self.dams = {
            dam["dam_id"]: dam["hyriv_id"]
            for dam in read_raw_rows(data_dir, "barriers")
        }
        self.dams = {
            dam_id: node
            for dam_id, node in self.dams.items()
            if node in self.km and node != -99
        }
        self.dammed = set(self.dams.values())

    def fragments(
        self, nodes: Collection[int], dammed_nodes: Collection[int]
    ) -> list[set[int]]:
        edges = [
            (node, self.links[node])
            for node in nodes
            if node in self.links and node not in dammed_nodes
        ]
        return list(
            {
                id(component): component
                for component in reference_connected_components(nodes, edges).values()
            }.values()
        )

    def connectivity(self, network_id: int, dammed_nodes: set[int]) -> float | None:
        lengths = [
            sum(map(self.km.get, nodes))
            for nodes in self.fragments(self.networks[network_id], dammed_nodes)
        ]
        return (
            100 * sum(km * km for km in lengths) / sum(lengths) ** 2
            if sum(lengths)
            else None
        )


def close_to(value: float | None) -> object:
    return pytest.approx(value, abs=1e-9, nan_ok=True)


def test_gain_equals_connectivity_increase_after_removing_dams_on_reach(
    spark, data_dir
):
    rivers = RiverNetworks(data_dir)
    gains = as_dicts(dam_removal_gain(spark, data_dir))
    assert sorted(dam["dam_id"] for dam in gains) == sorted(rivers.dams)
    for dam in gains:
        node, network_id = rivers.dams[dam["dam_id"]], dam["network_id"]
        [upstream_fragment] = (
            nodes
            for nodes in rivers.fragments(rivers.networks[network_id], rivers.dammed)
            if node in nodes
        )
        before, after = (
            rivers.connectivity(network_id, dammed_nodes)
            for dammed_nodes in (rivers.dammed, rivers.dammed - {node})
        )
        assert dam["dams_on_reach"] == list(rivers.dams.values()).count(node)
        assert dam["upstream_km"] == close_to(
            sum(map(rivers.km.get, upstream_fragment))
        )
        assert dam["gain_pct"] == close_to(None if before is None else after - before)


def test_selection_meets_capacity_target_and_is_no_worse_than_greedy_baseline(
    spark, data_dir
):
    rivers = RiverNetworks(data_dir)
    projects = as_dicts(select_planned_dams(spark, data_dir, share=0.4))
    matched_ids = {
        row["row_id"]
        for row in as_dicts(planned_dams_to_reach(spark, data_dir).dropna())
    }
    candidates = [
        row
        for row in read_raw_rows(data_dir, "planned_dams")
        if is_finite(row["capacity_mw"])
    ]
    candidates = [
        row
        for row in candidates
        if row["capacity_mw"] > 0 and row["row_id"] in matched_ids
    ]
    duplicate_groups = group_rows_by(
        candidates, lambda row: repr(list(row.values())[1:])
    ).values()
    assert sorted(row["row_id"] for row in projects) == sorted(
        min(row["row_id"] for row in group) for group in duplicate_groups
    )

    def compute_connectivity(network_id: int, new_dams: list[dict]) -> float | None:
        return rivers.connectivity(
            network_id, rivers.dammed | {row["hyriv_id"] for row in new_dams}
        )

    def sum_capacity(dams: list[dict]) -> float:
        return sum(row["capacity_mw"] for row in dams)

    for network_id, network_projects in group_rows_by(projects, "network_id").items():
        selected = [row for row in network_projects if row["is_selected"]]
        before, after = compute_connectivity(network_id, []), compute_connectivity(
            network_id, selected
        )
        assert sum_capacity(selected) >= 0.4 * sum_capacity(network_projects)
        assert all(
            (row["before_pct"], row["after_pct"]) == (close_to(before), close_to(after))
            for row in network_projects
        )
        if before is not None:
            network_projects.sort(
                key=lambda row: (
                    (before - compute_connectivity(network_id, [row]))
                    / row["capacity_mw"],
                    row["row_id"],
                )
            )
            greedy_selection = [
                row
                for index, row in enumerate(network_projects)
                if sum_capacity(network_projects[:index])
                <= 0.40001 * sum_capacity(network_projects)
            ]
            assert after >= compute_connectivity(network_id, greedy_selection) - 1e-9
