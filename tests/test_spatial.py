"""Tests for the spatial jobs against brute-force reference implementations."""

import math
from functools import cache
from itertools import combinations, pairwise, product

import numpy as np

from tests.support import shapes
from tests.support.networks import reference_connected_components, downstream_path
from tests.support.rows import (
    assert_same_rows,
    amount_or_zero,
    group_rows_by,
    is_finite,
    read_raw_rows,
    read_parquet_rows,
    write_tables,
)
from tests.support.shapes import Point, Segment
from weirworks.operators.frames import create_small_df
from weirworks.operators.spatial import (
    index_probes,
    index_ring_chunks,
    join_points_to_polygons,
)
from weirworks.plans.linkage.matching import duplicate_barrier_groups
from weirworks.plans.network.fragmentation import planned_dam_fragmentation
from weirworks.plans.spatial import mapped, planned

TOLERANCE = 1e-9


def distances(
    point: Point, segments: np.ndarray | list[Segment], scale: tuple = (1, 1)
) -> np.ndarray:
    start, end = ((np.reshape(segments, (-1, 2, 2)) - point) * scale).swapaxes(0, 1)
    delta = end - start
    fraction = np.clip(
        -(start * delta).sum(1) / np.maximum((delta * delta).sum(1), 1e-300), 0, 1
    )
    return np.hypot(*(start + fraction[:, None] * delta).T)


def metres(point: Point, segments: np.ndarray | list[Segment]) -> np.ndarray:
    return distances(
        point, segments, (111_195 * math.cos(math.radians(point[1])), 111_195)
    )


def edges(ring: list[Point]) -> list[Segment]:
    return list(pairwise(ring + ring[:1]))


def polygon_contains_point(polygon: list, point: Point) -> bool:
    x, y = point

    def is_inside(ring: list[Point]) -> bool:
        crossing_ys = [
            ay + (by - ay) * (x - ax) / (bx - ax)
            for (ax, ay), (bx, by) in edges(ring)
            if (ax > x) != (bx > x)
        ]
        return sum(crossing_y > y for crossing_y in crossing_ys) % 2 == 1

    if any((distances(point, edges(ring)) <= TOLERANCE).any() for ring in polygon):
        return True
    return (
        bool(polygon) and is_inside(polygon[0]) and not any(map(is_inside, polygon[1:]))
    )


def polygon_intersects_line(polygon: list, line: list[Point]) -> bool:
    def separates_endpoints(segment: Segment, other: Segment) -> bool:
        (ax, ay), (bx, by) = segment
        return (
            math.prod((bx - ax) * (y - ay) - (by - ay) * (x - ax) for x, y in other) < 0
        )

    segments = list(pairwise(line))
    boundary = [edge for ring in polygon for edge in edges(ring)]
    return (
        any(polygon_contains_point(polygon, point) for point in line)
        or any(
            separates_endpoints(segment, edge) and separates_endpoints(edge, segment)
            for segment in segments
            for edge in boundary
        )
        or any(
            (distances(vertex, segments) <= TOLERANCE).any() for vertex, _ in boundary
        )
    )


def bbox_candidate_pairs(left: list[tuple], right: list[tuple]) -> list[tuple]:
    """Return the pairs of (id, parts) items whose slightly padded bounding boxes overlap."""

    def compute_bboxes(items: list[tuple]) -> np.ndarray:
        point_lists = [
            shapes.flatten_points(parts) or [(math.nan, math.nan)] for _, parts in items
        ]
        return np.array(
            [
                [np.min(points, 0) - 1e-6, np.max(points, 0) + 1e-6]
                for points in point_lists
            ]
        )

    a = compute_bboxes(left)[:, None]
    b = compute_bboxes(right)[None]
    overlap = ((a[:, :, 0] <= b[:, :, 1]) & (b[:, :, 0] <= a[:, :, 1])).all(-1)
    return [(*left[i], *right[j]) for i, j in np.argwhere(overlap)]


def parts_by_id(
    data_dir: str, table: str, id_column: str, geometry_type: str
) -> list[tuple]:
    return [
        (row[id_column], part)
        for row in read_raw_rows(data_dir, table)
        for part in shapes.extract_geometries(row["shape"], geometry_type)
    ]


@cache
def river_segments(data_dir: str) -> tuple[np.ndarray, ...]:
    lines = parts_by_id(data_dir, "river_network", "hyriv_id", "LineString")
    return tuple(
        map(
            np.array,
            zip(
                *(
                    (reach_id, segment)
                    for reach_id, line in lines
                    for segment in pairwise(line)
                )
            ),
        )
    )


def nearest_reach(data_dir: str, point: Point) -> dict:
    reach_ids, segments = river_segments(data_dir)
    if (
        shapes.is_valid_lon_lat(*point)
        and (distances_m := metres(point, segments)).min() <= 1000
    ):
        return {
            "hyriv_id": int(reach_ids[distances_m <= distances_m.min() + 0.001].min()),
            "distance_m": round(distances_m.min()),
        }
    return {"hyriv_id": None, "distance_m": None}


@cache
def located_plans(data_dir: str) -> list[dict]:
    return [
        plan | nearest_reach(data_dir, (plan["lon"], plan["lat"]))
        for plan in read_raw_rows(data_dir, "planned_dams")
    ]


def expected_groups(data_dir: str) -> list[tuple]:
    def are_neighbours(a: Point, b: Point) -> bool:
        lon_a, lat_a, lon_b, lat_b = map(math.radians, (*a, *b))
        lon_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
        )
        return (
            2
            * 6_371_008.8
            * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
            <= 100
        )

    positions = {
        dam["dam_id"]: point
        for dam in read_raw_rows(data_dir, "barriers")
        if (point := shapes.position(dam["shape"]))
    }
    groups = reference_connected_components(
        positions,
        (
            (a, b)
            for a, b in combinations(positions, 2)
            if are_neighbours(positions[a], positions[b])
        ),
    )
    return [
        (dam_id, min(group), len(group))
        for dam_id, group in groups.items()
        if len(group) > 1
    ]


def test_planned_dams_to_reach(spark, data_dir, tmp_path):
    expected = [
        (plan["row_id"], plan["hyriv_id"], plan["distance_m"])
        for plan in located_plans(data_dir)
    ]
    assert_same_rows(
        planned.planned_dams_to_reach(spark, data_dir, str(tmp_path)), expected
    )
    assert_same_rows(
        read_parquet_rows(tmp_path / "planned_dams"), located_plans(data_dir)
    )


def test_planned_dams_to_basin(spark, data_dir):
    plans = [
        (plan["row_id"], (plan["lon"], plan["lat"]))
        for plan in read_raw_rows(data_dir, "planned_dams")
    ]
    valid_plans = [
        (plan_id, point) for plan_id, point in plans if shapes.is_valid_lon_lat(*point)
    ]
    polygons = parts_by_id(data_dir, "basins", "hybas_id", "Polygon")
    basins_by_plan = {plan_id: set() for plan_id, _ in plans}
    for plan_id, point, basin_id, polygon in bbox_candidate_pairs(
        valid_plans, polygons
    ):
        if polygon_contains_point(polygon, point):
            basins_by_plan[plan_id].add(basin_id)
    expected = [
        (plan_id, min(basin_ids, default=None), len(basin_ids))
        for plan_id, basin_ids in basins_by_plan.items()
    ]
    assert_same_rows(planned.planned_dams_to_basin(spark, data_dir), expected)


def test_planned_dams_on_free_rivers(spark, data_dir):
    sorted_reaches = sorted(
        read_raw_rows(data_dir, "reaches"), key=lambda reach: reach["objectid"]
    )
    scores = {
        reach["reach_id"]: reach["csi"]
        for reach in sorted_reaches
        if reach["reach_id"] is not None
    }
    expected = []
    for key, plans in group_rows_by(
        located_plans(data_dir), lambda plan: (plan["country"], plan["stage"])
    ).items():
        free_river_plans = [
            plan
            for plan in plans
            if is_finite(score := scores.get(plan["hyriv_id"])) and score >= 95
        ]
        located_count = sum(plan["hyriv_id"] is not None for plan in plans)
        total_mw = math.fsum(
            amount_or_zero(plan["capacity_mw"]) for plan in free_river_plans
        )
        expected.append(
            (
                *key,
                len(plans),
                located_count,
                len(free_river_plans),
                len(group_rows_by(free_river_plans, "hyriv_id")),
                total_mw,
            )
        )
    assert_same_rows(planned.planned_dams_on_free_rivers(spark, data_dir), expected)


def test_planned_dam_fragmentation(spark, data_dir):
    reaches = read_raw_rows(data_dir, "river_network")
    lengths_km = {
        reach["hyriv_id"]: amount_or_zero(reach["length_km"]) for reach in reaches
    }
    dammed_ids = {dam["hyriv_id"] for dam in read_raw_rows(data_dir, "barriers")} - {
        -99
    }
    links = {
        reach["hyriv_id"]: reach["next_down"] or None for reach in reaches
    } | dict.fromkeys(dammed_ids & lengths_km.keys())
    fragments = reference_connected_components(
        links, (link for link in links.items() if link[1] in links)
    )

    expected = []
    for plan in located_plans(data_dir):
        if (reach_id := plan["hyriv_id"]) is not None:
            splits_fragment = links[
                reach_id
            ] in links and reach_id not in downstream_path(links[reach_id], links)
            disconnected_km = math.fsum(
                lengths_km[other_id]
                for other_id in fragments[reach_id]
                if splits_fragment and reach_id in downstream_path(other_id, links)
            )
            km_per_mw = (
                disconnected_km / power
                if is_finite(power := plan["capacity_mw"]) and power > 0
                else None
            )
            expected.append(
                (
                    plan["row_id"],
                    reach_id,
                    math.fsum(map(lengths_km.get, fragments[reach_id])),
                    disconnected_km,
                    km_per_mw,
                )
            )
    assert_same_rows(planned_dam_fragmentation(spark, data_dir), expected)


def test_position_check_and_suggested_keys(spark, data_dir):
    segments_by_reach = {
        reach["hyriv_id"]: shapes.segments(reach["shape"])
        for reach in read_raw_rows(data_dir, "river_network")
    }

    def check_position(dam: dict) -> tuple[str, int | None]:
        if not (point := shapes.position(dam["shape"])):
            return "no_point", None
        if dam["hyriv_id"] == -99 or dam["hyriv_id"] not in segments_by_reach:
            return "no_reach", None
        if not segments_by_reach[dam["hyriv_id"]]:
            return "no_line", None
        distance = round(metres(point, segments_by_reach[dam["hyriv_id"]]).min())
        return "far" if distance > 1000 else "ok", distance

    dams = read_raw_rows(data_dir, "barriers")
    assert_same_rows(
        mapped.barrier_position_check(spark, data_dir),
        [(dam["dam_id"], *check_position(dam)) for dam in dams],
    )
    suggestions = [
        (
            dam["dam_id"],
            status,
            *nearest_reach(data_dir, shapes.position(dam["shape"])).values(),
        )
        for dam in dams
        if (status := check_position(dam)[0]) in ("no_reach", "far")
    ]
    assert_same_rows(
        mapped.suggest_reach_keys(spark, data_dir).drop("hyriv_id"), suggestions
    )


def test_reservoir_area(spark, data_dir):
    def ring_area(ring: list[Point]) -> float:
        projected = [
            (
                6371.0088 * math.radians(x - ring[0][0]),
                6371.0088 * math.sin(math.radians(y)),
            )
            for x, y in ring
        ]
        return (
            abs(
                math.fsum(
                    (ax + bx) * (by - ay) for (ax, ay), (bx, by) in edges(projected)
                )
            )
            / 2
        )

    capacities = {
        dam["dam_id"]: dam["cap_mcm"] for dam in read_raw_rows(data_dir, "barriers")
    }
    expected = []
    for reservoir in read_raw_rows(data_dir, "reservoirs"):
        dam_id = None if reservoir["dam_id"] == -99 else reservoir["dam_id"]
        area = None
        if shapes.decode(reservoir["shape"])[0] in ("Polygon", "MultiPolygon"):
            rings = [
                ring
                for polygon in shapes.extract_geometries(reservoir["shape"], "Polygon")
                for ring in enumerate(polygon)
            ]
            area = math.fsum(
                ring_area(ring) * (-1 if ring_index else 1)
                for ring_index, ring in rings
            )
        has_depth = (
            capacities.get(dam_id) is not None
            and capacities[dam_id] >= 0
            and (area or 0) > 0
        )
        expected.append(
            (dam_id, area, capacities[dam_id] / area if has_depth else None)
        )
    assert_same_rows(mapped.reservoir_area(spark, data_dir), expected)


def test_reservoir_flooded_reaches(spark, data_dir):
    polygons = parts_by_id(data_dir, "reservoirs", "dam_id", "Polygon")
    candidates = bbox_candidate_pairs(
        polygons, parts_by_id(data_dir, "river_network", "hyriv_id", "LineString")
    )
    flooded = {
        (dam_id, reach_id)
        for dam_id, polygon, reach_id, line in candidates
        if polygon_intersects_line(polygon, line)
    }
    expected = [
        (dam_id, reach_id) for dam_id, reach_id in flooded if dam_id not in (None, -99)
    ]
    assert_same_rows(mapped.reservoir_flooded_reaches(spark, data_dir), expected)


def test_duplicate_geometries_do_not_cause_join_explosion(spark, tmp_path):
    """Comparing every duplicate polygon with every duplicate line would take ten billion comparisons."""
    polygon = shapes.encode("Polygon", [[(0.0, 0.0), (0.04, 0.0), (0.0, 0.04)]])
    disjoint_line, intersecting_line = (
        shapes.encode("LineString", [(0.035, 0.035), (end, end)])
        for end in (0.03, 0.01)
    )
    input_dir = write_tables(
        tmp_path,
        reservoirs=[{"dam_id": n, "shape": polygon} for n in range(100_000)],
        river_network=[
            {"hyriv_id": n, "shape": disjoint_line if n else intersecting_line}
            for n in range(100_000)
        ],
    )
    assert_same_rows(
        mapped.reservoir_flooded_reaches(spark, input_dir),
        [(n, 0) for n in range(100_000)],
    )


def test_duplicate_barrier_groups(spark, data_dir):
    assert_same_rows(
        duplicate_barrier_groups(spark, data_dir), expected_groups(data_dir)
    )


def test_dense_clusters_near_distance_threshold_are_grouped_exactly(spark, tmp_path):
    rng = np.random.default_rng(11)
    centres = np.cumsum(rng.uniform(115, 125, 20))
    points_m = np.column_stack([np.repeat(centres, 40), np.zeros(800)]) + rng.uniform(
        -11, 11, (800, 2)
    )
    dams = [
        {"dam_id": n, "shape": shapes.encode("Point", tuple(point))}
        for n, point in enumerate(points_m / 111_195)
    ]
    input_dir = write_tables(tmp_path, barriers=dams)
    expected = expected_groups(input_dir)
    assert 1 < len({group_id for _, group_id, _ in expected}) < len(centres)
    assert_same_rows(duplicate_barrier_groups(spark, input_dir), expected)


def test_large_polygon_join_is_exact_and_prunes_distant_probes(spark):
    polygon_with_outlier = [
        [(0.0, 0.0), (40.0, 38.0), (40.3, 39.6), (36.2, 39.1), (0.0, 0.0)]
    ]
    polygons = {1: polygon_with_outlier, 2: [shapes.square(19.5, 19.5, 0.05)]}
    encoded = [
        (polygon_id, shapes.encode("Polygon", rings))
        for polygon_id, rings in polygons.items()
    ]
    polygons_df = create_small_df(spark, encoded, "id bigint, shape binary")
    points = list(product(np.arange(-60, 90, 1.5).tolist(), repeat=2))
    points_df = create_small_df(spark, points, "lon double, lat double")
    expected = [
        (polygon_id, *point)
        for polygon_id, rings in polygons.items()
        for point in points
        if polygon_contains_point(rings, point)
    ]
    assert_same_rows(
        join_points_to_polygons(points_df, polygons_df, "id").select(
            "id", "lon", "lat"
        ),
        expected,
    )

    probes_df = points_df.selectExpr(
        "*", "struct(lon AS x1, lat AS y1, lon AS x2, lat AS y2) AS segment"
    )
    indexed_df = index_probes(probes_df, index_ring_chunks(polygons_df))
    assert indexed_df.filter(
        "least(lon, lat) < -1 OR greatest(lon, lat) > 41"
    ).isEmpty()
    assert (
        indexed_df.groupBy("_size", "_row", "_column")
        .count()
        .filter("count > 4")
        .isEmpty()
    )
