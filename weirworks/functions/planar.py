"""Distances, intersections and areas as Spark expressions.

The functions take column names. A segment or an edge is a struct of x1, y1, x2 and y2 in degrees. The formulas are
SQL strings, which stay close to the mathematical notation and need one JVM call instead of hundreds.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from weirworks.functions.geometry import ENDPOINT_COLUMNS

EARTH_RADIUS_M = 6_371_008.8
METRES_PER_DEGREE = 111_195

# Maximum distance, in degrees, at which a point is considered to be on a boundary.
BORDER_TOLERANCE = 1e-9


def distance_to_segment_m(lon: str, lat: str, segment: str) -> Column:
    """Return the distance in metres from a point to a segment, in an equirectangular projection around the point."""
    return expr(
        f"{METRES_PER_DEGREE} * sqrt({_squared_distance(lon, lat, segment, f'cos(radians({lat}))')})"
    )


def bounding_boxes_intersect(left: str, right: str) -> Column:
    """Check whether two segments' bounding boxes intersect within BORDER_TOLERANCE. Use as a cheap prefilter."""
    return expr(
        " AND ".join(
            f"least({a}.{axis}1, {a}.{axis}2) <= greatest({b}.{axis}1, {b}.{axis}2) + {BORDER_TOLERANCE}"
            for axis in "yx"
            for a, b in ((left, right), (right, left))
        )
    )


def segments_intersect(left: str, right: str) -> Column:
    """Check whether two segments cross or come within BORDER_TOLERANCE. Either may be a single point."""
    segment_pairs = ((left, right), (right, left))
    endpoints = [
        (f"{a}.x{end}", f"{a}.y{end}", b) for a, b in segment_pairs for end in (1, 2)
    ]
    sides = [_side(*endpoint) for endpoint in endpoints]
    squared_distances = ", ".join(
        _squared_distance(*endpoint) for endpoint in endpoints
    )
    crosses = f"{sides[0]} * {sides[1]} < 0 AND {sides[2]} * {sides[3]} < 0"
    return expr(f"({crosses}) OR least({squared_distances}) <= {BORDER_TOLERANCE**2}")


def ray_crosses(x: str, y: str, edge: str) -> Column:
    """Check whether a ray cast east from a point crosses an edge. An odd crossing count means it is inside the ring."""
    x1, y1, x2, y2 = _endpoint_fields(edge)
    edge_x = f"{x1} + try_divide(({y} - {y1}) * ({x2} - {x1}), {y2} - {y1})"
    return expr(f"({y1} > {y}) != ({y2} > {y}) AND {x} < {edge_x}")


def area_skm(rings: str) -> Column:
    """Return the area of a shape's rings in km², excluding holes, in a cylindrical equal-area projection."""
    # Measure heights from the ring's minimum latitude to preserve precision for small rings.
    heights = " + ".join(
        f"(sin(radians(edge.{y})) - sin(radians(ring.min_y)))" for y in ("y1", "y2")
    )
    signed_area = f"aggregate(ring.edges, 0d, (area, edge) -> area + radians(edge.x2 - edge.x1) * ({heights}) / 2)"
    unit_sphere_area = f"aggregate({rings}, 0d, (total, ring) -> total + if(ring.is_hole, -1, 1) * abs({signed_area}))"
    return expr(unit_sphere_area) * (EARTH_RADIUS_M / 1000) ** 2


def _endpoint_fields(segment: str) -> list[str]:
    return [f"{segment}.{name}" for name in ENDPOINT_COLUMNS]


def _squared_distance(x: str, y: str, segment: str, x_scale: str | None = None) -> str:
    x1, y1, x2, y2 = _endpoint_fields(segment)
    scale_sql = f" * {x_scale}" if x_scale else ""
    px = f"(({x} - {x1}){scale_sql})"
    py = f"({y} - {y1})"
    dx = f"(({x2} - {x1}){scale_sql})"
    dy = f"({y2} - {y1})"
    fraction = f"least(greatest(try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy}), 0), 1)"
    return f"pow({px} - {fraction} * {dx}, 2) + pow({py} - {fraction} * {dy}, 2)"


def _side(x: str, y: str, segment: str) -> str:
    """Return SQL for the orientation test: 1 if the point is left of the segment, -1 if right and 0 if collinear."""
    x1, y1, x2, y2 = _endpoint_fields(segment)
    return f"signum(({x2} - {x1}) * ({y} - {y1}) - ({y2} - {y1}) * ({x} - {x1}))"
