"""Column functions that extract the type, bounding box, WKT, segments and rings of a WKB geometry.

Spark cannot decode doubles from binary data, so decoding is done in Arrow UDFs. They return plain structs and arrays;
distances, areas and joins are then computed natively in Spark (see `planar` and `operators.spatial`).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, create_map, lit, substring, try_element_at
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from weirworks.functions import wkb
from weirworks.functions.values import column

BOUNDS_COLUMNS = ("min_x", "min_y", "max_x", "max_y")
ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")

_BOUNDS_FIELDS = [StructField(name, DoubleType()) for name in BOUNDS_COLUMNS]
_SEGMENTS_SCHEMA = ArrayType(
    StructType([StructField(name, DoubleType()) for name in ENDPOINT_COLUMNS])
)
_SUMMARY_SCHEMA = StructType(
    [
        StructField("kind", ByteType()),
        StructField("points", IntegerType()),
        StructField("degenerate", BooleanType()),
        *_BOUNDS_FIELDS,
    ]
)
_RING_SCHEMA = StructType(
    [
        StructField("polygon_no", IntegerType()),
        StructField("is_hole", BooleanType()),
        StructField("edges", _SEGMENTS_SCHEMA),
        *_BOUNDS_FIELDS,
    ]
)


def _shape_udf(
    return_type: DataType,
) -> Callable[[Callable], Callable[[Column | str], Column]]:
    """Return a decorator for a nondeterministic Arrow UDF, so filtering on its result does not decode shapes twice."""
    return lambda function: arrow_udf(function, return_type).asNondeterministic()


def declared_geometry_type(shape: Column | str) -> Column:
    """Return the geometry type in the five-byte WKB header, such as "MultiPolygon", without decoding the rest."""
    map_entries = []
    for code, name in wkb.TYPE_NAMES.items():
        map_entries += [f"01{code:02X}000000", name, f"00000000{code:02X}", name]
    return try_element_at(
        create_map(*map(lit, map_entries)), F.hex(substring(column(shape), 1, 5))
    )


def is_valid_lon_lat(lon: Column | str, lat: Column | str) -> Column:
    """Check that longitude is within ±180 degrees and latitude within ±90. NaN is invalid."""
    return column(lon).between(-180, 180) & column(lat).between(-90, 90)


def summarize(blobs: pa.Array) -> pa.Array:
    """Return each shape's WKB type code (0 if unparseable), point count, degenerate flag and bounding box.

    A shape is degenerate if a line has fewer than two points, or a ring has fewer than four or is not closed.
    """
    shapes = wkb.decode(blobs)
    path_to_shape = wkb.owners_of(shapes.shape_path_offsets)
    path_type = shapes.member_kind[path_to_shape]
    point_counts = np.diff(shapes.point_offsets)
    is_closed = point_counts >= 4
    first = shapes.point_offsets[:-1][is_closed]
    last = shapes.point_offsets[1:][is_closed] - 1
    is_closed[np.flatnonzero(is_closed)] = (shapes.xy[first] == shapes.xy[last]).all(
        axis=1
    )
    is_invalid = ((path_type == wkb.LINESTRING) & (point_counts < 2)) | (
        (path_type == wkb.POLYGON) & ~is_closed
    )
    is_degenerate = np.bincount(path_to_shape[is_invalid], minlength=len(blobs)) > 0
    offsets = shapes.shape_point_offsets
    return _build_struct_array(
        _SUMMARY_SCHEMA,
        shapes.kind,
        np.diff(offsets),
        is_degenerate,
        *_compute_bounds(shapes.xy, offsets),
    )


shape_summary = _shape_udf(_SUMMARY_SCHEMA)(summarize)


@_shape_udf(_SEGMENTS_SCHEMA)
def line_segments(blobs: pa.Array) -> pa.Array:
    """Return the segments of a LineString or MultiLineString, or an empty array for other geometry types."""
    return _line_segments(wkb.decode(blobs), keep_lone_points=False)


@_shape_udf(_SEGMENTS_SCHEMA)
def line_course(blobs: pa.Array) -> pa.Array:
    """Like `line_segments`, but return a zero-length segment for a single-point line."""
    return _line_segments(wkb.decode(blobs), keep_lone_points=True)


@_shape_udf(ArrayType(_RING_SCHEMA))
def polygon_rings(blobs: pa.Array) -> pa.Array:
    """Return the rings of a Polygon or MultiPolygon, each closed and with its bounding box. Null for other types."""
    shapes = wkb.decode(blobs)
    offsets = shapes.point_offsets
    non_empty = np.diff(offsets) > 0
    next_indices = np.arange(1, len(shapes.xy) + 1)
    next_indices[offsets[1:][non_empty] - 1] = offsets[:-1][non_empty]
    edges = pa.ListArray.from_arrays(
        offsets, _build_segments(shapes.xy, shapes.xy[next_indices])
    )

    ring_to_member = wkb.owners_of(shapes.path_offsets)
    polygon_no = (
        ring_to_member - shapes.member_offsets[wkb.owners_of(shapes.shape_path_offsets)]
    )
    is_hole = np.arange(len(ring_to_member)) > shapes.path_offsets[ring_to_member]
    rings = _build_struct_array(
        _RING_SCHEMA,
        polygon_no.astype(np.int32),
        is_hole,
        edges,
        *_compute_bounds(shapes.xy, offsets),
    )
    return pa.ListArray.from_arrays(
        shapes.shape_path_offsets,
        rings,
        mask=pa.array(shapes.member_kind != wkb.POLYGON),
    )


@arrow_udf(StringType())
def shape_to_wkt(blobs: pa.Array) -> pa.Array:
    """Convert WKB to well-known text (WKT) with coordinates that round-trip exactly. Null if unparseable."""
    shapes = wkb.decode(blobs)
    points = pc.binary_join_element_wise(
        _format_decimals(shapes.xy[:, 0]), _format_decimals(shapes.xy[:, 1]), " "
    )
    paths = _format_wkt_lists(points, shapes.point_offsets, shapes.point_offsets, True)
    is_polygon = shapes.member_kind[wkb.owners_of(shapes.member_offsets)] == wkb.POLYGON
    members = _format_wkt_lists(
        paths,
        shapes.path_offsets,
        shapes.point_offsets[shapes.path_offsets],
        is_polygon,
    )
    bodies = _format_wkt_lists(
        members,
        shapes.member_offsets,
        shapes.shape_point_offsets,
        shapes.kind > wkb.POLYGON,
    )
    tags = pa.array([None, *(name.upper() for name in wkb.TYPE_NAMES.values())])
    return pc.binary_join_element_wise(tags.take(shapes.kind), bodies, " ")


def _format_wkt_lists(
    texts: pa.Array,
    offsets: np.ndarray,
    point_offsets: np.ndarray,
    parenthesize: np.ndarray | bool,
) -> pa.Array:
    """Join each list of strings with commas, adding parentheses where requested. Lists with no points become EMPTY."""
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, texts), ", ")
    wrapped = pc.if_else(
        parenthesize, pc.binary_join_element_wise("(", joined, ")", ""), joined
    )
    return pc.if_else(np.diff(point_offsets) > 0, wrapped, "EMPTY")


def _format_decimals(numbers: np.ndarray) -> pa.Array:
    """Format doubles as the shortest decimals that round-trip, without scientific notation or negative zero."""
    texts = pa.array(numbers + 0.0).cast(pa.string())
    has_exponent = pc.match_substring(texts, "e").to_numpy(zero_copy_only=False)
    if not has_exponent.any():
        return texts
    positional_texts = [
        np.format_float_positional(number, trim="-") for number in numbers[has_exponent]
    ]
    return pc.replace_with_mask(texts, has_exponent, pa.array(positional_texts))


def _line_segments(shapes: wkb.Shapes, keep_lone_points: bool) -> pa.Array:
    point_to_shape = wkb.owners_of(shapes.shape_point_offsets)
    point_to_path = wkb.owners_of(shapes.point_offsets)
    has_next = (
        np.arange(1, len(shapes.xy) + 1) < shapes.point_offsets[point_to_path + 1]
    )
    is_single_point = np.diff(shapes.point_offsets)[point_to_path] == 1
    in_linestring = shapes.member_kind[point_to_shape] == wkb.LINESTRING
    starts = np.flatnonzero(
        in_linestring & (has_next | (is_single_point & keep_lone_points))
    )
    offsets = wkb.offsets_of(
        np.bincount(point_to_shape[starts], minlength=len(shapes.kind))
    )
    return pa.ListArray.from_arrays(
        offsets,
        _build_segments(shapes.xy[starts], shapes.xy[starts + has_next[starts]]),
    )


def _build_segments(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return _build_struct_array(_SEGMENTS_SCHEMA.elementType, *starts.T, *ends.T)


def _compute_bounds(xy: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    """Compute the four BOUNDS_COLUMNS values for each list of points. Null for an empty list."""
    non_empty = np.diff(offsets) > 0
    bounds = np.zeros((len(non_empty), 4))
    starts = offsets[:-1][non_empty]
    bounds[non_empty] = np.hstack(
        [np.minimum.reduceat(xy, starts), np.maximum.reduceat(xy, starts)]
    )
    return [pa.array(values, mask=~non_empty) for values in bounds.T]


def _build_struct_array(schema: StructType, *fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(fields, schema.names)
