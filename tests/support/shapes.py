"""Non-vectorized WKB helpers. A geometry is represented by its type name and nested lists of (x, y) tuples."""

import io
import math
import struct
from decimal import Decimal
from itertools import pairwise

GEOMETRY_TYPES = (
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
)

Point = tuple[float, float]
Segment = tuple[Point, Point]


def encode(geom_type: str, coords: list | Point, byte_order: str = "<") -> bytes:
    def pack_coords(value: list | Point) -> bytes:
        if isinstance(value, tuple):
            return struct.pack(f"{byte_order}2d", *value)
        return struct.pack(f"{byte_order}I", len(value)) + b"".join(
            map(pack_coords, value)
        )

    header = struct.pack(
        f"{byte_order}BI", byte_order == "<", GEOMETRY_TYPES.index(geom_type) + 1
    )
    if not geom_type.startswith("Multi"):
        return header + pack_coords(coords)
    # Each member of a multi-geometry can have its own byte order.
    members = (
        encode(geom_type[5:], part, "<>"[index % 2])
        for index, part in enumerate(coords)
    )
    return header + struct.pack(f"{byte_order}I", len(coords)) + b"".join(members)


def decode(blob: bytes | None) -> tuple[str | None, list | Point]:
    """Decode WKB into its geometry type and coordinates, or return (None, []) if it is invalid."""
    stream = io.BytesIO(blob or b"")

    def unpack(fmt: str) -> tuple:
        return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))

    def read_coords(byte_order: str, depth: int) -> list | Point:
        return (
            [
                read_coords(byte_order, depth - 1)
                for _ in range(*unpack(f"{byte_order}I"))
            ]
            if depth
            else unpack(f"{byte_order}2d")
        )

    def read_geometry(allowed_types: tuple[str, ...]) -> tuple[str, list | Point]:
        byte_order = "><"[unpack("B")[0]]
        geom_type = {GEOMETRY_TYPES.index(name) + 1: name for name in allowed_types}[
            unpack(f"{byte_order}I")[0]
        ]
        if geom_type.startswith("Multi"):
            return geom_type, [
                read_geometry((geom_type[5:],))[1]
                for _ in range(*unpack(f"{byte_order}I"))
            ]
        return geom_type, read_coords(byte_order, GEOMETRY_TYPES.index(geom_type))

    try:
        geom_type, coords = read_geometry(GEOMETRY_TYPES)
    except (struct.error, LookupError):
        return None, []
    is_valid = not stream.read() and all(
        math.isfinite(value) for point in flatten_points(coords) for value in point
    )
    return (geom_type, coords) if is_valid else (None, [])


def flatten_points(coords: list | Point) -> list[Point]:
    return (
        [coords]
        if isinstance(coords, tuple)
        else [point for part in coords for point in flatten_points(part)]
    )


def extract_geometries(blob: bytes | None, geom_type: str) -> list:
    """Return the lines or polygons of a `geom_type` geometry or its Multi variant, or [] for any other type."""
    actual_type, coords = decode(blob)
    return {geom_type: [coords], f"Multi{geom_type}": coords}.get(actual_type, [])


def position(blob: bytes | None) -> Point | None:
    geom_type, point = decode(blob)
    return point if geom_type == "Point" and is_valid_lon_lat(*point) else None


def is_valid_lon_lat(lon: float | None, lat: float | None) -> bool:
    return None not in (lon, lat) and abs(lon) <= 180 and abs(lat) <= 90


def segments(blob: bytes | None) -> list[Segment]:
    return [
        segment
        for line in extract_geometries(blob, "LineString")
        for segment in pairwise(line)
    ]


def well_known_text(blob: bytes | None) -> str | None:
    def format_coords(coords: list | Point) -> str:
        if isinstance(coords, tuple):
            return " ".join(
                f"{Decimal(repr(value + 0.0)):f}".removesuffix(".0") for value in coords
            )
        return (
            f"({', '.join(map(format_coords, coords))})"
            if flatten_points(coords)
            else "EMPTY"
        )

    geom_type, coords = decode(blob)
    if geom_type in ("Point", "MultiPoint"):
        coords = [coords] if geom_type == "Point" else [[point] for point in coords]
    return geom_type and f"{geom_type.upper()} {format_coords(coords)}"


def square(west: float, south: float, side: float) -> list[Point]:
    return [
        (west, south),
        (west + side, south),
        (west + side, south + side),
        (west, south + side),
        (west, south),
    ]
