"""Spatial joins: an equi-join on grid cells finds candidate pairs, then an exact geometric predicate filters them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    md5,
    posexplode,
    unhex,
    when,
)

from weirworks.functions import planar, wkb
from weirworks.functions.geometry import (
    line_course,
    line_segments,
    is_valid_lon_lat,
    polygon_rings,
    shape_summary,
)
from weirworks.operators.frames import repartition_if_small
from weirworks.operators.joins import lookup
from weirworks.storage import materialize

# Lines within this tolerance of the minimum distance are treated as tied.
TIE_TOLERANCE_M = 0.001

# Grid levels of the ring index: minimum and maximum cell size in degrees, and the ratio between successive levels.
MIN_CELL_SIZE = 1 / 16
MAX_CELL_SIZE = 1
CELL_GROWTH_FACTOR = 4

# Rings are indexed in chunks of this many edges, so a probe only joins the part of a boundary at its latitude.
EDGES_PER_CHUNK = 32

_MARGIN = 2 * planar.BORDER_TOLERANCE


def with_coordinates(features: DataFrame) -> DataFrame:
    """Replace `shape` with `lon` and `lat`. Both are null unless it parses as a point with valid coordinates."""
    lon = col("_point.min_x")
    lat = col("_point.min_y")
    is_valid = (col("_point.kind") == wkb.POINT) & is_valid_lon_lat(lon, lat)
    coordinates = {"lon": when(is_valid, lon), "lat": when(is_valid, lat)}
    return (
        features.withColumn("_point", shape_summary("shape"))
        .withColumns(coordinates)
        .drop("shape", "_point")
    )


def join_nearest_line(
    points: DataFrame, lines: DataFrame, line_id: str, max_distance_m: float
) -> DataFrame:
    """Add the id of the nearest line (`shape`) and `distance_m` to points (`lon`, `lat`); null if none is in range.

    Ties are broken by lowest line id. Duplicate coordinates are searched only once.
    """
    radius = (max_distance_m + 2 * TIE_TOLERANCE_M) / planar.METRES_PER_DEGREE
    height = f"{max(4 * radius, MIN_CELL_SIZE / 4)}d"
    # Cell width grows with latitude at the same rate as the search area, so each point probes only a few cells.
    width = f"({height} / cos(radians(least(greatest(abs(_row), abs(_row + 1)) * {height} + {radius}d, 90))))"
    lon_radius = f"{radius}d / cos(radians(lat))"
    search_cells = (
        _distinct_positions(points)
        .selectExpr(
            "*", _explode_grid_rows(f"lat - {radius}d", f"lat + {radius}d", height)
        )
        .selectExpr(
            "*",
            _explode_grid_columns(f"lon - {lon_radius}", f"lon + {lon_radius}", width),
        )
    )
    geometries = repartition_if_small(lines.select(line_id, "shape"))
    segments = geometries.select(
        line_id, explode(line_segments("shape")).alias("segment")
    )
    candidates = materialize(
        _explode_segment_cells(segments, height, width)
        .join(search_cells, ["_row", "_column"])
        .select(
            "lon",
            "lat",
            line_id,
            planar.distance_to_segment_m("lon", "lat", "segment").alias("_metres"),
        )
        .filter(col("_metres") <= max_distance_m + TIE_TOLERANCE_M)
        .groupBy("lon", "lat", line_id)
        .agg(F.min("_metres").alias("_metres"))
    )

    min_distances = candidates.groupBy("lon", "lat").agg(
        F.min("_metres").alias("distance_m")
    )
    nearest = (
        lookup(
            candidates,
            min_distances.filter(col("distance_m") <= max_distance_m),
            ["lon", "lat"],
            "inner",
        )
        .filter(col("_metres") <= col("distance_m") + TIE_TOLERANCE_M)
        .groupBy("lon", "lat")
        .agg(F.min(line_id).alias(line_id), F.min("distance_m").alias("distance_m"))
    )
    return lookup(points, nearest, ["lon", "lat"])


def join_points_to_polygons(
    points: DataFrame, polygons: DataFrame, polygon_id: str
) -> DataFrame:
    """Return each distinct (`lon`, `lat`) with the id of every polygon (`shape`) covering it, boundary included."""
    segment_expr = "struct(lon AS x1, lat AS y1, lon AS x2, lat AS y2) AS segment"
    matches = _find_intersections(
        _distinct_positions(points).selectExpr("lon", "lat", segment_expr), polygons
    )
    return _with_polygon_ids(matches, polygons, polygon_id)


def join_lines_to_polygons(
    lines: DataFrame, line_id: str, polygons: DataFrame, polygon_id: str
) -> DataFrame:
    """Return distinct id pairs where a line intersects or touches a polygon (`shape`). Line ids must be unique."""
    segments = posexplode(line_course("shape")).alias("_segment_no", "segment")
    matches = _find_intersections(
        repartition_if_small(lines.select(line_id, "shape")).select(line_id, segments),
        polygons,
    )
    return _with_polygon_ids(matches.drop("_segment_no"), polygons, polygon_id)


def _distinct_positions(points: DataFrame) -> DataFrame:
    return points.filter(is_valid_lon_lat("lon", "lat")).select("lon", "lat").distinct()


def _geometry_key() -> Column:
    """Hash `shape` into a join key, so identical geometries with different ids are tested only once."""
    return unhex(md5("shape")).alias("_outline")


def _with_polygon_ids(
    matches: DataFrame, polygons: DataFrame, polygon_id: str
) -> DataFrame:
    ids = polygons.select(polygon_id, _geometry_key()).distinct()
    return lookup(ids, matches, "_outline", "inner").drop("_outline").distinct()


def _find_intersections(probes: DataFrame, polygons: DataFrame) -> DataFrame:
    """Match each probe to every geometry (`_outline`) that its `segment` touches or lies within.

    The columns other than `segment` must uniquely identify a probe.

    A segment that touches no boundary is entirely inside or outside a ring, so ray casting from its start point is
    sufficient: an odd number of edge crossings means inside. The ray is cast only in the start point's cell.
    """
    chunks = index_ring_chunks(polygons)
    in_first_cell = expr(
        f"_row = {_row('segment.y1', '_size')} AND _column = {_column('segment.x1', '_size')}"
    )
    predicates = {
        "_crosses": col("_in_first_cell")
        & planar.ray_crosses("segment.x1", "segment.y1", "edge"),
        "_is_close": planar.bounding_boxes_intersect("segment", "edge"),
    }
    candidates = (
        index_probes(probes, chunks)
        .join(chunks, ["_size", "_row", "_column"])
        .filter(planar.bounding_boxes_intersect("segment", "extent"))
        .select("*", in_first_cell.alias("_in_first_cell"))
        .withColumn("edge", explode("edges"))
        .withColumns(predicates)
        .filter("_crosses OR _is_close")
    )

    pair_keys = [*probes.drop("segment").columns, "_outline"]
    per_ring = candidates.groupBy(*pair_keys, "polygon_no", "ring_no", "is_hole").agg(
        bool_or(col("_is_close") & planar.segments_intersect("segment", "edge")).alias(
            "touches"
        ),
        expr("count_if(_crosses) % 2 = 1").alias("is_inside"),
    )
    is_covered = "bool_or(touches) OR (bool_or(is_inside AND NOT is_hole) AND NOT bool_or(is_inside AND is_hole))"
    per_polygon = per_ring.groupBy(*pair_keys, "polygon_no").agg(
        expr(is_covered).alias("is_covered")
    )
    return per_polygon.filter("is_covered").select(*pair_keys)


def index_probes(probes: DataFrame, chunks: DataFrame) -> DataFrame:
    """Index each probe by the grid cells its `segment` crosses, using only the cell sizes of chunks in that region.

    A region is a cell of the coarsest grid, so the collected set has under 200,000 entries for any number of polygons.
    """
    row, column = (
        f"floor({index_col} * _size / {MAX_CELL_SIZE})"
        for index_col in ("_row", "_column")
    )
    region_key = expr(f"({row} * 1000 + {column}) * 100 + int(_size / {MIN_CELL_SIZE})")
    regions_by_size = dict(
        chunks.groupBy("_size").agg(collect_set(region_key)).collect()
    )
    region_keys_sql = (
        ", ".join(str(key) for keys in regions_by_size.values() for key in keys)
        or "NULL"
    )
    sized_probes = probes.withColumn(
        "_size", explode(lit(sorted(regions_by_size)).cast("array<double>"))
    )
    indexed = _explode_segment_cells(sized_probes, "_size", "_size").withColumn(
        "_region", region_key
    )
    return indexed.filter(f"_region IN ({region_keys_sql})").drop("_region")


def index_ring_chunks(polygons: DataFrame) -> DataFrame:
    """Split polygon rings into chunks of edges and index each chunk by the grid cells its `extent` overlaps.

    The `extent` covers the chunk's latitude range, from the ring's western bound to the chunk's eastern bound.
    Each ring uses the finest grid on which it spans at most two cells. Larger rings are spread over many cells of
    the coarsest grid, which avoids the skew of a continent's probes sharing a single cell.
    """
    span = f"least(greatest(max_x - min_x, max_y - min_y, {2 * MIN_CELL_SIZE}d), {MAX_CELL_SIZE})"
    size = f"{MIN_CELL_SIZE}d * pow({CELL_GROWTH_FACTOR}, ceil(log({CELL_GROWTH_FACTOR}, {span} / {2 * MIN_CELL_SIZE}d)))"
    rings = materialize(
        polygons.select("shape")
        .distinct()
        .select(_geometry_key(), polygon_rings("shape").alias("rings"))
        .selectExpr("_outline", "posexplode(rings) AS (ring_no, ring)")
        .select("_outline", "ring_no", "ring.*")
        .filter("size(edges) > 0")
        .selectExpr("*", f"{size} AS _size")
    )
    extent = (
        "struct(min_x AS x1, array_min(edges.y1 || edges.y2) AS y1,"
        " array_max(edges.x1 || edges.x2) AS x2, array_max(edges.y1 || edges.y2) AS y2)"
    )
    return (
        rings.selectExpr(
            "*", f"explode(sequence(1, size(edges), {EDGES_PER_CHUNK})) AS _first_edge"
        )
        .withColumn("edges", expr(f"slice(edges, _first_edge, {EDGES_PER_CHUNK})"))
        .selectExpr("*", f"{extent} AS extent")
        .selectExpr(
            "*",
            _explode_grid_rows(
                f"extent.y1 - {_MARGIN}", f"extent.y2 + {_MARGIN}", "_size"
            ),
        )
        .selectExpr(
            "*",
            _explode_grid_columns(
                f"extent.x1 - {_MARGIN}", f"extent.x2 + {_MARGIN}", "_size"
            ),
        )
    )


def _explode_segment_cells(segments: DataFrame, height: str, width: str) -> DataFrame:
    """Emit one row per cell each `segment` crosses. A long diagonal crosses far fewer than its bounding box covers."""

    def interpolate_x(y: str, default_fraction: int) -> str:
        fraction = f"coalesce(try_divide({y} - segment.y1, segment.y2 - segment.y1), {default_fraction})"
        return f"segment.x1 + (segment.x2 - segment.x1) * least(greatest({fraction}, 0), 1)"

    # The outermost grid rows are unbounded, so use the segment's endpoints as the bounds there.
    bottom = f"if(_row > {_row('_south', height)}, _row * {height} - {_MARGIN}, _south)"
    top = f"if(_row < {_row('_north', height)}, (_row + 1) * {height} + {_MARGIN}, _north)"
    grid_columns = _explode_grid_columns(
        f"least(_from, _to) - {_MARGIN}", f"greatest(_from, _to) + {_MARGIN}", "_width"
    )
    return (
        segments.withColumn("_south", least("segment.y1", "segment.y2"))
        .withColumn("_north", greatest("segment.y1", "segment.y2"))
        .selectExpr("*", _explode_grid_rows("_south", "_north", height))
        .selectExpr(
            "*",
            f"{interpolate_x(bottom, 0)} AS _from",
            f"{interpolate_x(top, 1)} AS _to",
            f"{width} AS _width",
        )
        .selectExpr(*segments.columns, "_row", grid_columns)
    )


def _row(lat: str, height: str) -> str:
    """Return SQL for a latitude's grid row index. Out-of-range coordinates are clamped to the outermost cells."""
    return f"int(floor(least(greatest({lat}, -90), 90) / {height}))"


def _column(lon: str, width: str) -> str:
    return f"int(floor(least(greatest({lon}, -180), 180) / {width}))"


def _explode_grid_rows(south: str, north: str, height: str) -> str:
    return f"explode(sequence({_row(south, height)}, {_row(north, height)})) AS _row"


def _explode_grid_columns(west: str, east: str, width: str) -> str:
    return (
        f"explode(sequence({_column(west, width)}, {_column(east, width)})) AS _column"
    )
