"""Exact distance-based clustering that avoids all-pairs comparison in dense areas.

Points are converted to 3D Cartesian coordinates on a sphere, so the poles and the date line need no special
handling. They are then binned into cubes small enough that all points in a cube are neighbours, which reduces the
problem to finding the pairs of cubes that contain neighbouring points. Bounding boxes and one sample point per cube
resolve nearly all pairs; the rest are subdivided into smaller cubes until they are resolved too.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    count_if,
    explode,
    floor,
    min_by,
    radians,
    rint,
    sequence,
    sin,
    struct,
)

from weirworks.functions.planar import EARTH_RADIUS_M
from weirworks.operators.components import connected_components
from weirworks.operators.frames import union_all
from weirworks.operators.joins import lookup
from weirworks.storage import materialize, materialize_with_metrics

AXES = ("x", "y", "z")

# Cubes are joined within tiles of this many cubes per side, which bounds the candidate pairs per cube.
CUBES_PER_TILE = 8

# Coordinates are rounded to about a nanometre. A smaller cube holds one position, so subdivision always terminates.
STEPS_PER_METRE = 2.0**30


def cluster_by_distance(
    points: DataFrame, id_col: str, max_distance_m: float
) -> DataFrame:
    """Cluster points (`lon`, `lat`) that are transitively connected as neighbours, giving `group_id` and `group_size`.

    Neighbours are within a great-circle distance of `max_distance_m`. `group_id` is the cluster's minimum point id.
    """
    max_chord = 2 * EARTH_RADIUS_M * math.sin(max_distance_m / (2 * EARTH_RADIUS_M))
    cube_size = 0.999 * max_chord / math.sqrt(3)
    lon, lat = radians("lon"), radians("lat")
    unit_vector = zip(AXES, (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)))
    coords_m = (
        (rint(EARTH_RADIUS_M * STEPS_PER_METRE * coord) / STEPS_PER_METRE).alias(axis)
        for axis, coord in unit_vector
    )
    points_3d = materialize(points.select(col(id_col).alias("id"), *coords_m).dropna())

    cubes = materialize(_summarize_cubes(points_3d, cube_size))
    components = connected_components(
        _find_connected_cubes(points_3d, cubes, cube_size, max_chord)
    ).toDF("id", "component")
    clustered = cubes.join(components, "id", "left").withColumn(
        "group_id", coalesce("component", "id")
    )
    cluster_sizes = clustered.groupBy("group_id").agg(
        F.sum("points").alias("group_size")
    )
    cube_clusters = lookup(
        clustered.select("cube", "group_id"), cluster_sizes, "group_id", "inner"
    )
    return lookup(
        points_3d.select(col("id").alias(id_col), _cube_key(cube_size)),
        cube_clusters,
        "cube",
        "inner",
    ).drop("cube")


def _find_connected_cubes(
    points: DataFrame, cubes: DataFrame, cube_size: float, max_chord: float
) -> DataFrame:
    """Return the cube pairs (a, b) that contain neighbouring points, identifying each cube by its minimum point id."""
    tile_size = cube_size * CUBES_PER_TILE
    tile_index = cubes.select(
        struct("*").alias("right"),
        *(floor(col(axis) / tile_size).alias(axis) for axis in AXES),
    )
    probes = cubes.select(struct("*").alias("left"))
    for axis in AXES:
        low = col("left")[f"min_{axis}"] - max_chord
        high = col("left")[f"max_{axis}"] + max_chord
        probes = probes.withColumn(
            axis, explode(sequence(floor(low / tile_size), floor(high / tile_size)))
        )
    pairs = (
        probes.join(tile_index, list(AXES))
        .selectExpr("left.id AS a", "right.id AS b", "left", "right")
        .filter("a < b")
    )

    edge_dfs = []
    while True:
        candidates, metrics = materialize_with_metrics(
            _prefilter_cube_pairs(pairs, max_chord), open=count_if(~col("touch"))
        )
        edge_dfs.append(candidates.filter("touch").select("a", "b"))
        if not metrics["open"]:
            break
        # Replace each unresolved pair with all pairs of its cubes' non-empty octants.
        pairs = candidates.filter(~col("touch")).join(
            edge_dfs[-1].distinct(), ["a", "b"], "left_anti"
        )
        unresolved_cubes = pairs.select(
            explode(array("left.cube", "right.cube")).alias("cube")
        ).distinct()
        points = materialize(
            lookup(
                points.select("id", *AXES, _cube_key(cube_size)),
                unresolved_cubes,
                "cube",
                "left_semi",
            )
        )
        cube_size /= 2
        octants = _summarize_cubes(
            points.withColumnRenamed("cube", "whole"), cube_size, "whole"
        )
        for join_side in ("left", "right"):
            keyed_pairs = pairs.withColumn("whole", col(join_side)["cube"]).drop(
                join_side
            )
            pairs = keyed_pairs.join(
                octants.select("whole", struct("*").alias(join_side)), "whole"
            ).drop("whole")
    return union_all(edge_dfs)


def _prefilter_cube_pairs(pairs: DataFrame, max_chord: float) -> DataFrame:
    """Drop pairs whose bounding boxes are too far apart, and set `touch` if the sample points are neighbours."""

    def build_distance_predicate(delta_template: str) -> str:
        squares = (f"pow({delta_template.format(axis=axis)}, 2)" for axis in AXES)
        return f"{' + '.join(squares)} <= {max_chord * max_chord}d"

    bbox_gap = "greatest(left.min_{axis} - right.max_{axis}, right.min_{axis} - left.max_{axis}, 0)"
    samples_in_range = build_distance_predicate("left.{axis} - right.{axis}")
    return pairs.filter(build_distance_predicate(bbox_gap)).selectExpr(
        "a", "b", "left", "right", f"{samples_in_range} AS touch"
    )


def _summarize_cubes(points: DataFrame, cube_size: float, *keys: str) -> DataFrame:
    """Return each non-empty cube's minimum id, that point as a sample, its point count and its bounding box."""
    return points.groupBy(*keys, _cube_key(cube_size)).agg(
        F.min("id").alias("id"),
        count("*").alias("points"),
        *(min_by(axis, "id").alias(axis) for axis in AXES),
        *(F.min(axis).alias(f"min_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in AXES),
    )


def _cube_key(cube_size: float) -> Column:
    return struct(*(floor(col(axis) / cube_size).alias(axis) for axis in AXES)).alias(
        "cube"
    )
