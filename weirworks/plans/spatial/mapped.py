"""The geometry of mapped dams and their reservoirs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from weirworks.functions import planar
from weirworks.functions.geometry import line_segments, polygon_rings
from weirworks.functions.text import MISSING_CODE
from weirworks.operators.joins import lookup, semi_join
from weirworks.operators.spatial import join_lines_to_polygons, with_coordinates
from weirworks.plans.spatial.planned import MAX_RIVER_DISTANCE_M, join_nearest_reach
from weirworks.sources.tables import read_dams, read_table
from weirworks.storage import materialize


def barrier_position_check(
    spark: SparkSession, data_dir: str, within_m: float = MAX_RIVER_DISTANCE_M
) -> DataFrame:
    """Compute the distance from each dam to its referenced reach, with a status explaining any null distance."""
    validated = _validate_positions(
        read_dams(spark, data_dir),
        read_table(spark, data_dir, "river_network"),
        within_m,
    )
    return validated.selectExpr(
        "dam_id", "status", "try_cast(metres AS bigint) AS distance_m"
    )


def suggest_reach_keys(
    spark: SparkSession, data_dir: str, within_m: float = MAX_RIVER_DISTANCE_M
) -> DataFrame:
    """Suggest the nearest reach for each mapped dam whose reach key is null, unknown or references a distant reach.

    Joins to the river network drop or mismatch these dams. The suggestion is null if no reach is within `within_m`.
    """
    rivers = read_table(spark, data_dir, "river_network")
    validated = _validate_positions(
        read_dams(spark, data_dir), rivers, within_m
    ).withColumnRenamed("hyriv_id", "own_key")
    snapped = join_nearest_reach(
        materialize(validated.filter("status IN ('no_reach', 'far')")), rivers, within_m
    )
    return snapped.selectExpr(
        "dam_id",
        "own_key AS hyriv_id",
        "status",
        "hyriv_id AS nearest_hyriv_id",
        "distance_m",
    )


def reservoir_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reservoir's area in square kilometres, and derive its mean depth in metres from its dam's storage."""
    polygons = read_table(spark, data_dir, "reservoirs").select(
        polygon_rings("shape").alias("rings"),
        nullif("dam_id", lit(MISSING_CODE)).alias("dam_id"),
    )
    areas = polygons.select(planar.area_skm("rings").alias("area_skm"), "dam_id")
    storage = read_dams(spark, data_dir, "dam_id", "cap_mcm", where=col("cap_mcm") >= 0)
    depth = when(col("area_skm") > 0, col("cap_mcm") / col("area_skm"))
    return lookup(areas, storage, "dam_id").select(
        "dam_id", "area_skm", depth.alias("mean_depth_m")
    )


def reservoir_flooded_reaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reaches that intersect or touch each dam's reservoir."""
    reservoirs = read_table(spark, data_dir, "reservoirs").filter(
        col("dam_id") != MISSING_CODE
    )
    return join_lines_to_polygons(
        read_table(spark, data_dir, "river_network"), "hyriv_id", reservoirs, "dam_id"
    )


def _validate_positions(
    dams: DataFrame, rivers: DataFrame, within_m: float
) -> DataFrame:
    """Return each dam's reach key, coordinates, rounded distance to that reach (`metres`) and validation `status`."""
    # Most reaches have no dam, so semi-join first to avoid decoding their geometries.
    lines = semi_join(rivers, dams, "hyriv_id").select(
        "hyriv_id", line_segments("shape").alias("segments")
    )
    status = (
        when(isnull("lon"), "no_point")
        .when(~col("has_reach"), "no_reach")
        .when(isnull("metres"), "no_line")
        .when(col("metres") > within_m, "far")
        .otherwise("ok")
    )
    return (
        lookup(
            with_coordinates(dams.select("dam_id", "hyriv_id", "shape")),
            lines,
            "hyriv_id",
        )
        .withColumn("has_reach", isnotnull("segments"))
        .withColumn("segment", explode_outer("segments"))
        .groupBy("dam_id", "hyriv_id", "lon", "lat", "has_reach")
        .agg(
            F.round(F.min(planar.distance_to_segment_m("lon", "lat", "segment"))).alias(
                "metres"
            )
        )
        .withColumn("status", status)
    )
