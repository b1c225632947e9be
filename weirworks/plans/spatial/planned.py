"""Derive reach and basin join keys for planned dams, which have coordinates but no keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, max_by, when

from weirworks.functions.values import amount, finite_or_null
from weirworks.operators.joins import flag_key_exists, lookup
from weirworks.operators.spatial import join_nearest_line, join_points_to_polygons
from weirworks.plans.rivers.reaches import FREE_FLOWING_CSI
from weirworks.sources.parquet import write_parquet
from weirworks.sources.tables import read_reaches, read_table
from weirworks.storage import resolve_output_folder

# Maximum distance for matching a dam to a river reach.
MAX_RIVER_DISTANCE_M = 1000


def deduplicate_projects(planned: DataFrame) -> DataFrame:
    """Deduplicate projects on all columns except `row_id`, keeping the lowest `row_id`."""
    return (
        planned.groupBy(*planned.drop("row_id").columns)
        .agg(F.min("row_id").alias("row_id"))
        .select(planned.columns)
    )


def join_nearest_reach(
    dams: DataFrame, river_network: DataFrame, within_m: float = MAX_RIVER_DISTANCE_M
) -> DataFrame:
    """Join dams (`lon`, `lat`) to the nearest reach, adding `hyriv_id` and `distance_m` rounded to whole metres."""
    snapped = join_nearest_line(dams, river_network, "hyriv_id", within_m)
    return snapped.withColumn("distance_m", F.round("distance_m").cast("bigint"))


def planned_dams_to_reach(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    within_m: float = MAX_RIVER_DISTANCE_M,
) -> DataFrame:
    """Add the nearest reach's key to each planned dam and write the result to `<out_dir>/planned_dams`."""
    planned = read_table(spark, data_dir, "planned_dams")
    rivers = read_table(spark, data_dir, "river_network")
    folder = resolve_output_folder(spark, out_dir, "planned_dams_to_reach")
    output_df = write_parquet(
        join_nearest_reach(planned, rivers, within_m), f"{folder}/planned_dams"
    )
    return output_df.select("row_id", "hyriv_id", "distance_m")


def planned_dams_to_basin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the basin containing each planned dam. A dam on a shared boundary gets the lowest matching basin id."""
    planned = read_table(spark, data_dir, "planned_dams").select("row_id", "lon", "lat")
    matches = join_points_to_polygons(
        planned, read_table(spark, data_dir, "basins"), "hybas_id"
    )
    basins = matches.groupBy("lon", "lat").agg(
        F.min("hybas_id").alias("hybas_id"), count("*").alias("basin_count")
    )
    return (
        lookup(planned, basins, ["lon", "lat"])
        .drop("lon", "lat")
        .fillna(0, "basin_count")
    )


def planned_dams_on_free_rivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count and capacity (MW) of planned dams on free-flowing reaches by country and stage."""
    planned = read_table(spark, data_dir, "planned_dams")
    rivers = read_table(spark, data_dir, "river_network")
    snapped = join_nearest_reach(planned, rivers)
    scores = (
        read_reaches(spark, data_dir)
        .groupBy("hyriv_id")
        .agg(max_by("csi", "objectid").alias("csi"))
    )
    free_flowing = scores.filter(finite_or_null("csi") >= FREE_FLOWING_CSI)
    is_free_flowing = col("is_free")
    return (
        flag_key_exists(snapped, "hyriv_id", free_flowing.select("hyriv_id"), "is_free")
        .groupBy("country", "stage")
        .agg(
            count("*").alias("planned"),
            count("hyriv_id").alias("located"),
            count_if(is_free_flowing).alias("on_free_rivers"),
            count_distinct(when(is_free_flowing, col("hyriv_id"))).alias(
                "free_reaches"
            ),
            F.sum(when(is_free_flowing, amount("capacity_mw")).otherwise(0.0)).alias(
                "free_river_mw"
            ),
        )
    )
