"""Record linkage for dams by fuzzy name matching or spatial proximity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirworks.functions.text import folded_key
from weirworks.operators.fuzzy import find_closest_names
from weirworks.operators.joins import lookup
from weirworks.operators.proximity import cluster_by_distance
from weirworks.operators.spatial import with_coordinates
from weirworks.sources.tables import read_table

# Mapped points within this distance are treated as duplicates of the same dam.
DUPLICATE_DISTANCE_M = 100.0


def register_barrier_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each register entry to a mapped dam in the same country whose name is within edit distance 1.

    Case, accents, spaces and punctuation are ignored. `candidates` counts the dams tied for best match, so a match is
    unambiguous only when it is 1. Ties resolve to the lowest `dam_id`.
    """
    join_keys = {
        "country_key": folded_key("country"),
        "name_key": folded_key("dam_name"),
    }
    entries = (
        read_table(spark, data_dir, "register_rows")
        .withColumns(join_keys)
        .select("row_id", *join_keys)
    )
    dams = read_table(spark, data_dir, "barriers").withColumns(join_keys)
    linked = lookup(
        entries,
        find_closest_names(entries, dams, *join_keys, "dam_id"),
        list(join_keys),
    )
    return linked.selectExpr(
        "row_id",
        "dam_id",
        "edits AS name_edits",
        "zeroifnull(candidates) AS candidates",
    )


def duplicate_barrier_groups(
    spark: SparkSession, data_dir: str, within_m: float = DUPLICATE_DISTANCE_M
) -> DataFrame:
    """Find duplicate mapped dams as connected components, linking points at most `within_m` metres apart."""
    points = with_coordinates(
        read_table(spark, data_dir, "barriers").select("dam_id", "shape")
    )
    return cluster_by_distance(points, "dam_id", within_m).filter(col("group_size") > 1)
