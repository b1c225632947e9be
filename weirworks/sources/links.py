"""Convert the river network and basins to the links (graph edges) traversed by `operators.drainage`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from weirworks.sources.tables import read_table

# Sentinel `next_down` value for a reach or basin that drains into the sea.
RIVER_MOUTH_ID = 0


def to_links(rows: DataFrame, id_col: str, **columns: Column) -> DataFrame:
    """Convert reaches or basins to (`node`, `target`) links for the drainage operators, plus any extra `columns`."""
    target = nullif("next_down", lit(RIVER_MOUTH_ID)).alias("target")
    return rows.select(
        col(id_col).alias("node"),
        target,
        *(expr.alias(name) for name, expr in columns.items())
    )


def read_river_links(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    """Read the river network and convert it with `to_links`."""
    return to_links(read_table(spark, data_dir, "river_network"), "hyriv_id", **columns)


def node_count_term() -> Column:
    """Return a bigint literal 1, which gives a node count when summed."""
    return lit(1).cast("bigint")
