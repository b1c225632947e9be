"""Build the denormalized master table, with one row per dam."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from weirworks.operators.cleaning import nan_to_null
from weirworks.operators.frames import union_all
from weirworks.operators.joins import lookup
from weirworks.sources.snapshots import SnapshotTable
from weirworks.sources.tables import read_dams, read_reaches, read_table
from weirworks.storage import resolve_output_folder


def dam_master_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one row per dam with its connectivity score, river and basin attributes, and a reservoir flag.

    The `SnapshotTable` at `out_dir` is replaced only if the new version's row count matches the number of dams.
    """
    table = SnapshotTable(
        spark, resolve_output_folder(spark, out_dir, "dam_master_table")
    )
    dams = read_dams(
        spark,
        data_dir,
        "dam_id",
        "dam_name",
        "country",
        "cap_mcm",
        "hyriv_id",
        "hybas_l12",
    )
    lookup_tables = (
        read_table(spark, data_dir, name)
        for name in ("river_network", "basins", "reservoirs")
    )
    table.replace(
        enrich_dams(dams, read_reaches(spark, data_dir), *lookup_tables),
        expected_rows=dams.count(),
    )
    return table.read()


def enrich_dams(
    dams: DataFrame,
    reaches: DataFrame,
    rivers: DataFrame,
    basins: DataFrame,
    reservoirs: DataFrame,
) -> DataFrame:
    """Add reach scores, river and basin attributes and a reservoir flag to dams, dropping the reach and basin keys.

    Scores, river attributes and dam keys are unioned into one aggregation, so duplicate keys are combined map-side.
    Only reaches with a dam are then joined, and dams are shuffled once for each of the three join keys.
    """
    river_cols = ["dis_m3_pyr", "ele_mt_cav"]
    scores = reaches.selectExpr("hyriv_id", "csi", "1 AS row")
    keys = dams.selectExpr("hyriv_id", "true AS is_dammed")
    combined = union_all([scores, rivers.select("hyriv_id", *river_cols), keys])
    per_reach = combined.groupBy("hyriv_id").agg(
        count("row").alias("reach_rows"),
        avg("csi").alias("avg_csi"),
        *(F.max(name).alias(name) for name in (*river_cols, "is_dammed")),
    )
    reservoir_flags = (
        reservoirs.select("dam_id").distinct().withColumn("has_reservoir", lit(True))
    )
    return (
        dams.transform(lookup, per_reach.filter("is_dammed"), "hyriv_id")
        .transform(
            lookup,
            basins.selectExpr("hybas_id AS hybas_l12", "sub_area", "pop_ct_ssu"),
            "hybas_l12",
        )
        .join(reservoir_flags, "dam_id", "left")
        .drop("hyriv_id", "hybas_l12", "is_dammed")
        .fillna({"reach_rows": 0, "has_reservoir": False})
        .transform(nan_to_null)
    )
