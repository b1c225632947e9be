"""Dams, storage capacity and river systems by basin."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    left,
    lit,
    max_by,
    sequence,
    try_divide,
)

from weirworks.functions.text import MISSING_CODE
from weirworks.functions.values import amount
from weirworks.operators.joins import lookup
from weirworks.sources.parquet import write_parquet
from weirworks.sources.tables import read_table
from weirworks.storage import materialize, resolve_output_folder

BASIN_LEVELS = 12


def basin_dam_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basin's dam count, storage capacity, river length and dams per 100 km of river."""
    river_lengths = _group_by_basin(read_table(spark, data_dir, "river_network")).agg(
        F.sum(amount("length_km")).alias("river_km")
    )
    basin_totals = (
        _read_basins_with_dam_totals(spark, data_dir)
        .join(river_lengths, "hybas_id", "left")
        .fillna(0.0, "river_km")
    )
    density = try_divide(100 * col("dams"), "river_km").alias("dams_per_100_km")
    return basin_totals.select("hybas_id", "dams", "storage_mcm", "river_km", density)


def basin_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up area, population, dams and storage to each basin level n, keyed by the n-digit Pfafstetter prefix."""
    valid_basins = _read_basins_with_dam_totals(spark, data_dir).filter(
        col("pfaf_id").rlike(rf"\A[0-9]{{{BASIN_LEVELS}}}\z")
    )
    levels = valid_basins.withColumn(
        "basin_level", explode(sequence(lit(1), lit(BASIN_LEVELS)))
    )
    return levels.groupBy(
        "basin_level", left("pfaf_id", "basin_level").alias("pfaf_code")
    ).agg(
        count("*").alias("basin_count"),
        F.sum(amount("sub_area")).alias("area_skm"),
        F.sum(amount("pop_ct_ssu")).alias("people_thousands"),
        F.sum("dams").alias("dams"),
        F.sum("storage_mcm").alias("storage_mcm"),
    )


def basin_system_crosswalk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a crosswalk between river systems and basins via the scored reaches, since their ids do not join directly.

    Duplicate reaches use the row with the highest `objectid`. `is_main` marks a basin's system with the most reaches
    (lowest id on ties). Unmatched basins get one main row with a null system. Overwrites `<out_dir>/crosswalk`.
    """
    scored = read_table(spark, data_dir, "reaches").filter(
        col("reach_id") != MISSING_CODE
    )
    systems = scored.groupBy(col("reach_id").alias("hyriv_id")).agg(
        max_by("bas_id", "objectid").alias("bas_id")
    )
    rivers = read_table(spark, data_dir, "river_network").selectExpr(
        "hyriv_id", "hybas_l12 AS hybas_id"
    )
    pairs = systems.dropna().join(rivers, "hyriv_id").groupBy("hybas_id", "bas_id")
    basins = read_table(spark, data_dir, "basins").select("hybas_id")
    pairs = materialize(
        lookup(
            pairs.agg(count("*").alias("reach_count")), basins, "hybas_id", "left_semi"
        )
    )
    main_systems = pairs.groupBy("hybas_id").agg(
        expr("min_by(bas_id, (-reach_count, bas_id)) AS main_id")
    )
    matched = lookup(pairs, main_systems, "hybas_id", "inner").selectExpr(
        *pairs.columns, "bas_id = main_id AS is_main"
    )
    unmatched = basins.join(main_systems, "hybas_id", "left_anti").selectExpr(
        "hybas_id", "NULL", "0L", "true"
    )
    return write_parquet(
        matched.union(unmatched),
        f"{resolve_output_folder(spark, out_dir, 'basin_system_crosswalk')}/crosswalk",
    )


def _read_basins_with_dam_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    dam_totals = _group_by_basin(read_table(spark, data_dir, "barriers")).agg(
        count("*").alias("dams"), F.sum(amount("cap_mcm")).alias("storage_mcm")
    )
    return (
        read_table(spark, data_dir, "basins")
        .join(dam_totals, "hybas_id", "left")
        .fillna(0, ["dams", "storage_mcm"])
    )


def _group_by_basin(df: DataFrame) -> GroupedData:
    return df.filter(col("hybas_l12") != MISSING_CODE).groupBy(
        col("hybas_l12").alias("hybas_id")
    )
