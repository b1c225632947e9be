"""Simple queries on the dam layer. Filters are pushed down to the Parquet scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from weirworks.operators import ordering
from weirworks.sources.tables import read_dams


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the main dam attributes with readable aliases and the source table name."""
    return read_dams(
        spark, data_dir, "dam_id", "dam_name", "country", "dis_avg_ls", "cap_mcm"
    ).select(
        lit("gdw").alias("table_name"),
        "dam_id",
        "dam_name",
        "country",
        col("dis_avg_ls").alias("discharge_ls"),
        col("cap_mcm").alias("storage_mcm"),
    )


def filter_equals(
    spark: SparkSession, data_dir: str, country: str = "Turkey"
) -> DataFrame:
    """Return dams whose country exactly matches `country`."""
    return read_dams(
        spark,
        data_dir,
        "dam_id",
        "dam_name",
        "country",
        "dis_avg_ls",
        where=col("country") == country,
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dams with a non-null storage capacity."""
    return read_dams(
        spark,
        data_dir,
        "dam_id",
        "dam_name",
        "country",
        "cap_mcm",
        where=isnotnull("cap_mcm"),
    )


def filter_range(
    spark: SparkSession, data_dir: str, first_year: int = 1900
) -> DataFrame:
    """Return dams built or scheduled for completion in `first_year` or later."""
    in_range = col("year_dam") >= first_year
    return read_dams(
        spark, data_dir, "dam_id", "dam_name", "country", "year_dam", where=in_range
    )


def top_k(
    spark: SparkSession, data_dir: str, by: str = "dis_avg_ls", k: int = 10
) -> DataFrame:
    """Return the top k individual dams by the given column (discharge by default), breaking ties by lowest id."""
    return ordering.top_k(
        read_dams(spark, data_dir, "dam_id", "dam_name", "country", by),
        by,
        k,
        ties=["dam_id"],
    )
