"""Reports on historical and planned dam construction."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from weirworks.functions.text import parse_year, normalize_text_key
from weirworks.functions.values import amount, without_nan
from weirworks.operators.frames import union_labelled
from weirworks.plans.deliveries.register_books import scan_xlsx
from weirworks.plans.quality.keys import shared_key_count
from weirworks.sources.tables import read_dams, read_table

# Data before FIRST_CHARTED_YEAR is too sparse to chart. Dams dated after LAST_MAPPED_YEAR were unbuilt when mapped.
FIRST_CHARTED_YEAR = 1900
LAST_MAPPED_YEAR = 2021


def dams_per_year(
    df: DataFrame, year: Column, first_year: int = FIRST_CHARTED_YEAR
) -> DataFrame:
    """Count rows per `dam_year` as `total`, starting at `first_year`. Years with no dams are omitted."""
    return (
        df.filter(year >= first_year)
        .groupBy(year.alias("dam_year"))
        .agg(count("*").alias("total"))
    )


def year_histogram(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_CHARTED_YEAR
) -> DataFrame:
    """Count mapped dams per year for the dam construction bar chart."""
    year = col("year_dam")
    return dams_per_year(
        read_dams(spark, data_dir, "year_dam", where=year >= first_year),
        year,
        first_year,
    )


def count_future_dams(
    spark: SparkSession, data_dir: str, after: int = LAST_MAPPED_YEAR
) -> DataFrame:
    """Count mapped dams scheduled for completion after the given year."""
    future_dams = read_dams(spark, data_dir, "year_dam", where=col("year_dam") > after)
    return future_dams.agg(count("*").alias("future_dams"))


def explore_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize counts of future dams, dams per year in both sources, and basin ids shared by two layers."""
    measures = {
        "barrier_year": year_histogram(spark, data_dir),
        "register_year": dams_per_year(
            scan_xlsx(spark, data_dir, out_dir), parse_year("year_built")
        ),
        "future_dams": count_future_dams(spark, data_dir).toDF("total"),
        "shared_basin_ids": shared_key_count(spark, data_dir).toDF("total"),
    }
    return union_labelled(measures, "measure")


def future_dams_by_country(
    spark: SparkSession, data_dir: str, after: int = LAST_MAPPED_YEAR
) -> DataFrame:
    """Compare future dam counts per country across the dam layer, the register and the planned dams table."""
    register = read_table(spark, data_dir, "register_rows")
    sources = {
        "future_barriers": read_table(spark, data_dir, "barriers")
        .filter(col("year_dam") > after)
        .select("country"),
        "under_construction": register.filter(
            normalize_text_key("dam_status") == "under construction"
        ).select("country"),
        "planned": read_table(spark, data_dir, "planned_dams").select(
            "country", "capacity_mw"
        ),
    }
    return (
        union_labelled(sources, "source")
        .groupBy(normalize_text_key("country").alias("country_key"))
        .agg(
            *(count_if(col("source") == name).alias(name) for name in sources),
            F.sum(without_nan("capacity_mw")).alias("planned_mw"),
        )
    )


def storage_growth(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_CHARTED_YEAR
) -> DataFrame:
    """Return the dam count and storage added per country and year, with running totals."""
    dams = read_dams(
        spark,
        data_dir,
        "country",
        "year_dam",
        "cap_mcm",
        where=col("year_dam") >= first_year,
    )
    yearly = dams.groupBy("country", "year_dam").agg(
        count("*").alias("dams_built"),
        F.sum(amount("cap_mcm")).alias("storage_added_mcm"),
    )
    # Each window partition has one row per year, regardless of how many dams the country has.
    cumulative_window = Window.partitionBy("country").orderBy("year_dam")
    return yearly.select(
        "*",
        F.sum("dams_built").over(cumulative_window).alias("dams_to_date"),
        F.sum("storage_added_mcm").over(cumulative_window).alias("storage_to_date_mcm"),
    )
