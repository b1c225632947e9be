"""Standardise country names so that filtering and grouping by country do not miss dams."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, expr, trim

from weirworks.functions.text import folded_key
from weirworks.operators.frames import create_small_df, union_all
from weirworks.operators.joins import lookup
from weirworks.sources.tables import read_table

DAM_SOURCES = ("barriers", "register_rows", "planned_dams")

# Maps official, former and abbreviated country names to their common English name.
COUNTRY_ALIASES = {
    "Burma": "Myanmar",
    "Cabo Verde": "Cape Verde",
    "Côte d'Ivoire": "Ivory Coast",
    "Czechia": "Czech Republic",
    "Iran (Islamic Republic of)": "Iran",
    "Lao People's Democratic Republic": "Laos",
    "Republic of Korea": "South Korea",
    "Russian Federation": "Russia",
    "Swaziland": "Eswatini",
    "Syrian Arab Republic": "Syria",
    "Timor-Leste": "East Timor",
    "Türkiye": "Turkey",
    "UK": "United Kingdom",
    "United States of America": "United States",
    "USA": "United States",
}


def harmonize_countries(
    spark: SparkSession, data_dir: str, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> DataFrame:
    """Map each country spelling in the dam sources to its most frequent variant, with a row count per spelling.

    Spellings match if they differ only in case, accents, spaces or punctuation, or if `aliases` maps one
    to the other. A missing country gets a null `standard_country`.
    """
    countries = union_all(
        read_table(spark, data_dir, name).select("country") for name in DAM_SOURCES
    )
    spellings = countries.groupBy("country").agg(count("*").alias("row_count"))
    alias_df = create_small_df(
        spark, aliases.items(), "alias string, usual string"
    ).coalesce(1)
    alias_df = alias_df.select(
        folded_key("alias").alias("key"), folded_key("usual").alias("usual")
    )
    keyed = spellings.withColumn("key", folded_key(trim("country")))
    keyed = keyed.join(
        broadcast(alias_df.groupBy("key").agg(F.min("usual").alias("usual"))),
        "key",
        "left",
    )
    keyed = keyed.withColumn("key", coalesce("usual", "key"))
    most_frequent = expr(
        "trim(min_by(country, struct(-row_count, country))) AS standard_country"
    )
    return lookup(keyed, keyed.groupBy("key").agg(most_frequent), "key").select(
        "country", "standard_country", "row_count"
    )
