"""Analyze the relationship between dam size and river connectivity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt, try_divide, when

from weirworks.functions.values import finite_or_null
from weirworks.operators.frames import union_labelled
from weirworks.operators.joins import lookup, semi_join
from weirworks.operators.ordering import exact_median, with_window_columns
from weirworks.sources.tables import read_dams, read_reaches
from weirworks.storage import materialize

# Inclusive lower bound on storage capacity for each size class, in million cubic metres.
SIZE_CLASSES = {"very_large": 100, "large": 10, "medium": 1, "small": 0}


def average_reach_scores(reaches: DataFrame) -> DataFrame:
    """Return the count (`scores`) and mean (`avg_csi`) of finite scores for each reach id that has any."""
    scored = reaches.filter(finite_or_null("csi").isNotNull())
    return scored.groupBy("hyriv_id").agg(
        count("*").alias("scores"), avg("csi").alias("avg_csi")
    )


def connectivity_by_dam_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median connectivity by dam size class and main use."""
    size_cases = [
        when(col("cap_mcm") >= lower_bound, name)
        for name, lower_bound in SIZE_CLASSES.items()
    ]
    size_class = coalesce(*size_cases, lit("unknown")).alias("size_class")
    keys = ["size_class", "main_use"]
    dams = read_dams(spark, data_dir, "dam_id", "hyriv_id", "cap_mcm", "main_use")
    scored = lookup(
        dams,
        average_reach_scores(
            semi_join(read_reaches(spark, data_dir), dams, "hyriv_id")
        ),
        "hyriv_id",
    )
    scored = materialize(scored.select(size_class, "main_use", "avg_csi"))
    group_stats = scored.groupBy(*keys).agg(
        count("*").alias("dams"),
        count("avg_csi").alias("scored_dams"),
        avg("avg_csi").alias("avg_csi"),
    )
    return lookup(
        group_stats,
        exact_median(scored, keys, "avg_csi", "median_csi"),
        keys,
        nulls_match=True,
    )


def discharge_connectivity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-country Pearson and Spearman correlations between dam discharge and each matching reach row's score.

    This avoids the many-to-many join. Within a reach every dam pairs with every score, so the sum of products equals
    the sum of the dam terms times the sum of the score terms. Each value is weighted by its number of pairs.
    """
    values = materialize(
        _get_weighted_values(read_dams(spark, data_dir), read_reaches(spark, data_dir))
    )
    weight = col("weight")
    keys = ["country", "is_score", "value"]
    distribution = values.groupBy(*keys).agg(
        F.expr("sum(weight) AS weight"), F.expr("sum(weight * value) AS mass")
    )
    # Ties get their average rank. Both values and ranks are mean-centered within each country.
    deviations = with_window_columns(
        distribution, keys[:2], keys[2:], sums=["weight", "mass"]
    ).select(
        *keys,
        (col("value") - col("mass_in_all") / col("weight_in_all")).alias("pearson"),
        (col("weight_so_far") - (weight + col("weight_in_all")) / 2).alias("spearman"),
    )

    def sum_side(term: Column, is_score: bool) -> Column:
        return F.sum(when(col("is_score") == is_score, term))

    aggregations = {"pairs": sum_side(weight, True)}
    for method in ("pearson", "spearman"):
        linear = col("count") * col(method)
        squared = weight * col(method) * col(method)
        aggregations[f"{method}_xy"] = sum_side(linear, False) * sum_side(linear, True)
        aggregations[f"{method}_xx"], aggregations[f"{method}_yy"] = sum_side(
            squared, False
        ), sum_side(squared, True)
    per_country = (
        lookup(values, deviations, keys, "inner", nulls_match=True)
        .groupBy("country", "hyriv_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .groupBy("country")
        .agg(*(F.sum(name).alias(name) for name in aggregations))
    )

    def compute_correlation(method: str) -> Column:
        # Check for zero variance using ranks, which are exact and unaffected by floating-point error.
        has_variance = (col("spearman_xx") > 0) & (col("spearman_yy") > 0)
        coefficient = try_divide(
            f"{method}_xy", sqrt(f"{method}_xx") * sqrt(f"{method}_yy")
        )
        return when(has_variance, F.round(coefficient, 6)).alias(method)

    return per_country.select(
        "country",
        "pairs",
        compute_correlation("pearson"),
        compute_correlation("spearman"),
    )


def _get_weighted_values(dams: DataFrame, reaches: DataFrame) -> DataFrame:
    """Return each distinct discharge and score per country and reach, with its `count` and pair count (`weight`)."""
    discharges = dams.selectExpr(
        "hyriv_id", "country", "double(dis_avg_ls) AS value"
    ).filter("value IS NOT NULL")
    scores = reaches.select("hyriv_id", finite_or_null("csi").alias("value")).filter(
        "value IS NOT NULL"
    )

    def add_weights(values: DataFrame, other_side: DataFrame) -> DataFrame:
        match_counts = other_side.groupBy(*other_side.drop("value").columns).agg(
            count("*").alias("partners")
        )
        joined = lookup(
            values.groupBy(*values.columns).count(), match_counts, "hyriv_id", "inner"
        )
        return joined.selectExpr(
            "country", "hyriv_id", "value", "count", "count * partners AS weight"
        )

    return union_labelled(
        {False: add_weights(discharges, scores), True: add_weights(scores, discharges)},
        "is_score",
    )
