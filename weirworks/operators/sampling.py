"""Deterministic sampling based on a hash of the row id, so results are stable across partitioning and task retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from weirworks.operators.joins import lookup
from weirworks.operators.ordering import top_k_per_group


def seeded_hash(seed: int, *id_cols: Column | str) -> Column:
    """Return a pseudorandom 64-bit hash that depends only on the seed and the id columns."""
    return xxhash64(xxhash64(lit(seed), *id_cols))


def sample_n(df: DataFrame, n: int, id_col: str, seed: int) -> DataFrame:
    """Sample exactly n rows (all if there are fewer), with a 1-based `draw_no`. Each task retains at most n rows."""
    sampled = (
        df.select(seeded_hash(seed, id_col).alias("_ticket"), "*")
        .orderBy("_ticket", id_col)
        .limit(n)
    )
    collected = sampled.agg(sort_array(collect_list(struct("*"))).alias("rows"))
    return (
        collected.select(posexplode("rows"))
        .select((col("pos") + 1).alias("draw_no"), "col.*")
        .drop("_ticket")
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], n: int, id_col: str, seed: int
) -> DataFrame:
    """Sample up to n rows per stratum, adding `draw_no` and the sampling `weight` (stratum size / sample size)."""
    sampled = top_k_per_group(
        df, strata, [seeded_hash(seed, id_col), col(id_col)], n, "draw_no"
    )
    weights = df.groupBy(*strata).agg(
        (count("*") / least(count("*"), lit(n))).alias("weight")
    )
    return lookup(sampled, weights, strata, "inner", nulls_match=True)
