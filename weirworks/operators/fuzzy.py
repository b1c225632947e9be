"""Fuzzy name matching within edit distance 1, using equi-joins instead of pairwise comparison.

Two names of equal length differ by one substitution if and only if they match after deleting that position from
both. They differ by one insertion if and only if deleting some position from the longer gives the shorter. Each name
is therefore expanded into itself and its single-character deletion variants, and candidates are aggregated per
variant before the join. A query then matches at most about one row per position, regardless of how many duplicate or
similar names exist.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from weirworks.operators.frames import repartition_if_small, union_labelled
from weirworks.storage import materialize

MIN_FUZZY_MATCH_LENGTH = 5

# Longer variants are hashed, so shuffle size grows linearly rather than quadratically with name length.
MAX_VARIANT_LENGTH = 64


def find_closest_names(
    query_df: DataFrame,
    reference_df: DataFrame,
    blocking_key: str,
    name_col: str,
    id_col: str,
) -> DataFrame:
    """Summarize the closest `reference_df` candidates for each distinct (blocking key, name) in `query_df` with any.

    A candidate has the same `blocking_key` and either the same name or, if both names have at least
    MIN_FUZZY_MATCH_LENGTH characters, a name one insertion, deletion or substitution away. `edits` is 0 if there is
    an exact match, else 1; `candidates` counts the reference rows at that distance and `id_col` is their minimum id.
    """
    agg_exprs = [F.min(id_col).alias(id_col), F.sum("candidates").alias("candidates")]
    sides = {
        False: reference_df.selectExpr(
            blocking_key, name_col, id_col, "1L AS candidates"
        ),
        True: query_df.select(blocking_key, name_col),
    }
    combined = union_labelled(sides, "_wanted").dropna(subset=[blocking_key, name_col])
    names = materialize(
        combined.groupBy(blocking_key, name_col).agg(
            *agg_exprs, F.max("_wanted").alias("_wanted")
        )
    )

    # Only fuzzy match names that have no exact match.
    unmatched = names.filter("candidates IS NULL").select(blocking_key, name_col)
    fuzzy_matches = _aggregate_one_edit_matches(
        unmatched, names.filter("candidates > 0"), blocking_key, name_col, agg_exprs
    )
    return union_labelled(
        {
            0: names.filter("_wanted AND candidates > 0").drop("_wanted"),
            1: fuzzy_matches,
        },
        "edits",
    )


def min_over_similar_names(
    names: DataFrame, blocking_key: str, name_col: str, value_col: str
) -> DataFrame:
    """Return the minimum `value_col` for each (blocking key, name), over that name and those one edit away.

    `names` should be materialized. Names shorter than MIN_FUZZY_MATCH_LENGTH are excluded.
    """
    return _aggregate_one_edit_matches(
        names.select(blocking_key, name_col),
        names,
        blocking_key,
        name_col,
        [F.min(value_col).alias(value_col)],
    )


def _aggregate_one_edit_matches(
    query_df: DataFrame,
    reference_df: DataFrame,
    blocking_key: str,
    name_col: str,
    agg_exprs: list[Column],
) -> DataFrame:
    # Spark underestimates the size of the exploded variants, so hint a sort-merge join to avoid broadcasting either
    # side. The join reuses the partitioning of the index aggregation.
    query_variants = _explode_deletion_variants(query_df, name_col).alias("search")
    reference_variants = _explode_deletion_variants(reference_df, name_col).repartition(
        "_text", blocking_key
    )
    index = (
        reference_variants.groupBy("_text", blocking_key, "_place", "_starts_run")
        .agg(*agg_exprs)
        .hint("merge")
        .alias("index")
    )
    one_edit_apart = """
        CASE WHEN search._place = 0 THEN index._starts_run
            WHEN index._place = 0 THEN search._starts_run
            ELSE search._place = index._place END
    """
    return (
        query_variants.join(index, ["_text", blocking_key])
        .filter(one_edit_apart)
        .groupBy(blocking_key, name_col)
        .agg(*agg_exprs)
    )


def _explode_deletion_variants(names: DataFrame, name_col: str) -> DataFrame:
    """Explode each sufficiently long name into `_text` variants with the character at `_place` deleted (0 for none).

    Deleting either "l" of "mill" gives the same variant, so only the first (`_starts_run`) counts as an insertion.
    """
    starts_run = f"_place = 1 OR (_place > 1 AND substr({name_col}, _place, 1) != substr({name_col}, _place - 1, 1))"
    return (
        repartition_if_small(names.filter(length(name_col) >= MIN_FUZZY_MATCH_LENGTH))
        .selectExpr("*", f"explode(sequence(0, length({name_col}))) AS _place")
        .withColumn("_starts_run", expr(starts_run))
        .withColumn(
            "_text",
            expr(f"if(_place = 0, {name_col}, overlay({name_col}, '', _place, 1))"),
        )
        .withColumn(
            "_text",
            expr(
                f"if(length(_text) > {MAX_VARIANT_LENGTH}, '#' || sha2(_text, 256), _text)"
            ),
        )
    )
