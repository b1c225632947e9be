"""Weighted source mixing that fills each source's token budget by solving a subset-sum problem.

Each source contributes as many full passes over its documents as fit within its target. For the remainder, a bounded
knapsack over the histogram of exact document lengths sets a quota per length, which seeded sampling then fills. The
sampling plan has one row per source and length, regardless of the number of documents.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from weirworks.functions.values import positive_or_null
from weirworks.llm.columns import seeded_random, materialize_for_join, word_count
from weirworks.operators.joins import lookup
from weirworks.operators.ordering import with_window_columns
from weirworks.storage import materialize

# If the knapsack misses the budget, retry with a larger reserve while distinct lengths * tokens is within this limit.
MAX_KNAPSACK_CELLS = 20_000_000


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the distinct `source` values, sorted by code point with nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .selectExpr("*", "source IS NULL AS last", "0 AS corpus", "1 AS one")
    )
    numbered = with_window_columns(
        sources, ["corpus"], ["last", "source"], sums=["one"]
    )
    weight_idx = ((col("one_so_far") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", get(lit(list(map(float, weights))), weight_idx).alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size`, its source's `source_size` and `target`, and the `copies` to emit.

    `size` is a document's token count and defaults to the word count of `text`. The fraction `share` of all tokens is
    allocated to sources in proportion to their `weight` in `weights`. Targets are capped at `max_passes` times the
    source size, and the excess is redistributed to the other sources. A source's sampled tokens sum to its rounded
    target or, if its document lengths prevent that, to within half a document of it.

    A null source is treated as a separate source, and sources without a positive weight get no copies. Null text has
    size 0, and zero-size documents get one copy per full pass. Rows with the same ID, source and size get the same
    number of copies, even if that exceeds the target. Empty input yields empty output, and other columns are not read.
    """
    doc_sizes = materialize(documents.select("doc_id", *_sampling_columns(size, seed)))
    with_copies = _with_copy_counts(
        doc_sizes, _plan_sampling_by_length(doc_sizes, weights, share, max_passes, seed)
    )
    return with_copies.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Replicate each row by its `plan_mix` copy count, preserving all input columns regardless of name."""
    plan = _plan_sampling_by_length(
        materialize(documents.select(*_sampling_columns(size, seed))),
        weights,
        share,
        max_passes,
        seed,
    )
    with_copies = _with_copy_counts(
        documents.select(*_sampling_columns(size, seed), struct("*").alias("document")),
        plan,
    )
    return with_copies.select(inline(array_repeat("document", "copies")))


def add_source_targets(sources: DataFrame, share: float, max_passes: int) -> DataFrame:
    """Add a token `target` to a materialized DataFrame of `source_size` and `weight`, using weighted water-filling."""
    weight = col("weight")
    max_tokens = (col("source_size") * max_passes).cast("double")
    tokens_per_weight = 0.0
    while True:
        is_capped = max_tokens < weight * tokens_per_weight
        remaining_tokens = F.sum(
            col("source_size") * share - when(is_capped, max_tokens).otherwise(0)
        )
        next_tokens_per_weight = sources.agg(
            try_divide(remaining_tokens, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", least(max_tokens, weight * tokens_per_weight)
            )
        tokens_per_weight = next_tokens_per_weight


def allocate_token_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return per-length quotas, up to `counts`, that fill `budget` tokens. `lengths` must be positive and ascending.

    Most of the budget is allocated proportionally, which preserves the length distribution and bounds the knapsack.
    """
    rng = np.random.default_rng(abs(seed))
    reserve = 2 * int(lengths.max())
    while True:
        fraction = max(budget - reserve, 0) / (lengths @ counts)
        # Round the cumulative sum rather than each count, so rare lengths can still be sampled.
        base_quotas = np.diff(
            np.floor(np.cumsum(counts) * fraction + rng.random()), prepend=0
        ).astype(np.int64)
        quotas = base_quotas + _subset_sum(
            lengths, counts - base_quotas, int(budget - lengths @ base_quotas), rng
        )
        reserve *= 4
        if (
            lengths @ quotas == budget
            or not fraction
            or reserve * len(lengths) > MAX_KNAPSACK_CELLS
        ):
            return quotas


def _subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-length quotas, up to `counts`, with the token total closest to `budget`. Ties use the lower total."""
    max_total = budget + int(lengths.max())
    # Binary splitting: bundles of 1, 2, 4, ... documents plus a remainder can form any number up to a length's count.
    bundles = [
        (length_idx, min(1 << power, max_docs - (1 << power) + 1))
        for length_idx, max_docs in enumerate(
            np.minimum(counts, max_total // lengths).tolist()
        )
        for power in range(max_docs.bit_length())
    ]
    is_reachable = np.arange(max_total + 1) == 0
    last_bundle = np.zeros(max_total + 1, np.int32)
    for bundle_idx in rng.permutation(len(bundles)):
        if is_reachable[budget]:
            break
        length_idx, num_docs = bundles[bundle_idx]
        num_tokens = lengths[length_idx] * num_docs
        new_totals = (
            np.flatnonzero(is_reachable[:-num_tokens] & ~is_reachable[num_tokens:])
            + num_tokens
        )
        is_reachable[new_totals], last_bundle[new_totals] = True, bundle_idx

    totals = np.flatnonzero(is_reachable)
    total = totals[np.abs(totals - budget).argmin()]
    quotas = np.zeros_like(counts)
    while total:
        length_idx, num_docs = bundles[last_bundle[total]]
        quotas[length_idx] += num_docs
        total -= lengths[length_idx] * num_docs
    return quotas


def _sampling_columns(size: Column | None, seed: int) -> list[Column]:
    num_tokens = word_count() if size is None else greatest(size.cast("long"), lit(0))
    return [
        col("source"),
        num_tokens.alias("size"),
        seeded_random("doc_id", seed).alias("draw"),
    ]


def _plan_sampling_by_length(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_passes: int, seed: int
) -> DataFrame:
    """Compute full `passes` and `last_draw`, the inclusive `draw` cutoff for an extra copy, per source and size."""
    histogram = materialize(
        doc_sizes.groupBy("source", "size").agg(count("*").alias("documents"))
    )
    source_sizes = histogram.groupBy("source").agg(
        F.sum(col("size") * col("documents")).alias("source_size")
    )
    valid_weights = weights.groupBy("source").agg(
        F.max(positive_or_null("weight")).alias("weight")
    )
    sources = materialize(
        lookup(source_sizes, valid_weights, "source", nulls_match=True).fillna(
            {"weight": 0}
        )
    )
    budgets = add_source_targets(sources, share, max_passes).selectExpr(
        "* EXCEPT (weight)",
        "int(zeroifnull(try_divide(target, source_size))) AS passes",
        "bigint(round(target - passes * source_size)) AS budget",
    )

    def add_quotas(source_histogram: pa.Table) -> pa.Table:
        source_histogram = source_histogram.sort_by("size")
        lengths = source_histogram["size"].to_numpy()
        counts = source_histogram["documents"].to_numpy()
        quotas = np.zeros_like(counts)
        if budget := source_histogram["budget"][0].as_py():
            quotas[lengths > 0] = allocate_token_budget(
                lengths[lengths > 0], counts[lengths > 0], budget, seed
            )
        return source_histogram.append_column("quota", pa.array(quotas))

    with_budgets = lookup(histogram, budgets, "source", nulls_match=True)
    output_schema = with_budgets.schema.toNullable().add("quota", "long")
    quotas = with_budgets.groupBy("source").applyInArrow(add_quotas, output_schema)
    ranked = with_window_columns(
        doc_sizes.selectExpr("source", "size", "draw", "1 AS one"),
        ["source", "size"],
        ["draw"],
        ["one"],
    )
    cutoffs = ranked.selectExpr(
        "source", "size", "one_so_far AS quota", "draw AS last_draw"
    )
    return materialize_for_join(
        lookup(quotas, cutoffs, ["source", "size", "quota"], nulls_match=True)
    )


def _with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    joined = lookup(df, plan, ["source", "size"], nulls_match=True)
    return joined.withColumn("copies", expr("passes + if(draw <= last_draw, 1, 0)"))
