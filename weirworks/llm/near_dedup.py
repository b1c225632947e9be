"""Near-duplicate detection using bottom-k MinHash sketches, with every match verified on the full shingle sets.

1. Sketch each text as its k smallest shingle hashes. Exact duplicates are collapsed to one representative.
2. Build an inverted index on those hashes to find overlapping texts. Estimate each pair's Jaccard similarity from the
   bottom-k sketch of its union, and drop the dissimilar pairs.
3. Long posting lists, caused by boilerplate and large duplicate clusters, are never expanded into pairs. This can only
   miss a similar pair if long lists cover much of both sketches. Such "crowded" texts are reindexed by the rarest
   shingles of their full sets (prefix filtering), which loses no matches. Lists that are still long are kept as groups.
4. Assign candidates to groups (the `circle` column) that contain both ends of every possible edge, and compare them
   exactly in blocks of bounded size. Each block is compared with its group's representative, which resolves a duplicate
   cluster in linear time. Only texts left unmatched are compared with all blocks of their group.
5. Each block emits one edge per text rather than all pairs, and connected components merge the results across blocks.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    isnull,
    lit,
    min_by,
    pmod,
    row_number,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from weirworks.functions.values import clamp
from weirworks.llm.arrow_text import iter_slices
from weirworks.llm.columns import materialize_for_join, text_or_empty
from weirworks.llm.shingles import bottom_k_sketches, cluster_by_jaccard
from weirworks.operators.components import connected_components
from weirworks.operators.frames import union_all
from weirworks.operators.joins import flag_key_exists, lookup
from weirworks.operators.ordering import top_k
from weirworks.storage import materialize, materialize_with_metrics

# Sampling this fraction of the texts detects posting lists longer than roughly 50 times the `short_list` limit.
HOT_KEY_SAMPLE_FRACTION = 0.02
# Maximum number of hot keys to broadcast. Any further key accounts for at most about 1/100,000 of the postings.
MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity criteria and partitioning limits for near-duplicate detection.

    A pair right at the similarity threshold is missed with probability at most `miss_chance`, and more similar pairs
    far less often. The last three settings bound the work per task and do not affect the results.
    """

    similarity: float = 0.85
    shingle_words: int = 5
    sketch_size: int = 48
    miss_chance: float = 1e-9
    short_list: int = 32
    block_texts: int = 128
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or not self.least_estimate:
            raise ValueError(
                "The similarity must be above 0 and at most 1, and the sketch large enough to find it."
            )

    @property
    def fraction(self) -> Fraction:
        """The similarity threshold as a fraction, so borderline pairs are compared with exact integer arithmetic."""
        return Fraction(self.similarity).limit_denominator(10_000)

    @property
    def least_estimate(self) -> float:
        """Binomial lower bound on a similar pair's Jaccard estimate, violated with probability <= `miss_chance`."""
        k, p = self.sketch_size, self.similarity
        cdf = accumulate(
            math.comb(k, hits) * p**hits * (1 - p) ** (k - hits)
            for hits in range(k + 1)
        )
        return max(sum(tail <= self.miss_chance for tail in cdf) - 0.5, 0) / k


def find_near_duplicates(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest connected id) and a `kept` flag for each input row.

    Two texts match if the Jaccard similarity of their full shingle sets is at least `settings.similarity`. Null texts
    and texts without words match nothing. Rows with a null id also match nothing and are kept. Rows sharing an id are
    treated as one document with the matches of all its texts. Empty input returns no rows; other columns are not read.
    """
    sketched = _materialize_sketches(documents, settings)
    labeled = lookup(
        sketched.select("doc_id", "n_shingles"),
        _find_duplicate_ids(documents, sketched, settings),
        "doc_id",
    )
    return labeled.withColumns(
        {
            "component_id": coalesce("component_id", "doc_id"),
            "kept": isnull("component_id"),
        }
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, preserving all input columns regardless of their names."""
    duplicates = _find_duplicate_ids(
        documents, _materialize_sketches(documents, settings), settings
    )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _materialize_sketches(
    documents: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    sketches = documents.select(
        "doc_id", _text_digest(), _sketch_column(settings, settings.sketch_size)
    )
    return materialize(sketches.select("doc_id", "digest", "sketch.*"))


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _sketch_column(settings: NearDedupSettings, size: int | None) -> Column:
    shingle_size = settings.shingle_words

    @arrow_udf("struct<n_shingles: bigint, hashes: array<bigint>>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                bottom_k_sketches(chunk, shingle_size, size)
                for chunk in iter_slices(texts)
            ]
        )

    return compute_sketches(text_or_empty()).alias("sketch")


def _find_duplicate_ids(
    documents: DataFrame, sketched: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return `doc_id` and `component_id` for every document except the one with the smallest id in each component."""
    eligible = sketched.filter("doc_id IS NOT NULL AND n_shingles > 0")
    aggs = (first(name).alias(name) for name in ("n_shingles", "hashes"))
    sketches = eligible.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *aggs
    )
    sketches = materialize(sketches)
    canonical = sketches.filter("copies > 1").selectExpr("digest", "doc_id AS a")
    exact_edges = lookup(
        eligible.selectExpr("doc_id AS b", "digest"), canonical, "digest", "inner"
    ).select("a", "b")

    repeated_ids = (
        sketched.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    near_edges = _find_verified_edges(
        *_find_candidate_groups(documents, sketches, repeated_ids, settings), settings
    )
    components = connected_components(
        materialize(near_edges.union(exact_edges).filter("a != b").distinct())
    )
    return materialize_for_join(
        components.filter("node != component").toDF("doc_id", "component_id")
    )


def _find_candidate_groups(
    documents: DataFrame,
    sketches: DataFrame,
    repeated_ids: DataFrame,
    settings: NearDedupSettings,
) -> tuple[DataFrame, DataFrame]:
    """Return the groups of candidate duplicates and their texts, scanning `documents` only once."""
    postings = _build_inverted_index(sketches, settings)
    pairs = materialize(_find_candidate_pairs(postings, sketches, settings))
    crowded_ids = postings.filter("needed <= 0").selectExpr(
        "doc_id", "true AS is_crowded"
    )
    candidate_ids = crowded_ids.union(
        pairs.selectExpr("explode(array(x.doc_id, y.doc_id))", "false")
    )
    candidate_ids = candidate_ids.groupBy("doc_id").agg(
        F.max("is_crowded").alias("is_crowded")
    )
    candidate_ids = materialize_for_join(
        flag_key_exists(candidate_ids, "doc_id", repeated_ids, "is_repeated")
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    texts = materialize(lookup(texts, candidate_ids, "doc_id", "inner"))
    # Only rows that share an id can be identical, so deduplicate just those and avoid shuffling the other texts.
    texts = texts.filter("NOT is_repeated").union(
        texts.filter("is_repeated").distinct()
    )

    prefixes = _build_prefix_index(texts.filter("is_crowded"), settings)
    large_groups = prefixes.filter(col("length") > settings.short_list).selectExpr(
        "typical AS circle", "doc_id", "n_shingles"
    )
    pairs = pairs.union(
        _prefix_filter_pairs(prefixes.filter(col("length") <= settings.short_list))
    )
    return (
        materialize(_group_candidate_pairs(pairs).union(large_groups).distinct()),
        texts,
    )


def _build_inverted_index(
    sketches: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return postings (`value`, `is_long`, `doc_id`, `needed`) for hashes that occur in more than one sketch.

    `needed` is the number of short posting lists a text must share with a similar text, even if they share all of its
    long ones. A text that appears in fewer cannot match and is pruned. List lengths are computed in the same shuffle
    that groups the postings, and known hot keys bypass that shuffle.
    """
    postings = sketches.select(
        "doc_id", F.size("hashes").alias("retained"), explode("hashes").alias("value")
    )
    hot_keys = broadcast(_find_hot_keys(sketches, settings))
    length = count("*").over(Window.partitionBy("value"))
    with_lengths = (
        postings.join(hot_keys, "value", "left_anti")
        .withColumn("length", length)
        .filter("length > 1")
    )
    shared = union_all(
        [
            with_lengths.withColumn(
                "is_long", col("length") > settings.short_list
            ).drop("length"),
            postings.join(hot_keys, "value", "left_semi").withColumn(
                "is_long", lit(True)
            ),
        ]
    )
    by_doc = Window.partitionBy("doc_id")
    min_overlap = ceil(col("retained") * settings.least_estimate) - count_if(
        "is_long"
    ).over(by_doc)
    counts = shared.withColumns(
        {
            "needed": min_overlap,
            "in_short_lists": count_if(~col("is_long")).over(by_doc),
        }
    )
    return materialize(
        counts.filter("in_short_lists >= needed").select(
            "value", "is_long", "doc_id", "needed"
        )
    )


def _find_hot_keys(sketches: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return the most frequent hashes whose posting lists are long in a sample, and therefore in the full data.

    These are only used to reduce skew: any other long list is still detected when list lengths are computed.
    """
    hashes = sketches.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).select(
        explode("hashes").alias("value")
    )
    long_lists = (
        hashes.groupBy("value").count().filter(col("count") > settings.short_list)
    )
    return materialize(
        top_k(long_lists, "count", MAX_HOT_KEYS, ties=["value"]).select("value")
    )


def _find_candidate_pairs(
    postings: DataFrame, sketches: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return pairs (`x`, `y`) that share enough short posting lists and whose Jaccard estimate meets the cutoff."""
    pairs = (
        _posting_list_pairs(postings.filter("NOT is_long"), "needed")
        .groupBy(col("x.doc_id").alias("x_id"), col("y.doc_id").alias("y_id"))
        .agg(expr("count(*) >= min(greatest(x.needed, y.needed)) AS overlaps_enough"))
        .filter("overlaps_enough")
    )
    for side in "xy":
        side_df = sketches.selectExpr(
            f"doc_id AS {side}_id",
            f"(doc_id, n_shingles) AS {side}",
            f"hashes AS of_{side}",
        )
        pairs = pairs.join(side_df, f"{side}_id")
    union_sketch = F.slice(
        sort_array(array_union("of_x", "of_y")), 1, settings.sketch_size
    )
    estimate = F.size(
        array_intersect(union_sketch, array_intersect("of_x", "of_y"))
    ) / F.size(union_sketch)
    return pairs.filter(estimate >= settings.least_estimate).select("x", "y")


def _build_prefix_index(texts: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Index each text by its rarest shingles, so any two similar texts are guaranteed to share a posting list.

    For the rarest shingle two texts share, each text's `rarer` shingles cannot be in the intersection. This bounds the
    size of a matching text by the posting's `reach`, and a posting is pruned if no text in its list is small enough.
    The text with the fewest rarer shingles is the list's representative (`typical`).
    """
    shingles = materialize(
        texts.select(
            "doc_id", xxhash64("text").alias("version"), _sketch_column(settings, None)
        )
    )
    postings = shingles.select(
        "doc_id",
        "version",
        "sketch.n_shingles",
        explode("sketch.hashes").alias("value"),
    )
    with_doc_freq = lookup(
        postings,
        postings.groupBy("value").agg(count("*").alias("holders")),
        "value",
        "inner",
    )
    rarity_rank = (
        row_number().over(
            Window.partitionBy("doc_id", "version").orderBy("holders", "value")
        )
        - 1
    )
    numerator, denominator = settings.fraction.as_integer_ratio()
    prefixes = materialize(
        with_doc_freq.withColumn("rarer", rarity_rank)
        .filter(
            f"holders > 1 AND (n_shingles - rarer) * {denominator} >= n_shingles * {numerator}"
        )
        .withColumn(
            "reach",
            expr(
                f"(n_shingles - rarer) * {numerator + denominator} DIV {numerator} - n_shingles"
            ),
        )
    )
    list_stats = prefixes.groupBy("value").agg(
        count("*").alias("length"),
        F.min("n_shingles").alias("smallest"),
        min_by("doc_id", struct("rarer", "n_shingles", "doc_id")).alias("typical"),
    )
    return lookup(prefixes, list_stats.filter("length > 1"), "value", "inner").filter(
        "smallest <= reach"
    )


def _prefix_filter_pairs(short_lists: DataFrame) -> DataFrame:
    pairs = _posting_list_pairs(short_lists, "n_shingles", "reach")
    pairs = pairs.filter("x.n_shingles <= y.reach AND y.n_shingles <= x.reach")
    return pairs.select(*(col(side).dropFields("reach").alias(side) for side in "xy"))


def _posting_list_pairs(short_lists: DataFrame, *columns: str) -> DataFrame:
    """Expand each bounded-length posting list into all pairs (`x`, `y`), ordered by id within the pair."""
    lists = short_lists.groupBy("value").agg(
        sort_array(collect_list(struct("doc_id", *columns))).alias("list")
    )
    exploded = lists.selectExpr("list", "posexplode(list) AS (place, x)")
    return exploded.selectExpr("x", "explode(slice(list, place + 2, size(list))) AS y")


def _group_candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Group pairs by the smallest id among `x` and its neighbours, so a small cluster is compared in one pass."""
    symmetric_pairs = pairs.selectExpr("stack(2, x, y, y, x) AS (own, partner)")
    adjacency = symmetric_pairs.groupBy("own").agg(
        expr("min(least(own.doc_id, partner.doc_id)) AS circle"),
        expr("collect_set(partner) FILTER (WHERE partner > own) AS later"),
    )
    return adjacency.filter("size(later) > 0").selectExpr(
        "circle", "inline(array_append(later, own))"
    )


def _find_verified_edges(
    groups: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return edges (a, b) that span the verified matches. A group's id (`circle`) is the id of its representative."""
    block_counts = groups.groupBy("circle").agg(
        _count_blocks(lit(True), settings).alias("blocks")
    )
    members = lookup(groups, block_counts, "circle", "inner").withColumn(
        "block", pmod(xxhash64("doc_id"), "blocks")
    )
    representatives = (
        members.filter("blocks > 1")
        .selectExpr("circle", "circle AS doc_id", "blocks", "block")
        .distinct()
    )
    with_texts = union_all([members, representatives]).join(
        texts.select("doc_id", "text"), "doc_id"
    )
    results = _compare_within_blocks(with_texts, settings, keep_divided_texts=True)
    results, metrics = materialize_with_metrics(
        results, loose=expr("count_if(is_loose AND blocks > 1)")
    )
    if metrics["loose"]:
        multi_block_members = results.filter("blocks > 1 AND n_shingles IS NOT NULL")
        results = results.union(
            _compare_within_blocks(
                _build_block_pairs(multi_block_members, settings), settings
            )
        )
    return results.selectExpr("a", "doc_id AS b")


def _build_block_pairs(members: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Block unmatched and matched texts separately, then pair each unmatched block with every block in its group."""
    block_counts = members.groupBy("circle").agg(
        _count_blocks(col("is_loose"), settings).alias("loose"),
        _count_blocks(~col("is_loose"), settings).alias("settled"),
    )
    return (
        lookup(
            members,
            materialize_for_join(block_counts.filter("loose > 0")),
            "circle",
            "inner",
        )
        .selectExpr(
            "*",
            "if(is_loose, 0, loose) + pmod(xxhash64(doc_id), if(is_loose, loose, settled)) AS own",
        )
        .selectExpr(
            "*", "explode(sequence(0, loose + if(is_loose, settled, 0) - 1)) AS other"
        )
        .selectExpr("*", "greatest(own, other) * loose + least(own, other) AS block")
    )


def _count_blocks(condition: Column, settings: NearDedupSettings) -> Column:
    """Aggregate the number of blocks needed for texts matching `condition`, summing integers to stay deterministic."""
    min_weight = math.ceil(settings.block_shingles / settings.block_texts)
    weight = clamp(col("n_shingles"), min_weight, settings.block_shingles)
    return ceil(F.sum(when(condition, weight).otherwise(0)) / settings.block_shingles)


def _compare_within_blocks(
    members: DataFrame, settings: NearDedupSettings, keep_divided_texts: bool = False
) -> DataFrame:
    """Add `a`, the smallest connected id in the block, and `is_loose`, true unless connected to the representative.

    With `keep_divided_texts`, members of multi-block groups retain their `text`, so they can be compared again without
    another join to all candidate texts. Otherwise `text` is set to null.
    """

    def compare_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        roots = cluster_by_jaccard(
            block["text"].combine_chunks(), settings.shingle_words, settings.fraction
        )
        is_matched = np.isin(
            roots, roots[block["doc_id"].to_numpy() == block["circle"].to_numpy()]
        )
        keep_texts = keep_divided_texts and block["blocks"][0].as_py() > 1
        texts = (
            block["text"] if keep_texts else pa.nulls(len(block), block["text"].type)
        )
        result = block.drop_columns(["block", "text"]).append_column("text", texts)
        return result.append_column("a", block["doc_id"].take(roots)).append_column(
            "is_loose", pa.array(~is_matched)
        )

    members = members.select(
        "circle", "block", "doc_id", "n_shingles", "blocks", "text"
    )
    output_schema = members.selectExpr(
        "* EXCEPT (block)", "doc_id AS a", "false AS is_loose"
    ).schema.toNullable()
    return members.groupBy("circle", "block").applyInArrow(compare_block, output_schema)
