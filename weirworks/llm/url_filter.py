"""URL filtering with manual rules, falling back to association rules mined from labelled URLs.

Each URL is tokenized into the words of its host, path and query. FP-growth finds frequent itemsets in the blocked URLs,
and a second pass over all labelled URLs computes their exact support and confidence. Rules that meet both thresholds
are indexed by their rarest token, so a URL is only checked against the rules indexed by its own tokens.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    when,
)

from weirworks.llm.columns import materialize_for_join
from weirworks.operators.frames import create_small_df
from weirworks.operators.joins import lookup
from weirworks.storage import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"
# `tokens` is sorted rarest first. Of the matching URLs, `support` is the number blocked and `confidence` the fraction.
MINED_RULES_SCHEMA = "tokens array<string>, confidence double, support bigint"
# Zero-padding width that fits any bigint count.
COUNT_DIGITS = 19


class ManualRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with `path`."""

    host: str
    path: str
    verdict: str


def url_host() -> Column:
    """Extract the ASCII-lowercased host of `url`, from the first :// up to a /, ? or #. Empty if there is no ://."""
    return translate(_url_part(1), string.ascii_uppercase, string.ascii_lowercase)


def url_path() -> Column:
    """Extract the path of `url`, from the end of the host up to a ? or #."""
    return _url_part(2)


def url_tokens() -> Column:
    """Tokenize `url` into distinct lowercase words, each prefixed with its URL component, as in "host:casino"."""
    parts = {"host": url_host(), "path": url_path(), "query": _url_part(3)}

    def tokenize_part(name: str) -> Column:
        words = regexp_extract_all(lower(parts[name]), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    return array_distinct(concat(*map(tokenize_part, parts)))


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_urls: int = 10,
    min_confidence: float = 0.9,
    max_rule_tokens: int = 3,
    basket_tokens: int = 9,
) -> DataFrame:
    """Mine all non-redundant association rules that predict the boolean `blocked` from `url`, as MINED_RULES_SCHEMA.

    A rule's support must reach both `min_urls` and the fraction `min_support` of all URLs. Every token of every URL is
    mined: `basket_tokens` limits FP-growth depth without changing the rules. Rows with a null URL or label are ignored.
    Duplicate URLs count once, as blocked if any of their rows is. Returns no rules if there are too few blocked URLs,
    including for empty input. Other columns are not read.
    """
    urls = (
        labelled_urls.dropna(subset=["url", "blocked"])
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    urls, metrics = materialize_with_metrics(urls, urls=count("*"))
    min_count = max(min_urls, min_support * metrics["urls"], 1)
    url_items = _extract_frequent_items(urls, metrics["urls"], min_count)

    baskets = _build_baskets(
        url_items.filter("blocked"), max_rule_tokens, basket_tokens
    )
    baskets, metrics = materialize_with_metrics(baskets, baskets=count("*"))
    if metrics["baskets"] < min_count:
        return create_small_df(labelled_urls.sparkSession, [], MINED_RULES_SCHEMA)
    itemsets = (
        FPGrowth(minSupport=(min_count - 1e-6) / metrics["baskets"])
        .fit(baskets)
        .freqItemsets
    )
    candidates = itemsets.filter(size("items") <= max_rule_tokens).select(
        _items_to_tokens("items").alias("tokens")
    )

    token_sets = url_items.groupBy("alone", "combinable")
    token_sets = token_sets.agg(
        count("*").alias("urls"), count_if("blocked").alias("hits")
    )
    token_sets = token_sets.select(
        "urls", "hits", _items_to_tokens(concat("alone", "combinable")).alias("held")
    )
    rule_stats = _join_matching_rules(token_sets, candidates).groupBy("tokens")
    rule_stats = rule_stats.agg(
        (F.sum("hits") / F.sum("urls")).alias("confidence"),
        F.sum("hits").alias("support"),
    )
    rules = rule_stats.filter(
        (col("support") >= min_count) & (col("confidence") >= min_confidence)
    )
    return _drop_redundant_rules(materialize(rules))


def classify_urls(
    pages: DataFrame, manual_rules: Sequence[ManualRule], mined_rules: DataFrame
) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, the manual `rule`, `verdict`, `mined_rule` and `confidence` per row.

    The longest matching manual rule applies, with ties going to a block rule. If none matches, a URL is blocked when it
    contains all tokens of a mined rule; the rule with the highest confidence, then support, is reported. A URL that is
    null or has no :// gets an empty host and path and is allowed. Duplicate rows are kept, ids may be null, empty input
    returns no rows, and other columns are not read.
    """
    best_rule = F.max(
        struct("confidence", "support", array_join("tokens", " & ").alias("mined_rule"))
    ).alias("best")
    matches = (
        _join_matching_rules(
            pages.select("url", url_tokens().alias("held")), mined_rules
        )
        .groupBy("url")
        .agg(best_rule)
    )
    parsed = lookup(
        pages.select("page_id", "url"), materialize_for_join(matches), "url"
    )
    parsed = parsed.withColumns({"host": url_host(), "path": url_path()}).withColumn(
        "written", _longest_matching_rule(manual_rules)
    )
    verdict = coalesce(
        "written.verdict", when(isnull("best"), ALLOW).otherwise(BLOCK)
    ).alias("verdict")
    mined_rule_columns = ["best.mined_rule", "best.confidence"]
    return parsed.select(
        "page_id", "url", "host", "path", "written.rule", verdict, *mined_rule_columns
    )


def _url_part(group_index: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), URL_PARTS_PATTERN, group_index)


def _longest_matching_rule(manual_rules: Sequence[ManualRule]) -> Column:
    matches = (
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            manual_rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _extract_frequent_items(
    urls: DataFrame, n_urls: int, min_count: float
) -> DataFrame:
    """Return each URL's `blocked` label and frequent items: tokens prefixed with their count, to sort rarest first.

    A token that occurs only in blocked URLs, or in every URL, never appears in a non-redundant multi-token rule. These
    tokens go in `alone` and the rest in `combinable`.
    """
    exploded = urls.withColumn("token", explode(url_tokens()))
    token_counts = exploded.groupBy("token").agg(
        count("*").alias("holders"), count_if("blocked").alias("blocked_holders")
    )
    frequent = token_counts.filter(col("blocked_holders") >= min_count).selectExpr(
        "token",
        f"concat(lpad(holders, {COUNT_DIGITS}, '0'), token) AS item",
        f"holders IN (blocked_holders, {n_urls}) AS is_alone",
    )
    url_items = (
        lookup(exploded, materialize_for_join(frequent), "token", "inner")
        .groupBy("url", "blocked")
        .agg(
            expr("sort_array(collect_list(item) FILTER (WHERE is_alone)) AS alone"),
            expr(
                "sort_array(collect_list(item) FILTER (WHERE NOT is_alone)) AS combinable"
            ),
        )
    )
    return materialize(url_items.drop("url"))


def _build_baskets(
    urls: DataFrame, max_rule_tokens: int, basket_tokens: int
) -> DataFrame:
    """Build small baskets of `items` per URL so that any `max_rule_tokens` of its combinable items share a basket.

    FP-growth enumerates every subset of a frequent itemset, so its cost would double with each token that long URLs
    share. Tokens are therefore split into chunks, and each combination of `max_rule_tokens` chunks is a basket (one for
    a typical URL). An itemset may appear in several baskets of a long URL, so it can be overcounted but never missed.
    """
    chunk_size = max(basket_tokens // max_rule_tokens, 1)
    n_chunks = (
        f"greatest(int(ceil(size(combinable) / {chunk_size})), {max_rule_tokens})"
    )
    baskets = urls.selectExpr(
        "combinable", "-1 AS run", "slice(combinable, 1, 0) AS items"
    )
    for remaining in range(max_rule_tokens, 0, -1):
        baskets = baskets.withColumn(
            "run", expr(f"explode(sequence(run + 1, {n_chunks} - {remaining}))")
        )
        baskets = baskets.withColumn(
            "items",
            expr(
                f"concat(items, slice(combinable, run * {chunk_size} + 1, {chunk_size}))"
            ),
        )
    singletons = urls.selectExpr(
        "explode(transform(alone, item -> array(item))) AS items"
    )
    return singletons.union(baskets.select("items").filter("size(items) > 0"))


def _items_to_tokens(items: Column | str) -> Column:
    """Sort items rarest first and strip their count prefixes to recover the tokens."""
    return transform(
        sort_array(items), lambda item: substr(item, lit(COUNT_DIGITS + 1))
    )


def _join_matching_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose `tokens` are a subset of `held`, using the rule's first token as the join key."""
    index = materialize_for_join(rules.withColumn("token", col("tokens")[0]))
    candidates = lookup(
        token_sets.withColumn("token", explode("held")), index, "token", "inner"
    )
    return candidates.filter(size(array_except("tokens", "held")) == 0)


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    subrules = _join_matching_rules(
        rules.selectExpr("tokens AS held", "confidence AS of_whole"), rules
    )
    redundant = subrules.filter(
        "size(tokens) < size(held) AND confidence >= of_whole"
    ).selectExpr("held AS tokens")
    return rules.join(redundant, "tokens", "left_anti")
