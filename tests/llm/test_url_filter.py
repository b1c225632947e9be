"""Tests for URL filtering. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from tests.llm.support import table, with_conflicting_columns
from tests.support.rows import as_dicts, assert_same_rows
from weirworks.llm.queries import URL_RULES, label_urls, url_verdicts
from weirworks.llm.url_filter import MINED_RULES_SCHEMA, classify_urls, mine_block_rules
from weirworks.operators.frames import create_small_df


def make_labelled_urls_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "url string, blocked boolean")
    )


def brute_force_rules(
    urls: list[tuple[list[str], bool]], min_count: int, min_confidence: float
) -> list[tuple]:
    """Mine reference rules of up to three tokens by counting every token combination in every URL."""
    total_counts = Counter()
    blocked_counts = Counter()
    for tokens, blocked in urls:
        itemsets = [
            frozenset(itemset)
            for size in (1, 2, 3)
            for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets if blocked else [])
    confidences = {
        itemset: blocked_counts[itemset] / total_counts[itemset]
        for itemset in blocked_counts
        if blocked_counts[itemset] >= min_count
    }
    rules = {
        itemset: confidence
        for itemset, confidence in confidences.items()
        if confidence >= min_confidence
    }
    return [
        (
            sorted(rule, key=lambda token: (total_counts[frozenset([token])], token)),
            confidence,
            blocked_counts[rule],
        )
        for rule, confidence in rules.items()
        if not any(itemset < rule and rules[itemset] >= confidence for itemset in rules)
    ]


def test_manual_rules_classify_edge_case_urls(spark):
    long_path = "/a" * 50_000
    cases = [
        (
            "http://A.Example.NET/en/X?q=/de/#f",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        (
            "https://example.com/de/1",
            "example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        (
            "https://example.com/de/1",
            "example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        ("x://org/fr/", "org", "/fr/", "org/fr/", "allow"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://É.org?u=http://a.net/", "É.org", "", None, "allow"),
        ("http://a.net/x\ny#z", "a.net", "/x\ny", "net/", "block"),
        (f"http://a.net{long_path}", "a.net", long_path, "net/", "block"),
        *((url, "", "", None, "allow") for url in ("example.net/", "", None)),
    ]
    pages_df = with_conflicting_columns(
        table(spark, "pages", [(None, case[0]) for case in cases])
    )
    classified_df = classify_urls(
        pages_df, URL_RULES, create_small_df(spark, [], MINED_RULES_SCHEMA)
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )


def test_mines_token_combination_when_single_tokens_have_low_confidence(spark):
    url_parts = product(["free", "city"], ["chips", "maps"], range(20))
    rows = [
        (f"http://{host}.test/{path}/{index}", (host, path) == ("free", "chips"))
        for host, path, index in url_parts
    ]
    rows += [("http://rare.test/", True)] * 50 + [
        (None, True),
        ("http://free.test/chips/", None),
    ]
    assert_same_rows(
        mine_block_rules(make_labelled_urls_df(spark, rows)),
        [(["host:free", "path:chips"], 1.0, 20)],
    )


def test_many_shared_tokens_do_not_cause_combinatorial_explosion(spark):
    shared_path = "/".join(a + b for a, b in product("abcdefgh", repeat=2))
    rows = [
        (
            f"http://a.test/{shared_path if index % 2 else 'home'}/{index}",
            bool(index % 2),
        )
        for index in range(60)
    ]
    assert [
        len(rule.tokens)
        for rule in mine_block_rules(make_labelled_urls_df(spark, rows)).collect()
    ] == [1] * 64


@pytest.mark.parametrize("basket_tokens", [3, 9])
def test_rules_mined_from_long_urls_match_brute_force(spark, basket_tokens):
    rng = random.Random(4)
    vocabulary = [a + b for a, b in product("abcde", repeat=2)]
    paths = [rng.sample(vocabulary, rng.choice([1, 4, 10, 20])) for _ in range(200)]
    labels = [{"aa", "cc", "ee"} <= set(path) or rng.random() < 0.1 for path in paths]
    rows = [
        (f"x://a/{'/'.join(path)}/{index}", labels[index])
        for index, path in enumerate(paths)
    ]
    tokens = [["host:a", *(f"path:{word}" for word in path)] for path in paths]
    expected = brute_force_rules(list(zip(tokens, labels)), 10, 0.75)
    assert len(expected) > 10
    mined_rules_df = mine_block_rules(
        make_labelled_urls_df(spark, rows),
        min_confidence=0.75,
        basket_tokens=basket_tokens,
    )
    assert_same_rows(mined_rules_df, expected)


def test_best_mined_rule_blocks_unless_manual_rule_matches(spark):
    mined_rules_df = create_small_df(
        spark,
        [(["host:free", "path:chips"], 0.95, 20), (["query:bet"], 0.99, 10)],
        MINED_RULES_SCHEMA,
    )
    cases = [
        ("http://FREE.test/chips", "block", "host:free & path:chips"),
        ("http://free.test/chips?bet=1", "block", "query:bet"),
        ("http://free.org/fr/chips", "allow", "host:free & path:chips"),
        ("http://free.test/maps", "allow", None),
        ("http://chips.test/free", "allow", None),
    ]
    classified_df = classify_urls(
        table(spark, "pages", [(1, case[0]) for case in cases]),
        URL_RULES,
        mined_rules_df,
    )
    assert_same_rows(classified_df.select("url", "verdict", "mined_rule"), cases)


def test_pages_inherit_document_labels(spark):
    labels_df = table(spark, "labels", [(1, 1, 0), (2, 0, 0), (3, None, 1)])
    cases = [
        ("x://a/en/1", False),
        ("x://a/2.html", True),
        ("x://a/3/", True),
        ("x://a/4", None),
        ("x://poker/", True),
    ]
    assert_same_rows(
        label_urls(table(spark, "pages", [(0, url) for url, _ in cases]), labels_df),
        cases,
    )


def test_mined_rules_block_small_fraction_of_sample_pages(spark, large_dir):
    verdicts = [
        row["verdict"]
        for row in as_dicts(url_verdicts(spark, large_dir))
        if row["rule"] is None
    ]
    assert 0 < verdicts.count("block") < len(verdicts) / 10
