"""Tests for mixing sources to target weights."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    table,
    with_conflicting_columns,
)
from tests.support.rows import as_dicts, assert_same_rows, group_rows_by, read_raw_rows
from weirworks.llm.mixing import (
    assign_cyclic_weights,
    allocate_token_budget,
    mix_sources,
    plan_mix,
    add_source_targets,
)
from weirworks.llm.queries import source_mix
from weirworks.operators.frames import create_small_df


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 4), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_allocation_minimizes_budget_error(histogram, fraction):
    lengths, counts = map(np.array, zip(*sorted(histogram.items())))
    budget = round(fraction * (lengths @ counts))
    allocation = allocate_token_budget(lengths, counts, budget)
    assert (0 <= allocation).all() and (allocation <= counts).all()
    candidates = product(*(range(count + 1) for count in counts))
    assert abs(lengths @ allocation - budget) == min(
        abs(lengths @ candidate - budget) for candidate in candidates
    )


def test_large_allocation_is_exact_and_preserves_length_distribution():
    lengths = np.arange(1, 5001)
    counts = 10**10 // lengths**2 + 1
    allocation = allocate_token_budget(
        lengths, counts, budget := int(lengths @ counts) // 3
    )
    assert lengths @ allocation == budget
    assert allocation[2500:].sum() / counts[2500:].sum() == pytest.approx(
        1 / 3, rel=0.01
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = table(
        spark,
        "documents",
        [(1, "", "", source) for source in ("a", None, "😀", "Z", "\uffee", "a")],
    )
    assert_same_rows(
        assign_cyclic_weights(docs_df, (5, 2, 1)),
        zip(["Z", "a", "\uffee", "😀", None], [5.0, 2.0, 1.0] * 2),
    )


def test_caps_targets_and_redistributes_excess(spark):
    rows = [(10, 5.0), (190, 2.0), (800, 1.0), (0, 5.0)]
    sources_df = create_small_df(spark, rows, "source_size bigint, weight double")
    assert [
        row.target for row in add_source_targets(sources_df, 1, 3).collect()
    ] == pytest.approx([30, 570, 400, 0])
    assert [
        row.target for row in add_source_targets(sources_df, 9, 3).collect()
    ] == pytest.approx([30, 570, 2400, 0])


def test_handles_edge_cases_and_skewed_document_lengths(cluster_like):
    rng = random.Random(2)
    rows = [(doc_id, "same five words each time", None, "big") for doc_id in range(600)]
    rows += [
        (doc_id, "w " * rng.randint(1, 40), None, ("big", None, "mid")[doc_id % 3])
        for doc_id in range(600, 900)
    ]
    rows += [
        (900, "so rare", None, "tiny"),
        (900, "so rare", None, "tiny"),
        (None, None, None, "tiny"),
    ]
    rows += [(None, text, None, "unweighted") for text in EDGE_CASE_TEXTS]
    docs_df = with_conflicting_columns(table(cluster_like, "documents", rows))
    weights = [
        ("big", 1.0),
        (None, 2.0),
        ("mid", 1.0),
        ("tiny", 1.0),
        ("absent", 9.0),
        ("unweighted", None),
    ]
    weights = create_small_df(cluster_like, weights, "source string, weight double")

    plan = as_dicts(plan_mix(docs_df, weights, share=0.1))
    assert len(plan) == len(rows)
    for group in group_rows_by(plan, "source").values():
        assert sum(row["size"] * row["copies"] for row in group) == pytest.approx(
            group[0]["target"], abs=0.5
        )
    copies = {
        source: {row["copies"] for row in group}
        for source, group in group_rows_by(plan, "source").items()
    }
    assert copies == {
        "big": {0, 1},
        "mid": {0, 1},
        None: {1, 2},
        "tiny": {3},
        "unweighted": {0},
    }

    mixed_df = mix_sources(docs_df.repartition(3), weights, share=0.1)
    assert mixed_df.columns == docs_df.columns
    expected = Counter(
        (row["doc_id"], "mine") for row in plan for _ in range(row["copies"])
    )
    assert (
        Counter((row["doc_id"], row["size"]) for row in as_dicts(mixed_df)) == expected
    )


def test_every_source_meets_target_on_sample_data(spark, sample_dir):
    sizes = {
        row["doc_id"]: len(WORD_PATTERN.findall(row["text"] or ""))
        for row in read_raw_rows(sample_dir, "documents")
    }
    mix = as_dicts(source_mix(spark, sample_dir))
    assert {row["doc_id"]: row["size"] for row in mix} == sizes
    assert all(row["taken"] <= 3 * row["size"] for row in mix)
    groups = group_rows_by(mix, "source").values()
    assert sum(group[0]["target"] for group in groups) == pytest.approx(
        sum(sizes.values())
    )
    assert all(
        sum(row["taken"] for row in group)
        == pytest.approx(group[0]["target"], rel=1e-3)
        for group in groups
    )
