"""Finding and redacting e-mail addresses, IP addresses, card numbers and phone numbers.

Generators propose overlapping candidates (`pii_spans`). Well-formed ones that pass their kind's check are certain.
Boosted trees score the others from their format and context, and a threshold per kind, calibrated on held-out
examples, selects those to redact. The fitted trees become a SQL expression, so only built-in functions see the texts.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline_outer

from weirworks.llm.boosting import BoostedTrees, fit_boosted_trees, logistic
from weirworks.llm.columns import assign_fold, seeded_random
from weirworks.llm.pii_spans import (
    FEATURES,
    GENERATORS,
    PII_KINDS,
    bind,
    candidates,
    prefix_scan,
)

CALIBRATION_FOLDS = 3
# Taking a substring costs time in proportion to its offset, so long texts are first cut into blocks of this length.
BLOCK_CHARACTERS = 1024

_CERTAINTY_CASES = " ".join(
    f"WHEN {number} THEN {generator.certain}"
    for number, generator in enumerate(GENERATORS)
)
IS_CERTAIN_SQL = f"CASE f.generator {_CERTAINTY_CASES} END"


@dataclass(frozen=True)
class SpanModel:
    """Trees that score a candidate, and for each kind the score that a candidate has to exceed."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_span_model(
    annotated: DataFrame,
    precision: float = 0.97,
    max_training_spans: int = 50_000,
    seed: int = 0,
) -> SpanModel:
    """Learn from rows with `doc_id`, `text` and its true `spans` (kind, start, end), null meaning none.

    At most `max_training_spans` candidates are used, drawn by the seed. Those of a third of the documents are held out,
    and each kind gets the lowest threshold from a half up at which its uncertain ones reach `precision`. A kind that
    never does, as when there are no examples, adds nothing to the certain spans.
    """
    is_true = "exists(spans, known -> known.kind = f.kind AND known.start = f.start AND known.end = f.end)"
    described = f"""transform({_drop_covered_spans(candidates(), IS_CERTAIN_SQL, covers=IS_CERTAIN_SQL)}, f -> named_struct(
        'kind', f.kind, 'is_certain', {IS_CERTAIN_SQL}, 'is_true', ({is_true}) IS TRUE,
        'features', array({", ".join(FEATURES)})))"""
    examples = annotated.select(
        seeded_random("doc_id", seed).alias("draw"),
        assign_fold("doc_id", CALIBRATION_FOLDS).eqNullSafe(0).alias("is_held_out"),
        inline_outer(expr(_bind_text(described))),
    )
    rows = (
        examples.filter("kind IS NOT NULL")
        .orderBy(*examples.columns)
        .limit(max_training_spans)
        .collect()
    )
    features = np.array([row.features for row in rows], float).reshape(
        -1, len(FEATURES)
    )
    flags = np.array(
        [(row.is_held_out, row.is_certain, row.is_true) for row in rows], bool
    ).reshape(-1, 3)
    kinds, (is_held_out, is_certain, is_true) = (
        np.array([row.kind for row in rows], str),
        flags.T,
    )

    trees = fit_boosted_trees(
        features[~is_held_out],
        (is_true | is_certain)[~is_held_out],
        trees=40,
        learning_rate=0.3,
    )
    scores = logistic(trees.log_odds(features))
    tested = {kind: is_held_out & ~is_certain & (kinds == kind) for kind in PII_KINDS}
    return SpanModel(
        trees,
        {
            kind: _calibrate_threshold(scores[own], is_true[own], precision)
            for kind, own in tested.items()
        },
    )


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add `spans`, each with `start`, `end`, `kind`, `is_certain` and `score`, in order, for the whole `text`.

    Certain spans all stay, even if they overlap. Another span goes if a selected one covers it; of two with the same
    extent the higher score stays. A null or empty text has no spans. Repeated rows stay and an empty table stays empty.
    Other columns pass through, null or not; one named `spans` is replaced.
    """
    scored = f"""transform({candidates()}, f -> named_struct(
        'start', f.start, 'end', f.end, 'kind', f.kind, 'is_certain', {IS_CERTAIN_SQL},
        'score', 1 / (1 + exp(-{model.trees.log_odds_sql(FEATURES)}))))"""
    thresholds = " ".join(
        f"WHEN '{kind}' THEN {threshold}D"
        for kind, threshold in model.thresholds.items()
    )
    selected = (
        f"filter({scored}, f -> f.is_certain OR f.score > CASE f.kind {thresholds} END)"
    )
    spans = _drop_covered_spans(
        selected, is_certain="f.is_certain", covers="true", merit="f.score"
    )
    return documents.withColumn("spans", expr(_bind_text(spans)))


def redact(found: DataFrame) -> DataFrame:
    """Replace the `spans` in `text` by their kinds, as in <EMAIL>. Overlapping ones become one; null stays null."""

    def between(start: str, end: str) -> str:
        numbers = f"sequence({start} DIV {BLOCK_CHARACTERS}, ({end} - 1) DIV {BLOCK_CHARACTERS})"
        around = f"array_join(transform({numbers}, number -> blocks[int(number)]), '')"
        return f"if({start} < {end}, substr({around}, {start} % {BLOCK_CHARACTERS} + 1, {end} - {start}), '')"

    piece = f"if(f.start < reached[n], '', concat({between('reached[n]', 'f.start')}, '<', upper(f.kind), '>'))"
    joined = f"concat(array_join(transform(spans, (f, n) -> {piece}), ''), substr(text, array_max(reached) + 1))"
    joined = bind(
        "reached", prefix_scan("array_prepend(spans.end, 0)", "greatest"), joined
    )
    joined = bind(
        "blocks",
        f"regexp_extract_all(text, '(?s).{{1,{BLOCK_CHARACTERS}}}', 0)",
        joined,
    )
    return found.withColumn("text", expr(f"if(size(spans) > 0, {joined}, text)"))


def _bind_text(expression: str) -> str:
    return bind("text", "coalesce(string(text), '')", expression)


def _drop_covered_spans(
    spans: str, is_certain: str, covers: str, merit: str = "0"
) -> str:
    """SQL for the spans `f` in order, without the uncertain ones that lie within one for which `covers` holds."""
    key = f"named_struct('start', f.start, 'short', -f.end, 'unsure', NOT {is_certain}, 'weak', -{merit}, 'f', f)"
    reached = prefix_scan(
        f"array_prepend(transform(ordered, f -> if({covers}, f.end, 0)), 0)", "greatest"
    )
    remaining = bind(
        "reached",
        reached,
        f"filter(ordered, (f, n) -> {is_certain} OR f.end > reached[n])",
    )
    return bind("ordered", f"sort_array(transform({spans}, f -> {key})).f", remaining)


def _calibrate_threshold(
    scores: np.ndarray, is_true: np.ndarray, precision: float
) -> float:
    for threshold in np.linspace(0.5, 1, 200, endpoint=False):
        if (scores > threshold).any() and is_true[
            scores > threshold
        ].mean() >= precision:
            return float(threshold)
    return 1.0
