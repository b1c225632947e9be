"""Document quality classifier using histogram gradient-boosted trees on full-text statistics.

The features describe structure rather than vocabulary, so one model serves many languages. They are computed on the
executors, the model is trained on a bounded sample of labelled documents, and scoring needs no shuffle.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from weirworks.llm.arrow_text import (
    TokenizedTexts,
    to_list_array,
    flatten_bytes,
    split_lines,
    offsets_of,
    iter_slices,
    split_words,
)
from weirworks.llm.boosting import BoostedTrees, fit_boosted_trees, logistic
from weirworks.llm.columns import seeded_random, text_or_empty

MIN_QUALITY_SCORE = 0.3

# Each byte class yields one feature: the fraction of a text's bytes in that class.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "quotes_and_brackets": b"\"'()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
PART_STATISTICS = (
    "log_count",
    "mean_bytes",
    "distinct",
    "commonest",
    "echoed",
    "ending_a_sentence",
)
STATISTICS = (
    "log_bytes",
    *BYTE_CLASSES,
    *(
        f"{part}_{statistic}"
        for part in ("words", "lines")
        for statistic in PART_STATISTICS
    ),
)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    seed: int = 0,
) -> BoostedTrees:
    """Train a model to predict the `quality` label (0 or 1) from document `text`, joining on `doc_id`.

    Samples at most `max_training_rows` labelled ids using `seed`. Labels with a null id, no matching document or a
    value other than 0 or 1 are ignored. Duplicate ids count once, with their labels averaged. A model trained on no
    labels scores everything 0.5.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    sampled_labels = mean_labels.orderBy(seeded_random("doc_id", seed), "doc_id").limit(
        max_training_rows
    )

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        statistics = np.concatenate(
            [text_statistics(batch) for batch in iter_slices(texts)]
        )
        return to_list_array(statistics.ravel(), np.full(len(texts), len(STATISTICS)))

    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id", "quality", extract_features(text_or_empty()).alias("statistics")
        )
        .groupBy("doc_id", "quality")
        .agg(F.max("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_boosted_trees(features, examples["quality"].to_numpy())


def score_quality(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add `score`, the predicted probability that the full `text` would be labelled high quality.

    Null text is scored as empty, and identical texts get identical scores. Duplicate rows are kept, and empty input
    returns no rows. Other columns pass through, including nulls; an existing `score` column is replaced.
    """
    return documents.withColumn("score", _quality_score(model))


def drop_low_quality(
    documents: DataFrame, model: BoostedTrees, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose `score_quality` score is at least `min_score`."""
    return documents.filter(_quality_score(model) >= min_score)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of STATISTICS per text. All values are 0 for an empty text."""
    data, lengths = flatten_bytes(texts)
    byte_counts = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(data, offsets_of(lengths)[1:-1])
        ]
    )
    ratios = [
        byte_counts[:, list(members)].sum(axis=1) / np.maximum(lengths, 1)
        for members in BYTE_CLASSES.values()
    ]
    word_stats = _part_statistics(split_words(texts), len(texts))
    line_stats = _part_statistics(split_lines(texts), len(texts))
    return np.column_stack([np.log1p(lengths), *ratios, *word_stats, *line_stats])


def _part_statistics(parts: TokenizedTexts, n_texts: int) -> list[np.ndarray]:
    """Compute PART_STATISTICS for each text. All but the first are normalised by its word or line count."""
    rows, ids, distinct_parts = parts
    data, lengths = flatten_bytes(distinct_parts)
    ends_sentence = np.isin(data[offsets_of(lengths)[1:] - 1], list(b".?"))
    keys = rows.astype(np.int64) << 32 | ids
    distinct_keys, frequencies = np.unique(keys, return_counts=True)
    max_frequencies = np.zeros(n_texts, np.int64)
    np.maximum.at(max_frequencies, distinct_keys >> 32, frequencies)
    totals = [
        np.bincount(rows, lengths[ids], n_texts),
        np.bincount(distinct_keys >> 32, minlength=n_texts),
        max_frequencies,
        np.bincount(rows[1:][keys[1:] == keys[:-1]], minlength=n_texts),
        np.bincount(rows[ends_sentence[ids]], minlength=n_texts),
    ]
    counts = np.bincount(rows, minlength=n_texts)
    return [np.log1p(counts), *(total / np.maximum(counts, 1) for total in totals)]


def _quality_score(model: BoostedTrees) -> Column:
    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    logistic(model.log_odds(text_statistics(batch)))
                    for batch in iter_slices(texts)
                ]
            )
        )

    return score_texts(text_or_empty())
