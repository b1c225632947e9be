"""Language identification using a nearest-centroid classifier with several centroids per language.

Each full text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Training vectors are
clustered per language, so short texts, lists and prose can each have their own centroid. A text is assigned the
language of the centroid with the highest cosine similarity. The prediction is rejected if the text is farther from
that centroid than nearly all training texts in its cluster.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode

from weirworks.llm.arrow_text import to_list_array
from weirworks.llm.clustering import k_means
from weirworks.llm.columns import seeded_random, materialize_for_join, text_or_empty
from weirworks.operators.joins import lookup
from weirworks.operators.ordering import top_k_per_group
from weirworks.storage import materialize_with_metrics

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 14
NUM_BUCKETS = 1 << BUCKET_BITS
# The golden ratio as a 32-bit multiplier, for Fibonacci hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A centroid's threshold is COSINE_THRESHOLD_FACTOR times the OUTLIER_FRACTION quantile of its training similarities.
OUTLIER_FRACTION = 0.02
COSINE_THRESHOLD_FACTOR = 0.8

LETTER = regex.compile(r"\p{L}")
_NON_LETTERS = (string.digits + string.punctuation).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))


@dataclass(frozen=True)
class LanguageModel:
    """Per-bucket IDF weights, centroids (one per column), and each centroid's language and similarity threshold."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosines: np.ndarray

    def identify(self, text: str) -> tuple[str, float, bool]:
        """Return the nearest centroid's language, the cosine similarity, and whether it is below the threshold."""
        if not self.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0, True
        buckets, counts = count_ngrams(text)
        similarities = _normalized_tfidf(
            buckets, counts, self.idf
        ) @ self.centroids.take(buckets, axis=0)
        nearest = similarities.argmax()
        similarity = min(float(similarities[nearest]), 1.0)
        return (
            self.languages[nearest],
            similarity,
            bool(similarity < self.least_cosines[nearest]),
        )


def fit_language_model(
    documents: DataFrame,
    centroids_per_language: int = 4,
    max_texts_per_language: int = 1000,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the `text` of up to `max_texts_per_language` documents per `lang`, sampled by seed and `doc_id`.

    Rows with a null ID, a null language or no letters are ignored, and duplicate IDs count once per language. Each
    language is clustered in its own task, and the model uses 64 kB per centroid.
    """
    sampled_ids = _sample_ids_per_language(
        documents.select("doc_id", "lang").dropna().distinct(),
        max_texts_per_language,
        seed,
    )

    @arrow_udf("struct<buckets: array<bigint>, counts: array<bigint>>")
    def count_ngrams_udf(texts: pa.Array) -> pa.Array:
        buckets, counts = zip(*(count_ngrams(text.as_py()) for text in texts))
        fields = (
            to_list_array(np.concatenate(arrays), np.array(list(map(len, arrays))))
            for arrays in (buckets, counts)
        )
        return pa.StructArray.from_arrays(list(fields), ["buckets", "counts"])

    sample = documents.select("doc_id", "lang", "text").join(
        materialize_for_join(sampled_ids), ["doc_id", "lang"]
    )
    sample = sample.groupBy("doc_id", "lang").agg(F.max("text").alias("text"))
    sample = sample.filter(col("text").rlike(LETTER.pattern))
    ngrams = sample.select(
        "doc_id", "lang", count_ngrams_udf("text").alias("grams")
    ).select("doc_id", "lang", "grams.*")
    ngrams, metrics = materialize_with_metrics(ngrams, texts=count("*"))

    bucket_counts = (
        ngrams.select(explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .count()
        .toArrow()
    )
    doc_frequencies = np.bincount(
        bucket_counts["bucket"].to_numpy(),
        bucket_counts["count"].to_numpy(),
        NUM_BUCKETS,
    )
    idf = (np.log((1 + metrics["texts"]) / (1 + doc_frequencies)) + 1).astype(
        np.float32
    )

    def cluster_language(language_ngrams: pa.Table) -> pa.Table:
        return _fit_centroids(
            language_ngrams.sort_by("doc_id"), idf, centroids_per_language, seed
        )

    clusters = ngrams.groupBy("lang").applyInArrow(
        cluster_language, "lang string, centroid array<float>, least_cosine double"
    )
    clusters = clusters.toArrow().sort_by("lang")
    centroids = (
        clusters["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_BUCKETS)
    )
    return LanguageModel(
        idf,
        centroids.T.copy(),
        clusters["lang"].to_pylist(),
        clusters["least_cosine"].to_numpy(),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify the full `text`, adding `nearest_lang`, `score` (cosine similarity) and `rejected` (below threshold).

    If the text is null or has no letters, or the model is empty, the row is labeled "und", scored 0 and rejected. Ties
    are broken by language name, ascending. Duplicate rows are preserved and empty input yields empty output. Other
    columns pass through, including nulls; existing columns with the output names are overwritten.
    """
    result_type = pa.struct(
        {"nearest_lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    )

    @arrow_udf("struct<nearest_lang: string, score: double, rejected: boolean>")
    def identify_udf(texts: pa.Array) -> pa.Array:
        return pa.array([model.identify(text.as_py()) for text in texts], result_type)

    predictions = documents.withColumn("score", identify_udf(text_or_empty()))
    return predictions.withColumns(
        {name: col("score")[name] for name in result_type.names}
    )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's n-gram hash buckets and counts, ignoring case. ASCII digits and punctuation separate words."""
    words = text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()
    code_points = np.frombuffer(
        b" ".join([b"", *words, b""]).decode().encode("utf-32-le"), np.uint32
    )
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    counts = np.zeros(NUM_BUCKETS, np.int64)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ code_points[offset:]) * HASH_MULTIPLIER
        counts += np.bincount(hashes >> (32 - BUCKET_BITS), minlength=NUM_BUCKETS)
    buckets = np.flatnonzero(counts > 0)
    return buckets, counts[buckets]


def _sample_ids_per_language(
    labeled_ids: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample the `sample_size` IDs with the lowest seeded hash per language, prefiltering to keep the sort small."""
    sample_key = seeded_random("doc_id", seed)
    with_counts = lookup(
        labeled_ids,
        materialize_for_join(labeled_ids.groupBy("lang").count()),
        "lang",
        "inner",
    )
    candidates = with_counts.filter(
        (sample_key / 2.0**64 + 0.5) * col("count") <= 1.25 * sample_size + 50
    )
    return top_k_per_group(
        candidates, ["lang"], [sample_key, col("doc_id")], sample_size, "place"
    ).select("doc_id", "lang")


def _normalized_tfidf(
    buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return weights / np.sqrt(weights @ weights)


def _fit_centroids(ngrams: pa.Table, idf: np.ndarray, k: int, seed: int) -> pa.Table:
    vectors = np.zeros((len(ngrams), NUM_BUCKETS), np.float32)
    for vector, buckets, counts in zip(
        vectors, ngrams["buckets"].to_numpy(), ngrams["counts"].to_numpy()
    ):
        vector[buckets] = _normalized_tfidf(buckets, counts, idf)
    centroids = k_means(vectors, k, seed)
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    similarities = vectors @ centroids.T
    labels = similarities.argmax(axis=1)
    cluster_ids = np.unique(labels)
    thresholds = [
        COSINE_THRESHOLD_FACTOR
        * float(np.quantile(similarities[labels == i, i], OUTLIER_FRACTION))
        for i in cluster_ids
    ]
    return pa.table(
        {
            "lang": ngrams["lang"][: len(cluster_ids)],
            "centroid": list(centroids[cluster_ids]),
            "least_cosine": thresholds,
        }
    )
