"""Queries that run each corpus operator on the full tables in a data directory and summarise the results."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    sha2,
    size,
    transform,
)

from weirworks.llm import (
    bpe,
    exact_dedup,
    language,
    mixing,
    near_dedup,
    neighbours,
    pii,
    quality,
    threads,
    url_filter,
)
from weirworks.llm.boosting import BoostedTrees
from weirworks.llm.columns import assign_fold
from weirworks.llm.pii_examples import generate_synthetic_examples
from weirworks.llm.pii_spans import PII_KINDS
from weirworks.llm.tables import read_corpus_table
from weirworks.llm.url_filter import ALLOW, BLOCK, ManualRule
from weirworks.operators.frames import repartition_if_small
from weirworks.operators.joins import lookup

SOURCE_WEIGHTS = (5, 2, 1)
RANKS_FILE = "byte_bpe_50k.tiktoken"
QUERY_ID_INTERVAL = 50

URL_RULES = (
    ManualRule("net", "/", BLOCK),
    ManualRule("example.net", "/en/", ALLOW),
    ManualRule("example.com", "/de/", BLOCK),
    ManualRule("org", "/fr/", ALLOW),
)
# Keywords common in the hostnames of gambling, adult, drug-selling and advertising sites.
BLOCKED_HOST_KEYWORDS = (
    "casino",
    "poker",
    "bets",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "spam",
    "ads",
)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's well-formed PII spans, plus all spans to redact."""
    model = pii.fit_span_model(generate_synthetic_examples(spark))
    detections = pii.find_personal_data(
        read_corpus_table(spark, data_dir, "documents"), model
    )
    certain_spans = F.filter("spans", lambda span: span["is_certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(_format_spans(certain_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        digest,
        _format_spans(col("spans")).alias("spans"),
    )


def threaded_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML, in reply order and with quoted text removed."""
    return threads.format_chats(
        threads.thread_messages(read_corpus_table(spark, data_dir, "conversations"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. A fifth of the documents are held out of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = quality.score_quality(
        repartition_if_small(documents), fit_corpus_quality_model(documents, data_dir)
    )
    predicted = (col("score") >= quality.MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def fit_corpus_quality_model(documents: DataFrame, data_dir: str) -> BoostedTrees:
    """Fit the quality classifier on `documents` using the labels in `data_dir`, excluding the holdout set."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return quality.fit_quality_model(documents, labels.filter(~_is_quality_holdout()))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix with round-robin source weights."""
    documents = read_corpus_table(spark, data_dir, "documents")
    mix_plan = mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = load_corpus_vocabulary(tokenizer_dir)
    encoded = bpe.encode_texts(
        repartition_if_small(read_corpus_table(spark, data_dir, "documents")),
        vocabulary,
    )

    @arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in token_ids
            ]
        )

    return bpe.decode_tokens(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def load_corpus_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from a local directory, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document kept by exact deduplication."""
    return exact_dedup.find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Search all embeddings for the k nearest neighbours of each one whose id is a multiple of QUERY_ID_INTERVAL."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(col("vec_id") % QUERY_ID_INTERVAL == 0)
    return neighbours.search(neighbours.build_index(embeddings, k), query_vectors, k)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the manual rules, falling back to rules mined from `label_urls`."""
    pages = read_corpus_table(spark, data_dir, "pages")
    mined_rules = url_filter.mine_block_rules(
        label_urls(pages, read_corpus_table(spark, data_dir, "labels"))
    )
    return url_filter.classify_urls(pages, URL_RULES, mined_rules).drop("url")


def label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each page's `url` with a `blocked` label, which is null if unknown.

    Pages have no labels of their own. A page is labelled blocked if its host contains a blocked keyword, or if the
    document whose id ends its path is labelled low quality or toxic.
    """
    doc_id = regexp_extract(url_filter.url_path(), r"/([0-9]+)[^/0-9]*/?$", 1).try_cast(
        "long"
    )
    is_blocked_host = arrays_overlap(
        url_filter.url_tokens(), lit([f"host:{word}" for word in BLOCKED_HOST_KEYWORDS])
    )
    labelled = lookup(
        pages.select("page_id", "url", doc_id.alias("doc_id")), labels, "doc_id"
    )
    return labelled.select(
        "url",
        (is_blocked_host | (col("quality") == 0) | (col("toxic") == 1)).alias(
            "blocked"
        ),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document in its near-duplicate cluster."""
    return near_dedup.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was rejected. A third are held out of training."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", assign_fold("doc_id", 3) == 1
    )
    model = language.fit_language_model(documents.filter("NOT held_out"))
    predictions = language.identify_languages(repartition_if_small(documents), model)
    return predictions.selectExpr(
        "doc_id", "held_out", "nearest_lang AS lang_pred", "score", "rejected"
    )


def _is_quality_holdout() -> Column:
    return assign_fold("doc_id", 5) == 0


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated kind:start:end entries, ordered by kind and then by start."""

    def filter_by_kind(kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    by_kind = concat(*map(filter_by_kind, PII_KINDS))
    return concat_ws(
        ",",
        transform(
            by_kind, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
    )
