"""Corpus pipeline from raw documents to token IDs: quality filtering, exact and near dedup, source mixing, encoding.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus table directory, and processes the full output of
the previous stage. All stages except the last preserve the input columns, regardless of column names or null values.
Null text is treated as empty, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from weirworks.llm import bpe, exact_dedup, mixing, near_dedup, quality, queries
from weirworks.sources.tables import table_path
from weirworks.storage import resolve_output_folder, scratch_scope

NEAR_DEDUP_SETTINGS = near_dedup.NearDedupSettings(similarity=0.8, shingle_words=5)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in `sf_dir`.

    Identical rows get the same prediction. If there are no labels, all rows are kept.
    """
    return quality.drop_low_quality(
        docs, queries.fit_corpus_quality_model(docs, sf_dir)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest ID even if that row is itself duplicated."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each connected component of near duplicates (similarity >= 0.8).

    Rows with a null ID or no words are kept.
    """
    return near_dedup.drop_near_duplicates(docs, NEAR_DEDUP_SETTINGS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. Each document appears zero to three times."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return `doc_id`, `lang`, `source`, `n_tokens` and `token_ids`."""
    encoded_df = bpe.encode_texts(docs, queries.load_corpus_vocabulary())
    return encoded_df.selectExpr(
        "doc_id", "lang", "source", "bigint(size(token_ids)) AS n_tokens", "token_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage's output is written as Parquet to `out_dir/<stage name>`, which must not already exist, and read back as
    the next stage's input. `out_dir` defaults to a new directory on shared storage. A stage's intermediate tables are
    deleted as soon as its output is written.
    """
    output_root = resolve_output_folder(spark, out_dir, "corpus_pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
