"""Schemas and reader for the corpus tables, each stored in a data directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from weirworks.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the columns declared in a corpus table's schema, keeping their stored types."""
    columns = (field.split()[0] for field in SCHEMAS[name].split(","))
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)
