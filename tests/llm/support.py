"""Synthetic corpora and pure Python reference implementations that share no code with the operators under test."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from itertools import combinations
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from weirworks.llm.tables import SCHEMAS
from weirworks.operators.frames import create_small_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Synthetic inputs that tend to break text processing.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "x",
    "12 345",
    "\u00a0",
    "\x00\x1f",
    "😀 naïve 文字\u2028e\u0301",
    "long " * 60_000,
)

# Column and variable names the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "a",
    "block",
    "cell",
    "component_id",
    "copies",
    "digest",
    "document",
    "draw",
    "f",
    "group_size",
    "hashes",
    "host",
    "keep_id",
    "kept",
    "n_shingles",
    "node",
    "place",
    "position",
    "quality",
    "rank",
    "rule",
    "score",
    "size",
    "sketch",
    "spans",
    "target",
    "text_sha256",
    "token",
    "token_ids",
    "value",
    "weight",
    "odd.name",
)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the named corpus table's schema, padding missing trailing columns with nulls."""
    n_columns = SCHEMAS[name].count(",") + 1
    return create_small_df(
        spark, [(*row, *[None] * (n_columns - len(row))) for row in rows], SCHEMAS[name]
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "documents", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


def write_corpus(
    spark: SparkSession, output_dir: Path, **tables: Sequence[Sequence]
) -> str:
    """Write all corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name in SCHEMAS:
        table(spark, name, tables.get(name, [])).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def generate_words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def generate_prose(
    rng: random.Random, n_sentences: int, alphabet: str = string.ascii_lowercase
) -> str:
    lengths = (rng.randint(4, 14) for _ in range(n_sentences))
    return " ".join(
        " ".join(generate_words(rng, length, alphabet)).capitalize() + "."
        for length in lengths
    )


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def expected_near_duplicate_rows(
    documents: Sequence[Sequence], threshold_pct: int = 85
) -> list[tuple]:
    """Compute the expected (doc_id, n_shingles, component_id, kept) rows using all-pairs Jaccard similarity."""
    doc_shingles = [(row[0], shingle_set(row[1])) for row in documents]
    roots = {doc_id: doc_id for doc_id, _ in doc_shingles}
    for (a, set_a), (b, set_b) in combinations(
        [row for row in doc_shingles if row[0] is not None], 2
    ):
        overlap = len(set_a & set_b)
        if (
            overlap
            and roots[a] != roots[b]
            and 100 * overlap >= threshold_pct * (len(set_a) + len(set_b) - overlap)
        ):
            min_root, max_root = sorted([roots[a], roots[b]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in doc_shingles
    ]
