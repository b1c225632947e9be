"""Helpers for capturing and inspecting the physical plans of a job's intermediate steps."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def formatted_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write inside the `with` block, including scratch tables."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(formatted_plan(writer._df))
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


def shuffle_keys(plan: str, column_pattern: str = r"\w+") -> list[str]:
    """Return the first partition key of each shuffle with a column matching `column_pattern` (default: any)."""
    return re.findall(
        rf"\b{column_pattern}#.*\nArguments: hashpartitioning\((\w+)", plan
    )
