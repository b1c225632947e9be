"""Helpers for writing, reading and comparing small tables as lists of dicts."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from weirworks.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all raw tables to `folder`. Omitted tables are empty, and omitted values are null."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def write_rows(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file using the schema of the given raw table."""
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields})
        ),
        path,
    )


def read_raw_rows(data_dir: str, table_name: str) -> list[dict]:
    return read_parquet_rows(f"{data_dir}/{table_name}.parquet")


def read_parquet_rows(path: Path | str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query against the raw tables in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            # Parquet statistics exclude NaN, so without can_have_nan DuckDB would infer that there are no NaN values.
            conn.sql(
                f"FROM read_parquet('{data_dir}/{table_name}.parquet', can_have_nan = true)"
            ).create_view(table_name)
        return conn.sql(query).to_arrow_table()


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def as_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def group_rows_by(
    rows: Iterable, key: str | Callable[[Any], Hashable]
) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def amount_or_zero(value: float | None) -> float:
    """Return a length or volume for summing, treating null, NaN and negative values as zero."""
    return value if value is not None and value > 0 else 0.0


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows (tuples or dicts) match, ignoring row order and comparing floats with a tolerance."""
    actual = _sorted_tuples(actual)
    expected = _sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    rows = as_dicts(rows) if isinstance(rows, DataFrame) else rows
    return sorted(
        (
            tuple(map(_normalize_value, row.values() if isinstance(row, dict) else row))
            for row in rows
        ),
        key=_row_sort_key,
    )


def _normalize_value(value: Any) -> Any:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _row_sort_key(row: tuple) -> tuple[list[str], list[str]]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{round(value, 9) + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-8) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
