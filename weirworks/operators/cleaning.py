"""Generic data cleaning steps. Each is a projection: no shuffle, and other columns pass through unchanged."""

import math
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    nullif,
    struct,
    trim,
    when,
)

from weirworks.functions.names import normalize_name, snake_name, deduplicate_names
from weirworks.functions.text import (
    DATE_FORMATS,
    MISSING_CODE,
    first_number,
    parse_date,
)
from weirworks.functions.values import column, quoted, without_nan


def clean_names(table: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces with underscores. Raises ValueError if the new names collide."""
    return _with_column_names(table, [normalize_name(name) for name in table.columns])


def snake_case_columns(table: DataFrame) -> DataFrame:
    """Rename columns to unique snake_case names."""
    return table.toDF(*deduplicate_names(snake_name(name) for name in table.columns))


def rename_columns(table: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns, typically to align a join key. Ignores missing columns and raises ValueError on a collision."""
    return _with_column_names(
        table, [renames.get(name, name) for name in table.columns]
    )


def sentinel_to_null(
    table: DataFrame, keep: Collection[str] = (), sentinel: int = MISSING_CODE
) -> DataFrame:
    """Replace the missing-value sentinel with null, except in the `keep` columns, where it is a valid value.

    Only exact matches are replaced: the number in numeric columns, and its string form in string columns.
    """
    columns = [quoted(name) for name in table.columns if name not in keep]
    return table.replace(sentinel, None, columns).replace(str(sentinel), None, columns)


def nan_to_null(table: DataFrame) -> DataFrame:
    """Replace NaN with null. NaN would otherwise sort above every number and propagate through sums and means."""
    float_columns = [
        quoted(name)
        for name, data_type in table.dtypes
        if data_type in ("float", "double")
    ]
    return table.replace(math.nan, None, float_columns) if float_columns else table


def cast_to_string(
    table: DataFrame, columns: Sequence[str], null_as: str | None = None
) -> DataFrame:
    """Cast columns to string, e.g. so that a dam named 1990 is not numeric. Nulls are kept unless `null_as` is given."""
    return table.withColumns(
        {name: coalesce(column(name).cast("string"), lit(null_as)) for name in columns}
    )


def normalize_dates(
    table: DataFrame, columns: Sequence[str], formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Parse string columns as dates, using the first matching format."""
    return table.withColumns({name: parse_date(name, formats) for name in columns})


def strip_units(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value in the given string columns with the first number it contains."""
    return table.withColumns({name: first_number(name) for name in columns})


def cast_to_trimmed_string(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to string, trim spaces and replace empty strings with null. Missing columns are added as null."""
    values = {
        name: column(name) if name in table.columns else lit(None) for name in columns
    }
    trimmed = {name: trim(value.cast("string")) for name, value in values.items()}
    return table.withColumns(
        {name: nullif(text, lit("")) for name, text in trimmed.items()}
    )


def parse_text_columns(
    table: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Replace each string column named in `parsers` with its parsed values."""
    return table.withColumns(
        {name: parse(column(name)) for name, parse in parsers.items()}
    )


def unreadable_cells(
    table: DataFrame,
    id_columns: Sequence[str],
    parsers: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return the `id_columns`, `column_name` and `text` of each non-null cell that `parse_text_columns` parses to null."""
    cells = (
        struct(
            lit(name).alias("column_name"),
            when(parse(column(name)).isNull(), column(name)).alias("text"),
        )
        for name, parse in parsers.items()
    )
    return table.select(
        *map(column, id_columns),
        inline(F.filter(array(*cells), lambda cell: cell["text"].isNotNull())),
    )


def to_long(
    table: DataFrame, id_columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot numeric measures into `variable` and `value` columns, keeping rows with missing values."""
    unpivoted = table.unpivot(
        list(map(quoted, id_columns)), list(map(quoted, measures)), "variable", "value"
    )
    return unpivoted.withColumn("value", without_nan(col("value").cast("double")))


def _with_column_names(table: DataFrame, names: Sequence[str]) -> DataFrame:
    duplicates = sorted(
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    )
    if duplicates:
        raise ValueError(f"Column names collide: {', '.join(duplicates)}")
    return table.toDF(*names)
