"""Column name normalization: a basic form used by the loaders, and strict snake_case."""

import re
import unicodedata
from collections.abc import Iterable
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, pandas_udf, replace, transform
from pyspark.sql.types import ArrayType, StringType

_QUOTES = re.compile("['\"‘’“”]")


def normalize_name(name: str) -> str:
    """Lower-case a name and turn each space into an underscore: "Capacity (MW)" gives "capacity_(mw)"."""
    return name.lower().replace(" ", "_")


def normalize_header(names: Column) -> Column:
    """Apply the `normalize_name` rule to every name in an array column."""
    return transform(names, lambda name: replace(lower(name), lit(" "), lit("_")))


def snake_name(name: str) -> str:
    """Convert a name to ASCII snake_case starting with a letter: "% Built" becomes "percent_built"."""
    expanded = _QUOTES.sub("", name).replace("%", " percent ").replace("#", " number ")
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", expanded)
        if unicodedata.category(char) != "Mn"
    )
    words = "".join(
        (
            f" {char}"
            if char.isupper()
            and (prev_char.islower() or (prev_char.isupper() and next_char.islower()))
            else char
        )
        for prev_char, char, next_char in zip(
            f" {unaccented}", unaccented, f"{unaccented[1:]} "
        )
    )
    snake = re.sub("[^a-z0-9]+", "_", words.lower()).strip("_")
    return snake if snake[:1].isalpha() else f"x{snake}"


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Make names unique from left to right by appending the first unused suffix (_2, _3, ...) to duplicates."""
    last_suffix: dict[str, int] = {}
    for name in names:
        candidate = name
        while candidate in last_suffix:
            last_suffix[name] += 1
            candidate = f"{name}_{last_suffix[name]}"
        last_suffix[candidate] = 1
    return list(last_suffix)


@pandas_udf(ArrayType(StringType()))
def snake_header(headers: pd.Series) -> pd.Series:
    """Convert each header in an array column to unique snake_case names."""
    to_snake_case = cache(snake_name)
    return headers.map(
        lambda names: deduplicate_names(map(to_snake_case, names)), na_action="ignore"
    )
