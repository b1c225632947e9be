"""Parse numbers, dates and join keys from manually entered text. Unparseable input returns null and never raises."""

import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    regexp_substr,
    replace,
    rint,
    trim,
    try_to_date,
    when,
)
from pyspark.sql.types import StringType

from weirworks.functions.values import column, finite_or_null

# Sentinel that the source datasets use for a missing value.
MISSING_CODE = -99

DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")


def clean_text(text: Column | str) -> Column:
    """Trim surrounding spaces and convert empty strings and the missing-value sentinel to null."""
    trimmed = trim(column(text))
    return when(~trimmed.isin("", str(MISSING_CODE)), trimmed)


def normalize_text_key(text: Column | str) -> Column:
    """Build a trimmed, lowercase join key. Accents and spelling are preserved."""
    return lower(clean_text(text))


def folded_key(text: Column | str) -> Column:
    """Build an unaccented, lowercase alphanumeric key, so "São Dravel" matches "SAO-DRAVEL". Null if empty."""
    text = column(text)
    decomposed = _normalize_nfd_udf(when(text != str(MISSING_CODE), text))
    return nullif(regexp_replace(lower(decomposed), r"[^\p{L}\p{Nd}]+", ""), lit(""))


def _canonical_decomposition(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFD")


# Spark has no Unicode normalization. Mark the UDF nondeterministic so filters on the key do not re-evaluate it.
_normalize_nfd_udf = arrow_udf(
    _canonical_decomposition, StringType()
).asNondeterministic()


def first_number(text: Column | str) -> Column:
    """Extract the first number, ignoring thousands separators and other text: "c. 1,250.5 Mcm" becomes 1250.5."""
    without_commas = replace(column(text), lit(","))
    # Adding zero turns -0.0 into 0.0.
    return (
        _extract_number(without_commas, r"-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)", "double")
        + 0.0
    )


def parse_decimal(text: Column | str) -> Column:
    """Parse the entire string as a finite double, allowing an exponent and surrounding spaces."""
    return finite_or_null(
        _extract_number(
            text,
            r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z",
            "double",
        )
    )


def parse_int(text: Column | str) -> Column:
    """Parse a whole number as an int, accepting decimal forms such as a spreadsheet's "2030.0"."""
    number = parse_decimal(text)
    return when(number == rint(number), number.try_cast("int"))


def parse_integer(text: Column | str, data_type: str) -> Column:
    """Parse digits with an optional minus sign and ".0" suffix as the given integer type. Null on overflow."""
    return regexp_substr(column(text), lit(r"\A-?[0-9]+(?=(?:\.0)?\z)")).try_cast(
        data_type
    )


def parse_year(text: Column | str) -> Column:
    """Parse a year of exactly four digits, optionally followed by ".0"."""
    return _extract_number(text, r"\A[0-9]{4}(?=(?:\.0)?\z)", "int")


def parse_date(text: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first of the numeric `formats` that matches the entire string, with exact field widths."""
    trimmed = trim(column(text))
    candidates = []
    for date_format in formats:
        pattern = re.sub(
            "[yMd]", "[0-9]", re.escape(date_format).replace("yyyy", "(?!0000)yyyy")
        )
        candidates.append(
            when(trimmed.rlike(rf"\A{pattern}\z"), try_to_date(trimmed, date_format))
        )
    return coalesce(*candidates)


def _extract_number(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast the first regex match to a number. Matching first avoids the cost of an exception per failed `try_cast`."""
    return regexp_substr(column(text), lit(pattern)).cast(data_type)
