"""Expressions for handling numeric values in tables where null, NaN and negative sentinels all mean "unknown"."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    greatest,
    isnan,
    least,
    lit,
    nanvl,
    pmod,
    try_divide,
    unix_micros,
    when,
)

MICROS_PER_DAY = 86_400_000_000


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: Column | str) -> Column:
    """Return the column with this exact name. A Column is returned unchanged."""
    return col(quoted(name)) if isinstance(name, str) else name


def without_nan(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(column(value), lit(None))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = column(value)
    return when(F.abs(value) < float("inf"), value)


def positive_or_null(value: Column | str) -> Column:
    """Return the value if finite and positive, otherwise null, so it is safe as a divisor or logarithm argument."""
    value = column(value)
    return when((value > 0) & (value < float("inf")), value)


def amount(value: Column | str) -> Column:
    """Prepare a length, area or volume for summing by replacing null, NaN and negative values with 0."""
    value = column(value)
    return when((value > 0) & ~isnan(value), value).otherwise(0.0)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value between `low` and `high`, inclusive. Null becomes `low`."""
    return least(greatest(value, lit(low)), lit(high))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Aggregate the non-null values into a weighted mean. Null if their weights sum to 0."""
    value, weight = column(value), column(weight)
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(column(timestamp))
    return date_from_unix_date(
        ((micros - pmod(micros, MICROS_PER_DAY)) / MICROS_PER_DAY).cast("int")
    )
