"""Parse CSV files stored as strings, one file per row, using regular expressions instead of Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    sequence,
    size,
    split,
    substr,
    transform,
    when,
    zeroifnull,
)

from weirworks.functions.names import normalize_header, snake_header
from weirworks.sources.deliveries import header_rejection_reason

TOO_MANY_FIELDS = "more fields than the header has"
RECORDS_PER_CHUNK = 2_000

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields. A quote opens a quoted
# field only at the start of the field.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def extract_raw_headers(files: DataFrame) -> DataFrame:
    """Return `file_id` and `raw_header`, the unquoted fields of the first non-empty record. Skip empty files."""
    first_record = regexp_substr(_strip_byte_order_mark("csv_text"), lit(_RECORD))
    headers_df = files.select(
        "file_id", explode(array(first_record)).alias("record")
    ).dropna()
    return headers_df.select(
        "file_id", _split_fields(col("record")).alias("raw_header")
    )


def parse_csv_files(files: DataFrame, snake_case: bool = False) -> DataFrame:
    """Convert each file's `csv_text` to the parsed schema described in `deliveries`, numbering records from 1.

    Empty lines are skipped, short records omit their trailing cells and records with too many fields are rejected.
    Only finding record boundaries requires the whole file. Records are then repartitioned in chunks to avoid skew
    from unusually large files. If `snake_case` is set, headers are converted to unique snake_case names.
    """
    records = regexp_extract_all(_strip_byte_order_mark("csv_text"), lit(_RECORD), 0)
    # Exploding a single-element array stops Spark from inlining an expensive expression into downstream filters.
    records_df = files.select(
        "file_id", "received_at", explode(array(records)).alias("records")
    )
    header = normalize_header(_split_fields(get("records", 0)))
    with_header_df = records_df.withColumn("header", explode(array(header)))
    validated_df = with_header_df.withColumn(
        "problem", header_rejection_reason(col("header"))
    )
    if snake_case:
        validated_df = validated_df.withColumn(
            "header", snake_header(_split_fields(get("records", 0)))
        )

    # Record 0 is the header. It becomes the file-level row, the only row emitted for a rejected or empty file.
    last_index = when(
        isnull("problem"), greatest(size("records") - 1, lit(0))
    ).otherwise(0)
    file_cols = ["file_id", "received_at", "header", "problem"]
    offset = col("first_record")
    chunk = F.slice(
        "records", offset + 1, least(last_index - offset + 1, lit(RECORDS_PER_CHUNK))
    )
    df = (
        validated_df.withColumn(
            "first_record",
            explode(sequence(lit(0), last_index, lit(RECORDS_PER_CHUNK))),
        )
        .select(*file_cols, offset, chunk.alias("chunk"))
        .repartition("file_id", offset)
        .select(*file_cols, offset, posexplode_outer("chunk").alias("place", "record"))
    )
    row_no = offset + zeroifnull("place")
    cells = transform(
        _split_fields(col("record")), lambda field: nullif(field, lit(""))
    )
    df = df.select(
        *file_cols,
        row_no.alias("row_no"),
        explode(array(when(row_no > 0, cells))).alias("cells"),
    )
    reject_reason = coalesce(
        "problem", when(array_size("cells") > array_size("header"), TOO_MANY_FIELDS)
    )
    return df.select(
        "file_id",
        "received_at",
        "row_no",
        "header",
        "cells",
        reject_reason.alias("problem"),
    )


def _strip_byte_order_mark(col_name: str) -> Column:
    return regexp_replace(col_name, _BYTE_ORDER_MARK, "")


def _split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(rf",((?:{_QUOTED})?+[^,]*+)"), 1
    )
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )
