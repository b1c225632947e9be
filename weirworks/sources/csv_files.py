"""Read and write CSV directories with options that preserve values on a round trip.

Spark's defaults would trim whitespace, treat backslashes as escapes and split records at quoted line breaks.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import bit_or, concat_ws, count_if, expr, lit, when
from pyspark.sql.types import StructType

from weirworks.functions.geometry import shape_to_wkt
from weirworks.functions.values import column
from weirworks.sources.layers import find_geometry_column
from weirworks.storage import exists, write_text_atomically

# Ordered from narrowest to widest: a column takes the widest type required by any of its fields.
FIELD_TYPES = ("empty", "bigint", "double", "string")

SPLITTABLE_MARKER = "_ONE_LINE_PER_RECORD"

# Bit flags for type inference. _LONG_WHOLE is an integer that fits a bigint but would lose precision as a double.
_WHOLE = 1
_LONG_WHOLE = 2
_FRACTION = 4
_INFINITY = 8
_TEXT = 16
_MAX_EXACT_DOUBLE_INT = 2**53

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# An integer part of up to 15 digits is always exact in a double.
_SHORT_NUMBER = r"(?:-?[0-9]{1,15}+\.[0-9]++|-?[1-9][0-9]{0,14}+|0)"


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df` as CSV, encoding geometry as WKT, and return the data read back.

    The only loss is that empty strings and nulls both become empty fields. If no record spans multiple lines, a
    marker file is written so that `read_csv` can split the files across tasks.
    """
    string_cols = [
        column(name) for name, data_type in df.dtypes if data_type == "string"
    ]
    all_text = concat_ws("", lit("".join(df.columns)), *string_cols)
    observation = Observation()
    df = df.observe(
        observation,
        count_if(all_text.contains("\n") | all_text.contains("\r")).alias("broken"),
    )
    if geometry_col := find_geometry_column(df):
        df = df.withColumn(geometry_col, shape_to_wkt(column(geometry_col)))
    df.write.mode("overwrite").csv(path, **_DIALECT, lineSep="\n", emptyValue="")
    # With a single column, an empty field becomes a blank line, which Spark skips when multiLine is off.
    if not observation.get["broken"] and len(df.columns) > 1:
        write_text_atomically(df.sparkSession, f"{path}/{SPLITTABLE_MARKER}", "")
    return read_csv(df.sparkSession, path, df.schema, line_end="\n")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = ",",
    line_end: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV files that share a header. If `schema` is omitted, infer the types in an extra pass.

    Pass `line_end` when it is known: otherwise Spark detects it and normalizes line breaks inside fields. With
    `multiline` off, large files can be split across tasks but must not contain quoted line breaks. It is on by
    default unless `write_csv` has marked the directory as splittable.
    """
    if multiline is None:
        multiline = not exists(spark, f"{path}/{SPLITTABLE_MARKER}")
    # charToEscapeQuoteEscaping defaults to NUL, which would drop NUL characters from quoted fields.
    reader = spark.read.options(mode="FAILFAST", charToEscapeQuoteEscaping='"')
    df = reader.csv(
        path, schema, **_DIALECT, sep=sep, lineSep=line_end, multiLine=multiline
    )
    return df if schema else infer_types(df)


def infer_field_type(text: Column) -> Column:
    """Return the FIELD_TYPES index of the narrowest type that matches a string value."""
    return (
        when(text.isNull() | (text == ""), FIELD_TYPES.index("empty"))
        .when(text.rlike(r"\A-?[0-9]{1,18}\z"), FIELD_TYPES.index("bigint"))
        .when(text.rlike(rf"\A{_DECIMAL}\z"), FIELD_TYPES.index("double"))
        .otherwise(FIELD_TYPES.index("string"))
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Cast string columns that contain only numbers to bigint or double, based on a full scan.

    Spark's schema inference would also parse "12d" or "NaN" as numbers, strip leading zeros from codes and lose
    precision on very long IDs. "Infinity" counts as numeric only in a column that also contains decimals.
    """

    def classify_value(col_name: str) -> Column:
        int_part = f"try_cast(substring_index({col_name}, '.', 1) AS bigint)"
        is_exact = (
            f"{int_part} BETWEEN -{_MAX_EXACT_DOUBLE_INT} AND {_MAX_EXACT_DOUBLE_INT}"
        )
        # Fast path: nearly all values are words or short numbers, so check those first with at most one regex match.
        return expr(rf"""
            CASE WHEN {col_name} IS NULL THEN 0
                WHEN {col_name} >= 'A' AND {col_name} != 'Infinity' THEN {_TEXT}
                WHEN {col_name} RLIKE r'\A{_SHORT_NUMBER}\z' THEN if(contains({col_name}, '.'), {_FRACTION}, {_WHOLE})
                WHEN {col_name} RLIKE r'\A(?:0|-?[1-9][0-9]*)\z'
                    THEN CASE WHEN {is_exact} THEN {_WHOLE} WHEN {int_part} IS NULL THEN {_TEXT} ELSE {_LONG_WHOLE} END
                WHEN {col_name} RLIKE r'\A-?[0-9]+\.0+\z' THEN if({is_exact}, {_FRACTION}, {_TEXT})
                WHEN {col_name} RLIKE r'\A(?!-?[0-9]+\z){_DECIMAL}\z' THEN {_FRACTION}
                WHEN {col_name} IN ('Infinity', '-Infinity') THEN {_INFINITY}
                ELSE {_TEXT} END
        """)

    # Headers are untrusted input, so use positional column names in the SQL.
    renamed_df = df.toDF(*(f"text_{index}" for index in range(len(df.columns))))
    type_flags = renamed_df.agg(
        *(bit_or(classify_value(name)) for name in renamed_df.columns)
    ).first()
    types = dict(zip(df.columns, map(_choose_lossless_type, type_flags)))
    return df.withColumns(
        {
            name: column(name).cast(dtype)
            for name, dtype in types.items()
            if dtype != "string"
        }
    )


def _choose_lossless_type(spelled: int | None) -> str:
    if not spelled or spelled & _TEXT:
        return "string"
    if spelled & _FRACTION:
        return "string" if spelled & _LONG_WHOLE else "double"
    return "string" if spelled & _INFINITY else "bigint"
